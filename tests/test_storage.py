"""Tests for tables, the raw zone, warehouse exports, the progress marker and replication."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import odd_tables
from tests.helpers import (
    DAY1,
    DAY2,
    DAY3,
    assert_same_rows,
    at,
    collect_dicts,
    files_under,
    make_df,
    line,
    processed,
    raw,
)
from txnlake import schema
from txnlake.errors import EmptyDay, FormatUnavailableError, MissingInputError
from txnlake.functions.timestamps import get_current_utc_date
from txnlake.plans.maintenance import compact
from txnlake.plans.publish import publish_table
from txnlake.session import settings
from txnlake.sources.files import Folder, new_shared_path, get_shared_root
from txnlake.sources.raw_zone import RawZone, read_lines
from txnlake.sources.tables import Table, materialized

COLUMNS = "dt string, code string, size int"


def make_sample_df(spark, *rows):
    return make_df(
        spark, [dict(zip(("dt", "code", "size"), row)) for row in rows], COLUMNS
    )


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().select("dt", "code", "size").collect()))


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table, é"), COLUMNS, ("dt", "code"))
    table.write(
        make_sample_df(spark, (DAY1, "007", 1), (DAY1, "a/b", 2), (DAY2, "007", 3))
    )
    return table


def test_tables_are_written_as_partitioned_snappy_parquet(table):
    assert all(name.endswith(".snappy.parquet") for name in files_under(table.path))
    assert len(files_under(table.path)) == 3
    assert table.values("dt") == [DAY1, DAY2]


def test_write_splits_only_skewed_partitions_across_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 600_000, numPartitions=6).selectExpr(
        f"if(id % 1000 = 0, '{DAY1}', '{DAY2}') AS dt",
        "md5(string(id)) AS code",
        "id AS size",
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        Table(spark, str(tmp_path), COLUMNS, ("dt",)).write(skewed_df)
    assert len(files_under(tmp_path / f"dt={DAY1}")) == 1
    assert len(files_under(tmp_path / f"dt={DAY2}")) > 2


def test_append_adds_rows_and_overwrite_replaces_only_matching_partitions(spark, table):
    table.write(make_sample_df(spark, (DAY2, "007", 3)))
    table.write(make_sample_df(spark, (DAY1, "007", 9)), "overwrite")
    assert read_sorted_rows(table) == [
        (DAY1, "007", 9),
        (DAY1, "a/b", 2),
        (DAY2, "007", 3),
        (DAY2, "007", 3),
    ]


def test_replace_clears_matching_partitions_without_new_rows(spark, table):
    table.replace(make_sample_df(spark, (DAY1, "007", 9)), dt=[DAY1])
    assert read_sorted_rows(table) == [(DAY1, "007", 9), (DAY2, "007", 3)]
    table.replace(make_sample_df(spark), dt=[])
    table.replace(make_sample_df(spark), dt=[DAY1])
    assert read_sorted_rows(table) == [(DAY2, "007", 3)]


def test_read_prunes_partitions(table):
    assert len(table.read(dt=[DAY2, DAY3]).inputFiles()) == 1
    assert table.read(dt=[DAY3]).isEmpty()


def test_replace_rejects_invalid_partition_filters(spark, table):
    with pytest.raises(ValueError, match="can't be used"):
        table.replace(make_sample_df(spark), dt=["../*"])
    for partition_filter in ({}, {"size": [1]}):
        with pytest.raises(ValueError, match="must name partition columns"):
            table.replace(make_sample_df(spark), **partition_filter)


def test_table_format_is_validated_eagerly(lake):
    with pytest.raises(ValueError, match="unknown table format 'xml'"):
        lake.with_format("xml")
    with pytest.raises(FormatUnavailableError, match="delta-spark"):
        lake.with_format("Delta")


def test_delta_replaces_partitions_in_one_transaction(spark, tmp_path, monkeypatch):
    """Delta isn't a dependency, so only the arguments passed to the writer are checked."""
    calls = []
    monkeypatch.setattr("txnlake.sources.tables.require_format", lambda *_: None)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, *args, **kw: calls.append((args, kw))
    )
    Table(spark, str(tmp_path), COLUMNS, ("dt",), "delta").replace(
        make_sample_df(spark), dt=[DAY2, DAY1]
    )
    ((save_args, options),) = calls
    assert save_args == (str(tmp_path), "delta", "overwrite", ["dt"])
    assert options["replaceWhere"] == f"dt IN ('{DAY1}', '{DAY2}')"


def test_publish_preserves_partitioning_and_syncs_changes(spark, table, tmp_path):
    target_path = str(tmp_path / "copy")
    source_table = Table.open(spark, table.path)
    assert publish_table(source_table, target_path, days=[DAY2])
    assert read_sorted_rows(Table.open(spark, target_path)) == [(DAY2, "007", 3)]
    assert publish_table(source_table, target_path)
    table.replace(make_sample_df(spark, (DAY1, "007", 9)), dt=[DAY1])
    assert publish_table(source_table, target_path)
    assert Table.open(spark, target_path).partition_by == ("dt", "code")
    assert read_sorted_rows(Table.open(spark, target_path)) == read_sorted_rows(table)


def test_publish_supports_unpartitioned_tables(spark, tmp_path):
    make_sample_df(spark, (DAY1, "x", 1)).write.parquet(str(tmp_path / "flat"))
    for _ in range(2):
        assert publish_table(
            Table.open(spark, str(tmp_path / "flat")), str(tmp_path / "copy")
        )
    assert read_sorted_rows(Table.open(spark, str(tmp_path / "copy"))) == [
        (DAY1, "x", 1)
    ]


def test_publish_preserves_target_only_partitions(spark, table, tmp_path):
    archive = Table(spark, str(tmp_path / "archive"), COLUMNS, ("dt", "code"))
    archive.write(make_sample_df(spark, ("2020-01-01", "old", 1)))
    assert publish_table(table, archive.path)
    make_sample_df(spark).write.parquet(str(tmp_path / "flat"))
    assert not publish_table(Table.open(spark, str(tmp_path / "flat")), archive.path)
    assert read_sorted_rows(archive) == [
        ("2020-01-01", "old", 1),
        *read_sorted_rows(table),
    ]


def test_publish_to_unwritable_target_logs_warning(table, unwritable, caplog):
    files_before = files_under(table.path)
    assert not publish_table(table, unwritable.processed.path)
    assert "not up to date" in caplog.text
    assert files_under(table.path) == files_before


def test_raw_zone_stores_jsonl_partitioned_by_date_and_source(spark, lake):
    rows = odd_tables.raw_transactions()
    lake.raw.land(make_df(spark, rows))
    assert_same_rows(lake.raw.read(), rows)
    (file,) = Path(lake.raw.root).glob(f"transactions/dt={DAY2}/source=api/*.jsonl")
    assert all(
        tuple(json.loads(text)) == schema.FIELDS
        for text in file.read_text().splitlines()
    )
    assert [path.name for path in Path(lake.raw.root).iterdir()] == ["transactions"]
    assert len(lake.raw.read([DAY2]).inputFiles()) == 1


@pytest.mark.parametrize("only_hadoop_can_reach_it", [False, True])
def test_bulk_file_moves_run_on_executors_when_supported(
    spark, tmp_path, monkeypatch, only_hadoop_can_reach_it
):
    move, driver_moves = Folder.move, []
    monkeypatch.setattr(
        Folder, "move", lambda *args: driver_moves.extend(args[1]) or move(*args)
    )
    monkeypatch.setattr("txnlake.sources.files._MOVES_PER_TASK", 5)
    lines_df = spark.range(0, 120, numPartitions=12).selectExpr(
        "string(id) AS line_text",
        f"'{DAY1}' AS ingest_dt",
        "if(id % 2 = 0, 'a/b', 'é') AS source",
    )
    root = (
        "viewfs://mounted/lake/raw"
        if only_hadoop_can_reach_it
        else f"{tmp_path}/raw zone"
    )
    with settings(
        spark, {"fs.viewfs.mounttable.mounted.link./lake": tmp_path.as_uri()}
    ):
        raw_zone = RawZone(spark, root)
        raw_zone.land_lines(lines_df, rebalance=False)
        assert_same_rows(
            raw_zone.lines().select(lines_df.columns), collect_dicts(lines_df)
        )
    assert len(driver_moves) == 24 * only_hadoop_can_reach_it


def test_reading_missing_raw_files_raises(spark, lake):
    with pytest.raises(MissingInputError):
        read_lines(spark, [], lake.raw.path)
    lake.raw.land(make_df(spark, [raw()]))
    with pytest.raises(MissingInputError, match=DAY2):
        lake.raw.read([DAY1, DAY2])


@pytest.mark.parametrize(("target_bytes", "files"), [(10**9, 1), (15_000, 3), (1, 10)])
def test_compaction_targets_file_size_without_adding_files(
    lake, mirror, target_bytes, files
):
    partition_dir = Path(lake.raw.path, f"dt={DAY1}", "source=kafka")
    partition_dir.mkdir(parents=True)
    lines = [line(f"t{i}") for i in range(200)]
    for file_index in range(10):
        (partition_dir / f"{file_index}.jsonl").write_text(
            "\n \n".join(lines[file_index::10])
        )
    compact(lake.raw.lines(), mirror.raw, target_bytes)
    assert len(files_under(mirror.raw.path)) == files
    assert sorted(row.line_text for row in mirror.raw.lines().collect()) == sorted(
        lines
    )


def test_export_writes_one_csv_per_day_and_preserves_special_characters(spark, lake):
    def make_metrics(day, labels):
        measures = {
            "txn_count": 1,
            "total_amount": 1e7 + 0.01,
            "avg_amount": 0.5,
            "total_items": 2,
        }
        keys = ({"country": label, "payment_method": label} for label in labels)
        return [{"ingest_dt": day, "dt": DAY1} | key | measures for key in keys]

    export_schema = f"ingest_dt string, {schema.METRICS}"
    edge_cases = make_metrics(
        DAY1,
        [*odd_tables.EDGE_CASE_STRINGS, "a\r\nb", "a\rb", "#", '"', '""', "null", "\t"],
    )
    lake.warehouse.export(
        make_df(spark, edge_cases + make_metrics(DAY2, ["old"]), export_schema)
    )
    lake.warehouse.export(make_df(spark, make_metrics(DAY2, ["new"]), export_schema))

    assert_same_rows(lake.warehouse.read(), edge_cases + make_metrics(DAY2, ["new"]))
    paths = sorted(files_under(lake.warehouse.path))
    assert paths == [
        f"dt={day}/daily_metrics_csv/daily_metrics.csv" for day in (DAY1, DAY2)
    ]
    header = Path(lake.warehouse.path, paths[1]).read_text().splitlines()[0]
    assert (
        header
        == "dt,country,payment_method,txn_count,total_amount,avg_amount,total_items"
    )

    lake.warehouse.export(make_df(spark, [], export_schema), days=[DAY2])
    assert_same_rows(lake.warehouse.read(), edge_cases)


def test_choose_day_prefers_argument_then_marker_then_today(lake):
    assert lake.progress.choose_day() == get_current_utc_date()
    lake.progress.mark(DAY2)
    lake.progress.mark(DAY1, at(f"{DAY3}T01:02:03.9"))
    assert (lake.progress.choose_day(), lake.progress.choose_day(DAY3)) == (DAY1, DAY3)
    (marker_file,) = files_under(lake.progress.path)
    assert json.loads(Path(lake.progress.path, marker_file).read_text()) == {
        "last_processed_dt": DAY1,
        "updated_at": f"{DAY3}T01:02:03+00:00",
    }


def test_missing_table_and_empty_partition_raise_distinct_errors(spark, lake):
    with pytest.raises(MissingInputError):
        lake.read_day(DAY1)
    lake.processed.write(make_df(spark, [processed()], schema.PROCESSED))
    assert collect_dicts(lake.read_day(DAY1)[1]) == [processed()]
    with pytest.raises(EmptyDay):
        lake.read_day(DAY2)


def test_temporary_files_use_shared_checkpoint_directory(spark):
    root = get_shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir", root).rstrip("/")
    assert new_shared_path(spark, "test").startswith(f"{root}/")
    shared_dir = Folder(spark, root)
    with materialized(spark.range(3).coalesce(1)) as df:
        relative_path = "/".join(df.inputFiles()[0].split("/")[-3:])
        assert df.count() == 3 and shared_dir.exists(relative_path)
    assert not shared_dir.exists(relative_path)


def test_overlapping_settings_restore_original_session_config(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first = settings(spark, {key: "7"})
    second = settings(spark, {key: "7"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None
