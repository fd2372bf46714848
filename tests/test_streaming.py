"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

import json
import random
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force as plain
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
    make_messages,
    processed,
    raw,
)
from txnlake import schema
from txnlake.ml.training import fit
from txnlake.plans.process import finalize_pending_days
from txnlake.sources.files import Folder
from txnlake.sources.tables import Table
from txnlake.sources.topic import FolderTopic, KafkaTopic, normalize_kafka_records
from txnlake.streaming import live_metrics, monitors
from txnlake.streaming.buffering import BufferedConsumer
from txnlake.streaming.landing import (
    land_stream,
    publish_transactions,
    read_rejected_payloads,
)
from txnlake.streaming.ledger import TransactionIndex
from txnlake.streaming.processing import process_stream
from txnlake.streaming.runs import StreamRun
from txnlake.streaming.scoring import score_request_stream, read_scored_requests
from txnlake.streaming.winners import clean_stream


@pytest.fixture
def topic(spark, tmp_path):
    return Table(spark, str(tmp_path / "topic"), schema.MESSAGES)


def publish_payloads(topic, *payloads):
    topic.write(make_df(topic.spark, make_messages(payloads), schema.MESSAGES))


def ids(df):
    return sorted(row.transaction_id for row in df.collect())


def run_with_injected_failure(
    monkeypatch, target, method_name, start_query, transform_args=lambda *args: args
):
    """Run a stream with a failure injected after a method fully or partially completes."""
    original = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original(*transform_args(*args), **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(target, method_name, call_then_fail)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_query().awaitTermination()


def first_move_only(folder, moves):
    return folder, dict([min(moves.items())])


def test_ingests_objects_skips_other_json_and_quarantines_malformed_payloads(
    spark, lake, topic, run
):
    lake.raw.land(make_df(spark, [raw("batch")]))
    # Synthetic malformed payloads.
    malformed = [b"\xff{", "{bad", "", None]
    publish_payloads(topic, *malformed, "7", line("streamed"))
    land_stream(topic.stream(), lake.raw, run).awaitTermination()
    assert (
        ids(lake.raw.read())
        == ids(spark.read.json(lake.raw.path))
        == ["batch", "streamed"]
    )
    assert_same_rows(read_rejected_payloads(lake.raw), make_messages(malformed))


def test_restart_after_partial_flush_writes_exactly_once(lake, topic, run, monkeypatch):
    def start_query():
        return land_stream(topic.stream(), lake.raw, run)

    publish_payloads(topic, *(line(day, event_time=day) for day in (DAY1, DAY2, DAY3)))
    run_with_injected_failure(monkeypatch, Folder, "move", start_query, first_move_only)
    assert ids(lake.raw.read()) == [DAY1]
    publish_payloads(topic, line(DAY1))
    for _ in range(2):
        start_query().awaitTermination()
        assert ids(lake.raw.read()) == [DAY1, DAY1, DAY2, DAY3]


def count_rows_per_file(raw_zone):
    return sorted(
        row["count"] for row in raw_zone.lines().groupBy("file_id").count().collect()
    )


def test_full_buffer_flushes_before_interval_elapses(lake, topic, tmp_path):
    run = StreamRun(str(tmp_path / "checkpoint"), interval_seconds=3600)
    with BufferedConsumer(topic.stream().select("payload"), lake.raw, run) as consumer:
        for count, expected in [
            (499, []),
            (1, [500]),
            (1200, [500] * 3),
            (299, [500] * 3),
        ]:
            publish_payloads(topic, *[line()] * count, "7", "{unreadable")
            consumer.query.processAllAvailable()
            assert count_rows_per_file(lake.raw) == expected
    assert count_rows_per_file(lake.raw) == [499, 500, 500, 500]
    assert read_rejected_payloads(lake.raw).count() == 4


def test_partial_buffer_flushes_after_interval_when_topic_is_idle(
    lake, topic, tmp_path
):
    run = StreamRun(str(tmp_path / "checkpoint"), interval_seconds=4)
    publish_payloads(topic, line(), line(), line(event_time=DAY2))
    with BufferedConsumer(topic.stream(), lake.raw, run) as consumer:
        start_time = time.monotonic()
        consumer.query.processAllAvailable()
        while (
            len(files_under(lake.raw.path)) < 2 and time.monotonic() < start_time + 60
        ):
            time.sleep(0.1)
        assert time.monotonic() >= start_time + 4
        assert count_rows_per_file(lake.raw) == [1, 2]


@pytest.mark.parametrize("step", ["move", "write_text"])
def test_buffered_consumer_writes_exactly_once_after_crash(
    lake, topic, run, monkeypatch, step
):
    def consume():
        with BufferedConsumer(topic.stream(), lake.raw, run, max_records=2) as consumer:
            consumer.query.awaitTermination()

    publish_payloads(topic, *map(line, "abcde"))
    transform_args = first_move_only if step == "move" else lambda *args: args
    run_with_injected_failure(monkeypatch, Folder, step, consume, transform_args)
    publish_payloads(topic, line("f"), line("a"))
    for _ in range(2):
        consume()
        assert ids(lake.raw.read()) == list("aabcdef")
    assert max(count_rows_per_file(lake.raw)) == 2


def test_publish_and_consume_round_trip(spark, lake, mirror, run, tmp_path):
    lake.raw.land(make_df(spark, [raw("é"), raw("b", amount=None)]))
    folder_topic = FolderTopic(str(tmp_path / "messages"))
    with pytest.raises(ValueError, match="StreamRun"):
        publish_transactions(lake.raw.stream(), folder_topic)
    publisher_run = StreamRun(str(tmp_path / "publisher"), drain=True)
    publish_transactions(
        lake.raw.stream(), folder_topic, publisher_run
    ).awaitTermination()
    land_stream(folder_topic, mirror.raw, run).awaitTermination()
    assert_same_rows(
        mirror.raw.read().drop("source"), collect_dicts(lake.raw.read().drop("source"))
    )


def test_kafka_defaults_to_earliest_offsets_and_durable_writes(spark):
    topic = KafkaTopic("broker.example:9092", "payments")
    assert topic.source_options()["subscribe"] == "payments"
    assert topic.source_options()["startingOffsets"] == "earliest"
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "payments",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.linger.ms": "50",
    }
    record = {"value": b"{}", "partition": 0, "offset": 0, "timestamp": at(DAY1)}
    kafka_schema = "value binary, partition int, offset long, timestamp timestamp"
    records_df = make_df(spark, [record], kafka_schema)
    assert collect_dicts(normalize_kafka_records(records_df)) == make_messages(
        ["{}"], arrived=DAY1
    )


def test_kafka_accepts_group_id_and_client_options():
    options = {"security.protocol": "SSL"}
    kafka_topic = KafkaTopic(
        "broker.example:9092", group_id="landing", client_options=options
    )
    assert kafka_topic.source_options()["kafka.group.id"] == "landing"
    assert "groupIdPrefix" not in kafka_topic.source_options()
    assert "kafka.group.id" not in KafkaTopic("broker.example:9092").source_options()
    for spark_options in (kafka_topic.source_options(), kafka_topic.sink_options()):
        assert spark_options["kafka.security.protocol"] == "SSL"


def test_deduplication_state_persists_across_restarts(lake, topic, run, monkeypatch):
    table = lake.live.transactions

    def start_query():
        return clean_stream(topic.stream(), table, run)

    publish_payloads(
        topic, line("a"), line("a"), line("b", amount=-1), line("c", event_time=DAY3)
    )
    run_with_injected_failure(monkeypatch, Folder, "move", start_query, first_move_only)
    publish_payloads(
        topic,
        line("a", event_time="2020-01-01"),
        line("b"),
        line("old", event_time="2001-01-01"),
    )
    start_query().awaitTermination()
    assert ids(table.read()) == ["a", "b", "c", "old"]


def test_state_store_uses_rocksdb_with_configured_partition_count(lake, topic, run):
    publish_payloads(topic, line())
    custom_run = replace(run, state_partitions=3)
    query = live_metrics.metrics_stream(topic.stream(), lake.metrics, custom_run)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert "rocksdbPutCount" in state_operator.customMetrics


def test_duplicate_with_earlier_event_time_retracts_previous_count(
    lake, topic, run, monkeypatch
):
    def start_query():
        return live_metrics.metrics_stream(topic.stream(), lake.metrics, run)

    def process_and_get_counts(*payloads):
        publish_payloads(topic, *payloads)
        run_with_injected_failure(monkeypatch, Table, "replace", start_query)
        start_query().awaitTermination()
        return {row.dt: row.txn_count for row in lake.metrics.read().collect()}

    assert process_and_get_counts(line("a", event_time=DAY3), line("b")) == {
        DAY3: 1,
        DAY1: 1,
    }
    assert process_and_get_counts(
        line("a", event_time=DAY2, currency="XYZ"), line("b")
    ) == {DAY1: 1}
    assert process_and_get_counts(line("a"), line("a", event_time=DAY3)) == {DAY1: 2}
    assert process_and_get_counts(line("a")) == {DAY1: 2}


def test_retractions_are_applied_when_clock_moves_backward(
    lake, topic, run, monkeypatch
):
    def start_query():
        return live_metrics.metrics_stream(topic.stream(), lake.metrics, run)

    # Plan the first batch, then replay it with a timestamp one day ahead to simulate clock skew.
    publish_payloads(topic, line("a", event_time=DAY3), line("b"))
    run_with_injected_failure(monkeypatch, Table, "replace", start_query)
    offsets_dir = Folder(lake.spark, f"{run.checkpoint}/offsets")
    version, metadata, *rest = offsets_dir.read_text("0").split("\n")
    skewed_metadata = json.loads(metadata) | {
        "batchTimestampMs": int(time.time() + 86_400) * 1000
    }
    offsets_dir.write_text(
        "0", "\n".join([version, json.dumps(skewed_metadata), *rest])
    )
    start_query().awaitTermination()

    publish_payloads(topic, line("a", event_time=DAY2), line("b"))
    start_query().awaitTermination()
    assert sorted(lake.metrics.read().select("dt", "txn_count").collect()) == [
        (DAY1, 1),
        (DAY2, 1),
    ]


def test_batch_rewrites_only_affected_aggregate_partitions(lake, topic, run):
    partition_dirs = [
        f"{run.checkpoint}/aggregates/days/dt={DAY1}",
        f"{lake.metrics.path}/dt={DAY1}",
    ]
    snapshots = []
    for day in (DAY1, DAY2, DAY2):
        publish_payloads(topic, line(f"t{len(snapshots)}", event_time=day))
        live_metrics.metrics_stream(
            topic.stream(), lake.metrics, run
        ).awaitTermination()
        snapshots.append(list(map(files_under, partition_dirs)))
    assert all(snapshots[0]) and snapshots[0] == snapshots[1] == snapshots[2]


def test_index_lookup_scans_small_fraction_of_rows(spark, tmp_path):
    def make_ids_df(count):
        return spark.range(0, count, numPartitions=2).selectExpr(
            "string(id) AS transaction_id"
        )

    index = TransactionIndex(spark, str(tmp_path), "transaction_id string")
    index.enter(make_ids_df(400_000), 0)
    candidates_df = index.candidates(index.enter(make_ids_df(1), 1), 1)
    assert "0" in ids(candidates_df)
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 4000


def test_index_compacts_directories_and_handles_replays(spark, tmp_path):
    index = TransactionIndex(spark, str(tmp_path), "transaction_id string", fan_in=2)
    for batch_id in range(18):
        batch_df = make_df(
            spark, [{"transaction_id": f"t{batch_id % 5}"}], "transaction_id string"
        )
        for _ in range(2 if batch_id % 4 == 3 else 1):
            previous_df = index.last_before(index.enter(batch_df, batch_id), batch_id)
        assert [row.batch_id for row in previous_df.collect()] == [batch_id - 5] * (
            batch_id >= 5
        )
    assert len(list(Path(tmp_path).iterdir())) == 9


def test_live_metrics_are_independent_of_arrival_order_and_batching(
    spark, lake, topic, run
):
    rng = random.Random(8)
    payloads = [
        line(
            f"t{rng.randrange(25)}",
            event_time=rng.choice([DAY1, DAY2, DAY3]),
            amount=rng.choice([0, 1.005, 7, -1, 250.5]),
            country=rng.choice(["US", "IN"]),
        )
        for _ in range(90)
    ]
    for start in range(3):
        publish_payloads(topic, *payloads[start::3])
        live_metrics.metrics_stream(
            topic.stream(), lake.metrics, run
        ).awaitTermination()
    deduplicated = plain.deduplicate_keep_earliest(
        plain.clean_messages(make_messages(payloads)), "transaction_id"
    )
    assert_same_rows(
        lake.metrics.read(), plain.metrics(filter(plain.conforms, deduplicated))
    )


def test_batch_results_supersede_live_rows(spark, lake, topic, run):
    view = lake.live.serving_view

    def write_and_refresh_view(*batch_rows):
        lake.processed.write(make_df(spark, batch_rows, schema.PROCESSED), "overwrite")
        query = live_metrics.start_serving_stream(
            topic.stream(), lake.processed.stream(), view, run
        )
        query.awaitTermination()
        return view.read().select("batch_count", "live_count", "total_amount").collect()

    publish_payloads(topic, line("a", amount=1), line("b", amount=2))
    assert write_and_refresh_view(processed("a", amount=10.0)) == [(1, 1, 12.0)]
    rerun_rows = [processed(txn_id, amount=20.0, ingest_ts=at(DAY3)) for txn_id in "ab"]
    assert write_and_refresh_view(*rerun_rows) == [(2, 0, 40.0)]


@pytest.mark.parametrize(
    ("job", "report", "columns"),
    [
        (monitors.health_stream, monitors.hourly_health, schema.HOURLY_HEALTH),
        (monitors.volume_stream, monitors.sliding_volume, schema.SLIDING_VOLUME),
    ],
)
def test_monitors_count_late_messages_and_replays_once(
    spark, topic, run, tmp_path, monkeypatch, job, report, columns
):
    table = Table(spark, str(tmp_path / "monitor"), columns, ("dt",))
    for start in range(2):
        topic.write(
            make_df(spark, odd_tables.topic_messages()[start::2], schema.MESSAGES)
        )
        run_with_injected_failure(
            monkeypatch, Table, "replace", lambda: job(topic.stream(), table, run)
        )
        job(topic.stream(), table, run).awaitTermination()
    assert_same_rows(table.read().drop("dt"), collect_dicts(report(topic.read())))


def test_late_files_supersede_processed_and_quarantined_rows(
    spark, lake, run, monkeypatch
):
    later_event = {"event_time": DAY3}
    initial_rows = [
        raw("moves", **later_event),
        raw("spoiled", **later_event),
        raw("mended", amount=0.0, **later_event),
    ]
    lake.raw.land(
        make_df(
            spark,
            [*initial_rows, raw("blocked", currency=""), raw("x", ingest_dt=DAY2)],
        )
    )
    process_stream(lake, run, max_files_per_batch=1).awaitTermination()
    unaffected_files = files_under(f"{lake.processed.path}/dt={DAY1}/ingest_dt={DAY2}")

    late_rows = [
        raw("moves"),
        raw("spoiled", currency="XYZ"),
        raw("mended"),
        raw("blocked", **later_event),
    ]
    lake.raw.land(make_df(spark, late_rows))
    run_with_injected_failure(
        monkeypatch, Table, "replace", lambda: process_stream(lake, run)
    )
    process_stream(lake, run).awaitTermination()

    assert ids(lake.processed.read()) == ["mended", "moves", "x"]
    assert ids(lake.quarantine.read()) == ["blocked", "spoiled"]
    assert (
        files_under(f"{lake.processed.path}/dt={DAY1}/ingest_dt={DAY2}")
        == unaffected_files
    )
    finalize_pending_days(lake)
    assert lake.metrics.read().select("dt", "txn_count").collect() == [(DAY1, 3)]


def test_batch_rewrites_only_files_with_superseded_rows(spark, lake, run, monkeypatch):
    def process_and_list_files(*rows):
        lake.raw.land(make_df(spark, rows))
        run_with_injected_failure(
            monkeypatch, Table, "write", lambda: process_stream(lake, run)
        )
        process_stream(lake, run).awaitTermination()
        return files_under(lake.processed.path) | files_under(lake.quarantine.path)

    first = process_and_list_files(
        raw("a"), raw("b", event_time=DAY3), raw("held", currency="XYZ")
    )
    second = process_and_list_files(
        raw("new"), raw("a"), raw("a", event_time=DAY2), raw("h2", amount=0.0)
    )
    assert first < second
    third = process_and_list_files(raw("b", event_time=DAY2))
    assert {file.partition("/")[0] for file in second - third} == {f"dt={DAY3}"}
    assert ids(lake.processed.read()) == ["a", "b", "new"]
    assert ids(lake.quarantine.read()) == ["h2", "held"]


def test_streams_start_on_empty_lake(spark, lake, topic, tmp_path):
    view = lake.live.serving_view
    runs = [StreamRun(str(tmp_path / name), interval_seconds=0.2) for name in "ab"]
    queries = [
        process_stream(lake, runs[0]),
        live_metrics.start_serving_stream(
            topic.stream(), lake.processed.stream(), view, runs[1]
        ),
    ]
    try:
        lake.raw.land(make_df(spark, [raw(ingest_dt=DAY2)]))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert view.read().select("dt", "batch_count", "live_count").collect() == [
        (DAY1, 1, 0)
    ]


def test_scores_requests_once_and_flags_invalid_requests(spark, run, tmp_path):
    model = fit(make_df(spark, odd_tables.processed_history(), schema.PROCESSED))
    requests = Table(spark, str(tmp_path / "in"), schema.REQUESTS)
    output_path = str(tmp_path / "out")
    for request_id, overrides in enumerate(
        [{"amount": 900}, {"item_count": 0, "country": None}]
    ):
        request = json.loads(line(request_id=request_id, **overrides))
        requests.write(make_df(spark, [request], schema.REQUESTS))
        score_request_stream(
            requests.stream(), model, output_path, run
        ).awaitTermination()
    results_df = read_scored_requests(spark, output_path).select(
        "status", "errors", "pred_is_high_value"
    )
    assert sorted(results_df.collect()) == [
        ("answered", "", 1),
        ("invalid", "item_count_range,country_missing", None),
    ]
