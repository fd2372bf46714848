"""Maintenance jobs: deduplicate reruns and compact small raw files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    desc,
    expr,
    least,
    octet_length,
    pmod,
)

from txnlake.functions.json_text import is_blank
from txnlake.lake import Lake
from txnlake.operators.cleaning import LANDING_KEY
from txnlake.operators.dedup import drop_first, skip_unique
from txnlake.plans.process import rebuild_metrics
from txnlake.session import (
    collect_distinct_days,
    collect_event_days_by_landing_day,
    create_lookup_df,
    persisted,
)
from txnlake.sources.raw_zone import RawZone
from txnlake.sources.tables import Table, materialized

TARGET_FILE_BYTES = 128 << 20


def deduplicate_reruns(lake: Lake) -> list[str]:
    """Keep only the last-written row per ingest date and ID, and return the repaired dates.

    Only partitions with stale rows are rewritten. Metrics are then rebuilt for event dates whose
    counts don't match the stored rows, which also completes an interrupted repair.
    """
    runs_df = (
        lake.processed.read()
        .groupBy("ingest_dt")
        .agg(expr("min(ingest_ts) < max(ingest_ts)"))
    )
    rerun_df = lake.processed.read(
        ingest_dt=[day for day, was_rerun in runs_df.collect() if was_rerun]
    )
    version_keys = [*LANDING_KEY, "ingest_ts"]
    versions_df = skip_unique(
        rerun_df.select(*version_keys, "dt"), LANDING_KEY
    ).distinct()
    with materialized(
        drop_first(versions_df, LANDING_KEY, [desc("ingest_ts"), "dt"])
    ) as stale_df:
        for day, event_days in collect_event_days_by_landing_day(stale_df).items():
            partition_filter = {"ingest_dt": [day], "dt": event_days}
            deduped_df = lake.processed.read(**partition_filter).join(
                stale_df, [*version_keys, "dt"], "left_anti"
            )
            lake.processed.replace(deduped_df, **partition_filter)

    with persisted(
        lake.processed.read().groupBy("ingest_dt", "dt").count()
    ) as row_counts_df:
        days = _find_count_mismatch_days(row_counts_df, lake.totals, "ingest_dt")
        rebuild_metrics(
            lake, days, _find_count_mismatch_days(row_counts_df, lake.metrics, "dt")
        )
    return days


def compact(
    lines_df: DataFrame, target: RawZone, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact raw files into files of about `target_bytes`, dropping blank lines.

    `lines_df` has `file_id`, `ingest_dt`, `source` and `line_text`, as returned by `RawZone.lines`.
    Each output file is written by its own task, and a partition's file count never increases. The
    original files are not deleted; their owner is responsible for cleanup.
    """
    partition_cols = ["ingest_dt", "source"]
    nonblank_df = lines_df.filter(~is_blank(col("line_text")))
    target_file_count = ceil(F.sum(octet_length("line_text") + 1) / target_bytes)
    # Safe to collect: one row per partition, and only a few partitions per ingest date.
    file_counts = (
        nonblank_df.groupBy(*partition_cols)
        .agg(least(target_file_count, count_distinct("file_id")))
        .collect()
    )
    file_ranges, total_files = [], 0
    for day, source, num_files in file_counts:
        file_ranges.append((day, source, total_files, num_files))
        total_files += num_files
    if not file_ranges:
        return
    layout_df = create_lookup_df(
        target.spark,
        file_ranges,
        "ingest_dt string, source string, first int, files int",
    )
    file_index = col("first") + pmod(F.hash(*lines_df.columns), col("files"))
    target.land_lines(
        nonblank_df.join(layout_df, partition_cols).repartitionById(
            total_files, file_index
        ),
        rebalance=False,
    )


def _find_count_mismatch_days(
    row_counts_df: DataFrame, totals: Table, day: str
) -> list[str]:
    """Return the dates in column `day` where the counts in `totals` and `row_counts_df` differ."""
    signed_counts_df = row_counts_df.select(day, "count").union(
        totals.read().select(day, -col("txn_count"))
    )
    count_diffs_df = signed_counts_df.groupBy(day).agg(F.sum("count").alias("gap"))
    return collect_distinct_days(count_diffs_df.filter("gap <> 0"), day)
