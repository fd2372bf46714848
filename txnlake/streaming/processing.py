"""Incremental processing of raw files as they land, instead of in a daily batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from txnlake.lake import Lake
from txnlake.operators.cleaning import (
    LANDING_KEY,
    DEDUP_ORDER,
    filter_valid_rows,
    with_event_day,
)
from txnlake.operators.contracts import filter_conforming_rows, filter_violating_rows
from txnlake.operators.dedup import keep_first
from txnlake.session import collect_distinct_days, collect_event_days_by_landing_day
from txnlake.sources.tables import Table, materialized
from txnlake.streaming.runs import StreamRun

_DEDUP_KEY = list(LANDING_KEY)


def process_stream(
    lake: Lake, run: StreamRun, max_files_per_batch: int | None = None
) -> StreamingQuery:
    """Upsert the valid rows of newly landed files, quarantining those that violate the contract.

    New rows are deduplicated against existing rows of the same landing day, so a later file can
    supersede a row, and replaying a batch is idempotent. A batch reads the ids of its landing days,
    appends its new and replacement rows, and rewrites only the partitions with a superseded row.
    Its days are left pending for `finalize_pending_days` to publish. Processing a day after it has
    closed compacts its small files.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lake.raw.finish_landings()
        with materialized(
            keep_first(batch_df, LANDING_KEY, DEDUP_ORDER)
        ) as incoming_df:
            if landing_days := collect_distinct_days(incoming_df, "ingest_dt"):
                with materialized(
                    _winners(lake, incoming_df, landing_days)
                ) as upserts_df:
                    _upsert_processed_rows(lake, upserts_df)
                lake.progress.add_pending(landing_days)

    valid_df = with_event_day(filter_valid_rows(lake.raw.stream(max_files_per_batch)))
    timestamped_df = valid_df.withColumn("ingest_ts", current_timestamp())
    return run.for_each_batch(
        timestamped_df.select(*lake.processed.columns), upsert_batch
    )


def _winners(lake: Lake, incoming_df: DataFrame, landing_days: list[str]) -> DataFrame:
    """Return incoming rows that have a new key or sort before the existing row (`rival`)."""

    def read_existing_matches(table: Table) -> DataFrame:
        # Scan only the keys to find partitions with matches, then read full rows from just those.
        matched_keys_df = (
            table.read(ingest_dt=landing_days)
            .select(*_DEDUP_KEY, "dt")
            .join(incoming_df, _DEDUP_KEY, "left_semi")
        )
        existing_df = table.read(ingest_dt=landing_days).filter(
            col("dt").isin(collect_distinct_days(matched_keys_df, "dt"))
        )
        location_columns = ["dt", lit(table is lake.quarantine).alias("is_held")]
        existing_row = struct(
            struct(*DEDUP_ORDER).alias("rank"), *location_columns
        ).alias("rival")
        return existing_df.join(incoming_df, _DEDUP_KEY, "left_semi").select(
            *_DEDUP_KEY, existing_row
        )

    joined_df = incoming_df.join(
        read_existing_matches(lake.processed).union(
            read_existing_matches(lake.quarantine)
        ),
        _DEDUP_KEY,
        "left",
    )
    return joined_df.filter(
        col("rival").isNull() | (struct(*DEDUP_ORDER) < col("rival.rank"))
    )


def _upsert_processed_rows(lake: Lake, upserts_df: DataFrame) -> None:
    """Delete superseded rows before appending new ones, so that a replay finds one row per key."""
    superseded_df = upserts_df.filter("rival IS NOT NULL").select(
        *_DEDUP_KEY, "rival.dt", "rival.is_held"
    )

    def delete_superseded(table: Table, **partition_filters: list[str]) -> None:
        table.replace(
            table.read(**partition_filters).join(
                superseded_df.select(_DEDUP_KEY), _DEDUP_KEY, "left_anti"
            ),
            **partition_filters,
        )

    for landing_day, event_days in collect_event_days_by_landing_day(
        superseded_df.filter("NOT is_held")
    ).items():
        delete_superseded(lake.processed, ingest_dt=[landing_day], dt=event_days)
    delete_superseded(
        lake.quarantine,
        ingest_dt=collect_distinct_days(superseded_df.filter("is_held"), "ingest_dt"),
    )
    lake.quarantine.write(filter_violating_rows(upserts_df.drop("rival")))
    lake.processed.write(filter_conforming_rows(upserts_df.drop("rival")))
