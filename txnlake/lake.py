"""Data lake layout: all tables and stores that jobs read and write under one root path."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from txnlake import schema
from txnlake.errors import EmptyDay, MissingInputError
from txnlake.ml.registry import ModelRegistry
from txnlake.sources.progress import ProgressStore
from txnlake.sources.raw_zone import RawZone
from txnlake.sources.tables import Table
from txnlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LiveTables:
    """Tables that streaming jobs update from the topic, each partitioned by date."""

    transactions: Table
    metrics: Table
    serving_view: Table
    health: Table
    volume: Table


@dataclass(frozen=True)
class Lake:
    """The tables and stores of a data lake. Use `dataclasses.replace` to relocate any of them.

    Attributes:
        raw: Raw feed data, as JSON Lines.
        processed: Cleaned rows, partitioned by event date and then ingest date. An ingest date can
            thus be rewritten, or add late-arriving rows, without affecting other ingest dates.
        totals: Exact partial aggregates per ingest date. Metrics are rebuilt from this small table,
            so a late-arriving transaction never triggers a rescan of an old partition.
        metrics: Daily metrics, partitioned by event date.
        current: One row per transaction, deduplicated across ingest dates.
        rejects: Raw rows rejected during cleaning.
        quarantine: Cleaned rows that violated the data contract.
        predictions: Scored transactions, partitioned by event date.
        live: Streaming job output, available ahead of the daily batch run.
        warehouse: One CSV snapshot per ingest date.
        progress: The progress marker and any incomplete dates.
        models: Saved classifiers.
    """

    spark: SparkSession
    raw: RawZone
    processed: Table
    totals: Table
    metrics: Table
    current: Table
    rejects: Table
    quarantine: Table
    predictions: Table
    live: LiveTables
    warehouse: Warehouse
    progress: ProgressStore
    models: ModelRegistry

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Lake:
        """Return the lake rooted at a Hadoop URI. Nothing is created until a job writes."""

        def build_table(path: str, schema_ddl: str, *partition_by: str) -> Table:
            return Table(spark, f"{root}/{path}", schema_ddl, partition_by)

        return cls(
            spark,
            raw=RawZone(spark, f"{root}/raw"),
            processed=build_table(
                "processed/transactions", schema.PROCESSED, "dt", "ingest_dt"
            ),
            totals=build_table(
                "processed/landing_totals", schema.LANDING_TOTALS, "ingest_dt"
            ),
            metrics=build_table("bi/daily_metrics", schema.METRICS, "dt"),
            current=build_table("processed/current_transactions", schema.CURRENT, "dt"),
            rejects=build_table("quarantine/cleaning", schema.REJECTS, "ingest_dt"),
            quarantine=build_table(
                "quarantine/contract", schema.QUARANTINE, "ingest_dt"
            ),
            predictions=build_table("bi/predictions", schema.PREDICTIONS, "dt"),
            live=LiveTables(
                transactions=build_table("live/transactions", schema.CLEAN, "dt"),
                metrics=build_table("live/daily_metrics", schema.METRICS, "dt"),
                serving_view=build_table(
                    "live/serving_view", schema.SERVING_VIEW, "dt"
                ),
                health=build_table("live/topic_health", schema.HOURLY_HEALTH, "dt"),
                volume=build_table("live/sliding_volume", schema.SLIDING_VOLUME, "dt"),
            ),
            warehouse=Warehouse(spark, f"{root}/warehouse"),
            progress=ProgressStore(spark, f"{root}/metadata"),
            models=ModelRegistry(spark, f"{root}/models"),
        )

    def with_format(self, file_format: str | None) -> Lake:
        """Return a copy whose processed table uses "parquet" or "delta". None is a no-op."""
        if file_format is None:
            return self
        return replace(
            self, processed=replace(self.processed, file_format=file_format.lower())
        )

    def read_day(self, event_date: str | None = None) -> tuple[str, DataFrame]:
        """Return an event date and its processed rows. Defaults to the progress marker, else today."""
        event_date = self.progress.choose_day(event_date)
        if not self.processed.folder.exists():
            raise MissingInputError(
                f"there is no processed table at {self.processed.path}"
            )
        df = self.processed.read(dt=[event_date])
        if df.isEmpty():
            raise EmptyDay(f"{self.processed.path} has no rows on {event_date}")
        return event_date, df
