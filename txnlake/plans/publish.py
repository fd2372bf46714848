"""Copy outputs to a secondary store.

The lake is the source of truth, so a failed copy only logs a warning.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from txnlake.lake import Lake
from txnlake.session import run_concurrently
from txnlake.sources.tables import Table

log = logging.getLogger(__name__)


def publish_table(
    table: Table, target_path: str, days: Collection[str] | None = None
) -> bool:
    """Copy a table, or only the given event days, and return whether the copy succeeded.

    The copy runs on the executors and preserves the partition layout. Publishing again overwrites
    the same partitions.
    """
    partition_filter = {} if days is None else {"dt": days}
    return try_copy(target_path, lambda: table.copy_to(target_path, **partition_filter))


def mirror_landing_days(lake: Lake, mirror: Lake, days: Sequence[str]) -> bool:
    """Copy the processed rows, metrics and exports for the given landing days to `mirror`."""
    event_days = lake.processed.values("dt", ingest_dt=days)
    copy_tasks = (
        lambda: lake.processed.copy_to(mirror.processed.path, ingest_dt=days),
        lambda: lake.metrics.copy_to(mirror.metrics.path, dt=event_days),
        lambda: mirror.warehouse.export(lake.warehouse.read(days), days),
    )
    return try_copy(
        mirror.processed.path, lambda: run_concurrently(lake.spark, *copy_tasks)
    )


def try_copy(target_path: str, copy_fn: Callable[[], object]) -> bool:
    """Run `copy_fn` and return whether it succeeded, logging Spark and I/O errors as warnings."""
    try:
        copy_fn()
    except (OSError, Py4JJavaError, PySparkException) as error:
        log.warning("the copy at %s is not up to date: %s", target_path, error)
        return False
    return True


def reconcile(table: Table, target_path: str, sum_column: str) -> DataFrame:
    """Return source and published row counts and the published `sum_column` total per partition."""
    keys = table.partition_by
    source_df = table.read().select(
        *keys, lit(False).alias("is_copy"), lit(0).alias("value")
    )
    published_df = (
        replace(table, path=target_path).read().select(*keys, lit(True), sum_column)
    )
    return (
        source_df.union(published_df)
        .groupBy(*keys)
        .agg(
            count_if(~col("is_copy")).alias("source_rows"),
            count_if("is_copy").alias("published_rows"),
            F.sum("value").alias("published_total"),
        )
    )
