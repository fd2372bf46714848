"""Spark session utilities."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_set
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 32 << 20

# Compressing text costs more than it saves for a cache that is read only a few times, and a small
# result shouldn't stay spread across all the shuffle partitions.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_lock = threading.Lock()
# Maps (session, config key) to the override's reference count and the original value to restore.
_active_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Contexts may overlap; the last to exit restores the originals."""
    with _lock:
        for key, value in overrides.items():
            ref_count, original = _active_conf_overrides.get((spark, key)) or (
                0,
                spark.conf.get(key, None),
            )
            _active_conf_overrides[spark, key] = ref_count + 1, original
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key in overrides:
                ref_count, original = _active_conf_overrides.pop((spark, key))
                if ref_count > 1:
                    _active_conf_overrides[spark, key] = ref_count - 1, original
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lost partitions are recomputed."""
    with settings(df.sparkSession, _CACHE_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently in the caller's job group and return their results.

    If a job fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few Python rows, such as model terms."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow(rows, struct_type), struct_type)


def create_lookup_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Like `create_local_df`, but for joins: broadcast if small enough, otherwise shuffled."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = _to_arrow(rows, struct_type)
    df = spark.createDataFrame(arrow_table, struct_type)
    return broadcast(df) if arrow_table.nbytes <= MAX_BROADCAST_BYTES else df


def collect_distinct_days(df: DataFrame, column: str) -> list[str]:
    """Collect a date column's sorted distinct values. The result is bounded at one per calendar day."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def collect_event_days_by_landing_day(df: DataFrame) -> dict[str, list[str]]:
    """Map each `ingest_dt` to its `dt` values, identifying the rows' processed table partitions."""
    return dict(sorted(df.groupBy("ingest_dt").agg(collect_set("dt")).collect()))


def _to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array(column) for column in columns], names=schema.names)
