"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txnlake.session import settings
from txnlake.sources.files import Folder, new_shared_path, get_shared_root

CheckpointFn = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are never read again once a table is written, so they can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to shared storage. The files are retained, as the returned DataFrame reads them."""
    return _write_and_reload(df, new_shared_path(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints DataFrames to temporary tables, deleted on exit."""
    folder = Folder(spark, f"{get_shared_root(spark)}/txnlake")
    table_ids = itertools.count()
    with folder.workspace() as workspace:
        yield lambda df: _write_and_reload(
            df, f"{folder.uri}/{workspace}/table-{next(table_ids)}"
        )


def _write_and_reload(df: DataFrame, uri: str) -> DataFrame:
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)
