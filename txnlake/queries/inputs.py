"""Read input tables from `<data_dir>/<name>.parquet` and create scratch storage for results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake import schema
from txnlake.lake import Lake
from txnlake.plans.ingest import Feeds
from txnlake.sources.files import Folder, new_shared_path
from txnlake.sources.tables import Table
from txnlake.streaming.runs import StreamRun

SCHEMAS = {
    "raw_transactions": schema.RAW,
    "raw_lines": (
        "file_id bigint, line_no bigint, ingest_dt string, source string, line_text string"
    ),
    "topic_messages": schema.MESSAGES,
    "api_responses": schema.RESPONSES,
    "batch_files": schema.DELIVERED_FILES,
    "processed_history": schema.PROCESSED,
    "score_requests": schema.REQUESTS,
    "contract_rules": (
        "rule_id bigint, contract_name string, kind string, field_name string, "
        "min_value double, max_value double, allowed array<string>"
    ),
}

_BYTES_PER_STATE_PARTITION = 1 << 30


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. Spark needs a glob pattern to stream a single file."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def load_batch_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Load the recorded REST responses and the delivered files."""
    responses = read(spark, data_dir, "api_responses")
    files = read(spark, data_dir, "batch_files")
    return Feeds(responses=responses, files=files)


def get_latest_landing_day(df: DataFrame) -> str | None:
    """Return the latest `ingest_dt`, or None if `df` is empty."""
    return df.agg(F.max("ingest_dt")).first()[0]


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake on shared storage."""
    return Lake.at(spark, new_shared_path(spark, "lake"))


def create_history_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake that uses `processed_history` in place as its processed table.

    Intended for jobs that read processed rows but never write them.
    """
    history_table = Table(
        spark, f"{data_dir}/processed_history.parquet", schema.PROCESSED
    )
    return replace(create_lake(spark), processed=history_table)


def create_table(
    spark: SparkSession, name: str, columns: str, *partition_by: str
) -> Table:
    """Create an empty table on shared storage."""
    return Table(
        spark, f"{new_shared_path(spark, 'tables')}/{name}", columns, partition_by
    )


def create_stream_run(spark: SparkSession) -> StreamRun:
    """Create a stream run that starts from a new checkpoint and stops once its input is drained."""
    return StreamRun(new_shared_path(spark, "checkpoint"), drain=True)


def create_stateful_run(
    spark: SparkSession, data_dir: str, *table_names: str
) -> StreamRun:
    """Create a stream run with one state partition per core, or more for large input tables."""
    size = sum(Folder(spark, data_dir).size(f"{name}.parquet") for name in table_names)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size // _BYTES_PER_STATE_PARTITION
    )
    return replace(create_stream_run(spark), state_partitions=num_partitions)
