"""Configuring and starting streaming queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnlake.session import settings
from txnlake.sources.files import Folder

BatchHandler = Callable[[DataFrame, int], None]

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
# Values set on the session override these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With `drain`, the query processes all available data and then stops (`availableNow`).
    `state_partitions` takes effect at a query's first start, and defaults to the session's number
    of shuffle partitions.
    """

    checkpoint: str
    interval_seconds: float = 5.0
    drain: bool = False
    state_partitions: int | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this run's checkpoint and trigger."""
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
        )

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start an update-mode query that calls `handler` on each micro-batch."""
        spark = stream_df.sparkSession
        state_conf = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            state_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with settings(spark, state_conf):
            return (
                self.writer(stream_df)
                .outputMode("update")
                .foreachBatch(handler)
                .start()
            )

    def stream_id(self, spark: SparkSession) -> str:
        """Return the started query's id, which is stable for the lifetime of its checkpoint."""
        return json.loads(Folder(spark, self.checkpoint).read_text("metadata"))["id"]
