"""The transactions topic, backed by Kafka or by a directory when no broker is available."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package.

    `group_id` sets the consumer group, for brokers with group-based ACLs, and must be unique per
    running job. If unset, each job gets a generated group ID starting with `group_prefix`. Offsets
    are stored in the job's checkpoint either way. `client_options` are passed through to the Kafka
    clients, for example `{"security.protocol": "SSL"}`.
    """

    bootstrap_servers: str
    name: str = "transactions"
    group_prefix: str = "txnlake"
    # Skewed topic partitions are split into tasks of at most this many messages.
    messages_per_task: int = 500_000
    group_id: str | None = None
    client_options: Mapping[str, str] = field(default_factory=dict)

    sink_format = "kafka"

    def source_options(self) -> dict[str, str]:
        group_id_option = {"kafka.group.id": self.group_id}
        prefix_option = {"groupIdPrefix": self.group_prefix}
        return {
            "subscribe": self.name,
            **(group_id_option if self.group_id else prefix_option),
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(self.messages_per_task),
            **self._connection(),
        }

    def sink_options(self) -> dict[str, str]:
        """Return producer options: acks from all in-sync replicas, up to 5 retries, 50 ms linger."""
        return {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.linger.ms": "50",
            **self._connection(),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""
        return normalize_kafka_records(
            spark.readStream.load(format="kafka", **self.source_options())
        )

    def _connection(self) -> dict[str, str]:
        options = {"bootstrap.servers": self.bootstrap_servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in options.items()}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of text files, with one message per line."""

    path: str

    sink_format = "text"

    def sink_options(self) -> dict[str, str]:
        return {"path": self.path}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages into a `payload` string column."""
        return spark.read.text(self.path).toDF("payload")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages with null offsets, using the file modification time as `broker_ts`."""
        return spark.readStream.text(self.path).selectExpr(
            "bigint(NULL) AS msg_offset",
            "bigint(NULL) AS msg_partition",
            "_metadata.file_modification_time AS broker_ts",
            "binary(value) AS payload",
        )


Topic = KafkaTopic | FolderTopic


def normalize_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the schema used by the streaming jobs."""
    return kafka_df.selectExpr(
        "`offset` AS msg_offset",
        "bigint(`partition`) AS msg_partition",
        "`timestamp` AS broker_ts",
        "value AS payload",
    )
