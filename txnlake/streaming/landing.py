"""Publishing transactions to the topic, and landing its messages in the raw zone."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.json_text import encode_object
from txnlake.operators.messages import (
    OBJECT,
    OTHER_VALUE,
    decode_messages,
    with_landing_day,
)
from txnlake.schema import MESSAGES
from txnlake.sources.raw_zone import JSONL_RENAME_RULES, PARTITION_COLUMNS, RawZone
from txnlake.sources.topic import Topic
from txnlake.streaming.runs import StreamRun
from txnlake.streaming.sinks import append_exactly_once

log = logging.getLogger(__name__)

SOURCE = "kafka"
REJECTED_DATASET = "rejected_payloads"
STAGING_PARTITION_COLUMNS = ("dataset", *PARTITION_COLUMNS)
LANDING_RENAME_RULES = (("^dataset=", ""), *JSONL_RENAME_RULES)


def publish_transactions(
    df: DataFrame, topic: Topic, run: StreamRun | None = None
) -> StreamingQuery | None:
    """Publish each row as an unkeyed ASCII JSON message with exactly the eight transaction fields.

    A batch DataFrame is written synchronously. A stream requires `run`, and its query is returned.
    """
    messages = df.select(encode_object().alias("value"))
    if not df.isStreaming:
        messages.write.save(
            format=topic.sink_format, mode="append", **topic.sink_options()
        )
        return None
    if run is None:
        raise ValueError("publishing a stream needs a StreamRun to save its progress")
    return run.writer(messages).start(format=topic.sink_format, **topic.sink_options())


def land_stream(
    source: Topic | DataFrame, zone: RawZone, run: StreamRun
) -> StreamingQuery:
    """Write each JSON object payload to its landing day's partition, unvalidated and exactly once.

    Other JSON values are skipped. Malformed payloads go to a dead-letter dataset; see
    `read_rejected_payloads`. Each trigger flushes all available messages, in files as large as the
    interval allows. Use `buffering.BufferedConsumer` to also flush by record count.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink_args = (zone.folder, STAGING_PARTITION_COLUMNS, LANDING_RENAME_RULES)
        log_rejected_payloads(
            zone,
            append_exactly_once(
                batch_df, batch_id, run, *sink_args, file_format="text"
            ),
        )

    return run.for_each_batch(route_messages(source, zone), write_batch)


def read_rejected_payloads(zone: RawZone) -> DataFrame:
    """Read the messages that `land_stream` couldn't parse, with their original bytes."""
    lines = RawZone(zone.spark, zone.root, REJECTED_DATASET).lines()
    return lines.select(from_json("line_text", MESSAGES).alias("message")).select(
        "message.*"
    )


def log_rejected_payloads(zone: RawZone, written_folders: set[str]) -> None:
    for folder in sorted(written_folders):
        if folder.startswith(REJECTED_DATASET):
            log.warning("unreadable payloads are kept in %s/%s", zone.root, folder)


def route_messages(source: Topic | DataFrame, zone: RawZone) -> DataFrame:
    """Return each message's output line as `value`, with its `STAGING_PARTITION_COLUMNS`."""
    messages = source if isinstance(source, DataFrame) else source.stream(zone.spark)
    if "broker_ts" not in messages.columns:
        messages = messages.withColumn("broker_ts", current_timestamp())
    is_object = col("payload_kind") == OBJECT
    # In valid JSON an unescaped line break can only be whitespace, so it is safe to replace.
    single_line_payload = expr(
        r"replace(replace(string(payload), '\n', ' '), '\r', ' ')"
    )
    envelope = to_json(
        struct(*messages.columns),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return (
        with_landing_day(decode_messages(messages, {"event_time": "string"}))
        .filter(col("payload_kind") != OTHER_VALUE)
        .select(
            when(is_object, single_line_payload).otherwise(envelope).alias("value"),
            when(is_object, zone.dataset).otherwise(REJECTED_DATASET).alias("dataset"),
            col("ingest_dt").alias("dt"),
            lit(SOURCE).alias("source"),
        )
    )
