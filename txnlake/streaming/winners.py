"""Streaming deduplication that tracks each transaction's first row, however late duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, unix_millis
from pyspark.sql.streaming import StreamingQuery

from txnlake.operators.cleaning import DEDUP_ORDER, with_event_day
from txnlake.operators.messages import decode_valid_messages
from txnlake.sources.tables import Table
from txnlake.streaming.runs import StreamRun
from txnlake.streaming.sinks import append_exactly_once


def keep_first_updates(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Emit, in each micro-batch, the rows that have just become first for their id by `order_by`.

    The result is intended for update mode. It has `transaction_id`, the `order_by` columns, and
    `displaces`, which is true if the row supersedes one emitted earlier.

    This uses an aggregation rather than `dropDuplicates` to get partial aggregation before the
    shuffle: a hot key reaches its state partition only once per task. Batches are identified by
    their start timestamp, which Spark checkpoints and reuses on replay. Timestamps are only tested
    for equality, so a clock moving backwards is harmless: at worst a row supersedes its duplicate.
    """
    batch_time = unix_millis(current_timestamp())
    state_df = (
        df.withColumn("batch_time", batch_time)
        .groupBy("transaction_id")
        .agg(
            F.min(struct(*order_by, "batch_time")).alias("winner"),
            (F.min("batch_time") != F.max("batch_time")).alias("displaces"),
        )
    )
    return state_df.filter(col("winner.batch_time") == batch_time).select(
        "transaction_id", *(f"winner.{name}" for name in order_by), "displaces"
    )


def clean_stream(messages: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Append each transaction to a table once, from the first batch that has a valid row for it.

    There is no watermark, so ids stay in state indefinitely and no row is dropped for being late.
    """
    first_seen_df = keep_first_updates(
        decode_valid_messages(messages), DEDUP_ORDER
    ).filter("NOT displaces")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_exactly_once(batch_df, batch_id, run, table.folder, table.partition_by)

    return run.for_each_batch(
        with_event_day(first_seen_df).select(*table.columns), append_batch
    )
