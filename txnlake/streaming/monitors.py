"""Windowed counts over the topic, for alerts and dashboards.

There is no watermark because late messages must be counted. The state is one small row per window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, window
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.timestamps import to_utc_date
from txnlake.operators.cleaning import rejection_reason, with_event_ts
from txnlake.operators.contracts import STANDARD_CONTRACT
from txnlake.operators.dedup import keep_first
from txnlake.operators.messages import (
    MALFORMED,
    OBJECT,
    OTHER_VALUE,
    decode_messages,
    decode_valid_messages,
)
from txnlake.schema import HIGH_VALUE_THRESHOLD
from txnlake.sources.tables import Table
from txnlake.streaming.runs import StreamRun
from txnlake.streaming.sinks import update_aggregates


def hourly_health(messages: DataFrame) -> DataFrame:
    """Count invalid messages, and valid rows that violate the contract, per UTC hour of arrival."""
    payload_kind = col("payload_kind")
    is_usable = col("usable")
    count_conditions = {
        "malformed": payload_kind == MALFORMED,
        "non_objects": payload_kind == OTHER_VALUE,
        "unusable": (payload_kind == OBJECT) & ~is_usable,
        "bad_currency": is_usable & STANDARD_CONTRACT.broken("currency"),
        "bad_amount": is_usable & STANDARD_CONTRACT.broken("amount"),
    }
    return (
        with_event_ts(decode_messages(messages))
        .withColumn("usable", rejection_reason().isNull())
        .groupBy(window("broker_ts", "1 hour"))
        .agg(
            count("*").alias("messages"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .selectExpr(
            "window.start AS hour_start",
            "messages",
            *count_conditions,
            "bad_currency + bad_amount > 0 AS alert",
        )
    )


def sliding_volume(
    messages: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Aggregate volume and high-value payments by payment method over sliding event-time windows."""
    volume_df = (
        decode_valid_messages(messages)
        .groupBy(window("event_ts", length, slide), "payment_method")
        .agg(
            count("*").alias("message_count"),
            count_if(col("amount") >= HIGH_VALUE_THRESHOLD).alias("high_value_count"),
            F.sum("item_count").alias("total_items"),
            F.max("amount").alias("max_amount"),
        )
    )
    window_bounds = ("window.start AS window_start", "window.end AS window_end")
    return volume_df.selectExpr(*window_bounds, "*").drop("window")


def health_stream(messages: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Continuously upsert `hourly_health` into a table such as `Lake.live.health`."""
    health_df = hourly_health(messages).withColumn("dt", to_utc_date(col("hour_start")))
    return _upsert_window_aggregates(health_df, ["hour_start"], table, run)


def volume_stream(messages: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Continuously upsert `sliding_volume` into a table such as `Lake.live.volume`."""
    volume_df = sliding_volume(messages).withColumn(
        "dt", to_utc_date(col("window_start"))
    )
    return _upsert_window_aggregates(
        volume_df, ["window_start", "payment_method"], table, run
    )


def _upsert_window_aggregates(
    aggregates_df: DataFrame, keys: list[str], table: Table, run: StreamRun
) -> StreamingQuery:
    def get_latest_aggregates(df: DataFrame) -> DataFrame:
        return keep_first(df, keys, [desc("changed")])

    return run.for_each_batch(
        aggregates_df,
        lambda batch_df, batch_id: update_aggregates(
            batch_df, batch_id, run, table, get_latest_aggregates
        ),
    )
