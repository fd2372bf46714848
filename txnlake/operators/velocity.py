"""Customer velocity features over the 24 hours preceding each transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)

from txnlake.functions.money import to_micros, round_total_to_cents
from txnlake.functions.timestamps import MICROS_PER_SECOND
from txnlake.operators.sketches import frequent_values
from txnlake.session import create_lookup_df

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
_MIN_HOT_KEY_SHARE = 1e-4


def find_hot_customers(df: DataFrame) -> list[str]:
    """Return the customer IDs with enough rows to skew a shuffle (always fewer than 20,000 IDs)."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(0.25 / num_partitions, _MIN_HOT_KEY_SHARE)
    return [
        row.customer_id
        for row in frequent_values(df, "customer_id", min_share).collect()
    ]


def with_velocity(
    df: DataFrame, hot_customers: Sequence[str], lookback_minutes: int = 24 * 60
) -> DataFrame:
    """Add `prior_count`, `prior_amount` and `previous_ts` for each row's customer.

    The count and amount cover the `lookback_minutes` before `event_ts`; the lookback for
    `previous_ts` is unbounded. Rows with the same timestamp exclude each other. Rows for
    `hot_customers` are distributed across tasks, which affects performance but never the result.
    """
    hot_keys_df = create_lookup_df(
        df.sparkSession, zip(set(hot_customers)), "customer_id string"
    )
    events_df = df.withColumns(
        {
            "_at": unix_micros("event_ts"),
            "_count": lit(1),
            "_micros": to_micros(col("amount")),
        }
    )
    regular_df = _with_lookback_totals(
        events_df.join(hot_keys_df, "customer_id", "left_anti"),
        ["customer_id"],
        "_at",
        lookback_minutes * _MICROS_PER_MINUTE,
    )
    hot_df = _with_bucketed_lookback_totals(
        events_df.join(hot_keys_df, "customer_id", "left_semi"), lookback_minutes
    )
    return regular_df.unionByName(hot_df).select(
        *df.columns,
        col("_prior.count").alias("prior_count"),
        round_total_to_cents(col("_prior.micros")).alias("prior_amount"),
        timestamp_micros("_prior.latest").alias("previous_ts"),
    )


def _with_lookback_totals(
    events_df: DataFrame, keys: Sequence[str], order_col: str, lookback: int
) -> DataFrame:
    """Add a `_prior` struct with totals over the lookback range and the latest preceding timestamp.

    `lookback` is in the units of `order_col`. Spark recomputes a sliding window frame for every
    row, so subtract two cumulative sums to get the same result in linear time.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    count, micros = (
        coalesce(F.sum(name).over(preceding_window), lit(0))
        - coalesce(F.sum(name).over(expired_window), lit(0))
        for name in ("_count", "_micros")
    )
    latest = F.max("_at").over(preceding_window)
    return events_df.withColumn(
        "_prior",
        struct(count.alias("count"), micros.alias("micros"), latest.alias("latest")),
    )


def _with_bucketed_lookback_totals(
    events_df: DataFrame, lookback_minutes: int
) -> DataFrame:
    """Compute `_with_lookback_totals` for hot customers with too many rows for a single task.

    A lookback window spans two partial minutes, one at each boundary, and the full minutes between
    them. Both partial minutes fall in the same bucket (minute modulo `lookback_minutes`), so buckets
    are processed independently. The full minutes are pre-aggregated to one row each.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("_count", "_micros")]
    per_timestamp_df = (
        events_df.groupBy("customer_id", "_at")
        .agg(*sum_exprs)
        .withColumn(
            "_minute",
            expr(f"(_at - pmod(_at, {_MICROS_PER_MINUTE})) DIV {_MICROS_PER_MINUTE}"),
        )
        .withColumn("_slot", pmod("_minute", lit(lookback_minutes)))
    )
    partial_minutes_df = _with_lookback_totals(
        per_timestamp_df,
        ["customer_id", "_slot"],
        "_at",
        lookback_minutes * _MICROS_PER_MINUTE,
    )
    per_minute_df = per_timestamp_df.groupBy("customer_id", "_minute").agg(
        *sum_exprs, F.max("_at").alias("_at")
    )
    full_minutes_df = _with_lookback_totals(
        per_minute_df, ["customer_id"], "_minute", lookback_minutes - 1
    ).select("customer_id", "_minute", col("_prior").alias("_between"))
    prior = struct(
        expr("_prior.count + _between.count").alias("count"),
        expr("_prior.micros + _between.micros").alias("micros"),
        greatest("_prior.latest", "_between.latest").alias("latest"),
    )
    lookback_totals_df = partial_minutes_df.join(
        full_minutes_df, ["customer_id", "_minute"]
    ).select("customer_id", "_at", prior.alias("_prior"))
    return events_df.join(lookback_totals_df, ["customer_id", "_at"])
