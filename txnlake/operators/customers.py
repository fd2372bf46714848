"""Customer-level metrics. A shared guest account may cause heavy data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number

from txnlake.functions.money import round_total_to_cents
from txnlake.functions.timestamps import to_epoch_day
from txnlake.operators.metrics import finish, merge_totals, totals
from txnlake.schema import HIGH_VALUE_THRESHOLD


def summarize_customers(
    df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute transaction metrics, high-value count and activity span per customer and currency."""
    keys = ["customer_id", "currency"]
    daily_totals_df = totals(
        df.withColumn("day", to_epoch_day(col("event_ts"))),
        [*keys, "day"],
        count_if(col("amount") >= threshold).alias("high_value_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    customer_totals_df = merge_totals(
        daily_totals_df,
        keys,
        F.sum("high_value_count").alias("high_value_count"),
        count("*").alias("active_days"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return finish(customer_totals_df).select(
        *keys,
        "txn_count",
        "total_items",
        "total_amount",
        "avg_amount",
        "high_value_count",
        "active_days",
        "first_ts",
        "last_ts",
    )


def get_top_spenders(
    df: DataFrame, market_cols: Sequence[str] = ("country", "currency"), top_n: int = 10
) -> DataFrame:
    """Return the `top_n` customers by spend in each market, with their share of its revenue.

    Each task shuffles only its local top N per market, so no single task ranks an entire market.
    """
    spend_df = totals(df, [*market_cols, "customer_id"])
    # Referencing `txn_count` here too lets both sides of the join reuse the same shuffle.
    revenue_df = (
        spend_df.filter("txn_count > 0")
        .groupBy(*market_cols)
        .agg(F.sum("amount_micros").alias("revenue"))
    )
    rank_window = Window.partitionBy(*market_cols).orderBy(
        desc("total_amount"), "customer_id"
    )
    top_spenders_df = (
        spend_df.withColumn("total_amount", round_total_to_cents(col("amount_micros")))
        .withColumn("spend_rank", row_number().over(rank_window))
        .filter(col("spend_rank") <= top_n)
    )
    return top_spenders_df.join(revenue_df, list(market_cols)).select(
        *market_cols,
        "spend_rank",
        "customer_id",
        "txn_count",
        "total_amount",
        expr("try_divide(double(amount_micros), double(revenue))").alias(
            "revenue_share"
        ),
    )
