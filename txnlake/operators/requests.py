"""Validate scoring requests and measure their feature drift from the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
)

from txnlake.functions.numbers import is_finite
from txnlake.functions.timestamps import to_utc_date

AMOUNT_BIN_WIDTH = 50
LAST_AMOUNT_BIN = 20


def validate(requests_df: DataFrame) -> DataFrame:
    """Add an `errors` column listing all failed checks, and a `valid` flag set when there are none."""
    amount = col("amount")
    item_count = col("item_count")
    error_conditions = {
        "amount_missing": amount.isNull(),
        "amount_range": (amount < 0) | ~is_finite(amount),
        "item_count_missing": item_count.isNull(),
        "item_count_range": item_count < 1,
        "payment_method_missing": col("payment_method").isNull(),
        "country_missing": col("country").isNull(),
    }
    errors = concat_ws(
        ",", *(when(condition, name) for name, condition in error_conditions.items())
    )
    return requests_df.withColumn("errors", errors).withColumn(
        "valid", col("errors") == ""
    )


def compute_feature_drift(requests_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute the total variation distance of valid requests from the baseline per day and feature.

    Both distributions sum to one, so the distance is the sum of the day's excess share in each bin.
    Bins missing from a day contribute nothing, which avoids a cross join of days and baseline bins.
    """
    valid_df = validate(requests_df).filter("valid")
    daily_bins_df = _compute_feature_histograms(
        valid_df.withColumn("request_dt", to_utc_date(col("received_at"))), "request_dt"
    )
    daily_totals_df = daily_bins_df.groupBy("request_dt", "feature").agg(
        F.sum("count").alias("request_count")
    )
    baseline_shares_df = _compute_feature_histograms(baseline_df).select(
        "feature", "bin", (col("count") / baseline_df.count()).alias("usual_share")
    )
    excess_count = col("count") - coalesce("usual_share", lit(0.0)) * col(
        "request_count"
    )
    return (
        daily_bins_df.join(baseline_shares_df, ["feature", "bin"], "left")
        .join(daily_totals_df, ["request_dt", "feature"])
        .groupBy("request_dt", "feature", "request_count")
        .agg(
            expr("sum(if(usual_share IS NULL, count, 0))").alias("unseen_count"),
            (F.sum(greatest(excess_count, lit(0.0))) / col("request_count")).alias(
                "distance"
            ),
        )
    )


def _compute_feature_histograms(df: DataFrame, *keys: str) -> DataFrame:
    bins = {
        "amount": floor(least(col("amount") / AMOUNT_BIN_WIDTH, lit(LAST_AMOUNT_BIN))),
        "item_count": col("item_count"),
        "payment_method": col("payment_method"),
        "country": col("country"),
    }
    return (
        df.select(
            *keys, *(value.cast("string").alias(name) for name, value in bins.items())
        )
        .unpivot(list(keys), list(bins), "feature", "bin")
        .groupBy(*keys, "feature", "bin")
        .count()
    )
