"""Exact amount percentiles, computed without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from txnlake.schema import HIGH_VALUE_THRESHOLD

# Buckets are about 1.6% wide, so amounts up to one million span fewer than 900 buckets.
_BUCKETS_PER_LOG_UNIT = 64


def compute_amount_distribution(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Compute the high-value share and the named nearest-rank percentiles of `amount` per key.

    Counts per log-scale bucket identify the bucket that contains each target rank. Only the
    distinct amounts in those buckets are then sorted.
    """
    amount = col("amount")
    bucket = floor(signum(amount) * log1p(F.abs(amount)) * _BUCKETS_PER_LOG_UNIT)
    # A struct join key is null-safe and lets both sides of the join reuse one shuffle.
    histogram_df = (
        df.groupBy(*keys, "amount")
        .agg(count("*").alias("copies"))
        .select(struct(*keys, bucket.alias("band")).alias("cell"), "amount", "copies")
    )

    group_window = Window.partitionBy(*(f"cell.{key}" for key in keys))
    target_buckets_df = (
        histogram_df.groupBy("cell")
        .agg(
            F.sum("copies").alias("size"),
            F.sum(when(amount >= threshold, col("copies")).otherwise(0)).alias("high"),
        )
        .withColumns(
            {
                "txn_count": F.sum("size").over(group_window),
                "high_value_count": F.sum("high").over(group_window),
                "below": F.sum("size").over(group_window.orderBy("cell.band"))
                - col("size"),
            }
        )
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "position", expr("greatest((txn_count * percent + 99) DIV 100, 1) - below")
        )
        .filter("position BETWEEN 1 AND size")
    )

    cumulative_count = F.sum("copies").over(
        Window.partitionBy("cell", "percent").orderBy("amount")
    )
    return (
        histogram_df.join(target_buckets_df, "cell")
        .withColumn("reached", cumulative_count)
        .filter("reached >= position")
        .select("cell.*", "txn_count", "high_value_count", "percent", "amount")
        .groupBy(*keys, "txn_count", "high_value_count")
        .agg(
            (col("high_value_count") / col("txn_count")).alias("high_value_share"),
            *(
                F.min(when(col("percent") == percentile, amount)).alias(name)
                for name, percentile in percentiles.items()
            ),
        )
    )
