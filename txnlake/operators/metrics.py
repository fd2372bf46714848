"""Transaction count, revenue, average amount and item count metrics.

Metrics are built in two steps. *Totals* are exact, additive partial aggregates, which incremental
jobs store and can merge or retract. `finish` then converts totals to the final reported metrics.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, rank, unix_date

from txnlake.functions.money import round_mean_to_cents, to_micros, round_total_to_cents
from txnlake.schema import METRIC_KEYS

TOTAL_COLUMNS = ("txn_count", "amount_micros", "oversized_amount", "total_items")
METRIC_COLUMNS = ("txn_count", "total_amount", "avg_amount", "total_items")


def totals(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute exact totals per key, plus any extra aggregates.

    Amounts that overflow a decimal, including infinity, are summed separately as doubles.
    """
    return (
        df.withColumn("_micros", to_micros(col("amount")))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("txn_count"),
            expr("coalesce(sum(_micros), 0)").alias("amount_micros"),
            expr("sum(if(_micros IS NULL, amount, 0))").alias("oversized_amount"),
            F.sum("item_count").alias("total_items"),
            *extra_aggs,
        )
    )


def merge_totals(
    totals_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum partial totals by the given keys."""
    return totals_df.groupBy(*keys).agg(*_total_sum_exprs(), *extra_aggs)


def negate_totals(totals_df: DataFrame) -> DataFrame:
    """Negate totals so that merging the result retracts the originals."""
    return totals_df.withColumns({name: -col(name) for name in TOTAL_COLUMNS})


def finish(totals_df: DataFrame) -> DataFrame:
    """Replace the total columns with the four metrics, rounding amounts half-up to cents."""
    count, micros, oversized = map(
        col, ("txn_count", "amount_micros", "oversized_amount")
    )
    return totals_df.select(
        *(name for name in totals_df.columns if name not in TOTAL_COLUMNS),
        count,
        (round_total_to_cents(micros) + oversized).alias("total_amount"),
        (round_mean_to_cents(micros, count) + oversized / count).alias("avg_amount"),
        "total_items",
    )


def summarize(df: DataFrame, keys: Sequence[str] = METRIC_KEYS) -> DataFrame:
    """Compute the four metrics per key.

    Amounts are summed across currencies without conversion unless currency is a grouping key.
    """
    return finish(totals(df, keys))


def compute_last_run_metrics(processed_df: DataFrame) -> DataFrame:
    """Compute metrics for each ingest date using only the rows from its latest run."""
    latest_run_window = Window.partitionBy("ingest_dt").orderBy(desc("ingest_ts"))
    return finish(
        totals(processed_df, ["ingest_dt", "ingest_ts", *METRIC_KEYS])
        .withColumn("_run", rank().over(latest_run_window))
        .filter("_run = 1")
        .drop("_run", "ingest_ts")
    )


def rollup(
    df: DataFrame,
    fixed_keys: Sequence[str] = ("currency",),
    dimensions: Sequence[str] = METRIC_KEYS,
) -> DataFrame:
    """Compute metrics for every subset of `dimensions`. Dimensions outside a subset are null.

    Rows are pre-aggregated at the finest grain, so only those totals are expanded to grouping sets.
    """
    grouping_sets = [
        [*fixed_keys, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    totals_df = totals(df, [*fixed_keys, *dimensions])
    return finish(
        totals_df.groupingSets(grouping_sets, *fixed_keys, *dimensions).agg(
            *_total_sum_exprs()
        )
    )


def compute_rolling_week_metrics(
    df: DataFrame, keys: Sequence[str] = ("country", "payment_method")
) -> DataFrame:
    """Compute daily counts, their change from the previous calendar day, and rolling 7-day metrics."""
    day_window = Window.partitionBy(*keys).orderBy("_day")
    week_window = day_window.rangeBetween(-6, 0)
    prev_day_count = coalesce(
        F.sum("txn_count").over(day_window.rangeBetween(-1, -1)), lit(0)
    )
    week_count = F.sum("txn_count").over(week_window)
    week_micros = F.sum("amount_micros").over(week_window)
    return (
        totals(df, ["dt", *keys])
        .withColumn("_day", unix_date(col("dt").cast("date")))
        .select(
            "dt",
            *keys,
            "txn_count",
            (col("txn_count") - prev_day_count).alias("count_change"),
            week_count.alias("week_count"),
            round_total_to_cents(week_micros).alias("week_amount"),
            round_mean_to_cents(week_micros, week_count).alias("week_avg_amount"),
        )
    )


def _total_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
