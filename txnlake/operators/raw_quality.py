"""Data quality reports for the raw zone. Each report aggregates before shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    length,
    posexplode,
    size,
    when,
)

from txnlake.functions.numbers import is_finite
from txnlake.functions.timestamps import to_epoch_day, extract_local_date
from txnlake.operators.cleaning import filter_valid_rows, with_event_ts
from txnlake.operators.dedup import skip_unique
from txnlake.schema import NON_KEY_FIELDS, FIELDS, TEXT_FIELDS


def profile_columns(
    raw_df: DataFrame, keys: Sequence[str] = ("ingest_dt",)
) -> DataFrame:
    """Profile each field per group: nulls, exact distinct count, text lengths and finite min/max."""
    stack_args = [
        (
            f"'{name}', {name}, double(NULL)"
            if name in TEXT_FIELDS
            else f"'{name}', string(NULL), double({name})"
        )
        for name in FIELDS
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field_name, text, number)"
    value_counts_df = (
        raw_df.selectExpr(*keys, stack_expr)
        .groupBy(*keys, "field_name", "text", "number")
        .count()
    )
    is_null = col("text").isNull() & col("number").isNull()
    empty_count = F.sum(when(col("text") == "", col("count")).otherwise(0))
    finite_value = when(is_finite(col("number")), col("number"))
    return value_counts_df.groupBy(*keys, "field_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(col("field_name").isin(*TEXT_FIELDS), empty_count).alias("empty_count"),
        F.max(length("text")).alias("max_length"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Report IDs with multiple valid rows: copies, versions, ingest dates and conflicting fields."""
    versions_df = (
        filter_valid_rows(skip_unique(raw_df, ["transaction_id"]))
        .groupBy(*FIELDS)
        .agg(count("*").alias("copies"), collect_set("ingest_dt").alias("days"))
        .select(*FIELDS, "copies", posexplode("days").alias("day_no", "ingest_dt"))
    )
    # Each version has one row per ingest date. Count only the first to avoid double counting.
    is_first_row = col("day_no") == 0
    differing_fields = (
        when(F.min(name) != F.max(name), name) for name in NON_KEY_FIELDS
    )
    return (
        versions_df.groupBy("transaction_id")
        .agg(
            F.sum(when(is_first_row, col("copies"))).alias("copies"),
            count_if(is_first_row).alias("versions"),
            size(collect_set("ingest_dt")).cast("bigint").alias("landing_days"),
            F.min("ingest_dt").alias("first_ingest_dt"),
            F.max("ingest_dt").alias("last_ingest_dt"),
            concat_ws(",", *differing_fields).alias("differing_fields"),
        )
        .filter("copies > 1")
    )


def reconcile_sources(raw_df: DataFrame) -> DataFrame:
    """Count transactions and amount mismatches per ingest date and combination of sources."""
    transactions_df = (
        filter_valid_rows(raw_df)
        .groupBy("transaction_id", "ingest_dt")
        .agg(
            array_sort(collect_set("source")).alias("senders"),
            count("*").alias("copies"),
            (F.min("amount") != F.max("amount")).alias("amounts_vary"),
        )
    )
    # With multiple sources and multiple amounts, at least one cross-source pair of rows must differ.
    has_mismatch = col("amounts_vary") & (size("senders") > 1)
    return transactions_df.groupBy(
        "ingest_dt", array_join("senders", ",").alias("sources")
    ).agg(
        count("*").alias("txn_count"),
        F.sum("copies").alias("raw_rows"),
        count_if(has_mismatch).alias("amount_mismatches"),
    )


def compute_arrival_lag(raw_df: DataFrame) -> DataFrame:
    """Compute the distribution of event-to-ingestion lag, in days, per ingest date and source."""
    event_date = date_from_unix_date(to_epoch_day(col("event_ts")))
    local_date_differs = (
        extract_local_date(col("event_time")).try_cast("date") != event_date
    )
    feed_window = Window.partitionBy("ingest_dt", "source")
    cumulative_share = F.sum("row_count").over(feed_window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(feed_window)
    return (
        with_event_ts(raw_df)
        .filter("event_ts IS NOT NULL")
        .groupBy(
            "ingest_dt", "source", datediff("ingest_dt", event_date).alias("lag_days")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(local_date_differs).alias("shifted_rows"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )
