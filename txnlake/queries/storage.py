"""Queries that write, export, copy, upsert and repair stored tables."""

import logging
from dataclasses import asdict, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, unix_seconds

from txnlake import schema
from txnlake.errors import DataError, FormatUnavailableError
from txnlake.operators.metrics import (
    finish,
    compute_last_run_metrics,
    merge_totals,
    summarize,
    totals,
)
from txnlake.plans.maintenance import deduplicate_reruns
from txnlake.plans.process import import_history
from txnlake.plans.publish import publish_table, reconcile
from txnlake.plans.upsert import initialize_current_table, upsert_days
from txnlake.queries import sql_parts as sql
from txnlake.queries.inputs import create_lake, create_table, read
from txnlake.session import run_concurrently, collect_distinct_days
from txnlake.sources.files import new_shared_path

log = logging.getLogger(__name__)


def write_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history, re-append its last landing day, overwrite with its first, and count rows.

    This shows that appends accumulate rows and that an overwrite replaces only the partitions it writes.
    """
    history_df = read(spark, data_dir, "processed_history")
    days = collect_distinct_days(history_df, "ingest_dt")
    table = create_table(spark, "transactions", schema.PROCESSED, "dt", "currency")
    table.write(history_df, "append")
    table.write(history_df.filter(col("ingest_dt").isin(days[-1:])), "append")
    table.write(history_df.filter(col("ingest_dt").isin(days[:1])), "overwrite")
    return (
        table.read()
        .groupBy("dt", "currency")
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("distinct_ids"),
            F.sum("item_count").alias("total_items"),
        )
    )


APPENDED_AND_OVERWRITTEN_SQL = """
    WITH appended AS (
        SELECT * FROM processed_history UNION ALL
        SELECT * FROM processed_history QUALIFY ingest_dt = max(ingest_dt) OVER ()),
    overwriting AS (SELECT * FROM processed_history QUALIFY ingest_dt = min(ingest_dt) OVER ())
    SELECT dt, currency, count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
        sum(item_count)::BIGINT AS total_items
    FROM (SELECT * FROM appended ANTI JOIN overwriting USING (dt, currency)
        UNION ALL SELECT * FROM overwriting)
    GROUP BY dt, currency"""


def write_processed_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history to a Delta table and compare input and stored row counts per event day.

    If the session lacks Delta support, nothing is written and `error` explains how to set it up.
    """
    history_df = read(spark, data_dir, "processed_history")
    table = create_table(spark, "transactions", schema.PROCESSED, "dt")
    error_message = None
    try:
        table = replace(table, file_format="delta")
        table.write(history_df, "append")
    except FormatUnavailableError as error:
        log.error("nothing was written: %s", error)
        error_message = str(error)
    input_counts_df = history_df.groupBy("dt").agg(count("*").alias("offered_rows"))
    stored_counts_df = table.read().groupBy("dt").agg(count("*").alias("stored_rows"))
    comparison_df = input_counts_df.join(stored_counts_df, "dt", "left").fillna(0)
    return comparison_df.withColumn("error", lit(error_message).cast("string"))


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each landing day's last-run metrics as a CSV snapshot and read all snapshots back."""
    warehouse = create_lake(spark).warehouse
    warehouse.export(
        compute_last_run_metrics(read(spark, data_dir, "processed_history"))
    )
    return warehouse.read()


LAST_RUN_METRICS_SQL = sql.select_metrics(
    """(SELECT * FROM processed_history
        QUALIFY ingest_ts = max(ingest_ts) OVER (PARTITION BY ingest_dt))""",
    "ingest_dt, dt, country, payment_method",
)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history and its metrics, publish both twice, and reconcile target against source."""
    history_df = read(spark, data_dir, "processed_history")
    target_root = new_shared_path(spark, "second-store")

    def publish_twice(name: str, df: DataFrame, sum_column: str) -> DataFrame:
        table = create_table(spark, name, df.schema.toDDL(), "dt")
        target_path = f"{target_root}/{name}"
        table.write(df)
        publish_table(table, target_path)
        publish_table(table, target_path)
        return reconcile(table, target_path, sum_column).select(
            lit(name).alias("table_name"), "*"
        )

    transactions_report_df, metrics_report_df = run_concurrently(
        spark,
        lambda: publish_twice("transactions", history_df, "item_count"),
        lambda: publish_twice("daily_metrics", summarize(history_df), "total_items"),
    )
    return transactions_report_df.union(metrics_report_df).withColumnRenamed(
        "published_total", "total_items"
    )


PUBLISHED_PARTITIONS_SQL = """
    SELECT unnest(['transactions', 'daily_metrics']) AS table_name, dt,
        unnest(sizes) AS source_rows, unnest(sizes) AS published_rows, total_items
    FROM (SELECT dt, [count(*), count(DISTINCT (country, payment_method))] AS sizes,
        sum(item_count)::BIGINT AS total_items FROM processed_history GROUP BY dt)"""


def progress_marker_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, set the progress marker to its last run, and read the marked event day."""
    history_df = read(spark, data_dir, "processed_history")
    processed_table = create_table(spark, "transactions", schema.PROCESSED, "dt")
    processed_table.write(history_df)
    lake = replace(create_lake(spark), processed=processed_table)
    last_run_df = history_df.orderBy(desc("ingest_ts"), desc("ingest_dt")).limit(1)
    for day, epoch_seconds in last_run_df.select(
        "ingest_dt", unix_seconds("ingest_ts")
    ).collect():
        lake.progress.mark(day, datetime.fromtimestamp(epoch_seconds, UTC))

    try:
        _, day_df = lake.read_day()
    except DataError as error:
        log.warning("there is nothing to scan: %s", error)
        day_df = history_df.limit(0)
    marker = lake.progress.marker()
    marker_fields = (
        asdict(marker) if marker else dict.fromkeys(("last_processed_dt", "updated_at"))
    )
    return day_df.select(
        "transaction_id", "ingest_ts", "event_ts", "amount", "dt"
    ).withColumns(
        {name: lit(value).cast("string") for name, value in marker_fields.items()}
    )


MARKED_DAY_SQL = f"""
    SELECT transaction_id, {sql.to_utc("ingest_ts")} AS ingest_ts, {sql.to_utc("event_ts")} AS event_ts,
        amount, dt, last_processed_dt, updated_at
    FROM processed_history JOIN (
        SELECT ingest_dt AS last_processed_dt,
            strftime({sql.to_utc("ingest_ts")}, '%Y-%m-%dT%H:%M:%S+00:00') AS updated_at
        FROM processed_history ORDER BY ingest_ts DESC, ingest_dt DESC LIMIT 1)
    ON dt = last_processed_dt"""


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the current transactions table from the history and upsert days that pass the contract."""
    raw_df = read(spark, data_dir, "raw_transactions")
    current_table = create_lake(spark).current
    initialize_current_table(current_table, read(spark, data_dir, "processed_history"))
    upsert_days(current_table, raw_df, collect_distinct_days(raw_df, "ingest_dt"))
    return current_table.read().select(*schema.FIELDS, "dt", "ingest_dt", "change_kind")


CURRENT_TRANSACTIONS_SQL = f"""
    SELECT {sql.FIELD_LIST}, dt, ingest_dt,
        CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER (PARTITION BY transaction_id) THEN 'updated'
            ELSE 'inserted' END AS change_kind
    FROM (SELECT {sql.FIELD_LIST}, dt, ingest_dt, true AS was_stored FROM {sql.LATEST_HISTORY}
        UNION ALL SELECT {sql.FIELD_LIST}, dt, ingest_dt, false FROM {sql.PASSING_RAW})
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY was_stored, ingest_dt DESC) = 1
"""


def repair_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, deduplicate reruns, and compare each day's totals before and after."""
    history_df = read(spark, data_dir, "processed_history")
    lake = create_lake(spark)
    import_history(lake, history_df)
    deduplicate_reruns(lake)
    run_totals_df = totals(history_df, ["ingest_dt", "ingest_ts"])
    before_df = finish(
        merge_totals(run_totals_df, ["ingest_dt"], count("*").alias("runs"))
    ).alias("before")
    after_df = summarize(lake.processed.read(), ["ingest_dt"]).alias("after")
    return before_df.join(after_df, "ingest_dt").selectExpr(
        "ingest_dt",
        "runs",
        "before.txn_count AS rows_before",
        "after.txn_count AS rows_after",
        "before.total_amount AS amount_before",
        "after.total_amount AS amount_after",
    )


RERUN_INFLATION_SQL = f"""
    SELECT ingest_dt, count(DISTINCT ingest_ts) AS runs,
        count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
        {sql.round_to_cents("sum(micros)")} AS amount_before,
        {sql.round_to_cents("sum(micros) FILTER (stays)")} AS amount_after
    FROM (SELECT *, {sql.AMOUNT_MICROS} AS micros,
        ingest_ts = max(ingest_ts) OVER (PARTITION BY ingest_dt, transaction_id) AS stays
        FROM processed_history)
    GROUP BY ingest_dt"""
