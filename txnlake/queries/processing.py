"""Processing queries: single-day runs, backfills, restarts, late data and multi-source runs."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, struct

from txnlake import schema
from txnlake.errors import ContractViolationError, DataError
from txnlake.functions.timestamps import to_utc_date
from txnlake.operators.messages import decode_messages, with_landing_day
from txnlake.plans import process, strict
from txnlake.plans.daily import run_day
from txnlake.plans.ingest import ingest_feeds
from txnlake.queries import sql_parts as sql
from txnlake.queries.inputs import (
    load_batch_feeds,
    get_latest_landing_day,
    create_lake,
    create_stream_run,
    create_table,
    read,
    stream,
)
from txnlake.session import collect_distinct_days, create_local_df, create_lookup_df
from txnlake.streaming.landing import land_stream


def process_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw rows, process the latest landing day, and return its metrics.

    If the day violates the contract, the failure is logged and no metrics are written.
    """
    lake = create_lake(spark)
    lake.raw.land(read(spark, data_dir, "raw_transactions"))
    if days := lake.raw.days():
        with suppress(ContractViolationError):
            process.process_day(lake, days[-1], "parquet", mirror=create_lake(spark))
    return lake.metrics.read()


LAST_DAY_METRICS_SQL = sql.select_metrics(
    f"{sql.PASSING_RAW} WHERE ingest_dt = (SELECT max(ingest_dt) FROM raw_transactions)"
)


def process_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines, backfill all landing days, and return each day's status and counts."""
    lake = create_lake(spark)
    lake.raw.land_lines(read(spark, data_dir, "raw_lines"))
    validation = process.backfill(lake)
    validation_df = create_lookup_df(
        spark,
        (
            (day, result.rows, not result.violation)
            for day, result in validation.outcomes.items()
        ),
        "ingest_dt string, clean_rows bigint, passed boolean",
    )
    written_counts_df = (
        lake.processed.read()
        .groupBy("ingest_dt")
        .agg(
            F.count("*").alias("written_rows"), count_distinct("dt").alias("event_days")
        )
    )
    return (
        lake.raw.row_counts()
        .join(validation_df, "ingest_dt")
        .join(written_counts_df, "ingest_dt", "left")
        .fillna(0)
    )


BACKFILL_OUTCOMES_SQL = f"""
    SELECT ingest_dt, raw_rows, coalesce(size, 0) AS clean_rows, coalesce(ok, false) AS passed,
        if(passed, size, 0) AS written_rows, if(passed, days, 0) AS event_days
    FROM (SELECT ingest_dt, count(*) FILTER ({sql.IS_NON_BLANK}) AS raw_rows FROM raw_lines GROUP BY 1)
    LEFT JOIN (
        SELECT ingest_dt, count(*) AS size, count(DISTINCT dt) AS days,
            bool_and({sql.IS_CONFORMING}) AS ok
        FROM {sql.select_clean(sql.LINE_ROWS)} GROUP BY ingest_dt) USING (ingest_dt)"""


def process_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash and restart. The final metrics match those of an uninterrupted run.

    The job stops right after writing the rows of the last valid day. The restart finalizes that day
    using only the lake's stored state, and then the first valid day is reprocessed.
    """
    raw = read(spark, data_dir, "raw_transactions")
    lake = create_lake(spark)
    with process.checked(raw, collect_distinct_days(raw, "ingest_dt")) as (
        clean_df,
        validation,
    ):
        process.store_rows(lake, clean_df, validation.passed[:-1])
        process.finalize_pending_days(lake)
        process.write_rows(lake, clean_df, validation.passed[-1:])
    process.finalize_pending_days(lake)
    if rerun_days := validation.passed[:1]:
        process.process_rows(lake, raw, rerun_days)
    return lake.metrics.read()


PASSING_DAYS_METRICS_SQL = sql.select_metrics(sql.PASSING_RAW)


def late_rows_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new landing days on top of the history, and flag the metrics that were rebuilt."""
    raw = read(spark, data_dir, "raw_transactions")
    lake = create_lake(spark)
    process.import_history(lake, read(spark, data_dir, "processed_history"))
    validation = process.process_rows(
        lake, raw, collect_distinct_days(raw, "ingest_dt")
    )
    affected_days = lake.processed.values("dt", ingest_dt=validation.passed)
    return lake.metrics.read().withColumn("rebuilt", col("dt").isin(affected_days))


MERGED_METRICS_SQL = f"""
    WITH added AS (SELECT {sql.FIELD_LIST}, dt, ingest_dt FROM {sql.PASSING_RAW}),
    stored AS (
        SELECT {sql.FIELD_LIST}, dt, ingest_dt IN (SELECT ingest_dt FROM added) AS replaced
        FROM processed_history),
    merged AS (SELECT * FROM stored WHERE NOT replaced UNION ALL BY NAME SELECT * FROM added)
    SELECT *, dt IN (SELECT dt FROM added UNION SELECT dt FROM stored WHERE replaced) AS rebuilt
    FROM ({sql.select_metrics("merged")})"""


def all_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses, files and topic messages into one raw zone, and build daily metrics."""
    lake = create_lake(spark)
    query = land_stream(
        stream(spark, data_dir, "topic_messages"), lake.raw, create_stream_run(spark)
    )
    try:
        ingest_feeds(load_batch_feeds(spark, data_dir), lake.raw)
        query.awaitTermination()
    finally:
        query.stop()
    process.backfill(lake)
    return lake.metrics.read()


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest landing day from ingestion to prediction, and return its predictions.

    If a stage fails with a data error, the failure is logged and the result is empty.
    """
    feeds = load_batch_feeds(spark, data_dir)
    lake = create_lake(spark)
    landing_days_df = feeds.responses.select("ingest_dt").union(
        feeds.files.select("ingest_dt")
    )
    if day := get_latest_landing_day(landing_days_df):
        with suppress(DataError):
            run_day(lake, day, feeds)
    return lake.predictions.read()


def fail_fast_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all landing days in strict mode, and return stage statuses before and after resuming.

    A day blocked by rejected deliveries is resumed once without them. No day is processed before
    the resume, so each day's training sees everything that earlier days have stored.
    """
    feeds = load_batch_feeds(spark, data_dir)
    lake = create_lake(spark)
    landing_days_df = feeds.responses.select("ingest_dt").union(
        feeds.files.select("ingest_dt")
    )
    days = collect_distinct_days(landing_days_df, "ingest_dt")
    first_results = strict.run_days(lake, days, feeds, stages=strict.INGEST_STAGES)
    final_results = strict.run_days(
        lake, days, strict.exclude_rejected_deliveries(feeds, lake)
    )
    rows = (
        (
            day,
            stage,
            first_results[day].get(stage, result).status,
            result.status,
            result.rows,
        )
        for day in days
        for stage, result in final_results[day].items()
    )
    status_schema = (
        "ingest_dt string, stage string, first_status string, final_status string"
    )
    return create_local_df(spark, rows, f"{status_schema}, row_count bigint")


def rerun_stale_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and process on-time messages, then late messages, and compare the two states.

    A message is on time if it arrived before its landing day ended in UTC. After each ingestion,
    only the days that received new lines are processed.
    """
    messages_df = read(spark, data_dir, "topic_messages")
    lake = create_lake(spark)
    run = create_stream_run(spark)
    topic_table = create_table(spark, "topic", schema.MESSAGES)
    snapshot_table = create_table(spark, "processed", schema.PROCESSED)
    decoded_df = with_landing_day(
        decode_messages(messages_df, {"event_time": "string"})
    )
    is_on_time = to_utc_date(col("broker_ts")) <= col("ingest_dt")

    def ingest_and_process(
        batch_df: DataFrame,
    ) -> tuple[dict[str, int], dict[str, bool]]:
        topic_table.write(batch_df, rebalance=False)
        land_stream(topic_table.stream(), lake.raw, run).awaitTermination()
        results = process.reprocess_stale_days(lake).outcomes.items()
        return dict(lake.raw.row_counts().collect()), {
            day: not r.violation for day, r in results
        }

    first_counts, first_passed = ingest_and_process(decoded_df.filter(is_on_time))
    snapshot_table.write(lake.processed.read(), rebalance=False)
    total_counts, second_passed = ingest_and_process(decoded_df.filter(~is_on_time))
    runs_df = create_local_df(
        spark,
        (
            (
                day,
                count - first_counts.get(day, 0),
                first_passed.get(day),
                second_passed.get(day),
            )
            for day, count in total_counts.items()
        ),
        "ingest_dt string, late_lines bigint, first_passed boolean, second_passed boolean",
    )
    join_keys = ["ingest_dt", "transaction_id"]
    record = struct(*schema.FIELDS)
    changes_df = (
        snapshot_table.read()
        .select(*join_keys, record.alias("before"))
        .join(
            lake.processed.read().select(*join_keys, record.alias("after")),
            join_keys,
            "full",
        )
        .groupBy("ingest_dt")
        .agg(
            F.count("before").alias("rows_before"),
            F.count("after").alias("rows_after"),
            count_if(col("before") != col("after")).alias("changed_rows"),
        )
    )
    return runs_df.join(changes_df, "ingest_dt", "left").fillna(0)
