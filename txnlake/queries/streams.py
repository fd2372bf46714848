"""Streaming jobs, each run until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    row_number,
    substring_index,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from txnlake import schema
from txnlake.ml.scoring import PREDICTION_COLUMNS, PREDICTION_COLUMNS_SCHEMA
from txnlake.operators.records import with_string_keys
from txnlake.queries import sql_parts as sql
from txnlake.queries.inputs import (
    create_lake,
    create_stream_run,
    create_table,
    read,
    create_stateful_run,
    stream,
)
from txnlake.queries.models import empty_if_untrainable, create_trained_lake
from txnlake.session import collect_distinct_days
from txnlake.sources.files import new_shared_path
from txnlake.sources.tables import Table
from txnlake.streaming import live_metrics, monitors, scoring
from txnlake.streaming.buffering import BufferedConsumer
from txnlake.streaming.landing import SOURCE, land_stream
from txnlake.streaming.processing import process_stream
from txnlake.streaming.runs import StreamRun
from txnlake.streaming.winners import clean_stream


def stream_land_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's JSON objects without validation and return the raw zone's lines."""
    raw_zone = create_lake(spark).raw
    land_stream(
        stream(spark, data_dir, "topic_messages"), raw_zone, create_stream_run(spark)
    ).awaitTermination()
    lines_df = with_string_keys(
        raw_zone.lines(), "line_text", ["transaction_id", "event_time"]
    )
    return lines_df.select(
        "line_text", "transaction_id", "event_time", "ingest_dt", "source"
    )


def stream_land_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate consumer restarts and return daily counts, which match an uninterrupted run.

    The consumer ingests messages up to the midpoint of the log's time range and stops, resumes for
    the rest, then starts a third time with no new input.
    """
    messages_df = read(spark, data_dir, "topic_messages")
    raw_zone = create_lake(spark).raw
    run = create_stream_run(spark)
    topic_log = create_table(spark, "topic", schema.MESSAGES)
    arrival_seconds = unix_seconds("broker_ts")
    is_early = (
        arrival_seconds
        <= messages_df.agg(
            (F.min(arrival_seconds) + F.max(arrival_seconds)) / 2
        ).first()[0]
    )
    for batch_filter in (is_early, ~is_early):
        messages_df.filter(batch_filter).write.parquet(topic_log.path, mode="append")
        land_stream(topic_log.stream(), raw_zone, run).awaitTermination()
    land_stream(topic_log.stream(), raw_zone, run).awaitTermination()
    return (
        with_string_keys(raw_zone.lines(), "line_text", ["transaction_id"])
        .groupBy("ingest_dt")
        .agg(
            count("*").alias("landed_rows"),
            count_distinct("transaction_id").alias("distinct_ids"),
        )
    )


LANDED_PER_DAY_SQL = f"""
    SELECT ingest_dt, count(*) AS landed_rows, count(DISTINCT transaction_id) AS distinct_ids
    FROM {sql.LANDED_MESSAGES} GROUP BY ingest_dt"""


def stream_flush_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, flushing every 500 records or 5 seconds, and return each file's lines."""
    raw_zone = create_lake(spark).raw
    messages_df = stream(spark, data_dir, "topic_messages")
    run = StreamRun(new_shared_path(spark, "checkpoint"))
    with BufferedConsumer(messages_df, raw_zone, run) as consumer:
        consumer.query.processAllAvailable()
    lines_df = raw_zone.lines().withColumn("position", monotonically_increasing_id())
    file_window = Window.partitionBy("file_id").orderBy("block_start", "position")
    return with_string_keys(
        lines_df, "line_text", ["transaction_id", "event_time"]
    ).select(
        substring_index("file_id", "/", -3).alias("file_name"),
        "ingest_dt",
        row_number().over(file_window).cast("bigint").alias("line_no"),
        "line_text",
        "transaction_id",
        "event_time",
    )


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the topic's messages into a table with one row per transaction."""
    return _run_topic_to_completion(
        clean_stream, data_dir, create_lake(spark).live.transactions
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily metrics from the topic and return the final table."""
    return _run_topic_to_completion(
        live_metrics.metrics_stream, data_dir, create_lake(spark).live.metrics
    )


_CLEAN_MESSAGES = sql.select_clean(sql.MESSAGE_ROWS, "transaction_id")
_STREAMED_ROWS = f"(SELECT * FROM {_CLEAN_MESSAGES} WHERE {sql.IS_CONFORMING})"
LIVE_METRICS_SQL = sql.select_metrics(_STREAMED_ROWS)


def stream_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return daily totals over the history plus live transactions not yet in it."""
    serving_view = create_lake(spark).live.serving_view
    messages_df = stream(spark, data_dir, "topic_messages")
    history_df = stream(spark, data_dir, "processed_history")
    run = create_stateful_run(spark, data_dir, "topic_messages", "processed_history")
    live_metrics.start_serving_stream(
        messages_df, history_df, serving_view, run
    ).awaitTermination()
    return serving_view.read()


SERVING_VIEW_SQL = f"""
    SELECT dt, country, payment_method, count(*) FILTER (NOT is_live) AS batch_count,
        count(*) FILTER (is_live) AS live_count, {sql.AMOUNT_METRICS}
    FROM (SELECT {sql.FIELD_LIST}, dt, false AS is_live FROM {sql.LATEST_HISTORY}
        UNION ALL SELECT {sql.FIELD_LIST}, dt, true FROM {_STREAMED_ROWS}
        ANTI JOIN processed_history USING (transaction_id))
    GROUP BY dt, country, payment_method"""


def stream_contract_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's invalid messages and contract violations per hour."""
    table = create_lake(spark).live.health
    return _run_topic_to_completion(monitors.health_stream, data_dir, table).drop("dt")


HOURLY_HEALTH_SQL = f"""
    SELECT date_trunc('hour', {sql.to_utc("broker_ts")}) AS hour_start, count(*) AS messages,
        count(*) FILTER (doc IS NULL) AS malformed,
        count(*) FILTER (json_type(doc) <> 'OBJECT') AS non_objects,
        count(*) FILTER (json_type(doc) = 'OBJECT' AND NOT {sql.IS_VALID}) AS unusable,
        count(*) FILTER ({sql.IS_VALID} AND {sql.BAD_CURRENCY}) AS bad_currency,
        count(*) FILTER ({sql.IS_VALID} AND {sql.BAD_AMOUNT}) AS bad_amount,
        bad_currency + bad_amount > 0 AS alert
    FROM {sql.with_event_time_columns(sql.MESSAGE_ROWS)} GROUP BY hour_start"""


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume per payment method over 1-hour event-time windows sliding every 15 minutes."""
    table = create_lake(spark).live.volume
    return _run_topic_to_completion(monitors.volume_stream, data_dir, table).drop("dt")


SLIDING_VOLUME_SQL = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, payment_method,
        count(*) AS message_count, count(*) FILTER (amount >= 200) AS high_value_count,
        sum(item_count)::BIGINT AS total_items, max(amount) AS max_amount
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {sql.select_valid(sql.MESSAGE_ROWS)})
    GROUP BY window_start, payment_method"""


def stream_process_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw files as they land, with one restart, and return the final processed table.

    The restart occurs within the middle landing day, before its topic files have landed, so that
    later files can replace rows that are already stored.
    """
    raw_df = read(spark, data_dir, "raw_transactions")
    lake = create_lake(spark)
    run = create_stream_run(spark)
    if days := collect_distinct_days(raw_df, "ingest_dt"):
        ingest_dt = col("ingest_dt")
        middle_day = days[len(days) // 2]
        is_early = (ingest_dt < middle_day) | (
            (ingest_dt == middle_day) & (col("source") != SOURCE)
        )
        for batch_filter in (is_early, ~is_early):
            lake.raw.land(raw_df.filter(batch_filter))
            process_stream(lake, run).awaitTermination()
    return lake.processed.read().drop("ingest_ts")


CONFORMING_ROWS_SQL = (
    f"SELECT {sql.FIELD_LIST}, event_ts, dt, ingest_dt FROM {sql.CONFORMING_RAW}"
)


@empty_if_untrainable(f"request_id bigint, {PREDICTION_COLUMNS_SCHEMA}")
def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request in the stream once, using the latest day's saved model."""
    lake, _ = create_trained_lake(spark, data_dir)
    requests_df = stream(spark, data_dir, "score_requests")
    output_path = new_shared_path(spark, "answers")
    scoring.score_request_stream(
        requests_df, lake.models.load(), output_path, create_stream_run(spark)
    ).awaitTermination()
    scored_df = scoring.read_scored_requests(spark, output_path).filter(
        "status = 'answered'"
    )
    return scored_df.select("request_id", *PREDICTION_COLUMNS)


@empty_if_untrainable(scoring.SCORED_MESSAGES_SCHEMA)
def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's valid messages as they arrive, using the latest day's saved model."""
    lake, _ = create_trained_lake(spark, data_dir)
    messages_df = stream(spark, data_dir, "topic_messages")
    output_path = new_shared_path(spark, "scores")
    scoring.score_message_stream(
        messages_df, lake.models.load(), output_path, create_stream_run(spark)
    ).awaitTermination()
    return spark.read.schema(scoring.SCORED_MESSAGES_SCHEMA).parquet(output_path)


def _run_topic_to_completion(
    start_query: Callable[..., StreamingQuery], data_dir: str, table: Table
) -> DataFrame:
    """Run a stateful streaming query from the topic into a table and return the table's final rows."""
    messages_df = stream(table.spark, data_dir, "topic_messages")
    start_query(
        messages_df, table, create_stateful_run(table.spark, data_dir, "topic_messages")
    ).awaitTermination()
    return table.read()
