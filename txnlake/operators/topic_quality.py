"""Data quality reports for the transactions topic log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    unix_date,
    unix_seconds,
    when,
)

from txnlake.functions.evaluation import evaluate_once
from txnlake.functions.json_text import is_string, get_field_types
from txnlake.functions.timestamps import SECONDS_PER_DAY, to_utc_date
from txnlake.operators.messages import (
    OBJECT,
    decode_messages,
    payload_text,
    with_landing_day,
)
from txnlake.schema import FIELDS


def compute_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Count messages per arrival date, top-level key and JSON type, including missing schema fields."""
    # There are few distinct payload schemas, so aggregate by schema before exploding the keys.
    schemas_df = (
        messages_df.select(
            "broker_ts", evaluate_once(get_field_types(payload_text())).alias("members")
        )
        .filter("members IS NOT NULL")
        .select(
            "broker_ts",
            to_utc_date(col("broker_ts")).alias("arrival_dt"),
            map_keys("members").alias("keys"),
            map_values("members").alias("types"),
        )
        .groupBy("arrival_dt", "keys", "types")
        .agg(count("*").alias("messages"), F.min("broker_ts").alias("first_seen"))
    )
    all_keys = concat("keys", array_except(lit(list(FIELDS)), "keys"))
    type_counts_df = (
        schemas_df.select("*", posexplode(all_keys).alias("index", "key_name"))
        .withColumn("json_type", coalesce(get("types", "index"), lit("absent")))
        .groupBy("arrival_dt", "key_name", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    # Every object is counted once per schema field, so one field gives the total. Referencing
    # `first_seen` lets both sides of the join reuse one shuffle, so payloads are parsed only once.
    is_first_field = (col("key_name") == FIELDS[0]) & col("first_seen").isNotNull()
    daily_totals_df = type_counts_df.groupBy("arrival_dt").agg(
        F.sum(when(is_first_field, col("message_count"))).alias("objects")
    )
    return type_counts_df.join(daily_totals_df, "arrival_dt").select(
        "arrival_dt",
        "key_name",
        "json_type",
        "message_count",
        (col("message_count") / col("objects")).alias("share"),
        col("key_name").isin(*FIELDS).alias("in_schema"),
        "first_seen",
    )


def find_days_with_late_messages(messages_df: DataFrame) -> DataFrame:
    """Find ingest dates that received messages after their midnight UTC cutoff and need a rerun."""
    field_types = {"transaction_id": "variant", "event_time": "string"}
    objects_df = decode_messages(messages_df, field_types).filter(
        col("payload_kind") == OBJECT
    )
    cutoff_seconds = (
        unix_date(col("ingest_dt").cast("date")).cast("bigint") + 1
    ) * SECONDS_PER_DAY
    raw_id = col("transaction_id")
    per_id_df = (
        with_landing_day(objects_df)
        .withColumn("delay", unix_seconds("broker_ts") - cutoff_seconds)
        .groupBy(
            "ingest_dt", when(is_string(raw_id), raw_id.cast("string")).alias("id")
        )
        .agg(
            count("*").alias("landed"),
            count_if(col("delay") >= 0).alias("missed"),
            F.max("delay").alias("delay"),
        )
    )
    return (
        per_id_df.groupBy("ingest_dt")
        .agg(
            F.sum("landed").alias("landed_rows"),
            F.sum("missed").alias("missed_rows"),
            expr("count_if(id IS NOT NULL AND missed = landed)").alias("new_ids"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .filter("missed_rows > 0")
    )
