"""Schemas for the transaction record and the tables derived from it."""

from collections.abc import Mapping


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


# The eight transaction fields, in the column order used by every feed and table.
FIELD_TYPES = {
    "transaction_id": "string",
    "event_time": "string",
    "customer_id": "string",
    "amount": "double",
    "currency": "string",
    "item_count": "int",
    "payment_method": "string",
    "country": "string",
}
FIELDS = tuple(FIELD_TYPES)
TEXT_FIELDS = tuple(
    name for name, data_type in FIELD_TYPES.items() if data_type == "string"
)
NON_KEY_FIELDS = tuple(name for name in FIELDS if name != "transaction_id")

# `ingest_dt` is always the row's landing day, and `dt` is its event day in UTC.
TRANSACTION = to_ddl(FIELD_TYPES)
RAW = f"{TRANSACTION}, ingest_dt string, source string"
CLEAN = f"{TRANSACTION}, event_ts timestamp, dt string"
PROCESSED = f"{CLEAN}, ingest_ts timestamp, ingest_dt string"
REJECTS = f"{RAW}, reason string"
QUARANTINE = f"{PROCESSED}, bad_currency boolean, bad_amount boolean"
CURRENT = f"{PROCESSED}, change_kind string"
PREDICTIONS = (
    f"{TRANSACTION}, dt string, high_value_score double, pred_is_high_value int"
)

METRIC_KEYS = ("dt", "country", "payment_method")
METRICS = (
    "dt string, country string, payment_method string, "
    "txn_count bigint, total_amount double, avg_amount double, total_items bigint"
)
LANDING_TOTALS = (
    "ingest_dt string, dt string, country string, payment_method string, "
    "txn_count bigint, amount_micros decimal(38,0), oversized_amount double, total_items bigint"
)
SERVING_VIEW = (
    "dt string, country string, payment_method string, "
    "batch_count bigint, live_count bigint, total_amount double, avg_amount double"
)
HOURLY_HEALTH = (
    "hour_start timestamp, messages bigint, malformed bigint, non_objects bigint, "
    "unusable bigint, bad_currency bigint, bad_amount bigint, alert boolean, dt string"
)
SLIDING_VOLUME = (
    "window_start timestamp, window_end timestamp, payment_method string, message_count bigint, "
    "high_value_count bigint, total_items bigint, max_amount double, dt string"
)

MESSAGES = (
    "msg_offset bigint, msg_partition bigint, broker_ts timestamp, payload binary"
)
RESPONSES = (
    "fetch_id bigint, ingest_dt string, url string, fetched_at timestamp, "
    "http_status int, body string"
)
DELIVERED_FILES = "file_id bigint, drop_id bigint, ingest_dt string, file_format string, file_text string"
REQUESTS = (
    "request_id bigint, received_at timestamp, "
    "amount double, item_count int, payment_method string, country string"
)

# Payments at or above this amount are classified as high-value.
HIGH_VALUE_THRESHOLD = 200.0
