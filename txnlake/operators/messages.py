"""Decode topic messages. All functions support both batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_validate_utf8, when

from txnlake.functions.json_text import with_parsed_object
from txnlake.functions.timestamps import derive_ingest_date
from txnlake.operators.cleaning import filter_valid_rows
from txnlake.schema import FIELD_TYPES

OBJECT = "object"
OTHER_VALUE = "other_value"
MALFORMED = "malformed"


def payload_text() -> Column:
    """Return `payload` as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def decode_messages(
    messages_df: DataFrame, field_types: Mapping[str, str] = FIELD_TYPES
) -> DataFrame:
    """Parse the payload leniently and add its fields and `payload_kind` as columns.

    The kind is `OBJECT` for a JSON object, `OTHER_VALUE` for other JSON, or `MALFORMED` otherwise.
    """
    decoded_df = with_parsed_object(
        messages_df, "_record", payload_text(), field_types, json_flag="_is_value"
    )
    payload_kind = (
        when(col("_record").isNotNull(), OBJECT)
        .when(col("_is_value"), OTHER_VALUE)
        .otherwise(MALFORMED)
    )
    return decoded_df.select(
        *messages_df.columns, "_record.*", payload_kind.alias("payload_kind")
    )


def decode_valid_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages that contain a valid transaction, with its fields and `event_ts`."""
    return filter_valid_rows(decode_messages(messages_df)).drop(
        "payload", "payload_kind"
    )


def with_landing_day(decoded_df: DataFrame) -> DataFrame:
    """Add `ingest_dt`, derived only from the message so that replays produce the same date."""
    return decoded_df.withColumn(
        "ingest_dt", derive_ingest_date(col("event_time"), col("broker_ts"))
    )
