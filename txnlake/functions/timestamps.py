"""Event time and UTC date helpers. All results are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    substring,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Matches a date, or a date and time with optional fractional seconds and UTC offset.
ISO_8601_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
_DATE_LENGTH = len("yyyy-MM-dd")
_OFFSET_LENGTH = len("+HH:mm")


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset; null if invalid."""
    has_offset = substring(text, -_OFFSET_LENGTH, 1).isin("+", "-") | text.endswith("Z")
    text_with_offset = (
        when(octet_length(text) == _DATE_LENGTH, concat(text, lit("T00:00:00Z")))
        .when(has_offset, text)
        .otherwise(concat(text, lit("Z")))
    )
    return when(text.rlike(ISO_8601_PATTERN), text_with_offset.try_cast("timestamp"))


def to_epoch_day(timestamp: Column) -> Column:
    """Convert a timestamp to the number of UTC days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp as yyyy-MM-dd."""
    return date_from_unix_date(to_epoch_day(timestamp)).cast("string")


def extract_local_date(text: Column) -> Column:
    """Extract the date part of an ISO-8601 string without converting to UTC."""
    return substring(text, 1, _DATE_LENGTH)


def derive_ingest_date(event_time: Column, arrival_time: Column) -> Column:
    """Return a message's partition date: its local event date if valid, else its UTC arrival date."""
    return when(
        parse_instant(event_time).isNotNull(), extract_local_date(event_time)
    ).otherwise(to_utc_date(arrival_time))


def format_iso_timestamp(timestamp: datetime | None = None) -> str:
    """Format a timestamp (default: now) as yyyy-MM-ddTHH:mm:ss+00:00."""
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).isoformat(timespec="seconds")
    )


def get_current_utc_date() -> str:
    """Return the current UTC date as yyyy-MM-dd."""
    return datetime.now(UTC).date().isoformat()


def calendar_day(text: str) -> str:
    """Validate a date string and normalize it to yyyy-MM-dd."""
    return date.fromisoformat(text).isoformat()
