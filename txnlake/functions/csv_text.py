"""Parse RFC 4180 CSV text stored in a string column.

Spark's CSV reader maps every file to a single schema by column position. Each delivery has its own
header, so the text is split here and fields are mapped by name downstream.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
# Matches a full line that starts outside quotes and ends in an unterminated quoted field.
UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN}[,\r])*+"{_QUOTED_CONTENT_PATTERN}'


def split_records(text: Column) -> Column:
    """Split CSV text into non-empty records. Line breaks inside quotes don't end a record."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, preserving whitespace."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    content = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
