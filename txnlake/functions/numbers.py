"""Numeric parsing with stricter validation than a Spark cast."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# A plain cast would also accept "NaN", "inf", "1d" and hexadecimal.
_NUMBER_PATTERNS = {
    "double": r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z",
    "int": r"\A\s*+[+-]?\d++\s*+\z",
}


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a string as "double" or "int", allowing surrounding whitespace; null if invalid."""
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def is_finite(number: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")
