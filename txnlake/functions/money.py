"""Exact monetary arithmetic.

Amounts arrive as doubles, whose sums depend on row order. Summing them as integer micros
(millionths) gives the same result under any partitioning and allows totals to be merged later.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

MICROS_PER_UNIT = 1_000_000
_MICROS_PER_TENTH_CENT = 1_000
# Below this limit, a double's 15 significant digits are enough for six decimal places.
_EXACT_DOUBLE_LIMIT = 1e9


def to_micros(amount: Column) -> Column:
    """Convert an amount to micros, rounding half-up; null if infinite or over 22 integer digits."""
    scaled = rint(amount * MICROS_PER_UNIT)
    # Spark casts doubles to decimals via strings. Typical amounts take a fast path that avoids this.
    is_exact = (scaled / MICROS_PER_UNIT == amount) & (
        F.abs(amount) < _EXACT_DOUBLE_LIMIT
    )
    return when(is_exact, scaled.cast("bigint").cast("decimal(28,0)")).otherwise(
        (amount.try_cast("decimal(28,6)") * MICROS_PER_UNIT).cast("decimal(28,0)")
    )


def round_total_to_cents(total_micros: Column) -> Column:
    """Convert a total in micros to an amount, rounded half-up to cents."""
    return F.round(total_micros / MICROS_PER_UNIT, 2).cast("double")


def round_mean_to_cents(total_micros: Column, count: Column) -> Column:
    """Compute the mean amount from a total in micros, rounded half-up to cents.

    The quotient is truncated to a tenth of a cent, because double rounding could round up a mean
    that is just below half a cent.
    """
    truncated_micros = total_micros - total_micros % (count * _MICROS_PER_TENTH_CENT)
    return round_total_to_cents(truncated_micros / count)
