"""Deduplication by key that tolerates heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

SortOrder = Sequence[Column | str]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the limit before and after the shuffle, so each task shuffles one row per key.
    """
    return _with_row_number(df, keys, order_by).filter(col("_rank") == 1).drop("_rank")


def keep_latest(df: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Return the processed row with the latest `ingest_ts` for each key."""
    return keep_first(df, keys, [desc("ingest_ts")])


def skip_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with duplicate keys, plus occasional false positives from hash collisions.

    Most keys are unique, so this greatly reduces the input to more expensive steps.
    """
    return _join_duplicate_hashes(df, keys, "semi")


def mark_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `repeats` flag marking the rows that `skip_unique` would keep."""
    joined_df = _join_duplicate_hashes(df, keys, "left")
    return joined_df.withColumn("repeats", col("_inverted").isNotNull()).drop(
        "_inverted"
    )


def drop_first(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, among: Column | None = None
) -> DataFrame:
    """Drop the row `keep_first` would keep per key, choosing from rows matching `among` if given.

    Ranking by key alone would send all rows of a hot key to one task. Instead, keys are salted with
    the input partition ID, and only the first row per salted key is ranked again without the salt.
    """
    salted_keys = [*keys, "_salt"]
    is_local_first = col("_rank") == 1
    if among is not None:
        order_by = [among.desc(), *order_by]
        is_local_first = is_local_first & among
    local_rank_df = _with_row_number(
        df.withColumn("_salt", spark_partition_id()), salted_keys, order_by
    )
    final_salt = when(is_local_first, None).otherwise(col("_salt"))
    global_rank_df = _with_row_number(
        local_rank_df.withColumn("_salt", final_salt), salted_keys, order_by
    )
    return global_rank_df.filter("_salt IS NOT NULL OR _rank > 1").drop(
        "_salt", "_rank"
    )


def _join_duplicate_hashes(df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join rows to the duplicate key hashes, which are cheaper to count and list than full keys.

    Inverting the hash bits forces a separate shuffle, without which Spark can't split a hot key.
    """
    key_hash = xxhash64(*keys)
    duplicate_hashes_df = (
        df.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
    )
    inverted_hashes_df = duplicate_hashes_df.select(
        bitwise_not("_hash").alias("_inverted")
    )
    return df.join(inverted_hashes_df, bitwise_not(key_hash) == col("_inverted"), how)


def _with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    # Put the hash first: sorting is fastest when the 8-byte prefixes differ, which is rare for IDs.
    window = Window.partitionBy("_hash", *keys).orderBy(*order_by)
    return (
        df.withColumn("_hash", xxhash64(*keys))
        .withColumn("_rank", row_number().over(window))
        .drop("_hash")
    )
