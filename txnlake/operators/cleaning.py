"""Validate and deduplicate raw rows, and report on rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from txnlake.functions.evaluation import evaluate_once
from txnlake.functions.timestamps import parse_instant, to_utc_date
from txnlake.operators.dedup import drop_first, keep_first, mark_repeats
from txnlake.schema import NON_KEY_FIELDS, FIELDS

LANDING_KEY = ("ingest_dt", "transaction_id")
# Keep the earliest duplicate. The other fields break ties deterministically.
DEDUP_ORDER = ("event_ts", *NON_KEY_FIELDS)

# Conditions that make a row invalid, in order of reporting precedence.
REJECTION_RULES = {
    "null_field": " OR ".join(f"{name} IS NULL" for name in FIELDS),
    "bad_time": "event_ts IS NULL",
    "bad_amount": "amount < 0 OR isnan(amount)",
    "bad_item_count": "item_count < 1",
}


def with_event_ts(raw_df: DataFrame) -> DataFrame:
    """Add `event_ts`, parsed from `event_time`. It is null if parsing fails."""
    return raw_df.withColumn(
        "event_ts", evaluate_once(parse_instant(col("event_time")))
    )


def with_event_day(df: DataFrame) -> DataFrame:
    """Add `dt`, the UTC date of `event_ts`."""
    return df.withColumn("dt", to_utc_date(col("event_ts")))


def rejection_reason() -> Column:
    """Return the first matching rejection rule's name, or null if valid. Requires `event_ts`."""
    return coalesce(
        *(when(expr(condition), name) for name, condition in REJECTION_RULES.items())
    )


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows with `event_ts` added. Supports batch and streaming DataFrames."""
    return with_event_ts(raw_df).filter(
        f"NOT ({' OR '.join(REJECTION_RULES.values())})"
    )


def deduplicate_valid_rows(
    raw_df: DataFrame, keys: Sequence[str] = LANDING_KEY
) -> DataFrame:
    """Return the earliest valid row per key. For exact duplicates, keep the lowest `source`."""
    tiebreakers = ["source"] if "source" in raw_df.columns else []
    return keep_first(filter_valid_rows(raw_df), keys, [*DEDUP_ORDER, *tiebreakers])


def clean(raw_df: DataFrame, keys: Sequence[str] = LANDING_KEY) -> DataFrame:
    """Deduplicate valid rows across all sources and add `event_ts`, `dt` and `ingest_ts`.

    Zero and infinite amounts, unknown currencies and empty strings are kept; validating them is
    left to the data contract.
    """
    deduped_df = deduplicate_valid_rows(raw_df.drop("source"), keys)
    return with_event_day(deduped_df).withColumn("ingest_ts", current_timestamp())


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the original rows that `clean` removes, with a rule name or "duplicate" as `reason`.

    Full rows are scanned once; a second scan reads only the key columns to find duplicates.
    """
    is_valid = col("reason").isNull()
    flagged_df = with_event_ts(mark_repeats(raw_df, LANDING_KEY)).withColumn(
        "reason", rejection_reason()
    )
    candidates_df = flagged_df.filter(col("repeats") | ~is_valid).drop("repeats")
    rejected_df = drop_first(
        candidates_df, LANDING_KEY, [*DEDUP_ORDER, "source"], among=is_valid
    )
    return rejected_df.fillna({"reason": "duplicate"}).drop("event_ts")


def compute_cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the rows each cleaning rule removes and the rows retained, per ingest date and source.

    The table is scanned once. Every row is counted by source and rejection reason, and valid rows
    are also deduplicated by transaction ID. A single aggregation does both, and its partial
    aggregation reduces hot keys before the shuffle.
    """
    is_tally = col("is_tally")
    exploded_df = (
        with_event_ts(raw_df)
        .withColumn("defect", rejection_reason())
        .withColumn("is_tally", explode(lit([True, False])))
        .filter(is_tally | col("defect").isNull())
        .withColumn(
            "key", when(is_tally, col("source")).otherwise(col("transaction_id"))
        )
    )
    retained_source = F.min(when(~is_tally, struct(*DEDUP_ORDER, "source")))["source"]
    # Put the hash first because the aggregation is sort-based and most IDs share a prefix.
    keys = [xxhash64("ingest_dt", "key"), "ingest_dt", "key", "is_tally", "defect"]
    agg_df = exploded_df.groupBy(*keys).agg(
        count_if(is_tally).alias("rows"), retained_source.alias("winner")
    )

    def count_for_reason(reason: str | None) -> Column:
        return F.sum(when(col("defect").eqNullSafe(reason), col("rows")).otherwise(0))

    source = when(is_tally, col("key")).otherwise(col("winner")).alias("source")
    clean_count = count_if(~is_tally)
    return agg_df.groupBy("ingest_dt", source).agg(
        F.sum("rows").alias("raw_rows"),
        *(count_for_reason(name).alias(name) for name in REJECTION_RULES),
        (count_for_reason(None) - clean_count).alias("duplicate"),
        clean_count.alias("clean_rows"),
        (clean_count / F.sum("rows")).alias("clean_share"),
    )
