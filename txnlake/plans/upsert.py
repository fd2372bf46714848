"""Maintain a current-state table with one row per transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from txnlake.operators.contracts import STANDARD_CONTRACT, Contract
from txnlake.operators.dedup import keep_latest
from txnlake.plans.process import DailyValidationResults, checked
from txnlake.session import collect_distinct_days, persisted
from txnlake.sources.tables import Table

MERGE_KEY = "transaction_id"


def initialize_current_table(target: Table, processed: DataFrame) -> None:
    """Initialize the table with the most recently written processed row for each transaction."""
    target.write(
        keep_latest(processed).withColumn("change_kind", lit("kept")), "overwrite"
    )


def upsert_days(
    target: Table,
    raw: DataFrame,
    days: Sequence[str],
    contract: Contract = STANDARD_CONTRACT,
) -> DailyValidationResults:
    """Upsert the cleaned rows of the given landing days, skipping days that fail validation."""
    with checked(raw, days, contract) as (clean_df, validation):
        if validation.passed:
            upsert(target, clean_df.filter(col("ingest_dt").isin(validation.passed)))
    return validation


def upsert(target: Table, source_df: DataFrame) -> None:
    """Upsert cleaned rows as "updated" or "inserted", keeping the latest landing day per key.

    This also holds across calls: a row merged from the same or a later day keeps its `change_kind`,
    and a row from a later day is not overwritten. Rows from the initial load can be overwritten by
    any landing day.

    Only keys and dates are shuffled to resolve the few keys that have multiple rows. Only the
    affected event-day partitions are rewritten, and Spark replaces them after it has finished
    reading them.
    """
    target_keys_df = target.read().selectExpr(
        MERGE_KEY,
        "date(dt) AS stored_on",
        "if(change_kind = 'kept', NULL, date(ingest_dt)) AS merged_from",
        "change_kind = 'inserted' AS was_inserted",
    )
    source_keys_df = source_df.selectExpr(MERGE_KEY, "date(ingest_dt) AS landed_on")
    all_keys_df = target_keys_df.unionByName(source_keys_df, allowMissingColumns=True)
    key_summary_df = all_keys_df.groupBy(MERGE_KEY).agg(
        count("*").alias("claims"),
        F.max("stored_on").cast("string").alias("stored_on"),
        F.max("landed_on").cast("string").alias("landed_on"),
        expr("coalesce(max(merged_from) > max(landed_on), false) AS is_outdated"),
        expr(
            "max(was_inserted) AND max(merged_from) = max(landed_on) AS is_inserted_again"
        ),
    )
    change_kind = expr(
        "if(stored_on IS NULL OR is_inserted_again, 'inserted', 'updated')"
    )
    with persisted(key_summary_df.filter("claims > 1")) as conflicts_df:
        replaced_keys_df = conflicts_df.filter("NOT is_outdated")
        old_partitions_df = replaced_keys_df.select("stored_on").dropna()
        days = collect_distinct_days(
            source_df.select("dt").union(old_partitions_df), "dt"
        )
        changed_df = (
            source_df.join(conflicts_df, MERGE_KEY, "left")
            .filter("landed_on IS NULL OR (landed_on = ingest_dt AND NOT is_outdated)")
            .withColumn("change_kind", change_kind)
        )
        unchanged_df = target.read(dt=days).join(
            replaced_keys_df, MERGE_KEY, "left_anti"
        )
        target.replace(
            unchanged_df.unionByName(changed_df.select(*target.columns)), dt=days
        )
