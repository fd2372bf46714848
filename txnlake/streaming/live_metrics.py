"""Daily metrics updated incrementally from the topic, counting each transaction once.

A duplicate with an earlier event time can arrive at any point and supersede the counted row. Each
batch's deduplicated rows are therefore recorded in an index, and the totals are updated by adding
the new rows and retracting those they supersede. A batch reads only the index pages that may
contain its superseded ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from txnlake.operators.cleaning import DEDUP_ORDER, with_event_day
from txnlake.operators.contracts import STANDARD_CONTRACT
from txnlake.operators.messages import decode_valid_messages
from txnlake.operators.metrics import finish, merge_totals, negate_totals, totals
from txnlake.schema import METRIC_KEYS
from txnlake.sources.tables import Table
from txnlake.streaming.ledger import TransactionIndex
from txnlake.streaming.runs import StreamRun
from txnlake.streaming.sinks import Transform, update_aggregates
from txnlake.streaming.winners import keep_first_updates


def metrics_stream(
    messages: DataFrame, metrics: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain a daily metrics table from each id's earliest row, if that row meets the contract."""
    deduped_df = keep_first_updates(decode_valid_messages(messages), DEDUP_ORDER)
    flagged_df = deduped_df.withColumn("counts", ~STANDARD_CONTRACT.broken())
    return _maintain_totals_table(flagged_df, METRIC_KEYS, finish, metrics, run)


def start_serving_stream(
    messages: DataFrame, processed_df: DataFrame, serving_table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain a table of daily totals over batch results and live rows not yet batch-processed.

    `processed_df` is the processed table read as a stream. For each id, its rows take precedence
    over the topic's, most recently written first. Batch results that complete while this job runs
    thus supersede the live rows, and the processed table is read once, not on every micro-batch.
    """
    live_df = decode_valid_messages(messages).selectExpr(
        "transaction_id", "true AS is_live", "0L AS age", *DEDUP_ORDER
    )
    stored_df = processed_df.selectExpr(
        "transaction_id",
        "false AS is_live",
        "-unix_micros(ingest_ts) AS age",
        *("event_ts", "amount", "item_count", "payment_method", "country"),
    )
    combined_df = live_df.unionByName(stored_df, allowMissingColumns=True)
    deduped_df = keep_first_updates(combined_df, ["is_live", "age", *DEDUP_ORDER])
    flagged_df = deduped_df.withColumn(
        "counts", ~(col("is_live") & STANDARD_CONTRACT.broken())
    )
    return _maintain_totals_table(
        flagged_df,
        [*METRIC_KEYS, "is_live"],
        _merge_batch_and_live_totals,
        serving_table,
        run,
    )


def _merge_batch_and_live_totals(partial_totals: DataFrame) -> DataFrame:
    batch_count = expr("sum(if(is_live, 0, txn_count)) AS batch_count")
    live_count = expr("sum(if(is_live, txn_count, 0)) AS live_count")
    return finish(merge_totals(partial_totals, METRIC_KEYS, batch_count, live_count))


def _maintain_totals_table(
    updates_df: DataFrame,
    keys: Sequence[str],
    finalize: Transform,
    table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Aggregate rows with `counts` true by `keys`, and keep `finalize` of the totals in `table`."""
    entries = with_event_day(updates_df).select(
        "transaction_id", *keys, "amount", "item_count", "counts", "displaces"
    )
    index = TransactionIndex(
        table.spark, f"{run.checkpoint}/ledger", entries.schema.toDDL()
    )

    def merge(partial_totals: DataFrame) -> DataFrame:
        # Keep a total that dropped to zero for one batch, so that its day partition is rewritten.
        active_totals = partial_totals.filter("changed OR txn_count > 0")
        return merge_totals(active_totals, keys, F.max("changed").alias("changed"))

    def finalize_non_empty(partial_totals: DataFrame) -> DataFrame:
        return finalize(partial_totals.filter("txn_count > 0"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        indexed_df = index.enter(batch_df, batch_id)
        added_df = indexed_df.filter("counts")
        retracted_df = index.last_before(
            indexed_df.filter("displaces"), batch_id
        ).filter("counts")
        changes_df = totals(added_df, keys).union(
            negate_totals(totals(retracted_df, keys))
        )
        update_aggregates(changes_df, batch_id, run, table, merge, finalize_non_empty)

    return run.for_each_batch(entries, process_batch)
