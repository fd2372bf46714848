"""Idempotent micro-batch sinks that are safe for Spark to replay after a failure."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnlake.session import collect_distinct_days, create_local_df
from txnlake.sources.files import Folder, RenameRules
from txnlake.sources.tables import Table, load, materialized, write_partitioned
from txnlake.streaming.runs import StreamRun

Transform = Callable[[DataFrame], DataFrame]


def append_exactly_once(
    batch_df: DataFrame,
    batch_id: int,
    run: StreamRun,
    folder: Folder,
    partition_by: Sequence[str],
    rename_rules: RenameRules = (),
    **options,
) -> set[str]:
    """Append a micro-batch's files to a folder exactly once, and return the subfolders written to.

    Spark's built-in file sink keeps a metadata log that hides other writers' files from readers.
    This sink instead stages the batch with `write_partitioned` and `options`, overwriting any
    failed attempt. It then records the batch id in a commit marker and moves the files into place
    using `rename_rules`. A replay that finds its commit marker only moves the remaining files.
    """
    staging_dir = f"_streams/{run.stream_id(batch_df.sparkSession)}"
    files_dir = f"{staging_dir}/files"
    marker_path = f"{staging_dir}/receipt.json"
    if json.loads(folder.read_text(marker_path) or "{}").get("batch_id") == batch_id:
        # Force evaluation, since Spark only commits state for a fully consumed batch.
        batch_df.write.save(format="noop", mode="append")
    else:
        options["partitionOverwriteMode"] = "static"
        write_partitioned(
            batch_df, f"{folder.uri}/{files_dir}", partition_by, "overwrite", **options
        )
        folder.write_text(marker_path, json.dumps({"batch_id": batch_id}))
    return folder.move_in(files_dir, len(partition_by), rename_rules)


def update_aggregates(
    changes_df: DataFrame,
    batch_id: int,
    run: StreamRun,
    table: Table,
    merge: Transform,
    finalize: Transform = lambda df: df,
) -> None:
    """Merge a micro-batch's changes into the aggregates, and rewrite the affected `dt` partitions.

    `merge` receives the changes with `changed` true and the existing aggregates with `changed`
    false, and returns the new aggregates with that flag. `finalize` converts them to table rows.

    The aggregates are stored under the checkpoint. Each day alternates between two slots, and a
    batch commits by writing a manifest of every day's active slot. It therefore reads and writes
    only the affected days, and a replay starts from intact aggregates even if the failure left the
    table inconsistent.
    """
    spark = table.spark
    folder = Folder(table.spark, f"{run.checkpoint}/aggregates")
    previous_manifest, current_manifest = (
        f"slots-{version % 2}.json" for version in (batch_id - 1, batch_id)
    )
    slots = json.loads(folder.read_text(previous_manifest)) if batch_id else {}
    schema = f"{changes_df.schema.toDDL()}, changed boolean, slot int"

    def read_aggregates(days: Sequence[str]) -> DataFrame:
        paths = [
            f"{folder.uri}/days/dt={day}/slot={slots[day]}"
            for day in days
            if day in slots
        ]
        if not paths:
            return create_local_df(spark, [], schema).drop("slot")
        return load(
            spark, paths, "parquet", schema, basePath=f"{folder.uri}/days"
        ).drop("slot")

    with materialized(changes_df.withColumn("changed", lit(True))) as updates_df:
        days = collect_distinct_days(updates_df, "dt")
        merged_df = merge(
            updates_df.unionByName(
                read_aggregates(days).withColumn("changed", lit(False))
            )
        )
        slots |= {day: 1 - slots.get(day, 1) for day in days}
        slot = col("dt").isin([day for day in days if slots[day]]).cast("int")
        state_df = merged_df.withColumn("slot", slot)
        write_partitioned(state_df, f"{folder.uri}/days", ["dt", "slot"], "overwrite")
    folder.write_text(current_manifest, json.dumps(slots))
    table.replace(finalize(read_aggregates(days)), dt=days)
