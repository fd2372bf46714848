"""Buffered ingestion from the topic, flushing by record count or time, whichever comes first.

Spark has no count-based trigger, so the consumer polls frequently and buffers the records that
don't fill a file. There is one buffer per landing day, persisted in the raw zone's storage.
"""

import json
import threading
import time
from dataclasses import replace
from functools import cached_property

from pyspark import InheritableThread
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, floor, row_number, spark_partition_id

from txnlake.session import create_local_df
from txnlake.sources.raw_zone import RawZone
from txnlake.sources.tables import load, parse_partition_value, write_partitioned
from txnlake.sources.topic import Topic
from txnlake.streaming.landing import (
    LANDING_RENAME_RULES,
    STAGING_PARTITION_COLUMNS,
    log_rejected_payloads,
    route_messages,
)
from txnlake.streaming.runs import StreamRun

_POLL_SECONDS = 0.2
_STAGED_LINES_SCHEMA = "value string, dataset string, dt string, source string"


class BufferedConsumer:
    """Lands the same data as `land_stream`, exactly once, in files of at most `max_records` lines.

    A buffer is flushed as soon as it reaches `max_records`. A partial buffer is flushed when the
    run's interval has elapsed since its last flush or first record, or on shutdown. A batch can
    write any number of full files, so the limit never throttles ingestion.

    Use it as a context manager: entering starts the streaming query (`query`), and exiting stops it
    and flushes the remaining records. After a crash, the buffers are recovered on the next start.
    """

    def __init__(
        self,
        source: Topic | DataFrame,
        zone: RawZone,
        run: StreamRun,
        max_records: int = 500,
    ):
        if max_records < 1:
            raise ValueError(f"max_records must be positive, not {max_records}")
        self._source = source
        self._zone = zone
        self._run = run
        self._max_records = max_records
        self._lock = threading.Lock()
        self._stopping = threading.Event()
        # Commit marker: the active slot and last committed batch id. None until read from storage.
        self._receipt: dict | None = None
        # Flush deadline for each day that has buffered records.
        self._deadlines: dict[str, float] = {}
        self._timer_error: Exception | None = None

    def __enter__(self) -> "BufferedConsumer":
        poll_seconds = min(_POLL_SECONDS, self._run.interval_seconds)
        lines = route_messages(self._source, self._zone)
        self.query = replace(self._run, interval_seconds=poll_seconds).for_each_batch(
            lines, self._add
        )
        self._timer = InheritableThread(
            self._keep_time, session=self._zone.spark, daemon=True
        )
        self._timer.start()
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._stopping.set()
        self._timer.join()
        error = self._timer_error or self.query.exception()
        self.query.stop()
        if exc_type in (None, KeyboardInterrupt):
            if error:
                raise error
            self._flush(due_by=float("inf"))

    @cached_property
    def _staging(self) -> str:
        return f"_streams/{self._run.stream_id(self._zone.spark)}"

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._lock:
            self._settle()
            if batch_id > self._receipt["batch_id"]:
                self._step(batch_df, batch_id, time.monotonic())

    def _keep_time(self) -> None:
        try:
            while not self._stopping.wait(_POLL_SECONDS / 4) and self.query.isActive:
                self._flush(due_by=time.monotonic())
        except Exception as error:
            self._timer_error = error
            self.query.stop()

    def _flush(self, due_by: float) -> None:
        with self._lock:
            self._settle()
            if any(deadline <= due_by for deadline in self._deadlines.values()):
                empty_df = create_local_df(self._zone.spark, [], _STAGED_LINES_SCHEMA)
                self._step(empty_df, self._receipt["batch_id"], due_by)

    def _step(self, batch_df: DataFrame, batch_id: int, due_by: float) -> None:
        """Split the buffered and incoming lines into files to flush and new buffers.

        Both are written to the inactive slot, so a failure before the commit marker is written
        loses no data. After the commit, only idempotent file moves remain.
        """
        folder = self._zone.folder
        next_slot = 1 - self._receipt["slot"]
        due_days = [
            day for day, deadline in self._deadlines.items() if deadline <= due_by
        ]
        # Fill files within each task first, to avoid shuffling a high-volume day to a single task.
        by_task_df = batch_df.withColumn("task", spark_partition_id())
        by_task_df = by_task_df.withColumn("ready", self._fills_a_file("task")).drop(
            "task"
        )
        remaining_df = (
            by_task_df.filter("NOT ready").drop("ready").union(self._waiting())
        )
        is_due = col("dt").isin(due_days) | (col("dataset") != self._zone.dataset)
        write_partitioned(
            by_task_df.filter("ready").union(
                remaining_df.withColumn("ready", self._fills_a_file() | is_due)
            ),
            f"{folder.uri}/{self._staging}/slot-{next_slot}",
            ("ready", *STAGING_PARTITION_COLUMNS),
            "overwrite",
            "text",
            rebalance=False,
            partitionOverwriteMode="static",
            maxRecordsPerFile=str(self._max_records),
        )
        self._receipt = None
        commit_marker = {"slot": next_slot, "batch_id": batch_id}
        folder.write_text(f"{self._staging}/buffers.json", json.dumps(commit_marker))
        self._settle()

    def _fills_a_file(self, *extra_keys: str) -> Column:
        window = Window.partitionBy("dataset", "dt", *extra_keys)
        rows_in_full_files = (
            floor(count("*").over(window) / self._max_records) * self._max_records
        )
        return row_number().over(window.orderBy("value")) <= rows_in_full_files

    def _waiting(self) -> DataFrame:
        if not self._deadlines:
            return create_local_df(self._zone.spark, [], _STAGED_LINES_SCHEMA)
        slot_path = (
            f"{self._zone.folder.uri}/{self._staging}/slot-{self._receipt['slot']}"
        )
        return load(
            self._zone.spark, [f"{slot_path}/ready=false"], "text", _STAGED_LINES_SCHEMA
        )

    def _settle(self) -> None:
        """Apply a new commit: move its files into place and set new and flushed buffers' deadlines."""
        if self._receipt:
            return
        folder = self._zone.folder
        dataset = self._zone.dataset
        marker_json = folder.read_text(f"{self._staging}/buffers.json")
        commit_marker = (
            json.loads(marker_json) if marker_json else {"slot": 0, "batch_id": -1}
        )
        slot_path = f"{self._staging}/slot-{commit_marker['slot']}"
        written_folders = folder.move_in(
            f"{slot_path}/ready=true",
            len(STAGING_PARTITION_COLUMNS),
            LANDING_RENAME_RULES,
        )
        log_rejected_payloads(self._zone, written_folders)

        flushed_days = {
            parse_partition_value(name, "dt")
            for name in written_folders
            if name.startswith(f"{dataset}/")
        }
        active_deadlines = {
            day: deadline
            for day, deadline in self._deadlines.items()
            if day not in flushed_days
        }
        buffered_days = (
            parse_partition_value(name, "dt")
            for name in folder.glob(f"{slot_path}/ready=false/*/*")
        )
        next_deadline = time.monotonic() + self._run.interval_seconds
        self._deadlines = {
            day: active_deadlines.get(day, next_deadline) for day in buffered_days
        }
        self._receipt = commit_marker
