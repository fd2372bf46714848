"""Pipeline progress tracking, persisted in small JSON state files."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import SparkSession

from txnlake.functions.timestamps import (
    calendar_day,
    format_iso_timestamp,
    get_current_utc_date,
)
from txnlake.sources.files import Folder

_MARKER_FILE = "processed_state.json"
_PENDING_DAYS_FILE = "pending_days.json"
_OPEN_WRITES_FILE = "open_writes.json"
_RAW_SIZES_FILE = "raw_sizes.json"


@dataclass(frozen=True)
class ProgressMarker:
    """The most recently processed ingest date. After a backfill, this isn't the maximum date."""

    last_processed_dt: str
    updated_at: str | None


@dataclass(frozen=True)
class ProgressStore:
    """Stores the progress marker, recovery state for interrupted runs, and raw input sizes."""

    spark: SparkSession
    path: str

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def marker(self) -> ProgressMarker | None:
        state = json.loads(self.folder.read_text(_MARKER_FILE) or "{}")
        if not isinstance(state, dict) or not state.get("last_processed_dt"):
            return None
        return ProgressMarker(state["last_processed_dt"], state.get("updated_at"))

    def mark(self, day: str, updated_at: datetime | None = None) -> None:
        """Record that all outputs for an ingest date have been written."""
        marker = ProgressMarker(calendar_day(day), format_iso_timestamp(updated_at))
        self.folder.write_text(_MARKER_FILE, json.dumps(asdict(marker)) + "\n")

    def choose_day(self, day: str | None = None) -> str:
        """Return `day`, falling back to the last processed date and then the current UTC date."""
        if day is None:
            marker = self.marker()
            day = marker.last_processed_dt if marker else get_current_utc_date()
        return calendar_day(day)

    def pending(self) -> list[str]:
        """Return ingest dates written but not yet included in the metrics, oldest write first."""
        return json.loads(self.folder.read_text(_PENDING_DAYS_FILE) or "[]")

    def add_pending(self, days: Sequence[str]) -> None:
        other_days = [day for day in self.pending() if day not in days]
        self.folder.write_text(_PENDING_DAYS_FILE, json.dumps([*other_days, *days]))

    def clear_pending(self) -> None:
        self.folder.write_text(_PENDING_DAYS_FILE, "[]")

    def open_writes(self) -> dict[str, str]:
        """Return the data fingerprint for each ingest date with an unfinished write."""
        return self._read(_OPEN_WRITES_FILE)

    def begin_writes(self, fingerprints: Mapping[str, str]) -> None:
        self._write(_OPEN_WRITES_FILE, self.open_writes() | dict(fingerprints))

    def end_writes(self, days: Sequence[str]) -> None:
        """Mark the writes for these dates as complete and add the dates to the pending list."""
        self.add_pending(days)
        fingerprints = self.open_writes().items()
        self._write(
            _OPEN_WRITES_FILE,
            {day: value for day, value in fingerprints if day not in days},
        )

    def raw_sizes(self) -> dict[str, int]:
        """Return each ingest date's raw zone size in bytes as of its last run."""
        return self._read(_RAW_SIZES_FILE)

    def note_raw_sizes(self, sizes: Mapping[str, int]) -> None:
        if sizes:
            self._write(_RAW_SIZES_FILE, self.raw_sizes() | dict(sizes))

    def stage_log(self, day: str) -> dict[str, dict]:
        """Return the per-stage results that the strict daily run recorded for a date."""
        return self._read(f"stages/{calendar_day(day)}.json")

    def note_stage(self, day: str, stage: str, result: dict) -> None:
        self._write(
            f"stages/{calendar_day(day)}.json", self.stage_log(day) | {stage: result}
        )

    def _read(self, path: str) -> dict:
        return json.loads(self.folder.read_text(path) or "{}")

    def _write(self, path: str, state: dict) -> None:
        self.folder.write_text(path, json.dumps(state) + "\n")
