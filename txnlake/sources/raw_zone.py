"""Raw zone storage: JSON Lines under `<root>/<dataset>/dt=<ingest date>/source=<feed>/`."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from txnlake.errors import MissingInputError
from txnlake.functions.json_text import encode_object, is_blank
from txnlake.operators.records import parse_json_lenient
from txnlake.session import create_local_df
from txnlake.sources.files import Folder
from txnlake.sources.tables import load, write_partitioned

PARTITION_COLUMNS = ("dt", "source")
LINES_SCHEMA = "line_text string, ingest_dt string, source string, file_id string, block_start bigint"
# Directory levels between the root and a file: the dataset, then one per partition column.
PARTITION_DEPTH = 1 + len(PARTITION_COLUMNS)
# Rename the .txt output of Spark's text writer to the raw zone's .jsonl extension.
JSONL_RENAME_RULES = ((r"\.txt$", ".jsonl"),)
_STORED_SCHEMA = "value string, dt string, source string"
_SUFFIXES = (".jsonl", ".json")
_FILE_NAME_GLOB = "*{" + ",".join(_SUFFIXES) + "}"


@dataclass(frozen=True)
class RawZone:
    """The landing zone for all feeds. Supports concurrent batch and streaming writers."""

    spark: SparkSession
    root: str
    dataset: str = "transactions"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.dataset}"

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.root)

    def land(self, records_df: DataFrame) -> None:
        """Append transactions as JSON with all eight keys, partitioned by `ingest_dt` and `source`."""
        self.land_lines(
            records_df.select(encode_object().alias("line_text"), "ingest_dt", "source")
        )

    def land_lines(self, lines_df: DataFrame, rebalance: bool = True) -> None:
        """Append each `line_text` unchanged, partitioned by `ingest_dt` and `source`.

        Files are staged and then moved into place, because concurrent Spark appends to the same
        directory conflict. Readers first complete any in-progress or interrupted commits, so they
        see either all of the lines or none. Without `rebalance`, each task writes one file per
        partition directory.
        """
        output_df = lines_df.select("line_text", col("ingest_dt").alias("dt"), "source")
        with self.folder.landing(PARTITION_DEPTH, JSONL_RENAME_RULES) as staging_dir:
            path = f"{self.root}/{staging_dir}/{self.dataset}"
            write_partitioned(
                output_df,
                path,
                PARTITION_COLUMNS,
                file_format="text",
                rebalance=rebalance,
            )

    def finish_landings(self) -> None:
        """Complete any partially committed writes."""
        self.folder.finish_landings(PARTITION_DEPTH, JSONL_RENAME_RULES)

    def days(self) -> list[str]:
        """Return the sorted ingest dates that have data files."""
        self.finish_landings()
        partition_dirs = self.folder.glob(f"{self.dataset}/dt=*")
        return list(
            filter(self.has_day, (path.rpartition("=")[2] for path in partition_dirs))
        )

    def sizes(self, days: Collection[str]) -> dict[str, int]:
        """Return bytes per date with files. The zone is append-only, so growth means new lines."""
        partition_dirs = {
            day: f"{self.dataset}/dt={day}" for day in days if self.has_day(day)
        }
        return {day: self.folder.size(path) for day, path in partition_dirs.items()}

    def has_day(self, day: str) -> bool:
        return self.folder.has_file(_SUFFIXES, f"{self.dataset}/dt={day}")

    def lines(self, days: Collection[str] | None = None) -> DataFrame:
        """Read raw lines for the given ingest dates (default: all). Each given date must have files."""
        self.finish_landings()
        if days is None:
            if not self.folder.exists(self.dataset):
                return create_local_df(self.spark, [], LINES_SCHEMA)
            return read_lines(self.spark, [self.path], self.path)
        if missing_days := [day for day in days if not self.has_day(day)]:
            raise MissingInputError(
                f"{self.path} has no files for {', '.join(missing_days)}"
            )
        return read_lines(
            self.spark, [f"{self.path}/dt={day}" for day in set(days)], self.path
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read and parse records from every source for the given ingest dates (default: all)."""
        return parse_raw_lines(self.lines(days))

    def row_counts(self) -> DataFrame:
        """Count the non-blank lines per ingest date as `raw_rows`, without parsing them."""
        is_non_blank = ~is_blank(col("line_text"))
        return (
            self.lines()
            .groupBy("ingest_dt")
            .agg(count_if(is_non_blank).alias("raw_rows"))
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream parsed records from existing and newly arriving files."""
        self.folder.create(self.dataset)
        self.finish_landings()
        reader = self.spark.readStream
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        text_df = reader.load(
            self.path, "text", _STORED_SCHEMA, pathGlobFilter=_FILE_NAME_GLOB
        )
        return parse_raw_lines(_to_lines_schema(text_df))


def read_lines(spark: SparkSession, paths: Sequence[str], base_path: str) -> DataFrame:
    """Read lines from raw files or directories under the dataset directory `base_path`."""
    if not paths:
        raise MissingInputError("at least one path is needed to read raw lines")
    return _to_lines_schema(
        load(
            spark,
            paths,
            "text",
            _STORED_SCHEMA,
            basePath=base_path,
            pathGlobFilter=_FILE_NAME_GLOB,
        )
    )


def parse_raw_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line into the eight fields, all null if it isn't a single JSON object."""
    non_blank_df = lines_df.filter(~is_blank(col("line_text")))
    return parse_json_lenient(non_blank_df, "line_text", keep=["ingest_dt", "source"])


def _to_lines_schema(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "value AS line_text",
        "dt AS ingest_dt",
        "coalesce(source, '') AS source",
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block_start",
    )
