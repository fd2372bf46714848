"""Read file drops from storage."""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
)

from txnlake.errors import MissingInputError
from txnlake.functions.csv_text import UNCLOSED_QUOTE_PATTERN
from txnlake.functions.timestamps import calendar_day
from txnlake.session import create_local_df
from txnlake.sources.files import Folder

_FILE_CHUNK_SCHEMA = "file_id string, file_text string"


def read_drops(
    spark: SparkSession, path: str, ingest_dt: str, part_chars: int = 1 << 18
) -> DataFrame:
    """Recursively read the `*.csv` and `*.jsonl` files under `path` as deliveries for `ingest_dt`.

    Each directory is one drop, and paths serve as `file_id` and `drop_id`. No file has to fit in
    memory: JSONL is returned one line per row, and CSV in chunks of about `part_chars` characters,
    each with the header and complete records. Every file also gets one empty placeholder row, so
    that a drop containing only empty files can still be reported.
    """
    if not Folder(spark, path).has_file((".csv", ".jsonl")):
        raise MissingInputError(f"there are no delivered files at {path}")

    def read_lines(pattern: str) -> DataFrame:
        return spark.read.text(
            path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
        )

    # Normalize URIs: `inputFiles()` returns `file:///a`, while `_metadata.file_path` has `file:/a`.
    file_paths = (
        uri.replace(":///", ":/") for uri in read_lines("*.{csv,jsonl}").inputFiles()
    )
    chunks_df = (
        create_local_df(
            spark, ((file_path, "") for file_path in file_paths), _FILE_CHUNK_SCHEMA
        )
        .union(read_lines("*.jsonl").select("_metadata.file_path", "value"))
        .union(_split_csv_files(read_lines("*.csv"), part_chars))
    )
    return chunks_df.select(
        "file_id",
        regexp_replace("file_id", "/[^/]*+$", "").alias("drop_id"),
        lit(calendar_day(ingest_dt)).alias("ingest_dt"),
        substring_index("file_id", ".", -1).alias("file_format"),
        "file_text",
    )


def _split_csv_files(lines_df: DataFrame, part_chars: int) -> DataFrame:
    """Split CSV files into chunks at record boundaries.

    Whether a line break is inside quotes depends on all preceding text, so a single task scans each
    file to find the boundaries. The chunks are then rebalanced to parallelize the expensive parsing.
    """
    pattern = UNCLOSED_QUOTE_PATTERN

    # These functions are nested so they are serialized by value and executors don't need this package.
    def iter_chunks(file_lines: Iterator[str]) -> Iterator[str]:
        has_unclosed_quote = re.compile(pattern).fullmatch
        header = ""
        buffer = []
        buffered_chars = 0
        in_quotes = False
        for line in file_lines:
            if '"' in line:
                in_quotes = bool(has_unclosed_quote('"' * in_quotes + line))
            buffer.append(
                f"{line}\n" if in_quotes or header or line.strip("\r") else ""
            )
            buffered_chars += len(buffer[-1])
            if not in_quotes and buffered_chars >= (part_chars if header else 1):
                yield header + "".join(buffer)
                header = header or "".join(buffer)
                buffer = []
                buffered_chars = 0
        yield header + "".join(buffer).removesuffix("\n") if buffer else ""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            [column.to_numpy(False) for column in batch.columns] for batch in batches
        )
        rows = (row for columns in batch_columns for row in zip(*columns))
        for file_id, file_rows in groupby(rows, itemgetter(0)):
            for chunk in iter_chunks(map(itemgetter(1), file_rows)):
                yield pa.record_batch({"file_id": [file_id], "file_text": [chunk]})

    indexed_df = lines_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        "value",
    )
    sorted_df = indexed_df.repartition("file_id").sortWithinPartitions(
        "file_id", "block", "position"
    )
    return (
        sorted_df.select("file_id", "value")
        .mapInArrow(chunk_partition, _FILE_CHUNK_SCHEMA)
        .hint("rebalance")
    )
