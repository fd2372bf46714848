"""Drops boilerplate lines shared by many documents, such as menus, licences and footers.

Most lines are unique and do not need to be shuffled. All line hashes first pass through two Bloom
filters, "seen once" and "seen twice". Every duplicate line is guaranteed to be in the second. Only
the candidates that match it are shuffled, to count them exactly by SHA-256 digest and to choose
the document that retains them.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
)

from txnlake.llm import arrays, documents
from txnlake.llm.scratch import materialize_result, scratch
from txnlake.llm.tasks import map_batches, map_blocks

_LINE_DIGEST_SCHEMA = "doc_id long, variant long, line_no int, digest binary"
_FILTER_SLICE_SCHEMA = "start long, once binary, twice binary"

# Each line sets four bits in one 64-bit word. At 16 bits per line, false positives are under 1%.
_BLOOM_BITS_PER_KEY = 4
_LINES_PER_FILTER_WORD = 4
_WORDS_PER_SLICE = 1 << 13
_LINES_PER_BUILD_TASK = 1 << 25
_MIN_BUILD_TASKS = 4


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep_in: str = "first",
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop lines whose key occurs in at least `min_documents` documents from all but one of them.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; keys shorter than `min_chars` code points are ignored. `keep_in` is "first" or
    "last": the smallest or largest `doc_id` containing a key retains all its lines with that key.
    Adds `n_lines`, `dropped_lines` (zero-based line numbers) and `kept_text`.

    The Bloom filter is broadcast and uses two bytes per line, capped at `max_filter_bytes`. Past
    the cap, false positives increase, which shuffles more digests but does not affect the result.

    A null or empty text is treated as one empty line. Rows with the same id count as one document.
    Rows with a null id are not counted and keep all their lines.
    """
    if min_documents < 2 or keep_in not in ("first", "last"):
        raise ValueError(
            "min_documents must be at least 2, and keep_in 'first' or 'last'"
        )
    spark = docs.sparkSession
    with scratch(spark) as checkpoint:
        hash_block = partial(_hash_lines, min_chars=min_chars)
        lines = checkpoint(
            map_blocks(
                documents.select_keyed_texts(docs), hash_block, _LINE_DIGEST_SCHEMA
            )
        )
        bloom_filter = spark.sparkContext.broadcast(
            build_duplicate_bloom_filter(lines, max_filter_bytes)
        )
        candidates = checkpoint(filter_candidate_duplicates(lines, bloom_filter))
        bloom_filter.unpersist()

        canonical_doc_id = (F.min if keep_in == "first" else F.max)("doc_id").alias(
            "keeper"
        )
        common_lines = checkpoint(
            candidates.select("digest", "doc_id")
            .distinct()
            .groupBy("digest")
            .agg(canonical_doc_id, count("*").alias("documents"))
            .filter(col("documents") >= min_documents)
        )
        lines_to_drop = materialize_result(
            candidates.join(common_lines, "digest")
            .filter(col("doc_id") != col("keeper"))
            .groupBy(*documents.KEY_COLUMNS)
            .agg(sort_array(collect_set("line_no")).alias("dropped_lines")),
            "common-lines",
        )

    # `kept_text` temporarily holds all lines, so each text is split once rather than once per line.
    all_lines = col("kept_text")
    dropped_indices = col("dropped_lines")
    kept_indices = array_except(sequence(lit(0), size(all_lines) - 1), dropped_indices)
    kept_text = array_join(
        transform(kept_indices, lambda index: all_lines[index]), "\n"
    )
    return (
        documents.join_on_document_key(docs, lines_to_drop, "dropped_lines")
        .withColumn(
            "dropped_lines", coalesce(dropped_indices, array().cast("array<int>"))
        )
        .withColumn("kept_text", split(documents.text(), "\n"))
        .withColumns({"n_lines": size(all_lines).cast("long"), "kept_text": kept_text})
    )


def build_duplicate_bloom_filter(lines: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter containing every duplicate `digest`, as an array of 64-bit words.

    A few tasks each build a pair of filters from their partition; the pairs are merged by slice.
    """
    n_lines = lines.count()
    words = max(1, min(n_lines // _LINES_PER_FILTER_WORD, max_bytes // 8))
    digests = lines.select("digest").coalesce(
        max(_MIN_BUILD_TASKS, n_lines // _LINES_PER_BUILD_TASK)
    )
    slices = map_batches(
        digests, partial(_build_partial_filters, words=words), _FILTER_SLICE_SCHEMA
    )
    merged = map_batches(
        slices.repartition("start"), _merge_filters, _FILTER_SLICE_SCHEMA
    )
    rows = sorted(merged.select("start", "twice").collect())
    return np.frombuffer(
        b"".join(row.twice for row in rows).ljust(words * 8, b"\0"), np.uint64
    )


def filter_candidate_duplicates(lines: DataFrame, bloom_filter: Broadcast) -> DataFrame:
    """Keep rows whose `digest` matches the broadcast result of `build_duplicate_bloom_filter`."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            word_idx, masks = _compute_bloom_bits(
                batch["digest"], len(bloom_filter.value)
            )
            yield batch.filter((bloom_filter.value[word_idx] & masks) == masks).columns

    return map_batches(lines, filter_batches, lines.schema.toDDL())


def _hash_lines(block: pa.RecordBatch, min_chars: int) -> list:
    lines = pc.split_pattern(block["text"], "\n")
    line_counts = lines.value_lengths().to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    is_eligible = pc.utf8_length(keys).to_numpy() >= min_chars
    keys = (
        keys.filter(is_eligible).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    doc_keys = block.select(documents.KEY_COLUMNS).take(
        arrays.lengths_to_row_indices(line_counts)[is_eligible]
    )
    line_numbers = arrays.concat_ranges(0, line_counts)[is_eligible]
    return [*doc_keys.columns, line_numbers, [sha256(key).digest() for key in keys]]


def _compute_bloom_bits(digests: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bitmask for each digest."""
    digest_bytes = arrays.flatten_bytes(digests)[0].reshape(-1, sha256().digest_size)
    word_idx = digest_bytes[:, :8].copy().view("<u8").ravel() % np.uint64(words)
    bits = np.uint64(1) << (digest_bytes[:, 8 : 8 + _BLOOM_BITS_PER_KEY] % 64)
    return word_idx, np.bitwise_or.reduce(bits, axis=1)


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[list]:
    seen_once = np.zeros(words, np.uint64)
    seen_twice = np.zeros(words, np.uint64)
    for batch in batches:
        word_idx, masks = _compute_bloom_bits(batch["digest"], words)
        order = np.lexsort((masks, word_idx))
        run_starts, run_lengths = arrays.find_runs(word_idx[order], masks[order])
        word_idx = word_idx[order[run_starts]]
        masks = masks[order[run_starts]]
        is_duplicate = (run_lengths > 1) | ((seen_once[word_idx] & masks) == masks)
        np.bitwise_or.at(seen_twice, word_idx[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(seen_once, word_idx, masks)
    for start in range(0, words, _WORDS_PER_SLICE):
        word_slice = slice(start, start + _WORDS_PER_SLICE)
        yield [
            [start],
            [seen_once[word_slice].tobytes()],
            [seen_twice[word_slice].tobytes()],
        ]


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Merge partial filters by slice. Bits seen once in two partitions count as seen twice."""
    merged = {}
    for batch in batches:
        for start, *buffers in zip(*batch.to_pydict().values()):
            new_once, new_twice = (
                np.frombuffer(buffer, np.uint64) for buffer in buffers
            )
            seen_once, seen_twice = merged.get(start, (0, 0))
            merged[start] = seen_once | new_once, seen_twice | new_twice | (
                seen_once & new_once
            )
    for start, (seen_once, seen_twice) in merged.items():
        yield [[start], [seen_once.tobytes()], [seen_twice.tobytes()]]
