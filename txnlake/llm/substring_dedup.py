"""Removes every long byte string that occurred earlier in the corpus, using suffix arrays.

A single task can't sort the suffixes of a whole corpus, so the corpus is partitioned by content. The
*anchor* of a window of `min_bytes` bytes is its minimizer: the short substring with the lowest hash.
Equal windows have equal anchors. Adjacent windows usually share one and are grouped into a *segment*:

1. Anchors are counted. A segment whose anchor occurs once has no duplicates and isn't shuffled.
2. The other segments are shuffled by anchor. A task builds the suffix array of each block of them,
   and finds duplicate windows as adjacent suffixes with a long common prefix.
3. The segments of a skewed anchor would overload their task, so they are salted into *shards*.
   A window with an earlier occurrence in its shard is resolved there. Only the others go through the
   same steps again, with longer, more selective anchors. Each pass deduplicates identical pieces,
   which reduces the skew that longer anchors can't split.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from txnlake.llm import arrays, documents
from txnlake.llm.scratch import CheckpointFn, materialize_result, scratch
from txnlake.llm.suffix_array import compute_lcp_array, build_suffix_array
from txnlake.llm.tasks import add_columns, map_batches, map_blocks

# A piece is a document or a segment of one; `origin` is its byte offset in the document.
_LOCATION_COLUMNS = [*documents.KEY_COLUMNS, "origin"]
_LOCATION_SCHEMA = "doc_id long, variant long, origin long"
_SEGMENT_ARRAY_TYPE = "array<struct<anchor: long, start: int, length: int, hits: int>>"

_HASH_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 18
_MAX_SEGMENT_WINDOWS = 256
_POSITION_MASK = np.uint64((1 << 24) - 1)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    crowded_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings are compared on the
    input's UTF-8 bytes, may overlap, and never cross documents. Adds `removed`, the merged removed
    spans as byte offsets `(start, end)`, and `kept`, the remaining bytes. With `whole_characters`,
    spans are extended to character boundaries so that `kept` is valid UTF-8. Skewed anchors are
    split into shards of about `crowded_bytes`, which doesn't affect the result.

    Null, empty and short texts have nothing removed. Duplicate rows count as one document and get
    the same result. Different texts with the same id are ordered by hash. Rows with a null id are
    excluded from matching.
    """
    if not 1 <= min_bytes <= _HASH_BATCH_SIZE:
        raise ValueError(
            f"min_bytes must be from 1 to {_HASH_BATCH_SIZE}, not {min_bytes}"
        )
    with scratch(docs.sparkSession) as checkpoint:
        spans = reduce(
            DataFrame.union,
            _find_duplicate_spans(docs, min_bytes, crowded_bytes, checkpoint),
        )
        removed = collect_list(struct("start", "end")).alias("removed")
        spans_by_doc = materialize_result(
            spans.groupBy(*documents.KEY_COLUMNS).agg(removed), "repeats"
        )
    return add_columns(
        documents.join_on_document_key(docs, spans_by_doc, "removed"),
        partial(_remove_spans, whole_characters=whole_characters),
        "removed array<struct<start: long, end: long>>, kept binary",
        col("text").cast("binary"),
        col("removed"),
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, crowded_bytes: int, checkpoint: CheckpointFn
) -> Iterator[DataFrame]:
    """Yield DataFrames of `(doc_id, variant, start, end)` that together cover all duplicate windows."""
    pieces = (
        documents.select_keyed_texts(docs)
        .filter(octet_length("text") >= window)
        .withColumns(
            {"origin": lit(0).cast("long"), "bytes": col("text").cast("binary")}
        )
        .select(*_LOCATION_COLUMNS, "bytes")
    )
    # Once the anchor is the whole window, only exact duplicates cause skew; one more pass resolves them.
    passes = [
        (size, crowded_bytes) for size in (window // 4, window * 2 // 3, window) if size
    ]
    for anchor_bytes, max_shard_bytes in [*passes, (window, float("inf"))]:
        copies = _find_duplicate_pieces(pieces, checkpoint)
        yield copies.withColumnRenamed("origin", "start")
        segments = _shared_segments(pieces, copies, window, anchor_bytes, checkpoint)
        classified = checkpoint(
            map_blocks(
                _shard_by_anchor(segments, max_shard_bytes),
                partial(_classify_windows, window=window),
                f"{_LOCATION_SCHEMA}, end long, repeated boolean, bytes binary",
                sized_by="bytes",
                block_bytes=_SORT_BATCH_SIZE,
                together="shard",
            )
        )
        yield classified.filter("repeated").select(
            *_LOCATION_COLUMNS, "end"
        ).withColumnRenamed("origin", "start")
        unresolved = classified.filter(~col("repeated")).select(
            *_LOCATION_COLUMNS, "bytes"
        )
        if unresolved.isEmpty():
            return
        pieces = checkpoint(unresolved)


def _find_duplicate_pieces(pieces: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return the location and end offset of each piece that duplicates an earlier one."""
    end = (col("origin") + F.length("bytes")).alias("end")
    digests = checkpoint(
        pieces.select(
            *_LOCATION_COLUMNS, end, unhex(sha2("bytes", 256)).alias("digest")
        )
    )
    first_occurrences = checkpoint(
        digests.groupBy("digest")
        .agg(
            F.min(struct(*_LOCATION_COLUMNS)).alias("first"), count("*").alias("pieces")
        )
        .filter(col("pieces") > 1)
    )
    duplicates = digests.join(first_occurrences, "digest").filter(
        struct(*_LOCATION_COLUMNS) > col("first")
    )
    return checkpoint(duplicates.select(*_LOCATION_COLUMNS, "end"))


def _shared_segments(
    pieces: DataFrame,
    copies: DataFrame,
    window: int,
    anchor_bytes: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with the anchor's total bytes as `load`."""
    find_segments = partial(_find_segments, window=window, anchor_bytes=anchor_bytes)
    segmented = map_blocks(
        pieces,
        find_segments,
        f"{_LOCATION_SCHEMA}, segments {_SEGMENT_ARRAY_TYPE}",
        "bytes",
    )
    segments = checkpoint(
        segmented.join(copies, _LOCATION_COLUMNS, "left_anti")
    ).select(*_LOCATION_COLUMNS, inline("segments"))
    shared_anchors = checkpoint(
        segments.groupBy("anchor")
        .agg(F.sum("hits").alias("hits"), F.sum("length").alias("load"))
        .filter(col("hits") > 1)
        .drop("hits")
    )
    candidates = checkpoint(
        segments.join(shared_anchors.hint("shuffle_hash"), "anchor")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(collect_set(struct("start", "length", "anchor", "load")).alias("segments"))
        .withColumn("segments", sort_array("segments"))
    )
    segmented = pieces.join(candidates.hint("shuffle_hash"), _LOCATION_COLUMNS)
    schema = f"{_LOCATION_SCHEMA}, anchor long, load long, bytes binary"
    return checkpoint(map_batches(segmented, _extract_segments, schema))


def _shard_by_anchor(segments: DataFrame, max_shard_bytes: float) -> DataFrame:
    """Repartition segments into one `shard` per anchor, salting skewed (`crowded`) anchors into several."""
    is_skewed = col("load") > max_shard_bytes
    salt = pmod(
        xxhash64(*_LOCATION_COLUMNS), ceil(col("load") / max(max_shard_bytes, 1))
    )
    shard = when(is_skewed, xxhash64("anchor", salt)).otherwise(col("anchor"))
    # Segments of duplicate rows share a location, so salting can't spread them. Deduplicate them instead.
    return (
        segments.filter(~is_skewed)
        .union(segments.filter(is_skewed).distinct())
        .select(
            *_LOCATION_COLUMNS,
            shard.alias("shard"),
            is_skewed.alias("crowded"),
            "bytes",
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
    )


def _find_segments(block: pa.RecordBatch, window: int, anchor_bytes: int) -> list:
    """List each piece's segments. `hits` counts the occurrences of the anchor within a segment."""
    data, offsets = arrays.flatten_bytes(block["bytes"])
    change_points, anchors = [], []
    for batch_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        positions, anchor = _find_anchors(
            data[batch_start:][: _HASH_BATCH_SIZE + window - 1], window, anchor_bytes
        )
        change_points.append(batch_start + positions)
        anchors.append(anchor)
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    past_last_window = offsets[1:] - window + 1
    starts = np.sort(np.concatenate([change_points, offsets[:-1], past_last_window]))
    window_counts = np.diff(starts, append=len(data))
    piece_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (window_counts > 0) & (starts < past_last_window[piece_idx])
    starts = starts[is_valid]
    window_counts = window_counts[is_valid]
    piece_idx = piece_idx[is_valid]
    anchor = anchors[np.searchsorted(change_points, starts, "right") - 1]

    # Periodic text repeats the same anchor. Merge those windows, up to the maximum segment size.
    run_starts, hits = arrays.find_runs(piece_idx, anchor)
    window_counts = np.add.reduceat(window_counts, run_starts)
    segment_counts = -(-window_counts // _MAX_SEGMENT_WINDOWS)
    run_idx = arrays.lengths_to_row_indices(segment_counts)
    offset_in_run = arrays.concat_ranges(0, segment_counts) * _MAX_SEGMENT_WINDOWS
    first_idx = run_starts[run_idx]
    segments = arrays.build_struct_list_column(
        np.searchsorted(piece_idx[first_idx], np.arange(len(offsets))),
        anchor=anchor[first_idx].view(np.int64),
        start=starts[first_idx] + offset_in_run - offsets[piece_idx[first_idx]],
        length=np.minimum(window_counts[run_idx] - offset_in_run, _MAX_SEGMENT_WINDOWS)
        + window
        - 1,
        hits=hits[run_idx],
    )
    return [*block.select(_LOCATION_COLUMNS).columns, segments]


def _find_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and each new anchor's hash."""
    covered = min(anchor_bytes, 8)
    hashes = arrays.compute_prefix_keys(data)[: len(data) - covered + 1] >> np.uint64(
        64 - 8 * covered
    )
    hashes = arrays.mix64(hashes)
    while covered < anchor_bytes:
        step = min(covered, anchor_bytes - covered)
        hashes = arrays.mix64(hashes[:-step] * arrays.GOLDEN_GAMMA + hashes[step:])
        covered = covered + step
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    while covered < window:
        step = min(covered - anchor_bytes + 1, window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    change_points = arrays.find_runs(minimizers)[0]
    return change_points, hashes[minimizers[change_points] & _POSITION_MASK]


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        fields = arrays.flatten_struct_fields(
            batch["segments"], "length", "start", "anchor", "load"
        )
        for batch_slice in arrays.iter_batch_slices(fields[1], _SORT_BATCH_SIZE):
            piece_idx, length, start, anchor, load = (
                field[batch_slice] for field in fields
            )
            doc_id, variant, origin = (
                batch[name].to_numpy()[piece_idx] for name in _LOCATION_COLUMNS
            )
            segment_data = data[
                arrays.concat_ranges(offsets[piece_idx] + start, length)
            ]
            content = arrays.build_binary_column(
                segment_data, arrays.lengths_to_offsets(length)
            )
            yield [doc_id, variant, origin + start, anchor, load, content]


def _classify_windows(block: pa.RecordBatch, window: int) -> list:
    """Return the spans of a block's segments that are covered by duplicates of earlier windows.

    These are flagged `repeated`. The other windows of a skewed anchor may have an earlier occurrence
    in another shard, so their spans are returned too, with their bytes.
    """
    data, offsets = arrays.flatten_bytes(block["bytes"])
    doc_id, variant, origin = (block[name].to_numpy() for name in _LOCATION_COLUMNS)
    lengths = np.diff(offsets)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[arrays.concat_ranges(offsets[:-1], lengths - window + 1)] = True

    suffixes = build_suffix_array(data, window)
    suffixes = suffixes[is_window_start[suffixes]]
    run_starts, run_lengths = arrays.find_runs(
        np.cumsum(compute_lcp_array(data, suffixes, window) < window)
    )

    doc_order = np.lexsort((variant, doc_id))
    doc_rank = np.empty(len(block), np.int64)
    doc_rank[doc_order] = arrays.lengths_to_row_indices(
        arrays.find_runs(doc_id[doc_order], variant[doc_order])[1]
    )
    byte_to_segment = arrays.lengths_to_row_indices(lengths)
    doc_offset_delta = origin - offsets[:-1]
    location_keys = ((doc_rank << 32) + doc_offset_delta)[
        byte_to_segment[suffixes]
    ] + suffixes
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = location_keys > np.minimum.reduceat(
        location_keys, run_starts
    ).repeat(run_lengths)

    is_skewed = block["crowded"].to_numpy(zero_copy_only=False).repeat(lengths)
    positions = np.flatnonzero(is_duplicate | (is_window_start & is_skewed))
    run_starts, window_counts = arrays.find_runs(
        positions - np.arange(len(positions)),
        byte_to_segment[positions],
        is_duplicate[positions],
    )
    positions = positions[run_starts]
    span_lengths = window_counts + window - 1
    segment_idx = byte_to_segment[positions]
    repeated = is_duplicate[positions]
    start = positions + doc_offset_delta[segment_idx]
    content_lengths = np.where(repeated, 0, span_lengths)
    content = arrays.build_binary_column(
        data[arrays.concat_ranges(positions, content_lengths)],
        arrays.lengths_to_offsets(content_lengths),
    )
    return [
        doc_id[segment_idx],
        variant[segment_idx],
        start,
        start + span_lengths,
        repeated,
        content,
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> list:
    """Merge each text's overlapping or adjacent spans and remove their bytes."""
    data, offsets = arrays.flatten_bytes(texts)
    row_idx, start, end = arrays.flatten_struct_fields(spans, "start", "end")
    start = start + offsets[row_idx]
    end = end + offsets[row_idx]
    if whole_characters:
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            start = start - is_continuation[start]
            end = end + is_continuation[end]

    order = np.argsort(start)
    row_idx = row_idx[order]
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    run_starts, run_lengths = arrays.find_runs(
        row_idx, np.cumsum(start > np.roll(max_end, 1))
    )
    row_idx = row_idx[run_starts]
    start = start[run_starts]
    end = max_end[run_starts + run_lengths - 1]

    interval_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    return [
        arrays.build_struct_list_column(
            span_offsets, start=start - offsets[row_idx], end=end - offsets[row_idx]
        ),
        arrays.build_binary_column(
            data[keep_mask],
            offsets - arrays.lengths_to_offsets(end - start)[span_offsets],
        ),
    ]
