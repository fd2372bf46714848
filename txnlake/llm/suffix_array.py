"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for a block of bytes within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from txnlake.llm import arrays


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first `depth` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. Within each
    first-byte bucket they follow the L-type suffixes, which are placed by induced sorting: an
    ascending scan of the buckets visits each L-type suffix's successor before the suffix itself.
    """
    run_starts, run_lengths = arrays.find_runs(data)
    run_bytes = data[run_starts]
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    s_suffixes = _sort_suffixes_by_prefix(data, np.flatnonzero(is_s_type), depth)

    bucket_offsets = arrays.lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[arrays.concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = (
        s_suffixes
    )
    bucket_heads = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[arrays.concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    offset_in_run = arrays.concat_ranges(0, run_lengths)
    append_to_buckets(np.array([len(data) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        # The front of the bucket now holds the last suffix of each L-type run of this byte. The
        # earlier suffixes of those runs follow in the same order, one position back at a time.
        run_ends = suffix_array[bucket_offsets[byte] : bucket_heads[byte]]
        run_ends = run_ends[offset_in_run[run_ends] > 0]
        if len(run_ends):
            steps = arrays.concat_ranges(1, offset_in_run[run_ends])
            append_to_buckets(
                (run_ends.repeat(offset_in_run[run_ends]) - steps)[
                    steps.argsort(kind="stable")
                ]
            )
        predecessors = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        append_to_buckets(
            predecessors[(data[predecessors] > byte) & (predecessors >= 0)]
        )
    return suffix_array


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one, up to `depth`; 0 for the first."""
    prefixes = _extract_prefixes(data, suffixes, depth)
    mismatches = np.ones((len(suffixes), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    min_lengths = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(mismatches.argmax(axis=1), min_lengths)


def _sort_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by prefix, presorting on an 8-byte integer key to speed up the string sort."""
    suffixes = suffixes[
        np.argsort(arrays.compute_prefix_keys(data)[suffixes].astype(np.uint64))
    ]
    prefixes = _extract_prefixes(data, suffixes, depth).view(f"S{depth}").ravel()
    return suffixes[np.argsort(prefixes, kind="stable")]


def _extract_prefixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )[suffixes]
