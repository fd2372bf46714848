"""NumPy helpers for ragged arrays: variable-length rows stored as a flat array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into bytes and row offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column (inverse of `flatten_bytes`). Offsets count elements, not bytes."""
    buffers = offsets.astype(np.int64) * data.itemsize, np.ascontiguousarray(data)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def build_struct_list_column(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an array-of-structs column from row offsets and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def flatten_struct_fields(column: pa.Array, *fields: str) -> list[np.ndarray]:
    """Flatten an array-of-structs column into row indices followed by the requested fields."""
    row_indices = lengths_to_row_indices(column.value_lengths().fill_null(0).to_numpy())
    structs = column.flatten()
    return [
        row_indices,
        *(structs.field(name).to_numpy(zero_copy_only=False) for name in fields),
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs in which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def iter_batch_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive row slices, ending each once its total length reaches `target_size`."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + target_size)), len(lengths)
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def compute_prefix_keys(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte prefix at each position as an integer that preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return per-row word counts, word hashes and word byte lengths."""
    is_word_byte = ~_IS_SPACE.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    lengths = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1 - starts
    prefix_keys = compute_prefix_keys(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (prefix_keys[positions] >> (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    extra_blocks = (lengths - 1) // 8
    word_idx = lengths_to_row_indices(extra_blocks)
    block_offsets = concat_ranges(1, extra_blocks) * 8
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
    )
    return np.diff(np.searchsorted(starts, offsets)), hashes, lengths
