"""Word shingle bags and their BagMinHash signatures (Ertl, 2018) for a batch of documents.

A shingle's weight is its count. Each weight level (1, 2, 3, ...) of each shingle has a unit-rate
Poisson process, seeded only by the shingle and level, whose points map to random signature slots.
Each slot keeps the earliest point among the levels present in the bag. Two bags match in a slot if
and only if the earliest point across both comes from a shared level, which happens with probability
equal to their weighted Jaccard similarity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnlake.llm import arrays
from txnlake.llm.arrays import GOLDEN_GAMMA, mix64

# Indices of the independent random draws derived from each Poisson process's seed.
_WAIT, _COIN, _LOWER_HALF, _UPPER_HALF, _FIRST_POINT = range(1, 6)
_POINT_BATCH_SIZE = 1 << 18


class ShingleBags(NamedTuple):
    """The distinct shingles of each document and their counts, ordered by row."""

    row: np.ndarray
    shingle: np.ndarray
    count: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the total shingle count of each document."""
        return np.bincount(self.row, self.count).astype(np.int64)


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count the lowercased `width`-word shingles per text. Shorter or empty texts yield one shingle."""
    word_counts, word_hashes, _ = arrays.split_words(
        *arrays.flatten_bytes(pc.utf8_lower(texts))
    )
    word_offsets = arrays.lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(word_offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(word_offsets[:-1], word_counts)] = word_hashes
    hashes = np.ones(word_offsets[-1], np.uint64)
    for i in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[i : i + len(hashes)]

    sizes = np.diff(word_offsets) - width + 1
    shingles = mix64(hashes[arrays.concat_ranges(word_offsets[:-1], sizes)])
    offsets = arrays.lengths_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    row_indices = arrays.lengths_to_row_indices(sizes)
    run_starts, run_lengths = arrays.find_runs(row_indices, shingles)
    return ShingleBags(row_indices[run_starts], shingles[run_starts], run_lengths)


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute each bag's signature: a 32-bit hash of the earliest point in each slot."""
    expected_points = num_slots * (np.log(num_slots) + 3)
    weights = bags.weights()
    signatures = np.empty((len(weights), num_slots), np.uint32)
    for row_slice in arrays.iter_batch_slices(
        np.full(len(weights), int(expected_points)), _POINT_BATCH_SIZE
    ):
        start, end = np.searchsorted(bags.row, [row_slice.start, row_slice.stop])
        batch = ShingleBags(*(column[start:end] for column in bags))
        batch = batch._replace(row=batch.row - row_slice.start)
        signatures[row_slice] = _find_earliest_points(
            batch, expected_points / weights[row_slice], num_slots
        )
    return signatures


def _find_earliest_points(
    bags: ShingleBags, horizon: np.ndarray, num_slots: int
) -> np.ndarray:
    """Find each slot's earliest point, doubling the time horizon for bags with unfilled slots."""
    unfilled = np.iinfo(np.uint64).max
    earliest = np.full((len(horizon), num_slots), unfilled, np.uint64)
    while len(bags.row):
        for row, time, point in _iter_points(
            *_generate_first_points(bags, horizon), horizon
        ):
            slot = (
                (point >> np.uint64(32)) * np.uint64(num_slots) >> np.uint64(32)
            ).view(np.int64)
            # Positive floats sort like their bit patterns, so one minimum selects both time and hash.
            time_bits = time.astype(np.float32).view(np.uint32).astype(
                np.uint64
            ) << np.uint64(32)
            np.minimum.at(
                earliest.ravel(),
                row * num_slots + slot,
                time_bits | point.astype(np.uint32),
            )
        needs_retry = (earliest == unfilled).any(axis=1)[bags.row]
        bags, horizon = (
            ShingleBags(*(column[needs_retry] for column in bags)),
            horizon * 2,
        )
    return earliest.astype(np.uint32)


def _generate_first_points(bags: ShingleBags, horizon: np.ndarray) -> list[np.ndarray]:
    """Return the row, seed and first arrival time of each level with a point before the horizon.

    Weight levels are grouped into ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, each modelled as
    one process with their combined rate. When a range is split, a random bit assigns its point to
    one half, and the other half adds an exponential waiting time. Ranges beyond the shingle's
    weight or the horizon are pruned.
    """
    range_counts = np.frexp(bags.count - 1)[1] + 1
    shingle_idx, range_idx = arrays.lengths_to_row_indices(
        range_counts
    ), arrays.concat_ranges(0, range_counts)
    low = (1 << range_idx) >> 1
    size = np.maximum(low, 1)
    seed = mix64(bags.shingle[shingle_idx] + range_idx.astype(np.uint64))
    time = _bits_to_exponential(_draw_random_bits(seed, _WAIT)) / size
    first_points = []
    while len(shingle_idx):
        row = bags.row[shingle_idx]
        is_active = (time < horizon[row]) & (low < bags.count[shingle_idx])
        leaf_idx, split_idx = np.flatnonzero(is_active & (size == 1)), np.flatnonzero(
            is_active & (size > 1)
        )
        first_points.append((row[leaf_idx], seed[leaf_idx], time[leaf_idx]))
        shingle_idx, low, size, seed, time = (
            column[split_idx] for column in (shingle_idx, low, size, seed, time)
        )

        in_upper = _draw_random_bits(seed, _COIN) >> np.uint64(63) == 1
        seed = np.concatenate(
            [_draw_random_bits(seed, _LOWER_HALF), _draw_random_bits(seed, _UPPER_HALF)]
        )
        low = np.concatenate([low, low + size // 2])
        shingle_idx, size, time = (
            np.tile(shingle_idx, 2),
            np.tile(size // 2, 2),
            np.tile(time, 2),
        )
        time += (
            np.concatenate([in_upper, ~in_upper])
            * _bits_to_exponential(_draw_random_bits(seed, _WAIT))
            / size
        )
    return [np.concatenate(parts) for parts in zip(*first_points)]


def _iter_points(
    row: np.ndarray, seed: np.ndarray, time: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row, time and random bits of all points before the horizon, in growing steps."""
    yield row, time, _draw_random_bits(seed, _FIRST_POINT)
    num_drawn = 1
    while len(row):
        step = 1 + num_drawn // 3
        draw_indices = np.arange(
            num_drawn, num_drawn + step, dtype=np.uint64
        ) + np.uint64(_FIRST_POINT)
        points = mix64(draw_indices[:, None] * GOLDEN_GAMMA + seed)
        times = time + np.cumsum(_bits_to_exponential(mix64(points)), axis=0)
        within_horizon = times < horizon[row]
        point_idx = np.flatnonzero(within_horizon)
        active_idx = np.flatnonzero(within_horizon[-1])
        yield np.tile(row, step)[point_idx], times.ravel()[point_idx], points.ravel()[
            point_idx
        ]
        row = row[active_idx]
        seed = seed[active_idx]
        time = times[-1, active_idx]
        num_drawn += step


def _draw_random_bits(seeds: np.ndarray, draw_index: int) -> np.ndarray:
    return mix64(seeds + np.uint64(draw_index * int(GOLDEN_GAMMA) % (1 << 64)))


def _bits_to_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
