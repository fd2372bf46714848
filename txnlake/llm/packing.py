"""Packs documents, in order, into fixed-length training sequences.

Splitting at a document boundary is free; splitting at a sentence boundary incurs a penalty. Dynamic
programming selects the splits that minimise padding plus penalties. Each task packs batches of
consecutive documents, so batching can leave only the last sequence of each batch underfilled.
"""

import re
from collections import deque
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from txnlake.llm import arrays, documents
from txnlake.llm.tasks import map_blocks
from txnlake.llm.vocabulary import TOKEN_ID_DTYPE, ByteLevelEncoder, TokenizerFile

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

_SENTENCE_END_PATTERN = re.compile(r"""(?:[.!?。！？]["')\]]*|\n)\Z""")
_PACKING_BLOCK_BYTES = 2 << 20
_SEQUENCES_PER_TASK = 1 << 36


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and penalties for splitting a document, measured in padding tokens.

    A sentence longer than `long_sentence` tokens or the sequence length would need excessive
    padding or not fit at all, so it may be split every `stride` tokens at `mid_sentence_penalty`.
    """

    tokens: int = 1024
    sentence_penalty: int = 8
    mid_sentence_penalty: int = 48
    long_sentence: int = 64
    stride: int = 16

    def __post_init__(self):
        if min(self.tokens, self.stride) < 1:
            raise ValueError("tokens and stride must be positive")


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into sequences and return one `PIECE_SCHEMA` row per document piece.

    Each document is encoded with a byte-level tokenizer and terminated with `separator_id`, which
    `doc_tokens` includes. A piece holds `length` tokens from document position `start`, stored as
    little-endian 32-bit `ids`, and begins at `offset` in its sequence. Sequence ids increase with
    `doc_id` but aren't consecutive.

    Null or empty text produces only the separator. All rows are packed, including duplicates. Null
    ids sort first, and ties are broken by the text hash.
    """
    tokenizer = TokenizerFile(docs_df.sparkSession, tokenizer_path)
    sorted_df = (
        docs_df.select(*documents.build_key_columns(), documents.text().alias("text"))
        .repartitionByRange(*documents.KEY_COLUMNS)
        .sortWithinPartitions(*documents.KEY_COLUMNS)
    )
    packer = _SequencePacker(tokenizer, separator_id, config)
    return map_blocks(
        sorted_df, packer.pieces, PIECE_SCHEMA, block_bytes=_PACKING_BLOCK_BYTES
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Aggregate `pack_documents` rows by sequence: `n_tokens`, `piece_offsets` and padded `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
        rpad(token_ids, config.tokens * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the minimum-cost splits from the first position to the last, at most `window` apart.

    A sequence from i to j costs `window - (positions[j] - positions[i]) + penalties[j]`, so the
    best predecessor of j is the i with the lowest `cost + position` within the window. A monotonic
    queue tracks this sliding-window minimum.
    """
    min_queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0]
    for idx in range(1, len(positions)):
        position = positions[idx]
        while min_queue[0][1] < position - window:
            min_queue.popleft()
        min_total, _, predecessor = min_queue[0]
        total = min_total + window + penalties[idx]
        predecessors.append(predecessor)
        while min_queue and min_queue[-1][0] >= total:
            min_queue.pop()
        min_queue.append((total, position, idx))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[idx] for idx in reversed(split_indices)]


class _SentenceEncoder(ByteLevelEncoder):
    @cached_property
    def ends_sentence(self) -> np.ndarray:
        decoded = (token.decode(errors="replace") for token in self.token_bytes)
        return np.array(
            [_SENTENCE_END_PATTERN.search(token) is not None for token in decoded]
        )


@dataclass
class _SequencePacker:
    """Packs one task's document batches and assigns sequence ids."""

    tokenizer: TokenizerFile
    separator_id: int
    windows: PackingConfig
    sequences_made: int = 0

    def pieces(self, batch: pa.RecordBatch) -> list:
        encoder = self.tokenizer.load(_SentenceEncoder, True)
        ids, offsets = encoder.encode(batch["text"])
        ends_sentence = np.insert(encoder.ends_sentence[ids], offsets[1:], True)
        ids = np.insert(ids, offsets[1:], self.separator_id)
        offsets = offsets + np.arange(len(offsets))
        splits = np.array(
            find_optimal_splits(
                *self._candidates(ends_sentence, offsets), self.windows.tokens
            )
        )

        bounds = np.union1d(splits, offsets)
        starts = bounds[:-1]
        doc_idx, seq_idx = (
            np.searchsorted(edges, starts, "right") - 1 for edges in (offsets, splits)
        )
        first_seq_id = (
            TaskContext.get().partitionId() * _SEQUENCES_PER_TASK + self.sequences_made
        )
        self.sequences_made += len(splits) - 1
        return [
            batch["doc_id"].take(doc_idx),
            starts - offsets[doc_idx],
            np.diff(bounds),
            np.diff(offsets)[doc_idx],
            first_seq_id + seq_idx,
            starts - splits[seq_idx],
            arrays.build_binary_column(ids, bounds),
        ]

    def _candidates(
        self, ends_sentence: np.ndarray, doc_offsets: np.ndarray
    ) -> list[list[int]]:
        """Return the candidate split positions and their penalties."""
        config = self.windows
        bounds = np.append(0, np.flatnonzero(ends_sentence) + 1)
        lengths = np.diff(bounds, append=bounds[-1])
        stride = min(config.stride, config.tokens)
        is_long = lengths > min(config.long_sentence, config.tokens)
        counts = np.where(is_long, -(-lengths // stride), 1)
        stride_indices = arrays.concat_ranges(0, counts)
        positions = bounds.repeat(counts) + stride_indices * stride
        penalties = np.where(
            stride_indices, config.mid_sentence_penalty, config.sentence_penalty
        )
        penalties[np.searchsorted(positions, doc_offsets)] = 0
        return [positions.tolist(), penalties.tolist()]
