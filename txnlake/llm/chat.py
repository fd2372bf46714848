"""Formats conversations for training as prefix trees, so shared leading turns are stored once.

A turn is serialized as `<turn>ROLE<text>TEXT</turn>`. Within roles and texts, backslashes are
doubled and one is inserted after the `<` of each of those three tags, so text cannot inject a turn.

Conversations with a shared prefix are sorted by their turns, which gives the depth-first order of
their prefix tree. Each task scans its range partition and emits only the turns not shared with the
previous conversation. A full tree is flushed and the shared prefix is repeated in the next one, so
a frequent prefix can span any number of trees and tasks. Every other conversation becomes its own
tree, built in the partition where its turns were aggregated.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    rank,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from txnlake.llm import arrays
from txnlake.llm.scratch import CheckpointFn, materialize_result, scratch
from txnlake.llm.tasks import map_batches, map_blocks
from txnlake.llm.vocabulary import ByteLevelEncoder, TokenizerFile
from txnlake.operators.dedup import skip_unique

TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: long, section: long, last_node: int>>"
)
CONVERSATION_SCHEMA = (
    "conv_id long, section long, formatted string, "
    "turns array<struct<role: string, text: string>>, loss_text string"
)

_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>|text>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile("<turn>(.*?)<text>(.*?)</turn>", re.DOTALL)
_CONVERSATION_BATCH_SIZE = 256
_PATH_KEY = ("conv_id", "section")


def escape(text: str) -> str:
    """Escape backslashes and turn tags in a role or text."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Restore a string escaped by `escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def build_prefix_trees(
    turns: DataFrame,
    tokenizer_path: str,
    trained_role: str = "assistant",
    max_tokens: int = 8192,
    max_conversations: int = 1024,
    max_turns: int = 1024,
) -> DataFrame:
    """Build one row per prefix tree from rows of `conv_id`, `turn`, `role` and `text`.

    `token_ids` holds the turns in depth-first order. `position_ids` counts from the root along each
    path, and `loss_mask` selects the texts of `trained_role`. Each turn is an entry in `nodes`: its
    tokens attend to the `ancestors` intervals and to earlier tokens in the same turn. Each entry in
    `conversations` references its last node. A tree exceeds `max_tokens` only to fit a single path.

    A conversation longer than `max_turns` is too large for a task or a model, so it is split into
    paths of up to that length, numbered from 0 in `section`. Otherwise `section` is null.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows become repeated turns. Null `conv_id` rows form one conversation.
    """
    sorted_paths = _sort_paths_by_prefix(_with_sections(turns, max_turns))
    tokenizer = TokenizerFile(turns.sparkSession, tokenizer_path)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = tokenizer.load(ByteLevelEncoder, False)
        tree = _PrefixTree(trained_role)
        for batch in batches:
            for offset in range(0, len(batch), _CONVERSATION_BATCH_SIZE):
                tree_rows = []
                for path_key, path in _encode_turns(
                    batch.slice(offset, _CONVERSATION_BATCH_SIZE), encoder
                ):
                    if not tree.has_room(path, max_tokens, max_conversations):
                        tree_rows.append(tree.as_row())
                        tree = _PrefixTree(trained_role)
                    tree.add(path_key, path)
                if tree_rows:
                    yield list(zip(*tree_rows))
        if tree.conversations:
            yield list(zip(tree.as_row()))

    return map_batches(sorted_paths, build_trees, TREE_SCHEMA)


def read_conversations(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each conversation or section from the tokens its last turn attends to.

    Returns the `formatted` text, its `turns`, and the unescaped `loss_text` under the loss mask.
    """
    decode_block = partial(
        _decode_trees, tokenizer=TokenizerFile(trees.sparkSession, tokenizer_path)
    )
    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return map_blocks(
        projected,
        decode_block,
        CONVERSATION_SCHEMA,
        sized_by="token_ids",
        block_bytes=1 << 13,
    )


def _with_sections(turns: DataFrame, max_turns: int) -> DataFrame:
    content_cols = [
        coalesce(col(name), lit("")).alias(name) for name in ("role", "text")
    ]
    turns = turns.select(col("conv_id").cast("long"), "turn", *content_cols)
    unsplit = turns.withColumn("section", lit(None).cast("long"))
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_convs = materialize_result(
        turn_counts.filter(col("count") > max_turns), "long-chats"
    )
    if long_convs.isEmpty():
        return unsplit
    join_cond = expr("conv_id <=> long_id")
    with scratch(turns.sparkSession) as checkpoint:
        numbered = _with_turn_numbers(
            turns.join(long_convs, join_cond, "semi"), checkpoint
        )
        sections = numbered.selectExpr(
            *turns.columns, f"number div {max_turns} AS section"
        )
        return unsplit.join(long_convs, join_cond, "anti").union(
            materialize_result(sections, "chat-sections")
        )


def _with_turn_numbers(turns: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Add each turn's `number` within its conversation, using a sort that can span partitions."""
    sort_cols = "conv_id", asc_nulls_last("turn"), "role", "text"
    sorted_turns = checkpoint(
        turns.withColumn("salt", spark_partition_id())
        .repartitionByRange(*sort_cols, "salt")
        .sortWithinPartitions(*sort_cols)
        .withColumn("stretch", struct("conv_id", spark_partition_id().alias("task")))
        .withColumn("place", monotonically_increasing_id())
    )
    segments = sorted_turns.groupBy("stretch").agg(count("*"), F.min("place"))
    running_total = F.sum("turns").over(
        Window.partitionBy("stretch.conv_id").orderBy("first")
    )
    offset = (running_total - col("turns") - col("first")).alias("shift")
    offsets = checkpoint(
        segments.toDF("stretch", "turns", "first").select("stretch", offset)
    )
    return sorted_turns.join(offsets, "stretch").withColumn(
        "number", col("place") + col("shift")
    )


def _sort_paths_by_prefix(turns: DataFrame) -> DataFrame:
    """Collect each path's `roles` and `texts`, sorted so paths with a shared prefix are adjacent.

    Paths with a shared prefix are flagged by a marker row added to their turns, avoiding a join.
    """
    is_marker = col("text").isNull()
    turn = when(~is_marker, struct(col("turn").isNull(), "turn", "role", "text"))
    paths = (
        turns.unionByName(_find_shared_prefix_paths(turns), allowMissingColumns=True)
        .groupBy(*_PATH_KEY)
        .agg(
            sort_array(collect_list(turn)).alias("said"),
            F.max(is_marker).alias("shares"),
        )
    )
    columns = (
        *_PATH_KEY,
        col("said.role").alias("roles"),
        col("said.text").alias("texts"),
    )
    shared_paths = (
        paths.filter("shares")
        .withColumn(
            "path", transform("said", lambda turn: xxhash64(turn.role, turn.text))
        )
        .repartitionByRange("path", *_PATH_KEY)
        .sortWithinPartitions("path", *_PATH_KEY)
    )
    return shared_paths.select(*columns).union(
        paths.filter("NOT shares").select(*columns)
    )


def _find_shared_prefix_paths(turns: DataFrame) -> DataFrame:
    """Find paths that share a first turn, including ties for first. Only hashes are shuffled."""
    turn_rank = rank().over(
        Window.partitionBy(*_PATH_KEY).orderBy(asc_nulls_last("turn"))
    )
    hashed = turns.select(*_PATH_KEY, "turn", xxhash64("role", "text").alias("opening"))
    with scratch(turns.sparkSession) as checkpoint:
        first_turns = checkpoint(
            hashed.withColumn("turn", turn_rank).filter("turn = 1").drop("turn")
        )
        return materialize_result(
            skip_unique(first_turns, ["opening"]).drop("opening"), "shared-openings"
        )


@dataclass
class _EncodedTurn:
    """A turn with token ids for its three parts: the opening tags, the text and the closing tag."""

    role: str
    text: str
    parts: list[np.ndarray] = field(compare=False)

    def __len__(self) -> int:
        return sum(map(len, self.parts))


class _PrefixTree:
    """A prefix tree built by appending nodes along its rightmost path."""

    def __init__(self, trained_role: str):
        self._trained_role = trained_role
        self._turns: list[_EncodedTurn] = []
        self._nodes: list[dict] = []
        self._rightmost: list[int] = []
        self._tokens = 0
        self.conversations: list[dict] = []

    def has_room(
        self, path: list[_EncodedTurn], max_tokens: int, max_conversations: int
    ) -> bool:
        prefix_len = self._shared(path)
        new_tokens = sum(map(len, path[prefix_len:]))
        within_token_limit = not new_tokens or self._tokens + new_tokens <= max_tokens
        below_conv_limit = len(self.conversations) < max_conversations
        return not self.conversations or (
            prefix_len > 0 and within_token_limit and below_conv_limit
        )

    def add(self, path_key: dict, path: list[_EncodedTurn]) -> None:
        del self._rightmost[self._shared(path) :]
        for turn in path[len(self._rightmost) :]:
            ancestors = (
                _get_attention_intervals(self._nodes[self._rightmost[-1]])
                if self._rightmost
                else []
            )
            start, self._tokens = self._tokens, self._tokens + len(turn)
            self._rightmost.append(len(self._nodes))
            self._nodes.append(
                {"start": start, "end": self._tokens, "ancestors": ancestors}
            )
            self._turns.append(turn)
        self.conversations.append(path_key | {"last_node": self._rightmost[-1]})

    def as_row(self) -> tuple:
        parts = [part for turn in self._turns for part in turn.parts]
        loss_flags = [
            (False, turn.role == self._trained_role, False) for turn in self._turns
        ]
        start_positions = [
            sum(a["end"] - a["start"] for a in node["ancestors"])
            for node in self._nodes
        ]
        positions = arrays.concat_ranges(
            np.array(start_positions), list(map(len, self._turns))
        )
        return (
            np.concatenate(parts).astype(np.int32),
            positions.astype(np.int32),
            np.repeat(np.ravel(loss_flags), list(map(len, parts))),
            self._nodes,
            self.conversations,
        )

    def _shared(self, path: list[_EncodedTurn]) -> int:
        matches = [
            self._turns[node] == turn for node, turn in zip(self._rightmost, path)
        ]
        return [*matches, False].index(False)


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    intervals = node["ancestors"]
    start = node["start"]
    if intervals and intervals[-1]["end"] == start:
        intervals, start = intervals[:-1], intervals[-1]["start"]
    return [*intervals, {"start": start, "end": node["end"]}]


def _encode_turns(
    batch: pa.RecordBatch, encoder: ByteLevelEncoder
) -> Iterator[tuple[dict, list]]:
    """Tokenize each part of a turn separately, so no token crosses a loss mask boundary."""
    paths = [
        (row, list(zip(row.pop("roles"), row.pop("texts"))))
        for row in batch.to_pylist()
    ]
    formatted_parts = [
        part
        for _, turns in paths
        for role, text in turns
        for part in (f"<turn>{escape(role)}<text>", escape(text), "</turn>")
    ]
    ids, offsets = encoder.encode(pa.array(formatted_parts, pa.large_string()))
    parts = iter(np.split(ids, offsets[1:-1]))
    for path_key, turns in paths:
        yield path_key, [
            _EncodedTurn(*turn, [next(parts) for _ in range(3)]) for turn in turns
        ]


def _decode_trees(block: pa.RecordBatch, tokenizer: TokenizerFile) -> list:
    token_bytes = tokenizer.load(ByteLevelEncoder, False).token_bytes

    def decode(ids: np.ndarray) -> str:
        return b"".join(map(token_bytes.__getitem__, ids.tolist())).decode()

    rows = []
    for token_ids, loss_mask, nodes, conversations in zip(*block.columns):
        ids, mask = token_ids.values.to_numpy(), loss_mask.values.to_numpy(
            zero_copy_only=False
        )
        for conversation in conversations.as_py():
            intervals = _get_attention_intervals(
                nodes[conversation["last_node"]].as_py()
            )
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in intervals]
            )
            formatted = decode(ids[indices])
            turns = [
                tuple(map(unescape, turn)) for turn in _TURN_PATTERN.findall(formatted)
            ]
            loss_text = unescape(decode(ids[indices[mask[indices]]]))
            path_key = conversation["conv_id"], conversation["section"]
            rows.append((*path_key, formatted, turns, loss_text))
    return list(zip(*rows))
