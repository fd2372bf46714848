"""Streaming byte-pair encoding (BPE) and decoding, with memory use independent of text length.

Future input can change earlier tokens only through a chain of merges of increasing rank, each
extending one token further back. The longest chain that the merge list allows is its sufficient
*lookahead* (Berglund and van der Merwe, 2023). A token that ends at least that far before the end of
the input is final and can be emitted, so even an arbitrarily long word needs only a small window.

Words are split by the tokenizer file's own normalizer and pre-tokenizer, so the ids match the
tokenizers library for any Unicode text. Merging and decoding are implemented here.
"""

import codecs
import json
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from txnlake.llm import arrays
from txnlake.llm.tasks import add_columns
from txnlake.llm.vocabulary import (
    CHAR_TO_BYTE,
    ChunkCache,
    TokenizerFile,
    validate_added_tokens,
    find_chunk_boundaries,
)

_NO_MERGE = (1 << 30) - 1
_READ_CHUNK_SIZE = 1 << 16
# A pending chunk larger than this many bytes is flushed, except for its trailing characters.
_MAX_PENDING_CHUNK_SIZE = 1 << 12
_LOOKAHEAD_CHARS = 32


def encode(docs_df: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Tokenize `text` into an `ids` column, optionally adding `decoded` to save a `decode` pass.

    No tokens are inserted, and no truncation or padding is applied. Special token strings in the
    text are encoded as those tokens. Null or empty text produces an empty array.
    """
    tokenizer_file = TokenizerFile(docs_df.sparkSession, tokenizer_path)

    def encode_block(texts: pa.Array) -> list:
        codec = tokenizer_file.load(BpeCodec)
        data, offsets = arrays.flatten_bytes(texts)
        encoded = [
            b"".join(codec.encode(_iter_chunks(text)))
            for text in np.split(data, offsets[1:-1])
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        offsets = arrays.lengths_to_offsets(list(map(len, encoded))) // ids.itemsize
        id_lists = pa.ListArray.from_arrays(offsets, ids)
        return [id_lists, *(_decode_block(codec, id_lists) if decoded else ())]

    schema = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return add_columns(docs_df, encode_block, schema, col("text"))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including special tokens.

    With a byte-level decoder, invalid UTF-8 is replaced with U+FFFD. If the tokenizer file has no
    decoder, the raw token strings are joined with spaces. Null and unknown ids are skipped.
    """
    tokenizer_file = TokenizerFile(df.sparkSession, tokenizer_path)
    return add_columns(
        df,
        lambda id_lists: _decode_block(tokenizer_file.load(BpeCodec), id_lists),
        "decoded string",
        col("ids"),
    )


class MergeTable:
    """Ranked BPE merge rules over token ids. `lengths` maps each token id to its byte length."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], lengths: dict[int, int]):
        self._lengths = lengths
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._results = [merged for _, _, merged in rules]
        rank_by_token = {merged: rank for rank, merged in enumerate(self._results)}
        # Maximum distance from a token's start to the end of the input at which it can still change.
        token_lookahead = defaultdict(int)
        for rank, (left, right, merged) in enumerate(rules):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
            token_lookahead[left] = max(
                token_lookahead[left], lengths[left] + token_lookahead[right]
            )
            token_lookahead[merged] = max(
                token_lookahead[merged], token_lookahead[left]
            )
        # Add one, since the last byte read may turn out to end the word.
        self.lookahead = max(token_lookahead.values(), default=0) + 1

    def apply(self, tokens: list[int]) -> list[int]:
        """Merge the lowest-ranked pair in place, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(rank)
            tokens[pos] = merged = self._results[rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged, tokens[pos + 1]), _NO_MERGE)
        return tokens

    def advance(self, window: list[int], symbols: Iterable[int]) -> list[int]:
        """Feed a word's next symbols through its `window` and return the finalized tokens."""
        finalized = []
        max_window_size = 2 * self.lookahead
        for symbol in symbols:
            window.append(symbol)
            if len(window) >= max_window_size:
                for token in self.apply(window.copy()):
                    if len(window) - self._lengths[token] < self.lookahead:
                        break
                    finalized.append(token)
                    del window[: self._lengths[token]]
        return finalized


class BpeCodec(ChunkCache):
    """Streaming encoder and decoder for a tokenizer file. Also a cache from chunks to token ids."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        decoder_type = (spec["decoder"] or {}).get("type")
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        if (
            not is_plain_bpe
            or not spec["pre_tokenizer"]
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError("expected a plain byte-level BPE tokenizer")
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._read_merges(model)
        self._read_word_rules(spec)
        self._read_spellings(model["vocab"], as_bytes=decoder_type is not None)

    def encode(self, parts: Iterable[bytes]) -> Iterator[bytes]:
        """Encode UTF-8 input split at arbitrary offsets, yielding 32-bit ids as they are finalized."""
        pending, window = b"", []
        for part in parts:
            data = np.frombuffer(pending + bytes(part), np.uint8)
            chunks = arrays.build_binary_column(
                data, np.flatnonzero(find_chunk_boundaries(data))
            )
            *chunks, pending = chunks.to_numpy(zero_copy_only=False).tolist() or [b""]
            if window and chunks:
                yield self._transduce(self._words(chunks.pop(0).decode()), window)
            yield b"".join(map(self.__getitem__, chunks))
            if len(pending) > _MAX_PENDING_CHUNK_SIZE:
                text, consumed = codecs.utf_8_decode(pending)
                words, ends_mid_word, remainder = self._settled_words(text)
                yield self._transduce(words, window, ends_mid_word)
                pending = remainder.encode() + pending[consumed:]
        yield (
            self._transduce(self._words(pending.decode()), window)
            if window
            else self[pending]
        )

    def decode(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode batches of token ids, yielding text incrementally.

        The only state is whether a token has been emitted and the bytes of an incomplete character.
        """
        bytes_to_skip, pending = len(self._joint), b""
        for ids in parts:
            token_bytes = self._spellings.take(
                np.clip(ids, -1, len(self._spellings) - 2) + 1
            )
            data = pending + arrays.flatten_bytes(token_bytes)[0].tobytes()
            if data:
                data, bytes_to_skip = data[bytes_to_skip:], 0
            text, consumed = codecs.utf_8_decode(data, "replace")
            pending = data[consumed:]
            yield text
        yield pending.decode(errors="replace")

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self._transduce(self._words(chunk.decode()), [])
        self.remember(chunk, ids)
        return ids

    def _read_merges(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = {symbol: vocab[symbol] for symbol in CHAR_TO_BYTE}
        self._as_last = {
            vocab[symbol]: vocab[symbol + suffix] for symbol in CHAR_TO_BYTE
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        lengths = dict.fromkeys([*self._as_last, *self._as_last.values()], 1)
        for left, right, merged in rules:
            lengths[merged] = lengths.get(left, 0) + lengths.get(right, 0)
        self.merges = MergeTable(rules, lengths)

    def _read_word_rules(self, spec: dict) -> None:
        added_tokens = sorted(validate_added_tokens(spec), key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        ).split
        self._held = _LOOKAHEAD_CHARS + max(map(len, added_tokens), default=0)
        empty_model_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model_spec))
        self._normalize = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        if self._words("a") + self._words(",") + self._words("\nb") != self._words(
            "a,\nb"
        ):
            raise ValueError(
                "expected a tokenizer that splits words at punctuation and spaces"
            )

    def _read_spellings(self, vocab: dict[str, int], as_bytes: bool) -> None:
        """Build the decoding table, indexed by `id + 1`. Empty end entries handle out-of-range ids."""
        self._joint = b"" if as_bytes else b" "
        to_bytes = (
            (lambda token: bytes(map(CHAR_TO_BYTE.get, token)))
            if as_bytes
            else str.encode
        )
        bytes_by_id = {
            token_id: self._joint + to_bytes(token) for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: self._joint + token.encode()
            for token, token_id in self._added.items()
        }
        token_ids = range(-1, max(bytes_by_id) + 2)
        self._spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in token_ids], pa.large_binary()
        )

    def _words(self, text: str) -> list[str | int]:
        """Pre-tokenize text into byte-level words, representing added tokens by their ids."""
        words = []
        for index, part in enumerate(self._split_added(text)):
            if index % 2:
                words.append(self._added[part])
            else:
                words += [word for word, _ in self._split_words(self._normalize(part))]
        return words

    def _settled_words(self, text: str) -> tuple[list[str | int], bool, str]:
        """Split a long chunk near its end and return `(words, ends_mid_word, remainder)`."""
        all_words = self._words(text)
        for split_pos in range(len(text) - self._held, len(text) - 2 * self._held, -1):
            if unicodedata.combining(text[split_pos]):
                continue
            left = self._words(text[:split_pos])
            right = self._words(text[split_pos:])
            if left + right == all_words:
                return left, False, text[split_pos:]
            boundary_words = left[-1:] + right[:1]
            if (
                int not in map(type, boundary_words)
                and [*left[:-1], "".join(boundary_words), *right[1:]] == all_words
            ):
                return left, True, text[split_pos:]
        return [], False, text

    def _transduce(
        self, words: list[str | int], window: list[int], ends_mid_word: bool = False
    ) -> bytes:
        """Encode words, resuming from `window`. The tail of an incomplete last word stays in `window`."""
        ids = array("i")
        for position, word in enumerate(words, 1):
            if isinstance(word, int):
                ids.append(word)
                continue
            ids.fromlist(self.merges.advance(window, map(self._inner.get, word)))
            if position < len(words) or not ends_mid_word:
                window[-1] = self._as_last[window[-1]]
                ids.fromlist(self.merges.apply(window))
                window.clear()
        return ids.tobytes()


def _iter_chunks(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _READ_CHUNK_SIZE]
        for start in range(0, len(values), _READ_CHUNK_SIZE)
    )


def _decode_block(codec: BpeCodec, id_lists: pa.Array) -> list:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    return [
        [
            "".join(codec.decode(_iter_chunks(row)))
            for row in np.split(ids, end_offsets[:-1])
        ]
    ]
