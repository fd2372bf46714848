"""Tokenizer file loading and fast batch encoding with the tokenizers library.

Words repeat often in a corpus, so texts are split into *chunks* at boundaries that no token can
span, and each process caches the token ids of the chunks it has encoded.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txnlake.llm import arrays

T = TypeVar("T")

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_BYTES = 48

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(_UNPRINTABLE_BYTES)
}

_LETTER, _VISIBLE = 1, 2


def _build_char_class_table() -> np.ndarray:
    """Build a lookup from the last two bytes read to the character class; 0 for longer characters."""
    char_classes = np.zeros((256, 256), np.uint8)
    for character in map(chr, range(0x800)):
        if character.isprintable() and not character.isspace():
            *lead_bytes, last_byte = character.encode()
            # A tokenizer may lowercase first, and lowercased U+0130 ends with a combining mark.
            char_classes[lead_bytes or slice(None), last_byte] = _VISIBLE | (
                _LETTER * character.lower().isalpha()
            )
    return char_classes.ravel()


_PRECEDING_CHAR_CLASS = _build_char_class_table()
_CHAR_CLASS_ENDED_BY_BYTE = np.zeros(256, np.uint8)
_CHAR_CLASS_ENDED_BY_BYTE[list(b" \t\r\n")] = _VISIBLE
_CHAR_CLASS_ENDED_BY_BYTE[list(b'!"#$%&()*,.:;?')] = _LETTER


def find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of both ends, whitespace after a visible character, and punctuation after a letter."""
    byte_pairs = data.astype(np.uint16)
    byte_pairs[1:] |= byte_pairs[:-1] << 8
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = _PRECEDING_CHAR_CLASS.take(
        byte_pairs[:-1]
    ) & _CHAR_CLASS_ENDED_BY_BYTE.take(data[1:])
    return is_boundary


def validate_added_tokens(config: dict) -> list[str]:
    """Check that added tokens match literally and lie within one chunk, and return their strings."""
    for token in config["added_tokens"]:
        crosses_boundary = find_chunk_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        )[1:-1].any()
        if crosses_boundary or any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(f"the added token {token['content']!r} is not supported")
    return [token["content"] for token in config["added_tokens"]]


class ChunkCache(dict):
    """Caches short chunks' token ids as bytes. When full, evicts the newest (likely rarest) entries."""

    def remember(self, chunk: bytes, ids: bytes) -> None:
        if len(self) >= _MAX_CACHED_CHUNKS:
            for _ in range(_MAX_CACHED_CHUNKS // 4):
                self.popitem()
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            self[chunk] = ids


class TokenizerFile:
    """A `tokenizer.json` read on the driver and broadcast, so executors don't need a local copy.

    A bare file name is resolved against the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, path: str):
        base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
        self._content = spark.sparkContext.broadcast(
            Path(base_dir, path).read_text("utf-8")
        )

    def load(self, factory: Callable[..., T], *args) -> T:
        """Return `factory(content, *args)`. Each process caches the latest result across tasks."""
        return _get_or_build(factory, self._content.value, *args)


@lru_cache(maxsize=1)
def _get_or_build(factory: Callable[..., T], *args) -> T:
    return factory(*args)


class ByteLevelEncoder:
    """Encodes text with a byte-level vocabulary, producing the same ids as the tokenizers library.

    Special token strings are encoded as ordinary text unless `special_tokens` is set.
    """

    def __init__(self, content: str, special_tokens: bool):
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            config["normalizer"]
            or not is_standard_byte_level
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "expected a byte-level tokenizer that leaves its input unchanged"
            )
        added_tokens = validate_added_tokens(config)
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not special_tokens
        self.token_bytes = [
            (
                token.encode()
                if token in added_tokens
                else bytes(map(CHAR_TO_BYTE.get, token))
            )
            for token in map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
        ]
        self._token_lengths = np.array(list(map(len, self.token_bytes)))
        self._known = ChunkCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = find_chunk_boundaries(data)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = arrays.build_binary_column(data, chunk_offsets).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, unique_chunks))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_chunks(unique_chunks[cache_misses])
        ):
            encoded[i] = ids
            self._known.remember(unique_chunks[i], ids)
        ids, encoded_offsets = arrays.flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            encoded_offsets[np.searchsorted(chunk_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_chunks(self, chunks: np.ndarray) -> np.ndarray:
        lengths = np.array(list(map(len, chunks)), np.int64)
        id_list = []
        for batch_slice in arrays.iter_batch_slices(lengths, 1 << 12):
            pretokenized = [[chunk.decode() for chunk in chunks[batch_slice]]]
            id_list += self._tokenizer.encode_batch_fast(
                pretokenized, True, add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, TOKEN_ID_DTYPE)
        token_byte_offsets = arrays.lengths_to_offsets(self._token_lengths[ids])
        offsets = np.searchsorted(
            token_byte_offsets, arrays.lengths_to_offsets(lengths)
        )
        return arrays.build_binary_column(ids, offsets).to_numpy(zero_copy_only=False)
