import random
from functools import cache
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from txnlake.llm import bpe, queries
from txnlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from txnlake.session import create_local_df

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@cache
def codec(name: str) -> bpe.BpeCodec:
    return bpe.BpeCodec(samples.get_tokenizer_path(name).read_text())


def iter_chunks(values, chunk_size: int):
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


def encode_streaming(name: str, text: str, chunk_size: int) -> list[int]:
    return np.frombuffer(
        b"".join(codec(name).encode(iter_chunks(text.encode(), chunk_size))), "i"
    ).tolist()


def decode_with_reference(name: str, ids: list[int]) -> str:
    return samples.library_tokenizer(name).decode(ids, skip_special_tokens=False)


def test_sample_data_matches_reference_tokenizer(spark, sample_dir):
    expected = []
    for row in samples.read_table_rows(sample_dir, "documents"):
        ids = samples.encode_with_reference(WORD_TOKENIZER, row["text"])
        texts = " ".join(map(str, ids)), decode_with_reference(WORD_TOKENIZER, ids)
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    actual = queries.token_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@parametrize_tokenizers
@settings(deadline=None, max_examples=500)
@given(
    st.text() | st.text("".join(filter(None, samples.EDGE_CASE_TEXTS))),
    st.integers(1, 9),
)
def test_streaming_encode_matches_reference_for_any_chunk_size(name, text, chunk_size):
    assert encode_streaming(name, text, chunk_size) == samples.encode_with_reference(
        name, text
    )


@parametrize_tokenizers
def test_chunking_never_splits_words_regardless_of_last_character(name):
    text = "".join(
        f"a{chr(code_point)}.{chr(code_point)} {chr(code_point)}\n"
        for code_point in range(0x3100)
    )
    assert encode_streaming(name, text, 1 << 16) == samples.encode_with_reference(
        name, text
    )


@parametrize_tokenizers
@pytest.mark.parametrize(
    "units",
    [
        ["a"],
        "thein",
        "=-",
        " ",
        " \n",
        "日本語。",
        "'sre",
        "Ee\u0301\u0323",
        ["ab", "<|endoftext|>"],
    ],
)
def test_oversized_chunk_is_encoded_incrementally(name, units):
    text = "".join(random.Random(0).choices(units, k=30_000))
    assert encode_streaming(name, f"{text} end", 1001) == samples.encode_with_reference(
        name, f"{text} end"
    )
    *_, last_output = codec(name).encode(iter_chunks(text.encode(), 1001))
    assert len(last_output) // 4 <= 4096 + 2 * codec(name).merges.lookahead


def test_lookahead_covers_merge_chain():
    # Pairs merge right to left, so the tenth symbol determines how the first two are merged.
    rules = [(symbol, symbol + 1, 100 + symbol) for symbol in reversed(range(9))]
    merges = bpe.MergeTable(
        rules, dict.fromkeys(range(10), 1) | dict.fromkeys(range(100, 109), 2)
    )
    assert merges.apply(list(range(9)))[0] != merges.apply(list(range(10)))[0]
    assert merges.lookahead == 10


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=True))
def test_bounded_window_merges_match_whole_word_merges(rng):
    lengths, rules = {0: 1, 1: 1, 2: 1}, {}
    for merged_id in range(3, rng.randint(4, 14)):
        pair = tuple(rng.choices(list(lengths), k=2))
        if pair not in rules:
            rules[pair], lengths[merged_id] = merged_id, sum(map(lengths.get, pair))
    merges = bpe.MergeTable(
        [(*pair, merged_id) for pair, merged_id in rules.items()], lengths
    )
    word = rng.choices(range(3), k=400)
    window = []
    emitted_ids = []
    for symbol in word:
        emitted_ids += merges.advance(window, [symbol])
        assert len(window) <= 2 * merges.lookahead + max(lengths.values())
    assert emitted_ids + merges.apply(window) == merges.apply(word)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        bpe.MergeTable([(2, 0, 3), (0, 1, 2)], {0: 1, 1: 1, 2: 2, 3: 3})


@parametrize_tokenizers
@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)), st.integers(1, 4))
def test_decode_matches_reference_for_arbitrary_ids(name, ids, chunk_size):
    decoded = "".join(
        codec(name).decode(iter_chunks(np.array(ids, np.int32), chunk_size))
    )
    assert decoded == decode_with_reference(name, ids)


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate([*samples.EDGE_CASE_TEXTS, samples.generate_prose(200_000, 1)]),
        (None, "x"),
        (1, ""),
    ]
    docs = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    actual = bpe.decode(bpe.encode(docs, BYTE_TOKENIZER), BYTE_TOKENIZER).collect()
    assert len(actual) == len(rows) and samples.conflicting_columns_preserved(actual)
    for row in actual:
        assert row.ids == samples.encode_with_reference(BYTE_TOKENIZER, row.text)
        assert row.decoded == (row.text or "")


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = create_local_df(
        spark, [(None,), ([None, -5, 10**6, 0, 1],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(ids_df, WORD_TOKENIZER).collect()] == [
        "",
        '! "',
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(
            samples.make_documents_df(spark, []), WORD_TOKENIZER, decoded=True
        ).collect()
        == []
    )
