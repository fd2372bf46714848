import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from txnlake.llm import queries
from txnlake.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    pack_documents,
    assemble_sequences,
)
from txnlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from txnlake.llm.vocabulary import ByteLevelEncoder


@pytest.fixture(scope="module")
def encoder():
    return ByteLevelEncoder(
        samples.get_tokenizer_path(BYTE_TOKENIZER).read_text(), special_tokens=True
    )


def get_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("".join(filter(None, samples.EDGE_CASE_TEXTS))), max_size=5
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, texts):
    texts = texts + samples.EDGE_CASE_TEXTS
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        samples.encode_with_reference(BYTE_TOKENIZER, text) for text in texts
    ]


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(
            samples.get_tokenizer_path(WORD_TOKENIZER).read_text(), special_tokens=True
        )


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=10)
)
def test_splits_minimize_total_cost(steps):
    positions = list(accumulate((step for step, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else 1e9
            for a, b in pairwise(splits)
        )

    candidates = (
        inner
        for size in range(len(steps))
        for inner in combinations(positions[1:-1], size)
    )
    actual = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (actual[0], actual[-1]) == (0, positions[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_sample_tokens_are_packed_exactly_once_in_order(spark, sample_dir):
    tokens_by_doc = {
        row["doc_id"]: [*samples.encode_with_reference(BYTE_TOKENIZER, row["text"]), 0]
        for row in samples.read_table_rows(sample_dir, "documents")
    }
    pieces = (
        queries.get_packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(tokens_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert list(doc_offsets.items()) == [
        (doc_id, len(tokens_by_doc[doc_id])) for doc_id in sorted(tokens_by_doc)
    ]
    assert max(sequence_lengths.values()) <= 1024
    assert sum(sequence_lengths.values()) > 0.97 * 1024 * len(sequence_lengths)


def test_splits_prefer_document_then_sentence_boundaries(spark):
    # Three sequences are needed either way, so "Six." is not split off to fill the first.
    rows = [
        (1, "One two three. Four five."),
        (2, "Six. Seven eight nine ten. One two three four."),
    ]
    pieces_df = pack_documents(
        samples.make_documents_df(spark, rows),
        BYTE_TOKENIZER,
        0,
        PackingConfig(tokens=10),
    )
    decode = samples.library_tokenizer(BYTE_TOKENIZER).decode
    assert [
        decode(get_token_ids(piece))
        for piece in pieces_df.orderBy("sequence_id").collect()
    ] == [
        "One two three. Four five.!",
        "Six. Seven eight nine ten.",
        " One two three four.!",
    ]


def test_edge_case_rows_are_packed_losslessly_into_padded_sequences(spark):
    texts = [*samples.EDGE_CASE_TEXTS, "x" * 30_000, samples.generate_prose(400_000, 1)]
    rows = [(None, "No id."), (-1, "Twice."), (-1, "Twice."), *enumerate(texts)]
    docs_df = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    config = PackingConfig(500)
    sequences_df = assemble_sequences(
        pack_documents(docs_df, BYTE_TOKENIZER, 7, config), 9, config
    ).orderBy("sequence_id")
    packed_ids = []
    for sequence in sequences_df.collect():
        assert get_token_ids(sequence)[sequence.n_tokens :] == [9] * (
            500 - sequence.n_tokens
        )
        packed_ids += get_token_ids(sequence)[: sequence.n_tokens]
    encoded_docs = (
        samples.encode_with_reference(BYTE_TOKENIZER, text) for _, text in rows
    )
    assert packed_ids == [token for ids in encoded_docs for token in (*ids, 7)]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            samples.make_documents_df(spark, []), BYTE_TOKENIZER, 0
        ).collect()
        == []
    )
