import random
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from txnlake.llm import queries, substring_dedup
from txnlake.llm.substring_dedup import remove_duplicate_substrings
from txnlake.llm.suffix_array import compute_lcp_array, build_suffix_array


def brute_force_dedup(rows, window):
    """Return the removed spans and retained bytes per doc ID, using a set of all windows seen."""
    seen, result = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = [(span[0], span[-1] + 1) for span in spans], retained
    return result


def outcome(df):
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=80),
    st.integers(1, 90),
)
def test_suffix_array_is_sorted_with_correct_lcp_array(values, depth):
    data = bytes(values)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert (
        compute_lcp_array(np.frombuffer(data, np.uint8), suffix_array, depth).tolist()
        == expected_lcp
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in samples.read_table_rows(sample_dir, "documents")
    ]
    expected = []
    for (doc_id, text), (spans, retained) in zip(
        sorted(rows), brute_force_dedup(rows, 100).values()
    ):
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                sha256(retained).hexdigest(),
            )
        )
    assert (
        sorted(
            map(tuple, queries.find_repeated_substrings(spark, sample_dir).collect())
        )
        == expected
    )


def test_handles_edge_case_and_very_long_texts(spark):
    passage = samples.generate_prose(40, 1)
    long_text = samples.generate_prose(200_000, 2)
    window_text = passage.encode()[:100].decode(errors="ignore").ljust(100)
    short_text = "s" * 50 + "t" * 49
    texts = [
        None,
        "",
        passage,
        passage,
        f"<{passage}>{passage}",
        "a" * 100,
        "a" * 70_000,
    ]
    texts += [
        "ab" * 400,
        long_text,
        f"{long_text[500_000:700_000]}!",
        window_text,
        short_text,
        short_text,
        "\0" * 101,
    ]
    # A string split across adjacent documents does not count as an occurrence.
    full_text = samples.generate_prose(25, 3)
    rows = list(
        enumerate([*texts, full_text[:80], full_text[80:], full_text], start=-3)
    )
    result_df = remove_duplicate_substrings(
        samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    )
    assert outcome(result_df) == brute_force_dedup(rows, 100)
    assert samples.conflicting_columns_preserved(result_df.collect())


@pytest.mark.parametrize(
    ("window", "crowded_bytes"), [(1, 10), (12, 0), (12, 400), (30, 1 << 18)]
)
def test_skewed_anchors_do_not_change_results(spark, window, crowded_bytes):
    rng = random.Random(window)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(12)]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(0, 6)))) for n in range(150)]
    result_df = remove_duplicate_substrings(
        samples.make_documents_df(spark, rows), window, crowded_bytes=crowded_bytes
    )
    assert outcome(result_df) == brute_force_dedup(rows, window)


def test_common_passage_is_not_reanchored_per_document(spark, monkeypatch):
    # Synthetic near-duplicates: one passage of about 80 segments with varying numeric prefixes.
    passage = samples.generate_prose(450, 1)
    rows = [(n, f"{n} {passage}") for n in range(300)]
    piece_counts = []
    original_shared_segments = substring_dedup._shared_segments

    def spy_shared_segments(pieces_df, *args):
        piece_counts.append(pieces_df.count())
        return original_shared_segments(pieces_df, *args)

    monkeypatch.setattr(substring_dedup, "_shared_segments", spy_shared_segments)
    result_df = remove_duplicate_substrings(
        samples.make_documents_df(spark, rows), crowded_bytes=20_000
    )
    assert outcome(result_df) == brute_force_dedup(rows, 100)
    assert len(rows) < sum(piece_counts) < 5 * len(rows)


def test_heavily_duplicated_rows_count_as_one_document(spark):
    passage = samples.generate_prose(60, 1)
    rows = [(1, f"<{passage}>"), (2, f"({passage})")] * 200
    result_df = remove_duplicate_substrings(
        samples.make_documents_df(spark, rows), crowded_bytes=1000
    )
    retained = sorted(
        (row.doc_id, bytes(row.kept).decode()) for row in result_df.collect()
    )
    assert retained == [rows[0]] * 200 + [(2, "()")] * 200


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a = samples.generate_prose(30, 1)
    text_b = samples.generate_prose(30, 2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (3, f"a{text_b}"),
        (3, f"b{text_b}"),
    ]
    result_df = remove_duplicate_substrings(samples.make_documents_df(spark, rows))
    retained = [(row.doc_id, bytes(row.kept)) for row in result_df.collect()]
    assert retained.count((1, text_a.encode())) == retained.count((2, b"")) == 2
    assert (None, text_a.encode()) in retained
    assert sorted(len(text) for doc_id, text in retained if doc_id == 3) == [
        1,
        len(text_b.encode()) + 1,
    ]


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The two texts share the last byte of their first character and the first of their last.
    docs_df = samples.make_documents_df(spark, [(1, "éabcdefè"), (2, "<ũabcdefà>")])
    assert outcome(remove_duplicate_substrings(docs_df, 6))[2][1] == b"<\xc5\xa0>"
    assert outcome(remove_duplicate_substrings(docs_df, 6, whole_characters=True))[
        2
    ] == ([(1, 11)], b"<>")


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_substrings(samples.make_documents_df(spark, [])).collect()
        == []
    )
