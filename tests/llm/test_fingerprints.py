import math
import re
from collections import Counter
from statistics import mean

from pyspark.sql.functions import col

from tests.llm import samples
from txnlake.llm import queries
from txnlake.llm.fingerprints import (
    format_fingerprint,
    build_lexicon,
    compute_fingerprints,
    compute_similarity,
)
from txnlake.session import create_local_df


def terms(text: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", text.lower()))


def test_sample_fingerprints_match_iff_lexicon_terms_match(spark, sample_dir):
    rows = samples.read_table_rows(sample_dir, "documents")
    doc_freqs = Counter(term for row in rows for term in terms(row["text"]))
    expected_lexicon = {
        term
        for term, n in doc_freqs.items()
        if n > 1 and 2 <= math.log(len(rows) / n) <= 7
    }
    docs = queries.read(spark, sample_dir, "documents")
    lexicon = build_lexicon(docs)
    assert {row.term for row in lexicon.collect()} == expected_lexicon

    actual_by_id = {
        row.doc_id: row for row in compute_fingerprints(docs, lexicon).collect()
    }
    pairs = set()
    for row in rows:
        matched_terms = frozenset(terms(row["text"]) & expected_lexicon)
        actual_row = actual_by_id[row["doc_id"]]
        assert actual_row.n_terms == len(matched_terms)
        pairs.add(
            (
                matched_terms if len(matched_terms) >= 5 else row["text"],
                tuple(actual_row.fingerprint),
            )
        )
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_similarity_decreases_with_edit_size(spark):
    def make_text(doc_id: int, num_replaced: int) -> str:
        return " ".join(
            f"f{doc_id}w{i}" for i in range(num_replaced, num_replaced + 100)
        )

    def make_fingerprints(num_replaced: int):
        docs = samples.make_documents_df(
            spark, [(n, make_text(n, num_replaced)) for n in range(40)]
        )
        return compute_fingerprints(docs, lexicon)

    all_terms = [f"f{doc_id}w{i}" for doc_id in range(40) for i in range(200)]
    lexicon = create_local_df(spark, zip(all_terms), "term string")
    original_df = make_fingerprints(0).toDF("doc_id", "n", "own")
    similarity = compute_similarity(col("own"), col("fingerprint"))
    unchanged, one_replaced, half_replaced, all_replaced = (
        mean(
            row[0]
            for row in make_fingerprints(num_replaced)
            .join(original_df, "doc_id")
            .select(similarity)
            .collect()
        )
        for num_replaced in (0, 1, 50, 100)
    )
    assert (
        unchanged == 1
        and one_replaced > 0.6
        and 0.05 < half_replaced < 0.3
        and all_replaced == 0
    )


def test_handles_edge_case_rows_and_texts_with_too_few_terms(spark):
    lexicon = create_local_df(spark, zip("abcdeé"), "term string")
    texts = [
        None,
        "",
        "a b",
        "a, b",
        "a b c d é",
        "É, D; c b a a rare",
        "a b c d é " * 200_000,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[4])]
    fingerprints_df = compute_fingerprints(
        samples.with_conflicting_columns(samples.make_documents_df(spark, rows)),
        lexicon,
    )
    formatted_rows = fingerprints_df.select(
        "doc_id", format_fingerprint(col("fingerprint"))
    ).collect()
    by_id = dict(formatted_rows)
    assert len(formatted_rows) == len(rows) - 1 and len(set(by_id.values())) == 4
    assert (
        by_id[0] == by_id[1]
        and by_id[2] != by_id[3]
        and by_id[4] == by_id[5] == by_id[6] == by_id[None]
    )


def test_plan_has_no_python_udfs(spark, sample_dir, capsys):
    docs = queries.read(spark, sample_dir, "documents")
    compute_fingerprints(
        docs, create_local_df(spark, [("a",)], "term string")
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    docs = samples.make_documents_df(spark, [])
    assert compute_fingerprints(docs, build_lexicon(docs)).collect() == []
