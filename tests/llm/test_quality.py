import zlib

import pytest

from tests.llm import samples
from txnlake.errors import MissingInputError
from txnlake.llm import quality, queries
from txnlake.session import create_local_df


def generate_corrupted_text(seed: int) -> str:
    """Generate one of three kinds of deliberately corrupted text, selected by the seed."""
    words = samples.generate_words(150, seed)
    return [" ".join(words[:2] * 70), "!! ".join(words).upper(), " | ".join(words)][
        seed % 3
    ]


def make_trusted_ids_df(spark, ids):
    return create_local_df(spark, zip(ids), "doc_id long")


def test_model_predicts_held_out_labels(spark, sample_dir):
    scores = {
        row.doc_id: row
        for row in queries.compute_quality_scores(spark, sample_dir).collect()
    }
    assert len(scores) == len(samples.read_table_rows(sample_dir, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = [
        r
        for r in samples.read_table_rows(sample_dir, "labels")
        if scores[r["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scores[row["doc_id"]].predicted for row in labels if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_trusted_ids_exclude_held_out_documents(spark, sample_dir):
    ids = [
        row.doc_id for row in queries.get_trusted_doc_ids(spark, sample_dir).collect()
    ]
    assert ids and all(zlib.crc32(str(doc_id).encode()) % 4 != 2 for doc_id in ids)


@pytest.mark.parametrize("good", [600, 1700, 2000])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, good):
    rows = [
        (
            n,
            (
                samples.generate_prose(60 + n % 200, n)
                if n < good
                else generate_corrupted_text(n)
            ),
        )
        for n in range(2000)
    ]
    docs_df = samples.make_documents_df(spark, rows)
    model = quality.train_quality_model(
        docs_df, make_trusted_ids_df(spark, range(0, good, 3)), sample_rows=500
    )
    assert model.prior == pytest.approx(good / len(rows), abs=0.03)
    scored_rows = model.score(docs_df).collect()
    misclassified = [
        row for row in scored_rows if (row.score >= 0.7) != (row.doc_id < good)
    ]
    assert len(misclassified) <= 0.005 * len(rows)


def test_edge_case_row_scores_depend_only_on_text(spark):
    rows = [
        (n, samples.generate_prose(100, n) if n % 5 else generate_corrupted_text(n))
        for n in range(200)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, rows[1][1]),
        rows[1],
        (202, samples.generate_prose(300_000, 0)),
    ]
    docs_df = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    model = quality.train_quality_model(
        docs_df,
        make_trusted_ids_df(spark, [None, 1, 1, *(n for n in range(99) if n % 5)]),
    )
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(rows) and samples.conflicting_columns_preserved(
        scored_rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(rows) - 3


def test_all_documents_pass_when_trusted_set_is_empty(spark):
    docs_df = samples.make_documents_df(spark, [(1, "some text"), (2, None)])
    scored_df = quality.train_quality_model(
        docs_df, make_trusted_ids_df(spark, [])
    ).score(docs_df)
    assert [row.score for row in scored_df.collect()] == [1, 1]
    empty_df = samples.make_documents_df(spark, [])
    assert (
        quality.train_quality_model(empty_df, make_trusted_ids_df(spark, [1]))
        .score(empty_df)
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "trusted_ids", [range(1, 100, 5), []], ids=["learnt", "nothing trusted"]
)
def test_save_and_load_preserves_scores(spark, tmp_path, trusted_ids):
    rows = [
        (n, samples.generate_prose(100, n) if n % 5 else generate_corrupted_text(n))
        for n in range(100)
    ]
    docs_df = samples.make_documents_df(spark, rows)
    with pytest.raises(MissingInputError):
        quality.QualityModel.load(spark, str(tmp_path))
    model = quality.train_quality_model(
        docs_df, make_trusted_ids_df(spark, trusted_ids)
    )
    model.save(spark, str(tmp_path))
    loaded = quality.QualityModel.load(spark, str(tmp_path))
    assert loaded.prior == model.prior
    assert sorted(loaded.score(docs_df).collect()) == sorted(
        model.score(docs_df).collect()
    )
