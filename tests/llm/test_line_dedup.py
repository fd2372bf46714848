from hashlib import sha256

import duckdb
import pytest

from tests.llm import samples
from txnlake.llm import queries
from txnlake.llm.line_dedup import (
    drop_common_lines,
    build_duplicate_bloom_filter,
    filter_candidate_duplicates,
)
from txnlake.session import create_local_df

FOOTER = "All the words of this footer are made up, étc."


def test_sample_data_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.COMMON_LINES_SQL).fetchall()
    assert any(dropped for _, _, dropped, _ in expected)
    assert sorted(
        map(tuple, queries.find_common_lines(spark, sample_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("max_filter_bytes", [8, 1 << 20])
def test_normalizes_lines_applies_thresholds_and_keeps_last(spark, max_filter_bytes):
    short_line = "é" * 39
    rare_line = "This line is long, but only four documents have it."
    rows = [
        (1, f"{FOOTER}\n{short_line}\n{rare_line}\n{rare_line}"),
        (2, f" \t{FOOTER.replace('All', 'ALL')}\v\f\r\n{short_line}\n{rare_line}"),
        (3, f"{short_line}\n{FOOTER}\n\n{FOOTER}\n{rare_line}\n"),
        (4, FOOTER),
        (5, f"{FOOTER}\n{FOOTER}\n{short_line}\n{rare_line}"),
        (6, f"{FOOTER.upper()}\n\xa0{FOOTER}\n{short_line}"),
        (7, None),
        (8, ""),
    ]
    docs = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    actual = drop_common_lines(
        docs, keep_in="last", max_filter_bytes=max_filter_bytes
    ).collect()
    assert {
        row.doc_id: (row.n_lines, row.dropped_lines, row.kept_text) for row in actual
    } == {
        1: (4, [0], f"{short_line}\n{rare_line}\n{rare_line}"),
        2: (3, [0], f"{short_line}\n{rare_line}"),
        3: (6, [1, 3], f"{short_line}\n\n{rare_line}\n"),
        4: (1, [0], ""),
        5: (4, [], rows[4][1]),
        6: (3, [], rows[5][1]),
        7: (1, [], ""),
        8: (1, [], ""),
    }
    assert samples.conflicting_columns_preserved(actual)


def test_document_frequency_counts_distinct_non_null_ids(spark):
    def get_retained_ids(doc_ids):
        docs = samples.make_documents_df(
            spark, [(doc_id, FOOTER) for doc_id in doc_ids]
        )
        retained_rows = (
            drop_common_lines(docs, min_documents=3).filter("kept_text <> ''").collect()
        )
        return sorted(row.doc_id or 0 for row in retained_rows)

    assert get_retained_ids([1, 1, 2, 2, None]) == [0, 1, 1, 2, 2]
    assert get_retained_ids([1, 1, 2, 2, 3, None]) == [0, 1, 1]


def test_handles_document_with_many_lines(spark):
    rows = [(1, FOOTER), (2, f"{FOOTER}\nkept\n" * 100_000)]
    deduped_df = drop_common_lines(
        samples.make_documents_df(spark, rows), min_documents=2
    )
    assert (
        deduped_df.filter("doc_id = 2").select("kept_text").first()[0]
        == "kept\n" * 100_000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    digests = [sha256(str(i).encode()).digest() for i in range(60_000)]
    lines_df = create_local_df(
        spark, zip(digests + digests[:1000]), "digest binary"
    ).repartition(7)
    bloom_filter = spark.sparkContext.broadcast(
        build_duplicate_bloom_filter(lines_df, 1 << 20)
    )
    candidates = {
        bytes(row.digest)
        for row in filter_candidate_duplicates(lines_df, bloom_filter).collect()
    }
    assert candidates >= set(digests[:1000])
    assert len(candidates) < 1000 + 0.01 * len(digests)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(samples.make_documents_df(spark, [])).collect() == []
