import pytest

import corpus_pipeline
from tests.llm import samples
from txnlake.llm.queries import BYTE_TOKENIZER
from txnlake.session import create_local_df


@pytest.fixture
def labelled_dir(spark, tmp_path):
    labels_df = create_local_df(
        spark, ((n, 1) for n in range(150)), "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, labelled_dir):
    texts = {n: samples.generate_prose(150, n) for n in range(200)}
    footer = samples.generate_prose(9, 900)
    passage = samples.generate_prose(60, 901)
    duplicate_texts = {n: f"{texts[n]}\n{footer}" for n in range(10, 16)}
    duplicate_texts |= {21: texts[20], 22: f"{texts[20]} and more"}
    duplicate_texts |= {30: f"{texts[30]}<{passage}>", 31: f"{texts[31]}({passage})"}
    # Deliberately corrupted or missing texts.
    low_quality_texts = {n: "BUY!!! NOW!!! " * 60 for n in range(300, 330)} | {
        330: None,
        331: "",
    }
    rows = [*(texts | duplicate_texts | low_quality_texts).items(), (40, texts[40])]
    docs_df = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, labelled_dir).write.parquet(f"{labelled_dir}/{name}")
        docs_df = spark.read.parquet(f"{labelled_dir}/{name}")
        if name != "packing":
            results = docs_df.collect()
            assert (
                docs_df.dtypes == input_dtypes
                and samples.conflicting_columns_preserved(results)
            )
            assert all(row.n_chars == len(row.text) for row in results)
            stage_outputs.append({row.doc_id: row.text for row in results})

    assert stage_outputs[0] == texts | duplicate_texts
    assert stage_outputs[1] == stage_outputs[0] | {n: texts[n] for n in range(10, 15)}
    assert stage_outputs[2] == {
        n: text for n, text in stage_outputs[1].items() if n not in (21, 22)
    }
    assert stage_outputs[3] == stage_outputs[2] | {31: f"{texts[31]}()"}
    token_counts = {
        n: len(samples.encode_with_reference(BYTE_TOKENIZER, text)) + 1
        for n, text in stage_outputs[3].items()
    }
    assert dict(docs_df.groupBy("doc_id").sum("length").collect()) == token_counts


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [("line_dedup", 7), ("minhash_near_dedup", 5), ("suffix_array_dedup", 7)],
)
def test_dedup_stages_handle_edge_case_rows(spark, labelled_dir, name, rows_out):
    rows = [(None, None), (None, "a"), (1, None), (2, ""), (3, "b"), (3, "b")]
    docs_df = samples.make_documents_df(
        spark, [*rows, (4, samples.generate_prose(100_000, 0))]
    )
    conflicting_columns = (
        f"7 AS {column}" for column in ("kept", "class_id", "n_lines")
    )
    docs_df = docs_df.selectExpr("*", "string(NULL) AS lang", *conflicting_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, labelled_dir)
    results = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and len(results) == rows_out
    assert {row[2:] for row in results} == {(None, 7, 7, 7)}
    assert {row.text or "" for row in results} == {
        "",
        "a",
        "b",
        samples.generate_prose(100_000, 0),
    }


def test_empty_corpus_returns_no_pieces(spark, labelled_dir):
    samples.make_documents_df(spark, []).write.parquet(
        f"{labelled_dir}/documents.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, labelled_dir).collect() == []
