"""From raw documents to packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last preserves the columns of `docs`. Stages that remove text keep every row,
update `n_chars`, and replace null text with an empty string. See the operators' docstrings for
other edge cases; empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from txnlake.llm import quality, queries
from txnlake.llm.documents import nest_rows, unnest_rows
from txnlake.llm.line_dedup import drop_common_lines
from txnlake.llm.near_dedup import drop_near_duplicates
from txnlake.llm.packing import pack_documents
from txnlake.llm.scratch import materialize_result, scratch
from txnlake.llm.substring_dedup import remove_duplicate_substrings


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier using the trusted documents in `labels` and drop low-scoring documents."""
    model = quality.train_quality_model(
        docs, queries.get_trusted_doc_ids(spark, sf_dir)
    )
    return unnest_rows(
        model.score(nest_rows(docs)).filter(col("score") >= queries.MIN_QUALITY)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last such document."""
    return unnest_rows(
        drop_common_lines(nest_rows(docs), keep_in="last"), col("kept_text")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first occurrence."""
    return unnest_rows(
        remove_duplicate_substrings(nest_rows(docs), whole_characters=True),
        col("kept").cast("string"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return segments with token IDs and a checksum."""
    segments_df = pack_documents(docs, queries.BYTE_TOKENIZER, queries.SEPARATOR_ID)
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_substrings),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, through Parquet tables under `spark.checkpoint.dir`."""
    docs = queries.read(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with scratch(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run_pipeline(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
