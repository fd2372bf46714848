"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query takes `(spark, data_dir)`, runs one operator on a full table, and returns digests and
counts instead of large outputs. Queries that can be expressed in SQL have an equivalent DuckDB
`..._SQL` constant, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from txnlake.llm import bpe, documents, quality
from txnlake.llm.line_dedup import drop_common_lines
from txnlake.llm.near_dedup import assign_clusters
from txnlake.llm.neighbours import build_index
from txnlake.llm.packing import pack_documents
from txnlake.llm.substring_dedup import remove_duplicate_substrings
from txnlake.llm.url_filter import UrlRule, apply_url_rules

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 0
MIN_QUALITY = 0.7
URL_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first copy, and report removals per document."""
    n_bytes = octet_length(documents.text()).cast("long")
    return remove_duplicate_substrings(read(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def get_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and `URL_RULES` verdict. Unmatched pages are allowed."""
    verdicts_df = apply_url_rules(read(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def get_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces_df = pack_documents(
        read(spark, data_dir, "documents"), BYTE_TOKENIZER, SEPARATOR_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th `vec_id`, with the distance as `score`."""
    vectors_df = read(spark, data_dir, "embeddings")
    neighbours_df = build_index(vectors_df).search(
        vectors_df.filter(col("vec_id") % 100 == 0)
    )
    return neighbours_df.select(
        "query_id", "rank", "vec_id", col("distance").alias("score")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode documents with the word-level tokenizer, returning counts and digests."""
    return bpe.encode(
        read(spark, data_dir, "documents"), WORD_TOKENIZER, decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per document after line deduplication.

    Long lines that appear in five or more documents are kept only in the last document.
    """
    return drop_common_lines(read(spark, data_dir, "documents"), keep_in="last").select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


COMMON_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no)
                       FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by their bags of five-word shingles, at a similarity threshold of 0.8."""
    return assign_clusters(read(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels in the 25% `held_out` split are used only in tests."""
    docs_df = read(spark, data_dir, "documents")
    scored_df = quality.train_quality_model(
        docs_df, get_trusted_doc_ids(spark, data_dir)
    ).score(docs_df)
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def get_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids marked as high quality in `labels`, excluding the held-out split."""
    labels_df = read(spark, data_dir, "labels")
    return labels_df.filter((col("quality") == 1) & ~_is_held_out()).select("doc_id")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
