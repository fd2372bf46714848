"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

Very common terms are uninformative, and very rare ones are mostly noise. The lexicon contains the
terms in between, and a document is hashed by its sorted lexicon terms. Changing a single term
changes that hash, so additional hashes are computed over random subsets of the lexicon, which may
exclude the term. Smaller subsets tolerate larger edits.

This module uses only DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Sequence
from hashlib import sha512

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log,
    lower,
    nullif,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txnlake.llm import documents
from txnlake.llm.scratch import materialize_result

# For each hash in a fingerprint, how many times the lexicon is randomly halved to form its subset.
DEFAULT_HALVINGS = (0, *[1] * 3, *[3] * 8, *[5] * 16, *[7] * 20)

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_MAX_BROADCAST_TERMS = 1_000_000


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 7.0
) -> DataFrame:
    """Return `term`, `documents` and `idf` for terms whose inverse document frequency is in range.

    A term is a lowercased run of letters and digits, and `idf` is ln(rows / rows with the term).
    Duplicate rows are counted, and terms found in only one row are excluded. Regardless of corpus
    size, the lexicon has at most exp(`max_idf`) times the mean number of terms per document.
    """
    term_stats = (
        docs.select(explode(_extract_distinct_terms()).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("documents"))
        .withColumn("idf", log(docs.count() / col("documents")))
    )
    is_eligible = col("idf").between(min_idf, max_idf) & (col("documents") > 1)
    return materialize_result(
        term_stats.filter(is_eligible & (col("term") != "")), "lexicon"
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    halvings: Sequence[int] = DEFAULT_HALVINGS,
    min_terms: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_terms` (lexicon term count) and `fingerprint` (hash array) per document.

    A hash is null if its subset contains none of the document's terms. A document with fewer than
    `min_terms` terms cannot be identified reliably, so all its hashes fall back to the full-text
    hash; this includes null and empty texts. Identical texts have identical fingerprints. Duplicate
    rows produce one row, and a null id is treated like any other id.
    """
    term_hashes = lexicon.select(xxhash64("term").alias("known"))
    if lexicon.count() <= _MAX_BROADCAST_TERMS:
        term_hashes = broadcast(term_hashes)
    # Always keep the first term, so documents with no lexicon terms still produce a row.
    doc_terms = (
        docs.select(*documents.build_key_columns(), "text")
        .select(
            *documents.KEY_COLUMNS,
            posexplode(_extract_distinct_terms()).alias("number", "term"),
        )
        .join(term_hashes, xxhash64("term") == col("known"), "left")
        .filter(col("known").isNotNull() | (col("number") == 0))
        .groupBy(*documents.KEY_COLUMNS)
        .agg(sort_array(array_distinct(collect_list("known"))).alias("terms"))
    )

    def hash_subset(subset: Column) -> Column:
        mask, expected = subset[0], subset[1]
        return xxhash64(
            F.filter("terms", lambda term: term.bitwiseAND(mask) == expected)
        )

    subsets = lit(
        [_get_subset_bitmask(index, count) for index, count in enumerate(halvings)]
    )
    hashes = transform(subsets.cast("array<array<long>>"), hash_subset)
    hashes = transform(hashes, lambda value: nullif(value, xxhash64(array())))
    fallback_hashes = array_repeat("variant", len(halvings))
    fingerprint = when(size("terms") >= min_terms, hashes).otherwise(fallback_hashes)
    return doc_terms.select(
        "doc_id", size("terms").alias("n_terms"), fingerprint.alias("fingerprint")
    )


def compute_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching hashes, ignoring subsets where both are null."""
    n_matches = size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match)
    )
    n_compared = size(array_compact(zip_with(left, right, lambda a, b: coalesce(a, b))))
    return when(n_compared == 0, 1.0).otherwise(n_matches / n_compared)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as hyphen-separated hex hashes, with nulls as empty strings."""
    return lower(
        array_join(transform(fingerprint, lambda value: F.hex(value)), "-", "")
    )


def _get_subset_bitmask(subset_index: int, halvings: int) -> list[int]:
    """Return a bitmask and the value a masked term hash must have to belong to the subset."""
    digest = sha512(str(subset_index).encode()).digest()
    positions = sorted(range(63), key=digest.__getitem__)[:halvings]
    return [
        sum(1 << bit for bit in positions),
        sum(digest[bit] % 2 << bit for bit in positions),
    ]


def _extract_distinct_terms() -> Column:
    """Return a text's distinct terms. The array can contain the empty string, so is never empty."""
    return array_distinct(split(lower(documents.text()), _TERM_SEPARATOR_PATTERN))
