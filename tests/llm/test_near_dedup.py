import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if

from tests.llm import samples
from txnlake.llm import near_dedup, queries
from txnlake.llm.bag_minhash import ShingleBags, compute_signatures
from txnlake.llm.components import find_connected_components
from txnlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_clusters,
)
from txnlake.llm.scratch import scratch
from txnlake.session import create_local_df


def brute_force_clusters(rows):
    """Map each doc ID to its cluster, using exact weighted Jaccard on pairs sharing a shingle."""
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(rows):
        words = (text or "").lower().encode().split()
        bags[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    cluster_ids = {doc_id: doc_id for doc_id in bags}
    overlaps = Counter()
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    for shingle, doc_ids in inverted_index.items():
        for a, b in combinations(doc_ids, 2):
            overlaps[a, b] += min(bags[a][shingle], bags[b][shingle])
    for (a, b), overlap in overlaps.items():
        if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return cluster_ids


def collect_cluster_ids(df):
    return {row.doc_id: row.class_id for row in df.collect()}


@pytest.mark.parametrize("heaviest", [1, 3, 40, 5000])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(heaviest):
    rng = np.random.default_rng(heaviest)
    match_rates = []
    expected = []
    for size in [1, 2, 5, 300] * 25:
        shingles = rng.integers(0, 1 << 63, size + 1, np.uint64)
        counts_a, counts_b = rng.integers(1, heaviest + 1, (2, size))
        shingles_and_counts = np.append(shingles[:-1], shingles[1:]), np.append(
            counts_a, counts_b
        )
        signature_a, signature_b = compute_signatures(
            ShingleBags(np.repeat([0, 1], size), *shingles_and_counts), 160
        )
        overlap = np.minimum(counts_a[1:], counts_b[:-1]).sum()
        match_rates.append((signature_a == signature_b).mean())
        expected.append(overlap / (counts_a.sum() + counts_b.sum() - overlap))
    errors = np.subtract(match_rates, expected)
    assert abs(errors.mean()) < 0.01
    assert errors.std() < 0.045


def test_signature_is_independent_of_other_documents_in_batch():
    shingles = np.arange(1, 1001, dtype=np.uint64) * 977
    counts = np.arange(1000) % 7 + 1
    batch_signatures = compute_signatures(
        ShingleBags(np.arange(1000) // 2, shingles, counts), 160
    )
    single_doc_signatures = compute_signatures(
        ShingleBags(np.zeros(2, int), shingles[-2:], counts[-2:]), 160
    )
    assert (batch_signatures[-1] == single_doc_signatures[0]).all()


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (700, 700),
        (999, 500),
    ]
    with scratch(spark) as materialize:
        actual = dict(
            find_connected_components(
                create_local_df(spark, edges, "a long, b long"), materialize
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in samples.read_table_rows(sample_dir, "documents")
    ]
    assert collect_cluster_ids(
        queries.find_near_duplicate_clusters(spark, sample_dir)
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(tile_texts=4, tile_shingles=300)]
)
def test_matches_brute_force_with_chained_edits_and_boilerplate(spark, likeness):
    rng = random.Random(1)
    texts = [samples.generate_words(100, 0)]
    for edit_id in range(120):
        variant = list(rng.choice(texts))
        for position in rng.sample(range(100), rng.choice([1, 2, 2, 3, 4])):
            variant[position] = f"edit{edit_id}"
        texts.append(variant)
    texts += [
        samples.generate_words(30, 1) + samples.generate_words(rng.randint(1, 12), n)
        for n in range(2, 80)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    expected = brute_force_clusters(rows)
    assert 20 < len(set(expected.values())) < 150
    assert (
        collect_cluster_ids(
            assign_clusters(samples.make_documents_df(spark, rows), likeness)
        )
        == expected
    )


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_verify = near_dedup._verified_links
    comparison_counts = []

    def count_and_verify(members_df, *args):
        pair_counts_df = members_df.groupBy("bucket").agg(
            count_if("is_probe") * count("*")
        )
        comparison_counts.extend(row[1] for row in pair_counts_df.collect())
        return original_verify(members_df, *args)

    # Two near-duplicate clusters plus singletons, all sharing a 160-word prefix.
    prefix = samples.generate_words(160, 0)
    texts = [
        [*prefix, *samples.generate_words(30, 1 + n % 2), f"end{n}"]
        for n in range(2000)
    ]
    texts += [[*prefix, *samples.generate_words(30, n)] for n in range(2000, 3000)]
    monkeypatch.setattr(near_dedup, "_verified_links", count_and_verify)
    actual = collect_cluster_ids(
        assign_clusters(
            samples.make_documents_df(spark, enumerate(map(" ".join, texts)))
        )
    )
    assert actual == {n: n % 2 if n < 2000 else n for n in range(3000)}
    assert sum(comparison_counts) < 20 * len(texts)


def test_handles_edge_case_texts_repeated_shingles_and_threshold_boundary(spark):
    base_words = samples.generate_words(104, 1)
    long_doc_words = samples.generate_words(100_000, 2)
    texts = [None, "", " \n", "two words", "Two\twords ", "two others"]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:84]),
        " ".join(base_words[21:]),
    ]
    texts += [
        "la " * 104,
        "la " * 84,
        "la " * 50,
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
    ]
    clusters_df = assign_clusters(
        samples.with_conflicting_columns(
            samples.make_documents_df(spark, enumerate(texts))
        )
    )
    assert collect_cluster_ids(clusters_df) == dict(
        enumerate([0, 0, 0, 3, 3, 5, 6, 6, 8, 9, 9, 11, 12, 12])
    )
    assert samples.conflicting_columns_preserved(clusters_df.collect())


def test_keeps_one_row_per_cluster_and_all_null_id_rows(spark):
    text_a = samples.generate_prose(80, 1)
    text_b = samples.generate_prose(80, 2)
    rows = [
        (2, text_a),
        (2, text_a),
        (3, f"{text_a} more"),
        (4, text_b),
        (None, text_a),
        (None, text_a),
    ]
    docs = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {2: 1, 4: 1, None: 2}


def test_empty_input_returns_no_rows(spark):
    assert assign_clusters(samples.make_documents_df(spark, [])).collect() == []
