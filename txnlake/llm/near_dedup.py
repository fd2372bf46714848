"""Clusters near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Compute a BagMinHash signature for each text and split it into LSH bands. Exact duplicates are
   represented by the copy with the smallest id.
2. Bucket texts that match in a band. Verify each against the bucket's centre, which resolves a
   group of near-duplicates with one comparison per member.
3. Resolve buckets that still span multiple clusters exactly: verify texts outside the largest
   cluster against the rest, in tiles of bounded size. In large buckets, overlap bounds first prune
   texts that share only boilerplate, and large clusters that are similar but below the threshold.

Verification computes the exact overlap of two shingle bags. Each tile returns only edges that merge
clusters. The cost is quadratic only in the texts of a bucket that the bounds cannot prune.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from txnlake.llm import arrays, documents
from txnlake.llm.bag_minhash import build_shingle_bags, compute_signatures
from txnlake.llm.components import find_connected_components
from txnlake.llm.scratch import CheckpointFn, materialize_result, scratch
from txnlake.llm.tasks import make_batch_factory, map_blocks

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_SIMILARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_slots) ** bands: three
    in a million at the default threshold. Each side of a tile is limited to about `tile_texts`
    texts or `tile_shingles` shingles; neither limit affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    tile_texts: int = 256
    tile_shingles: int = 200_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )


def assign_clusters(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` in each connected component of near-duplicates.

    Texts are lowercased and split on ASCII whitespace. A text shorter than one shingle matches only
    texts with the same words, so null, empty and blank texts form one cluster. Duplicate rows share
    a cluster. So do different texts with the same minimum id, because clusters are labelled by id.
    Rows with a null id are not clustered and get a null `class_id`.
    """
    return documents.join_on_document_key(
        docs, _compute_clusters(docs, likeness), "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per `assign_clusters` cluster, plus all null-id rows."""
    canonical = _compute_clusters(docs, likeness).filter(
        col("class_id") == col("doc_id")
    )
    canonical = canonical.groupBy("doc_id").agg(F.min("variant").alias("variant"))
    row_number = F.row_number().over(
        Window.partitionBy(*documents.KEY_COLUMNS).orderBy("doc_id")
    )
    deduplicated = (
        documents.nest_rows(docs)
        .select(*documents.build_key_columns(), "row")
        .join(canonical.hint("shuffle_hash"), documents.KEY_COLUMNS)
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return documents.unnest_rows(deduplicated).union(
        docs.filter(col("doc_id").isNull())
    )


def _compute_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    with scratch(docs.sparkSession) as checkpoint:
        texts = documents.select_keyed_texts(docs)
        sketches = checkpoint(
            map_blocks(
                texts.withColumn("digest", unhex(sha2("text", 256))),
                partial(_compute_sketches, likeness=likeness),
                "doc_id long, variant long, digest binary, weight long, buckets array<long>",
            )
        )
        canonical = checkpoint(
            sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        members = _get_bucket_members(
            sketches.join(canonical, ["digest", "doc_id"], "left_semi"), checkpoint
        )
        candidates = (
            members.select(*documents.KEY_COLUMNS).distinct().hint("shuffle_hash")
        )
        texts = checkpoint(
            texts.join(candidates, documents.KEY_COLUMNS).distinct().drop("variant")
        )

        members = members.drop("variant").withColumn("class_id", col("doc_id"))
        centre_groups = members.withColumn("bucket", col("centre")).distinct()
        centre_groups = checkpoint(
            centre_groups.withColumn("is_probe", col("doc_id") == col("centre"))
        )
        roots = find_connected_components(
            _verified_links(centre_groups, texts, likeness, checkpoint), checkpoint
        )

        unresolved = _update_cluster_ids(
            members.filter(col("doc_id") != col("centre")), roots
        )
        unresolved = _get_unresolved_buckets(unresolved, checkpoint)
        unresolved = _prune_unmatchable_members(unresolved, texts, likeness, checkpoint)
        unresolved = _prune_dissimilar_probes(unresolved, texts, likeness, checkpoint)
        edges = _verified_links(unresolved, texts, likeness, checkpoint)
        roots = find_connected_components(edges.union(roots), checkpoint)

        exact_clusters = sketches.join(
            canonical.withColumnRenamed("doc_id", "class_id"), "digest"
        )
        clusters = _update_cluster_ids(
            exact_clusters.select(*documents.KEY_COLUMNS, "class_id"), roots
        )
        return materialize_result(clusters.distinct(), "near-duplicates")


def _compute_sketches(block: pa.RecordBatch, likeness: SimilarityConfig) -> list:
    bags = build_shingle_bags(block["text"], likeness.shingle_words)
    bands = compute_signatures(bags, likeness.bands * likeness.band_slots)
    bands = bands.reshape(len(block), likeness.bands, likeness.band_slots)
    buckets = np.arange(likeness.bands, dtype=np.uint64)
    for slot in range(likeness.band_slots):
        buckets = arrays.mix64(buckets * arrays.GOLDEN_GAMMA + bands[:, :, slot])
    buckets = pa.FixedSizeListArray.from_arrays(
        buckets.view(np.int64).ravel(), likeness.bands
    )
    return [block["doc_id"], block["variant"], block["digest"], bags.weights(), buckets]


def _get_bucket_members(sketches: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return the members of buckets with more than one text, along with each bucket's `centre`.

    The centre is the member with the largest total bucket size. It is the most likely to match the
    others, and a cluster's buckets usually share it, so their comparisons can be deduplicated.
    """
    bucketed = sketches.select(
        *documents.KEY_COLUMNS, "weight", explode("buckets").alias("bucket")
    )
    bucket_sizes = checkpoint(bucketed.groupBy("bucket").count().filter("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = bucketed.join(bucket_sizes, "bucket").repartition("doc_id").distinct()
    members = checkpoint(members.withColumn("company", total_bucket_size))
    centre = F.min(struct(-col("company"), "doc_id"))["doc_id"].alias("centre")
    centres = checkpoint(members.groupBy("bucket").agg(centre))
    return checkpoint(members.join(centres, "bucket").drop("count", "company"))


def _update_cluster_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
    return joined.withColumn("class_id", coalesce("root", "class_id")).drop("root")


def _get_unresolved_buckets(members: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return members of multi-cluster buckets. Those outside the largest cluster become probes."""
    members = checkpoint(members)
    bucket_stats = checkpoint(
        members.groupBy("bucket", "class_id")
        .agg(count("*").alias("texts"), F.min("weight").alias("lightest"))
        .groupBy("bucket")
        .agg(
            F.max(struct("texts", "class_id"))["class_id"].alias("largest"),
            F.sum("texts").alias("texts"),
            F.min("lightest").alias("lightest"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    is_probe = col("class_id") != col("largest")
    return checkpoint(
        members.join(bucket_stats, "bucket").withColumn("is_probe", is_probe)
    )


def _prune_unmatchable_members(
    members: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Drop members of large buckets that have too many unshared shingles to meet the threshold."""
    is_large_bucket = col("texts") > likeness.tile_texts
    large_bucket_docs = members.filter(is_large_bucket).select("doc_id")
    if large_bucket_docs.isEmpty():
        return members
    shingles = map_blocks(
        texts.join(large_bucket_docs.distinct(), "doc_id"),
        partial(_aggregate_shingles, width=likeness.shingle_words),
        "shingle long, doc_id long, count long, texts long",
    )
    unshared_counts = (
        shingles.groupBy("shingle")
        .agg(F.min("doc_id"), F.sum("count"), F.sum("texts"))
        .toDF(*shingles.columns)
        .filter("texts = 1")
        .groupBy("doc_id")
        .agg(F.sum("count").alias("private"))
    )
    can_match = _can_meet_threshold(
        col("weight") - coalesce("private", lit(0)), likeness
    )
    return checkpoint(
        members.join(unshared_counts, "doc_id", "left").filter(
            ~is_large_bucket | can_match
        )
    )


def _prune_dissimilar_probes(
    members: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Clear `is_probe` for large-cluster texts with too little overlap with other large clusters.

    They remain bucket members, so probes from small clusters are still compared against them.
    """
    group_keys = ["bucket", "class_id"]
    cluster_sizes = (
        members.filter(col("texts") > likeness.tile_texts)
        .groupBy(*group_keys, "is_probe")
        .count()
    )
    large_clusters = checkpoint(
        cluster_sizes.filter(col("count") > likeness.tile_texts)
    )
    if large_clusters.filter("is_probe").isEmpty():
        return members
    large_cluster_docs = (
        members.join(large_clusters, group_keys, "left_semi")
        .select("doc_id", "class_id")
        .distinct()
    )
    shingles = checkpoint(
        map_blocks(
            texts.join(large_cluster_docs, "doc_id"),
            partial(_explode_shingles, width=likeness.shingle_words),
            "doc_id long, class_id long, shingle long, count long",
        )
    )
    spans_clusters = (F.min("class_id") != F.max("class_id")).alias("in_several")
    shared_shingles = checkpoint(
        shingles.groupBy("shingle").agg(spans_clusters).filter("in_several")
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("doc_id")
        .agg(F.sum("count").alias("shared"))
    )
    joined = members.join(large_clusters.drop("is_probe"), group_keys, "left").join(
        shared_counts, "doc_id", "left"
    )
    must_probe = col("count").isNull() | _can_meet_threshold(
        coalesce("shared", lit(0)), likeness
    )
    return checkpoint(joined.withColumn("is_probe", col("is_probe") & must_probe))


def _can_meet_threshold(max_overlap: Column, likeness: SimilarityConfig) -> Column:
    """Check whether a member could match another in its bucket, given an upper bound on overlap."""
    min_union = col("weight") + greatest(col("lightest") - max_overlap, lit(0))
    return max_overlap >= (likeness.threshold - _SIMILARITY_TOLERANCE) * min_union


def _explode_shingles(block: pa.RecordBatch, width: int) -> list:
    bags = build_shingle_bags(block["text"], width)
    ids = block.select(["doc_id", "class_id"]).take(bags.row)
    return [*ids.columns, bags.shingle.view(np.int64), bags.count]


def _aggregate_shingles(block: pa.RecordBatch, width: int) -> list:
    """Return a block's distinct shingles with first doc id, count in that doc and doc frequency."""
    bags = build_shingle_bags(block["text"], width)
    shingles, first_indices, doc_freqs = np.unique(
        bags.shingle, return_index=True, return_counts=True
    )
    doc_ids = block["doc_id"].take(bags.row[first_indices])
    return [shingles.view(np.int64), doc_ids, bags.count[first_indices], doc_freqs]


def _verified_links(
    members: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Compare each bucket's probes with all its members and return edges `(a, b)` between clusters.

    Each bucket is hash-partitioned into a grid of tiles: probes by row and members by column.
    """

    def count_blocks(condition: Column) -> Column:
        fraction = greatest(
            col("weight") / likeness.tile_shingles, lit(1 / likeness.tile_texts)
        )
        return ceil(F.sum(when(condition, least(fraction, lit(1)))))

    grids = checkpoint(
        members.groupBy("bucket")
        .agg(
            count_blocks(col("is_probe")).alias("rows"),
            count_blocks(lit(True)).alias("columns"),
            count("*").alias("members"),
        )
        .filter("rows > 0 AND members > 1")
    )
    row, column = (
        pmod(xxhash64("doc_id"), dimension) for dimension in ("rows", "columns")
    )
    start = lit(0)
    column_tiles = transform(
        sequence(start, col("rows") - 1), lambda n: array(n, column)
    )
    row_tiles = transform(sequence(start, col("columns") - 1), lambda n: array(row, n))
    tiles = when(col("is_probe"), array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    tile_members = (
        members.join(grids, "bucket")
        .withColumn("tile", explode(tiles))
        .withColumn("is_probe", col("is_probe") & (col("tile")[0] == row))
        .select("bucket", "tile", "doc_id", "class_id", "is_probe")
    )
    make_batch = make_batch_factory(members.sparkSession, "a long, b long")

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([make_batch(_find_spanning_edges(tile, likeness))])

    tile_groups = tile_members.join(texts, "doc_id").groupBy("bucket", "tile")
    return tile_groups.applyInArrow(verify_tile, "a long, b long")


def _find_spanning_edges(tile: pa.Table, likeness: SimilarityConfig) -> list[list[int]]:
    bags = build_shingle_bags(tile["text"].combine_chunks(), likeness.shingle_words)
    weights = bags.weights()
    offsets = np.searchsorted(bags.row, np.arange(len(tile) + 1))
    unique_shingles, shingle_ids = np.unique(bags.shingle, return_inverse=True)
    probe_counts = np.zeros(len(unique_shingles), np.int64)
    cluster_ids = tile["class_id"].to_numpy().copy()
    sources, targets = [], []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        if (cluster_ids == cluster_ids[probe]).all():
            break
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_counts[shingle_ids[probe_slice]] = bags.count[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_counts[shingle_ids], bags.count), offsets[:-1]
        )
        probe_counts[shingle_ids[probe_slice]] = 0
        is_match = overlap >= (likeness.threshold - _SIMILARITY_TOLERANCE) * (
            weights + weights[probe] - overlap
        )
        matched_clusters = np.unique(
            cluster_ids[is_match & (cluster_ids != cluster_ids[probe])]
        )
        sources += [cluster_ids[probe]] * len(matched_clusters)
        targets += matched_clusters.tolist()
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[probe]
    return [sources, targets]
