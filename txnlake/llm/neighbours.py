"""Approximate nearest neighbour search using multi-index hashing (Norouzi et al., 2012).

Iterative quantisation (ITQ; Gong and Lazebnik, 2011) learns rotations so that the signs of a vector
form a good binary code. Each code is split into m substrings, with one hash table per substring. If
two codes differ in at most r bits, some substring differs in at most r / m, so probing each table
to that distance finds every code within the radius. Candidates are re-ranked by Euclidean distance.

Vectors are hash-partitioned into shards by id, and every query block is searched against every
shard. A task holds at most one shard and one block in memory, however skewed the codes are.
"""

import json
import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from txnlake.errors import MissingInputError
from txnlake.llm import arrays
from txnlake.llm.scratch import materialize_result
from txnlake.llm.tasks import add_columns, make_batch_factory
from txnlake.sources.files import Folder

_INDEX_FILE = "index.json"
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, distance double, hamming int"
_ROTATION_STEPS = 20
_PROBES_REMEMBERED = 1 << 14


@dataclass(frozen=True)
class IndexConfig:
    """Code length, sampling and partitioning settings for an index.

    Rotations are trained on at most `sample_rows` vectors. The search radius is calibrated on the
    exact neighbours of `calibration_rows` of those vectors, computed over the full dataset.
    """

    substrings: int = 16
    substring_bits: int = 8
    sample_rows: int = 10_000
    calibration_rows: int = 200
    shard_rows: int = 16_384
    block_rows: int = 8_192

    def __post_init__(self):
        if self.substring_bits not in (8, 16) or self.substrings < 1:
            raise ValueError("a code has one or more substrings of 8 or 16 bits")


@dataclass(frozen=True, eq=False)
class Coder:
    """Encodes vectors as binary codes using the signs of their centred, rotated components."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, num_bits: int) -> "Coder":
        """Fit PCA, then as many ITQ rotations as are needed to produce `num_bits` bits."""
        mean = sample.mean(axis=0)
        centred = (sample - mean) / (np.abs(sample - mean).max() or 1)
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :num_bits]
        components = centred @ axes
        rng = np.random.default_rng(0)
        projections = []
        for _ in range(math.ceil(num_bits / axes.shape[1])):
            rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
            for _ in range(_ROTATION_STEPS):
                left, _, right = np.linalg.svd(
                    components.T @ np.sign(components @ rotation)
                )
                rotation = left @ right
            projections.append(axes @ rotation)
        return cls(mean, np.hstack(projections)[:, :num_bits])

    def coded(self, vectors_df: DataFrame) -> DataFrame:
        """Return `vec_id`, `embedding` and `code` for valid vectors of the trained dimension."""

        def encode_batch(embeddings: pa.Array) -> list:
            packed = np.packbits(
                (_to_matrix(embeddings) - self.mean) @ self.projection > 0, axis=1
            )
            offsets = np.arange(len(packed) + 1) * packed.shape[1]
            return [arrays.build_binary_column(packed.ravel(), offsets)]

        valid_df = _filter_valid_vectors(vectors_df).filter(
            F.size("embedding") == len(self.mean)
        )
        return add_columns(valid_df, encode_batch, "code binary", col("embedding"))


class SubstringTables:
    """Per-substring hash tables over a shard's codes, given as rows of unsigned integers.

    Queries often share a substring, so probe results are cached as row bitmaps.
    """

    def __init__(self, codes: np.ndarray):
        self._bits_set = np.bitwise_count(np.arange(1 << 8 * codes.itemsize))
        buckets = (codes + np.arange(codes.shape[1]) * len(self._bits_set)).ravel()
        self._rows = np.argsort(buckets, kind="stable") // codes.shape[1]
        self._sizes = np.bincount(
            buckets, minlength=codes.shape[1] * len(self._bits_set)
        )
        self._starts = arrays.lengths_to_offsets(self._sizes)
        self._words = codes.view(f"u{math.gcd(codes[0].nbytes, 8)}").T.copy()
        self._probed: dict[tuple[int, int, int], np.ndarray] = {}

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance `radius` of `code`.

        With radius = m * r + a, either one of the first a + 1 substrings differs in at most r bits,
        or one of the remaining substrings differs in fewer than r.
        """
        bitmaps = [
            self._probe(table_idx, key, (radius - table_idx) // len(code))
            for table_idx, key in enumerate(code.tolist())
        ]
        rows = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bitmaps)).view(bool))
        diff_bits = (
            self._words.take(rows, axis=1) ^ code.view(self._words.dtype)[:, None]
        )
        return rows[np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int32) <= radius]

    def _probe(self, table_idx: int, key: int, radius: int) -> np.ndarray:
        """Return a bitmap of the rows whose key in one table is within `radius` bits of `key`."""
        if (table_idx, key, radius) not in self._probed:
            if len(self._probed) >= _PROBES_REMEMBERED:
                self._probed.clear()
            buckets = table_idx * len(self._bits_set) + (
                key ^ np.flatnonzero(self._bits_set <= radius)
            )
            is_match = np.zeros(self._words.shape[1], bool)
            is_match[
                self._rows[
                    arrays.concat_ranges(self._starts[buckets], self._sizes[buckets])
                ]
            ] = True
            self._probed[table_idx, key, radius] = np.packbits(is_match)
        return self._probed[table_idx, key, radius]


@dataclass(frozen=True, eq=False)
class Index:
    """A vector index holding the encoded vectors, their count and the Hamming search radius."""

    rows: DataFrame
    size: int
    coder: Coder
    design: IndexConfig
    radius: int

    def search(
        self, queries_df: DataFrame, k: int = 10, exact: bool = False
    ) -> DataFrame:
        """Return the k nearest neighbours of each query.

        The output columns are `query_id`, `rank` (1-based), `vec_id`, `distance` and `hamming`.

        Queries need a `vec_id` and an `embedding`; invalid queries are dropped. A query's own id is
        excluded, and ties are broken by the smaller id. The radius is widened for any shard with
        fewer than k candidates, so fewer than k results are returned only if the index is too
        small. Duplicate ids are returned once, at their minimum distance. Set `exact` to run a
        brute-force search.
        """
        queries_df = self.coder.coded(queries_df)
        num_shards = max(1, math.ceil(self.size / self.design.shard_rows))
        num_blocks = max(1, math.ceil(queries_df.count() / self.design.block_rows))
        make_batch = make_batch_factory(queries_df.sparkSession, _NEIGHBOUR_SCHEMA)
        radius = None if exact else self.radius
        key_dtype = f"u{self.design.substring_bits // 8}"

        def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [make_batch(_search_shard(shard, block, k, radius, key_dtype))]
            )

        shards_df = self.rows.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).withColumn("block", _explode_partition_ids(num_blocks))
        blocks_df = queries_df.withColumn(
            "shard", _explode_partition_ids(num_shards)
        ).withColumn("block", _hash_partition_id(num_blocks))
        cogrouped = shards_df.groupBy("shard", "block").cogroup(
            blocks_df.groupBy("shard", "block")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        return (
            cogrouped.applyInArrow(search_cogroup, _NEIGHBOUR_SCHEMA)
            .select("query_id", rank.alias("rank"), "vec_id", "distance", "hamming")
            .filter(col("rank") <= k)
        )

    def recall(self, queries_df: DataFrame, k: int = 10) -> float:
        """Return recall@k against an exact search, or 1 if there are no true neighbours."""
        approx_df = self.search(queries_df, k).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined_df = self.search(queries_df, k, exact=True).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        recall_at_k = joined_df.agg(avg(coalesce("found", lit(0)))).first()[0]
        return 1.0 if recall_at_k is None else recall_at_k

    def save(self, path: str) -> None:
        """Save the index to `path`, which must not already contain one.

        The metadata file is written last, so a partially written index can't be loaded.
        """
        self.rows.write.parquet(f"{path}/rows")
        params = {"coder": asdict(self.coder), "design": asdict(self.design)}
        metadata = params | {"size": self.size, "radius": self.radius}
        content = json.dumps(metadata, default=np.ndarray.tolist)
        Folder(self.rows.sparkSession, path).write_text(_INDEX_FILE, content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Index":
        """Load the index at `path`. Raises `MissingInputError` if it is missing or incomplete."""
        content = Folder(spark, path).read_text(_INDEX_FILE)
        if content is None:
            raise MissingInputError(f"there is no vector index at {path}")
        metadata = json.loads(content)
        coder = Coder(
            **{name: np.array(values) for name, values in metadata["coder"].items()}
        )
        encoded_df = spark.read.parquet(f"{path}/rows")
        return cls(
            encoded_df,
            metadata["size"],
            coder,
            IndexConfig(**metadata["design"]),
            metadata["radius"],
        )


def build_index(
    vectors_df: DataFrame,
    k: int = 10,
    target_recall: float = 0.99,
    design: IndexConfig = IndexConfig(),
) -> Index:
    """Index the valid rows of `vectors_df`, calibrating the radius to `target_recall` at k.

    A valid row has a `vec_id` and an `embedding` of the most common dimension that is finite,
    contains no nulls and is not all zeros. With no valid rows, the index is empty and searches
    return no results.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    dim_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dim, num_vectors = dim_counts_df.orderBy(desc("count"), "length").first() or (1, 0)
    sample_key = xxhash64("vec_id", "embedding") / 2.0**64 + 0.5

    def sample_vectors(max_rows: int) -> DataFrame:
        candidates_df = valid_df.filter(
            (F.size("embedding") == dim)
            & (sample_key <= 2 * max_rows / max(num_vectors, 1))
        )
        return candidates_df.orderBy(sample_key).limit(max_rows)

    sample = sample_vectors(design.sample_rows).toArrow()["embedding"].combine_chunks()
    training_vectors = _to_matrix(sample) if len(sample) else np.zeros((1, dim))
    coder = Coder.learn(training_vectors, design.substrings * design.substring_bits)
    index = Index(
        materialize_result(coder.coded(vectors_df), "vector-index"),
        num_vectors,
        coder,
        design,
        radius=0,
    )

    ground_truth_df = index.search(
        sample_vectors(design.calibration_rows), k, exact=True
    )
    radius = ground_truth_df.agg(ceil(percentile("hamming", target_recall))).first()[0]
    return replace(index, radius=radius or 0)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_zero = forall("embedding", lambda value: value == 0)
    valid_df = vectors_df.filter(col("vec_id").isNotNull() & is_finite & ~is_zero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, radius: int | None, key_dtype: str
) -> list:
    """Find each query's k nearest neighbours in a shard, by brute force if `radius` is None."""
    if not len(shard) or not len(block):
        return [[]] * 4

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        batch = table.sort_by("vec_id").combine_chunks().to_batches()[0]
        codes = (
            arrays.flatten_bytes(batch["code"])[0]
            .view(key_dtype)
            .reshape(len(batch), -1)
        )
        return batch["vec_id"].to_numpy(), _to_matrix(batch["embedding"]), codes

    ids, vectors, codes = unpack(shard)
    tables = SubstringTables(codes)
    num_bits = 8 * codes[0].nbytes

    def find_candidates(query_id: int, query_code: np.ndarray) -> np.ndarray:
        if radius is None:
            return np.flatnonzero(ids != query_id)
        for search_radius in range(radius, num_bits + len(query_code), len(query_code)):
            rows = tables.within(query_code, search_radius)
            rows = rows[ids[rows] != query_id]
            if len(arrays.find_runs(ids[rows])[0]) >= k:
                break
        return rows

    hits = {}
    for query_id, query_vector, query_code in zip(*unpack(block)):
        rows = find_candidates(query_id, query_code)
        diffs = vectors.take(rows, axis=0)
        diffs -= query_vector
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        seen_ids = set()
        for idx in np.argsort(distances, kind="stable"):
            seen_ids.add(ids[rows[idx]])
            if len(seen_ids) > k:
                break
            hit = distances[idx], int(
                np.bitwise_count(codes[rows[idx]] ^ query_code).sum()
            )
            hits[query_id, ids[rows[idx]]] = min(
                hit, hits.get((query_id, ids[rows[idx]]), hit)
            )
    return list(zip(*(pair + hit for pair, hit in hits.items()))) or [[]] * 4
