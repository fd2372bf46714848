import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm import samples
from txnlake.errors import MissingInputError
from txnlake.llm import queries
from txnlake.llm.neighbours import (
    Coder,
    IndexConfig,
    Index,
    SubstringTables,
    build_index,
)
from txnlake.session import create_local_df


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<float>")


@pytest.mark.parametrize("substring", [np.uint8, np.uint16])
def test_probing_finds_all_codes_within_hamming_radius(substring):
    codes = (
        np.random.default_rng(0).integers(0, 256, (3000, 6), np.uint8).view(substring)
    )
    tables = SubstringTables(codes)
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius in range(49):
        assert np.array_equal(
            tables.within(codes[0], radius), np.flatnonzero(distances <= radius)
        )


@pytest.mark.parametrize("remembered", [3, 10_000])
def test_probe_cache_is_valid_across_queries_and_radii(monkeypatch, remembered):
    monkeypatch.setattr("txnlake.llm.neighbours._PROBES_REMEMBERED", remembered)
    codes = np.random.default_rng(0).integers(0, 256, (301, 16), np.uint8)
    tables = SubstringTables(codes)
    for i, code in enumerate(codes):
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        radius = 40 + i % 30
        assert np.array_equal(
            tables.within(code, radius), np.flatnonzero(distances <= radius)
        )


def test_learned_rotation_aligns_rotated_cube_with_axes():
    rng = np.random.default_rng(0)
    corners = (
        rng.choice([-1.0, 1.0], (2000, 3)) @ np.linalg.qr(rng.normal(size=(3, 3)))[0]
    )
    coder = Coder.learn(corners, 3)
    assert (
        np.abs((corners - coder.mean) @ coder.projection).mean()
        > np.abs(corners).mean()
    )


def test_sample_search_meets_recall_target_with_exact_distances(spark, sample_dir):
    rows = samples.read_table_rows(sample_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    results = (
        queries.find_nearest_neighbours(spark, sample_dir).orderBy("rank").collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    hits = 0
    for query_id in query_ids:
        distances = {
            n: np.linalg.norm(vectors[n] - vectors[query_id])
            for n in vectors
            if n != query_id
        }
        neighbours = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        expected_scores = sorted(distances[row.vec_id] for row in neighbours)
        assert [row.score for row in neighbours] == pytest.approx(
            expected_scores, 1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert len(results) == 10 * len(query_ids)
    assert hits >= 0.9 * len(results)


def test_sharded_index_uses_small_radius_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.15, (3000, 32)
    )
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(
        vectors_df,
        design=IndexConfig(4, 16, sample_rows=500, shard_rows=700, block_rows=20),
    )
    assert index.rows.count() == 3000 and index.radius < 16
    assert index.recall(vectors_df.filter("vec_id % 50 = 0")) >= 0.9


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [9.0, 9.0]),
        (2, [1.0, 0.0]),
        (1, [4.0, 4.0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [*rows, rows[0], (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)],
    )
    vectors_df = samples.with_conflicting_columns(vectors_df)
    results = build_index(vectors_df).search(vectors_df).orderBy("rank").collect()
    assert {row.query_id for row in results} == {0, 1, 2, 3}
    neighbours = [
        (row.rank, row.vec_id, row.distance) for row in results if row.query_id == 0
    ]
    assert neighbours == [(1, 2, 0.0), (2, 3, 0.0), (3, 1, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_with_fewer_than_two_vectors(spark, rows):
    assert (
        build_index(make_vectors_df(spark, rows))
        .search(make_vectors_df(spark, rows))
        .collect()
        == []
    )


@pytest.mark.parametrize("count", [300, 0])
def test_saved_index_round_trips_and_rejects_overwrite(spark, tmp_path, count):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(count, 8)).tolist())
    )
    with pytest.raises(MissingInputError):
        Index.load(spark, str(tmp_path))
    index = build_index(vectors_df, design=IndexConfig(2, 16, shard_rows=100))
    index.save(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(str(tmp_path))
    loaded = Index.load(spark, str(tmp_path))
    query_df = vectors_df.filter("vec_id % 50 = 0")
    assert (loaded.size, loaded.design, loaded.radius) == (
        count,
        index.design,
        index.radius,
    )
    results = sorted(loaded.search(query_df).collect())
    assert len(results) == count // 5 and results == sorted(
        index.search(query_df).collect()
    )
