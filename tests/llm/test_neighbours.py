"""Tests for approximate nearest neighbour search, using brute force as the reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.forest import Forest
from rollbook.llm.neighbours import ForestSettings, build_index
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    ids = [row[0] for row in rows]
    embeddings = [row[1] for row in rows]
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def test_sharded_search_reaches_90_percent_recall_with_exact_distances(spark):
    points = np.random.default_rng(1).normal(size=(3000, 24)).astype(np.float32)
    vectors_df = make_vectors_df(spark, list(enumerate(points)))
    index = build_index(
        vectors_df, ForestSettings(trees=8, leaf_size=24, shard_values=30_000)
    )
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    actual = index.search(queries_df).collect()

    distances = np.linalg.norm(points[::100, None].astype(float) - points, axis=2)
    expected = {
        (100 * query_idx, vec_id)
        for query_idx, row in enumerate(distances.argsort()[:, 1:11])
        for vec_id in row
    }
    recall = len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )
    assert index.forests.count() >= 3 and len(actual) == len(expected) and recall >= 0.9
    assert index.recall(queries_df) == pytest.approx(recall)
    assert all(
        math.isclose(
            row.distance, distances[row.query_id // 100, row.vec_id], rel_tol=1e-12
        )
        for row in actual
    )


def test_search_scans_few_candidates_on_low_rank_data():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(8000, 3)) @ rng.normal(size=(3, 32))
    forest = Forest.grow(np.arange(8000), points, 8, 32, rng).calibrated(10, 0.96, rng)
    forest, queries = Forest.from_bytes(forest.to_bytes()), points[:50] + 0.01
    assert all(sorted(members) == list(range(8000)) for members in forest.members)
    assert max(len(forest.candidates(query)) for query in queries) < 400
    hits = [
        np.isin(
            forest.nearest(query, 10)[0], forest.nearest(query, 10, exhaustive=True)[0]
        )
        for query in queries
    ]
    assert np.mean(hits) >= 0.9


def test_index_probes_few_regions_on_low_rank_data_and_splits_hot_vector_across_shards(
    spark,
):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(6000, 2)) @ rng.normal(size=(2, 8))).astype(np.float32)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, list(enumerate(points)))
    index = build_index(
        vectors_df,
        ForestSettings(trees=2, leaf_size=24, shard_values=3000, sample_values=24_000),
    )
    assert len(index.regions) > 16 and len(index.regions.near(points[1])) < 8
    shard_sizes = [
        len(Forest.from_bytes(row.forest).ids) for row in index.forests.collect()
    ]
    assert sum(shard_sizes) == 6000 and max(shard_sizes) < 450
    assert index.recall(vectors_df.filter("vec_id % 100 = 0")) >= 0.9


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [1, None]),
        (5, [1, math.nan]),
        (6, [1, math.inf]),
        (None, [1, 0]),
    ]
    valid_rows = [
        (10, [1, 0]),
        (10, [1, 0]),
        (10, [5, 5]),
        (11, [1, 1]),
        (12, [1, -1]),
        (20, [1, 2, 3]),
        (21, [1, 2, 4]),
    ]
    duplicate_rows = [(vec_id, [9, 9]) for vec_id in range(100, 400)]
    vectors_df = make_vectors_df(spark, [*invalid_rows, *valid_rows, *duplicate_rows])
    index = build_index(
        vectors_df, ForestSettings(k=2, trees=2, leaf_size=6, shard_values=300)
    )
    actual = sorted(
        map(
            tuple,
            index.search(vectors_df)
            .filter("query_id <= 10 OR query_id IN (20, 101)")
            .collect(),
        )
    )
    assert actual == [
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (20, 1, 21, 1),
        (101, 1, 100, 0),
        (101, 2, 102, 0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        build_index(make_vectors_df(spark, []))
        .search(make_vectors_df(spark, [(0, [1.0])]))
        .isEmpty()
    )
