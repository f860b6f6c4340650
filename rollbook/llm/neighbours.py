"""Approximate nearest neighbour search by Euclidean distance, using sharded random-projection forests.

A single tree built on a sample partitions the space into regions. Each region is hash-partitioned by id into as
many shards as it needs, so no vector becomes a hot key, and each shard builds a forest over all of its rows. Queries
are routed in blocks to the shards of their closest regions, where leaf candidates are reranked by exact distance.
The number of regions and leaves to probe is calibrated against brute force: structured data needs only a few, while
unstructured data needs most of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges
from rollbook.llm.forest import Forest
from rollbook.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    with_batch_columns,
    map_batches,
)
from rollbook.runtime import stage_with_metrics

_SHARD_SCHEMA = "dimensions int, shard int, forest binary"
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, distance double"


@dataclass(frozen=True)
class ForestSettings:
    """Index settings. Each shard holds about `shard_values` vector elements and is tuned to reach `recall` at `k`.

    Regions are fitted on a sample of about `sample_values` elements and tuned to a quarter of that miss rate.
    """

    k: int = 10
    recall: float = 0.96
    trees: int = 32
    leaf_size: int = 64
    shard_values: int = 1 << 20
    sample_values: int = 1 << 21
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.recall <= 1
            and self.k >= 1
            and self.trees >= 1
            and self.leaf_size >= 2 * (self.k + 1)
        ):
            raise ValueError(
                "recall must be in (0, 1], k and trees positive, and leaf_size at least 2 * (k + 1)"
            )


@dataclass(frozen=True)
class _RegionPartitioner:
    """Maps vectors to the leaves of `tree`, numbered from 1. Vectors of a different dimension go to region 0."""

    tree: Forest | None

    def __len__(self) -> int:
        return 1 + (self.tree.thresholds.shape[1] if self.tree else 0)

    def holding(self, vectors: pa.ListArray) -> np.ndarray:
        regions = np.zeros(len(vectors), np.int64)
        if self.tree:
            dimensions = self.tree.points.shape[1]
            dims_match = vectors.value_lengths().to_numpy() == dimensions
            regions[dims_match] = 1 + self.tree.first_tree_leaves(
                vectors.filter(dims_match).flatten().to_numpy().reshape(-1, dimensions)
            )
        return regions

    def near(self, query: np.ndarray) -> Sequence[int]:
        dims_match = self.tree and len(query) == self.tree.points.shape[1]
        return (
            [1 + leaf for _, leaf in self.tree.best_leaves(query.astype(np.float64))]
            if dims_match
            else [0]
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index with one `forests` row per shard and vector length. Region r's shards start at `first_shards[r]`."""

    forests: DataFrame
    regions: _RegionPartitioner
    first_shards: np.ndarray
    settings: ForestSettings

    def search(self, queries: DataFrame, exhaustive: bool = False) -> DataFrame:
        """Return each query's k nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `distance`.

        Queries follow the schema and validation rules of `build_index`. A query's own id is excluded, and ties go to
        the smaller id. With `exhaustive`, every row is a candidate, so the result is exact.
        """
        k = self.settings.k
        regions = self.regions
        first_shards = self.first_shards
        output_schema = ddl_to_arrow_schema(_NEIGHBOUR_SCHEMA)
        valid_queries, _ = _filter_valid_vectors(queries)

        def route_queries(batch: pa.RecordBatch) -> Columns:
            def select_shards(query: pa.ListScalar) -> np.ndarray:
                region_ids = np.array(
                    range(len(regions))
                    if exhaustive
                    else regions.near(query.values.to_numpy())
                )
                return concat_ranges(
                    first_shards[region_ids],
                    first_shards[region_ids + 1] - first_shards[region_ids],
                ).astype(np.int32)

            return with_batch_columns(
                batch, shards=list(map(select_shards, batch["embedding"]))
            )

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(shard) and len(query_block)):
                return output_schema.empty_table()
            forest = Forest.from_bytes(shard["forest"][0].as_py())
            ids, distances = zip(
                *(
                    forest.nearest(query, k + 1, exhaustive)
                    for query in _embedding_matrix(query_block)
                ),
                strict=True,
            )
            query_ids = np.repeat(query_block["vec_id"].to_numpy(), list(map(len, ids)))
            return pa.table(
                [query_ids, np.concatenate(ids), np.concatenate(distances)],
                output_schema,
            )

        def group_by_block(df: DataFrame) -> GroupedData:
            group_keys = "dimensions", "shard", "block"
            return df.repartition(2 * int(first_shards[-1]) + 1, *group_keys).groupBy(
                *group_keys
            )

        routed_queries, _ = stage_with_metrics(
            map_batches(
                valid_queries,
                route_queries,
                f"{valid_queries.schema.toDDL()}, shards array<int>",
            )
        )
        probes = routed_queries.selectExpr(
            "* EXCEPT (shards)", "explode(shards) AS shard"
        )
        block_counts = probes.groupBy("shard").agg(
            expr(f"ceil(sum(dimensions) / {self.settings.shard_values}) AS blocks")
        )
        # Small enough to broadcast: one narrow row per shard.
        block_counts = broadcast(block_counts)
        forests = self.forests.join(block_counts, "shard").selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS block"
        )
        query_blocks = probes.join(block_counts, "shard").selectExpr(
            "*", "pmod(xxhash64(vec_id), blocks) AS block"
        )
        cogrouped = group_by_block(forests.drop("blocks")).cogroup(
            group_by_block(query_blocks.drop("blocks"))
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank"
        neighbours = cogrouped.applyInArrow(search_shard, _NEIGHBOUR_SCHEMA).filter(
            "vec_id != query_id"
        )
        return neighbours.selectExpr(
            "query_id", rank_expr, "vec_id", "distance"
        ).filter(f"rank <= {k}")

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of exact neighbours that `search` finds, or 1 if there are none."""
        approx_results = self.search(queries).selectExpr(
            "query_id", "vec_id", "1 AS found"
        )
        comparison = self.search(queries, exhaustive=True).join(
            approx_results, ["query_id", "vec_id"], "left"
        )
        return comparison.selectExpr("coalesce(avg(coalesce(found, 0)), 1D)").first()[0]


def build_index(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> VectorIndex:
    """Build an index over `embedding`, keyed by `vec_id`.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or non-finite value.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Only vectors of equal length are
    compared. Other columns are ignored, and an index built from empty input returns no results.
    """
    valid_vectors, num_values = _filter_valid_vectors(vectors)
    regions = _fit_regions(valid_vectors, num_values, settings)
    output_schema = ddl_to_arrow_schema(_SHARD_SCHEMA)

    def assign_regions(batch: pa.RecordBatch) -> Columns:
        return with_batch_columns(batch, region=regions.holding(batch["embedding"]))

    def build_forest(table: pa.Table) -> pa.Table:
        dimensions = table["dimensions"][0].as_py()
        shard = table["shard"][0].as_py()
        rng = np.random.default_rng([settings.seed, shard])
        forest = Forest.grow(
            table["vec_id"].to_numpy(),
            _embedding_matrix(table),
            settings.trees,
            settings.leaf_size,
            rng,
        )
        calibrated_forest = forest.calibrated(settings.k, settings.recall, rng)
        return pa.table(
            [[dimensions], [shard], [calibrated_forest.to_bytes()]], output_schema
        )

    vectors_with_region = map_batches(
        valid_vectors, assign_regions, f"{valid_vectors.schema.toDDL()}, region int"
    )
    shard_counts = np.zeros(len(regions), int)
    for region, size in (
        vectors_with_region.groupBy("region").sum("dimensions").collect()
    ):
        shard_counts[region] = math.ceil(size / settings.shard_values)
    first_shards = lengths_to_offsets(shard_counts)
    offsets_expr = f"array({', '.join(map(str, first_shards))})"
    shard_expr = f"int({offsets_expr}[region] + pmod(xxhash64(vec_id), {offsets_expr}[region + 1] - {offsets_expr}[region])) AS shard"
    sharded_vectors = vectors_with_region.selectExpr("*", shard_expr).repartitionById(
        max(int(first_shards[-1]), 1), "shard"
    )
    forests, _ = stage_with_metrics(
        sharded_vectors.groupBy("dimensions", "shard").applyInArrow(
            build_forest, _SHARD_SCHEMA
        )
    )
    return VectorIndex(forests, regions, first_shards, settings)


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a `dimensions` column, and their total element count."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    deduplicated = (
        vectors.selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding")
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(expr("min(embedding) AS embedding"))
    )
    valid_vectors, metrics = stage_with_metrics(
        deduplicated.selectExpr("*", "size(embedding) AS dimensions"),
        "sum(dimensions) AS numbers",
    )
    return valid_vectors, metrics["numbers"] or 0


def _fit_regions(
    valid_vectors: DataFrame, num_values: int, settings: ForestSettings
) -> _RegionPartitioner:
    sample_modulus = math.ceil(max(num_values, 1) / settings.sample_values)
    sample = valid_vectors.filter(
        f"pmod(xxhash64(vec_id, {settings.seed}), {sample_modulus}) = 0"
    ).toArrow()
    if not len(sample):
        return _RegionPartitioner(None)
    dimensions = sample["dimensions"].to_numpy()
    sample = sample.filter(dimensions == np.bincount(dimensions).argmax())
    rng = np.random.default_rng(settings.seed)
    samples_per_region = len(sample) * settings.shard_values // num_values
    tree = Forest.grow(
        sample["vec_id"].to_numpy(),
        _embedding_matrix(sample),
        1,
        max(samples_per_region, settings.leaf_size),
        rng,
    )
    return _RegionPartitioner(
        tree.calibrated(settings.k, (3 + settings.recall) / 4, rng)._replace(
            points=tree.points[:0]
        )
    )


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
