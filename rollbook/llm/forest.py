"""A forest of random-projection trees over a bounded number of vectors (Dasgupta and Freund, STOC 2008)."""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges

_PROBES = 64

# Compute distances in chunks of about this many values so each chunk fits in the CPU cache.
_CACHED_VALUES = 1 << 15


class Forest(NamedTuple):
    """Balanced trees over the distinct `points`. Node 1 is a tree's root, and node n has children 2n and 2n + 1.

    Point p maps to the row ids `ids[id_offsets[p]:id_offsets[p + 1]]`, so duplicate vectors do not inflate leaves.
    `members` lists each tree's points in leaf order, and `effort` is the number of leaves visited per search.
    """

    points: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    members: np.ndarray
    effort: int

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> Forest:
        points, inverse, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        depth = ((len(points) - 1) // leaf_size).bit_length()
        points_f64 = points.astype(np.float64)
        tree_arrays = zip(
            *(_build_tree(points_f64, depth, rng) for _ in range(n_trees)), strict=True
        )
        return cls(
            points,
            ids[np.lexsort((ids, inverse))],
            lengths_to_offsets(counts),
            *map(np.stack, tree_arrays),
            n_trees,
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, **self._replace(normals=self.normals.astype(np.float32))._asdict()
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Forest:
        forest = cls(**np.load(io.BytesIO(content)))
        return forest._replace(
            normals=forest.normals.astype(np.float64), effort=int(forest.effort)
        )

    def calibrated(self, k: int, recall: float, rng: np.random.Generator) -> Forest:
        """Return a copy with `effort` raised until queries sampled from `points` reach the target recall@k."""
        all_indices = np.arange(len(self.points))
        queries = self.points[rng.permutation(all_indices)[:_PROBES]].astype(np.float64)
        missed = [self._closest(query, all_indices, k + 1)[0][1:] for query in queries]
        max_misses = (1 - recall) * sum(map(len, missed))
        searches, n_visited, effort = (
            list(map(self._leaves_by_promise, queries)),
            0,
            self.effort,
        )
        while True:
            found_masks = (
                self._members_of(islice(search, effort - n_visited))
                for search in searches
            )
            missed = [
                indices[~found[indices]]
                for indices, found in zip(missed, found_masks, strict=True)
            ]
            if sum(map(len, missed)) <= max_misses:
                return self._replace(effort=effort)
            n_visited, effort = effort, effort * 3 // 2 + 1

    def best_leaves(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the top `effort` leaves across all trees as (tree index, leaf index) pairs."""
        return islice(self._leaves_by_promise(query), self.effort)

    def _leaves_by_promise(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield leaves best-first from a priority queue shared by all trees, keyed by total squared margin crossed."""
        n_trees, n_leaves = self.thresholds.shape
        margins = memoryview(self.normals @ query - self.thresholds)
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = margins[tree, node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree, node - n_leaves

    def _members_of(self, leaves: Iterable[tuple[int, int]]) -> np.ndarray:
        """Return a boolean mask of the points in any of the given leaves."""
        n_points = len(self.points)
        n_leaves = self.thresholds.shape[1]
        tree, leaf = np.fromiter(chain.from_iterable(leaves), np.int64).reshape(-1, 2).T
        starts = leaf * n_points // n_leaves
        ends = (leaf + 1) * n_points // n_leaves
        mask = np.zeros(n_points, bool)
        mask[
            self.members.take(concat_ranges(tree * n_points + starts, ends - starts))
        ] = True
        return mask

    def first_tree_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in the first tree."""
        n_leaves = self.thresholds.shape[1]
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            projections = np.einsum(
                "ij,ij->i", vectors, self.normals[0, nodes], dtype=np.float64
            )
            nodes = 2 * nodes + (projections > self.thresholds[0, nodes])
        return nodes - n_leaves

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the indices of the points in the query's best leaves."""
        return np.flatnonzero(self._members_of(self.best_leaves(query)))

    def nearest(
        self, query: np.ndarray, k: int, exhaustive: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the `k` nearest candidate rows, breaking ties by smallest id."""
        query = query.astype(np.float64)
        candidates = (
            np.arange(len(self.points)) if exhaustive else self.candidates(query)
        )
        indices, distances = self._closest(query, candidates, k)
        counts = np.minimum(self.id_offsets[indices + 1] - self.id_offsets[indices], k)
        ids = self.ids[concat_ranges(self.id_offsets[indices], counts)]
        distances = np.repeat(distances, counts)
        top_k = np.lexsort((ids, distances))[:k]
        return ids[top_k], distances[top_k]

    def _closest(
        self, query: np.ndarray, indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.empty(len(indices))
        chunk_size = _CACHED_VALUES // len(query) + 1
        for start in range(0, len(indices), chunk_size):
            diffs = self.points.take(
                indices[start : start + chunk_size], axis=0
            ).astype(np.float64, copy=False)
            diffs -= query
            distances[start : start + chunk_size] = np.sqrt(
                np.einsum("ij,ij->i", diffs, diffs)
            )
        if len(indices) > k:
            within_cutoff = distances <= np.partition(distances, k)[k]
            indices = indices[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.lexsort((self.ids[self.id_offsets[indices]], distances))[:k]
        return indices[top_k], distances[top_k]


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree level by level, splitting each node at the median along the line through two random members.

    Normals are rounded to float32 to match their serialized precision.
    """
    n_points = len(points)
    normals = np.zeros((1 << depth, points.shape[1]))
    thresholds = np.zeros(1 << depth)
    members = np.arange(n_points, dtype=np.int32)
    for n_nodes in 1 << np.arange(depth):
        bounds = np.arange(2 * n_nodes + 1) * n_points // (2 * n_nodes)
        starts = bounds[:-1:2]
        midpoints = bounds[1::2]
        sizes = np.diff(bounds[::2])
        first = rng.integers(sizes)
        second = (first + rng.integers(1, sizes)) % sizes
        directions = points[members[starts + first]] - points[members[starts + second]]
        directions /= np.abs(directions).max(axis=1, keepdims=True)
        normals[n_nodes : 2 * n_nodes] = (
            directions / np.linalg.norm(directions, axis=1, keepdims=True)
        ).astype(np.float32)
        for node, (start, mid, end) in enumerate(
            np.stack([starts, midpoints, starts + sizes], 1).tolist(), n_nodes
        ):
            node_members = members[start:end]
            left_size = mid - start
            projections = points.take(node_members, axis=0) @ normals[node]
            order = projections.argsort()
            members[start:end] = node_members[order]
            thresholds[node] = (
                projections[order[left_size - 1]] + projections[order[left_size]]
            ) / 2
    return normals, thresholds, members
