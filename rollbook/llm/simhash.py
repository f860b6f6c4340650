"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using a byte-position index and count filtering.

Fingerprints that differ in at most k bits match in at least 8 - k of their eight byte positions. An inverted
index from (position, byte) to fingerprints counts the matching bytes of each pair. Pairs that reach that
minimum become candidates, and their Hamming distance is verified.

A single index over the corpus would have only 2,048 posting lists, so it is partitioned using the same bound: one
half of a near-duplicate pair's bytes contains at least half of its matches, and fingerprints that agree on those
bytes form a block with its own index. Oversized blocks are split further without losing any pair. Identical
fingerprints are indexed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from rollbook.functions.sql import exprs
from rollbook.llm.arrays import flatten_lists, concat_ranges, iter_run_bounds
from rollbook.llm.records import (
    select_texts_with_digest,
    deduplicate_records,
    wrap_records,
)
from rollbook.llm.tasks import Columns, map_batches, map_partitions, utf8_texts
from rollbook.operators.components import connected_components
from rollbook.operators.groups import with_group_totals
from rollbook.operators.joins import HotKeys, lookup, lookup_small
from rollbook.runtime import stage_with_metrics, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 512

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 18


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        votes += 2 * bit_counts - len(hash_batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    `leads` flags the group's representative row and its exact duplicates; `digest` identifies the row.
    Null text is treated as empty, and texts with no words are matched like any others. Null ids sort last,
    and ties are broken by the smallest digest. Texts are never truncated, other columns affect only the digest, and
    empty input returns no rows.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            compute_fingerprint(text, shingle_words) for text in utf8_texts(batch)
        ]
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "fingerprint": fingerprints,
        }

    schema = "doc_id bigint, digest bigint, fingerprint bigint"
    fingerprints_df, _ = stage_with_metrics(
        map_batches(select_texts_with_digest(docs), fingerprint_batch, schema)
    )
    first_doc_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, digest)) AS first"
    distinct_df, _ = stage_with_metrics(
        fingerprints_df.groupBy("fingerprint").agg(expr(first_doc_expr))
    )
    components = connected_components(
        build_similarity_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    component_members, _ = stage_with_metrics(
        components.join(distinct_df, "fingerprint")
    )
    representatives = with_group_totals(
        component_members, ["component"], "fingerprint", {"leader": ("min", "first")}
    ).drop("first")
    groups = distinct_df.join(representatives, "fingerprint", "left").selectExpr(
        "fingerprint", "nvl(leader, first) AS leader"
    )
    return lookup(
        fingerprints_df, groups, ["fingerprint"], same_keys=fingerprints_df
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader.digest = digest AS leads",
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    groups, _ = stage_with_metrics(
        find_near_duplicate_groups(docs, shingle_words, max_distance)
    )
    near_duplicate_keys = (
        groups.filter("NOT leads")
        .selectExpr("xxhash64(doc_id) AS id", "digest")
        .distinct()
    )
    deduplicated_df = deduplicate_records(wrap_records(docs), groups).selectExpr(
        "*", "xxhash64(record.doc_id) AS id"
    )
    return lookup_small(
        deduplicated_df, near_duplicate_keys, ["id", "digest"], "left_anti"
    ).select("record.*")


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build edges (`a`, `b`) between distinct values of `fingerprint`.

    They give the same connected components as linking every pair within `max_distance`, but each block yields fewer
    edges than it has members, however densely they are connected.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or block_size < 1 << max_distance:
        raise ValueError(
            "the distance must be 0 to 7 bits, and the block size at least 2 to that power"
        )
    blocks = union_all(
        entries.groupBy("mask", "shared")
        .agg(expr("collect_list(fingerprint) AS members"))
        .filter("size(members) > 1")
        for entries in _assign_blocks(fingerprints, max_distance, block_size)
    )
    return map_partitions(
        blocks, partial(_compute_block_edges, max_distance), "a bigint, b bigint"
    )


def _assign_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> Iterator[DataFrame]:
    """Yield block assignments, one DataFrame per split level. Block members satisfy `fingerprint & mask = shared`.

    The varying bits of an oversized block are split into k + 1 parts, so a near-duplicate pair matches in at least one.
    """
    half_bytes = _FINGERPRINT_BYTES // 2
    byte_combinations = combinations(
        range(half_bytes), math.ceil((_FINGERPRINT_BYTES - max_distance) / 2)
    )
    low_masks = [
        sum(0xFF << 8 * position for position in positions)
        for positions in byte_combinations
    ]
    masks = ", ".join(
        f"shiftleft({mask}L, {shift})"
        for mask in low_masks
        for shift in (0, 8 * half_bytes)
    )
    entries = fingerprints.selectExpr("fingerprint", f"explode(array({masks})) AS mask")

    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    part_bits = f"filter({varying_bits}, (bit, i) -> i % {max_distance + 1} = part)"
    split_masks = f"transform(sequence(0, {max_distance}), part -> aggregate({part_bits}, mask, (m, b) -> m | shiftleft(1L, b)))"
    block_key = ["mask", "shared"]
    while True:
        entries = entries.selectExpr("*", "fingerprint & mask AS shared")
        block_stats = entries.groupBy(*block_key).agg(
            *exprs(
                "count(*) AS size",
                "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying",
            )
        )
        oversized_blocks, metrics = stage_with_metrics(
            block_stats.filter(f"size > {block_size}").selectExpr(
                *block_key, f"{split_masks} AS masks"
            )
        )
        if not metrics["rows"]:
            yield entries
            return
        joined_df = HotKeys(entries, block_key).join(entries, oversized_blocks)
        yield joined_df.filter("masks IS NULL")
        entries, _ = stage_with_metrics(
            joined_df.selectExpr("fingerprint", "explode(masks) AS mask").distinct()
        )


def _compute_block_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for start, end in iter_run_bounds(
            np.cumsum(sizes * sizes // 2) // _PAIR_BATCH_SIZE
        ):
            members, _ = flatten_lists(batch["members"][start:end])
            block_ids = np.repeat(np.arange(start, end), sizes[start:end])
            left, right = _count_filter(
                members,
                block_ids,
                batch["mask"].to_numpy()[block_ids],
                _FINGERPRINT_BYTES - max_distance,
            )
            within_distance = (
                np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
                <= max_distance
            )
            roots = members[
                _connected_components(
                    len(members), left[within_distance], right[within_distance]
                )
            ]
            yield {"a": members[members != roots], "b": roots[members != roots]}


def _count_filter(
    members: np.ndarray, block_ids: np.ndarray, masks: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs within each block that match in at least `min_matches` byte positions.

    Bytes covered by the mask are equal across the block, so they count as matches without being indexed.
    """
    known_matches = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0xFF
    known_matches &= known_matches.cumsum(axis=1) < min_matches
    member_indices, positions = np.nonzero(~known_matches)
    posting_keys = (
        block_ids[member_indices] * _FINGERPRINT_BYTES + positions
    ) * 256 + members.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        member_indices, positions
    ]
    order = np.argsort(posting_keys, kind="stable")
    member_indices = member_indices[order]
    posting_keys = posting_keys[order]

    next_indices = np.arange(1, len(posting_keys) + 1)
    pair_counts = np.searchsorted(posting_keys, posting_keys, "right") - next_indices
    pair_keys = (
        np.repeat(member_indices, pair_counts) * len(members)
        + member_indices[concat_ranges(next_indices, pair_counts)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(pairs, len(members))
    is_candidate = match_counts + known_matches.sum(axis=1)[left] >= min_matches
    return left[is_candidate], right[is_candidate]


def _connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
