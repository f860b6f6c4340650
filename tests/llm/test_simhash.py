"""Tests for SimHash near-duplicate grouping, using brute-force pairwise comparison as the reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from rollbook.llm import simhash
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    split_words,
)

ALL_BITS = (1 << 64) - 1


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "block_size"),
    [(3, simhash.BLOCK_SIZE), (3, 40), (6, simhash.BLOCK_SIZE)],
)
def test_connected_components_match_brute_force_even_with_oversized_blocks(
    spark, distance, block_size
):
    rng = random.Random(distance)

    def flip_bits(bits, positions):
        return to_signed_int64(bits ^ sum(1 << position for position in positions))

    base_fingerprint = rng.getrandbits(64)
    variable_positions = rng.sample(range(64), 20)
    nodes = {
        flip_bits(base_fingerprint, rng.sample(variable_positions, rng.randrange(9)))
        for _ in range(500)
    }
    for _ in range(300):
        bits, byte_indices = rng.getrandbits(64), rng.sample(
            range(8), distance + rng.randrange(2)
        )
        nodes |= {
            to_signed_int64(bits),
            flip_bits(bits, [8 * byte + rng.randrange(8) for byte in byte_indices]),
        }
    edges = simhash.build_similarity_edges(
        make_df(spark, zip(nodes), fingerprint="bigint"), distance, block_size
    ).collect()
    assert connected_components(nodes, edges) == connected_components(
        nodes, find_pairs_within_distance(nodes, distance)
    )


def test_grouping_and_deduplication_match_brute_force(spark):
    near_duplicates = [
        (100 + i, f"{generate_text(1, 1500)} {generate_text(i, i)}") for i in range(12)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (99, generate_text(7, 60).replace("a", "A")),
        (None, generate_text(8, 40)),
    ]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints))
    )
    min_doc_ids = {
        component: min(
            (
                row[0]
                for row, fp in zip(rows, fingerprints)
                if fp in component and row[0] is not None
            ),
            default=None,
        )
        for component in components.values()
    }
    assert any(len(component) > 2 for component in min_doc_ids)

    docs_df = make_documents_df(spark, rows)
    expected = Counter(
        (row[0], fp, min_doc_ids[components[fp]]) for row, fp in zip(rows, fingerprints)
    )
    assert (
        collect_multiset(
            simhash.find_near_duplicate_groups(docs_df),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    representatives = [
        (components[reference_simhash(row.text)], row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert Counter(representatives) == Counter(min_doc_ids.items())


def test_deduplicating_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
