"""Tests comparing the external shuffle with a reference Fisher-Yates shuffle and checking shard invariants."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.llm.sharding import fisher_yates, shuffle, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)


@pytest.mark.parametrize("size", [1, 2, 128, 129, 700])
def test_fisher_yates_matches_reference_implementation(spark, size):
    array_expr = f"sequence(0, {size - 1})"
    hashes, actual = spark.sql(
        f"SELECT transform({array_expr}, i -> xxhash64(5, i)), {fisher_yates(array_expr, '5')}"
    ).first()
    expected = list(range(size))
    for i in reversed(range(size)):
        j = hashes[i] % (i + 1)
        expected[i], expected[j] = expected[j], expected[i]
    assert actual == expected


def test_writes_edge_case_and_duplicate_rows_to_balanced_shards_in_slot_order(
    spark, tmp_path, many_partitions
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(50, "same", "a")] * 150,
        *((doc_id, generate_text(doc_id, 5), "b") for doc_id in range(100, 400)),
    ]
    written_df = write_shards(
        make_documents_df(spark, rows), str(tmp_path / "out"), 7, bucket_bytes=40_000
    )
    assert collect_multiset(
        written_df, "record.doc_id", "record.text", "record.source"
    ) == Counter(rows)
    assert all(
        8 < duplicate_count < 40
        for duplicate_count in collect_multiset(
            written_df.filter("record.doc_id = 50"), "shard"
        ).values()
    )
    for shard in range(7):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) - len(rows) // 7 in (
            0,
            1,
        )

    reshuffled_df = shuffle(
        make_documents_df(spark, reversed(rows), partitions=3), 7, bucket_bytes=40_000
    )
    assert collect_multiset(
        reshuffled_df, "shard", "slot", "record.doc_id"
    ) == collect_multiset(written_df, "shard", "slot", "record.doc_id")


def test_shuffle_is_uncorrelated_with_input_order_and_other_seeds_and_uses_no_python_udfs(
    spark,
):
    def get_shuffled_positions(seed):
        shuffled_df = shuffle(spark.range(4000), 1, seed, bucket_bytes=200_000)
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
        assert (
            plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
        )
        return [
            slot
            for _, slot in sorted(shuffled_df.select("record.id", "slot").collect())
        ]

    correlations = np.corrcoef(
        [range(4000), get_shuffled_positions(1), get_shuffled_positions(2)]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.06


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    assignments = collect_multiset(
        write_shards(
            make_documents_df(spark, EDGE_CASE_ROWS[:count]), str(tmp_path / "out"), 40
        ),
        "shard",
        "slot",
    )
    assert len(assignments) == count and all(
        0 <= shard < 40 and slot == 0 for shard, slot in assignments
    )
