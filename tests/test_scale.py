"""Tests for query plan and runtime properties that only matter on a cluster."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from rollbook import runtime
from rollbook.entities import SUBMISSION
from rollbook.functions.sql import time_literal
from rollbook.operators.dimensions import with_dimension_keys
from rollbook.operators.joins import lookup
from rollbook.sources.extracts import Extracts
from tests.builders import day


def get_executed_plan(df, capsys):
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def hot_facts(spark):
    """Return skewed fact rows: one third share a course_id and one third have a null user_id."""
    return spark.range(60_000).selectExpr(
        "id AS submission_id",
        "if(id % 3 = 0, NULL, id % 5000) AS user_id",
        "if(id % 3 = 1, 7, id % 5000) AS course_id",
    )


@pytest.fixture
def members(spark):
    return spark.range(5000).selectExpr(
        *(
            f"id AS {name}"
            for name in ("user_id", "person_key", "course_id", "course_key")
        )
    )


def largest_partition_fraction(df):
    partition_sizes = Counter(
        df.selectExpr("spark_partition_id()").toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_small_dimensions_are_broadcast_without_shuffling_facts(
    hot_facts, members, capsys
):
    plan = get_executed_plan(with_dimension_keys(hot_facts, members, members), capsys)
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("key", ["user_id", "course_id"])
def test_lookup_reduces_hot_and_null_key_skew_when_dimension_is_too_large_to_broadcast(
    hot_facts, members, key
):
    dimension_df = members.select(key, "person_key")
    assert largest_partition_fraction(hot_facts.join(dimension_df, key, "left")) > 1 / 3
    assert largest_partition_fraction(lookup(hot_facts, dimension_df, [key])) < 1 / 5


def test_payloads_are_parsed_once_and_timestamp_filter_is_pushed_down(
    spark, data_root, capsys
):
    raw_df = Extracts(spark, str(data_root / "sf0.001")).raw("submissions")
    filtered_df = SUBMISSION.records(raw_df, "user_id", "score").filter(
        f"score > 0 AND ingested_at >= {time_literal(day(0))}"
    )
    plan = get_executed_plan(filtered_df.select("user_id"), capsys)
    assert plan.count("json_tuple(") == 1 and "Exchange" not in plan
    assert "GreaterThanOrEqual(ingested_at" in plan
    assert (
        "ReadSchema: struct<id:string,raw_payload:string,ingested_at:timestamp_ntz>"
        in plan
    )


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert spark.conf.get(runtime.CHECKPOINT_SETTING) in runtime.create_scratch_folder(
        spark
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_partition_count_scales_with_input_size(spark, capsys):
    def get_partition_count(num_rows):
        runtime.repartition_across_cores(spark.range(num_rows), "id").explain()
        return int(
            re.search(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)[1]
        )

    assert get_partition_count(10) == spark.sparkContext.defaultParallelism
    assert get_partition_count(1 << 36) == 2 * get_partition_count(1 << 35) > 1000
