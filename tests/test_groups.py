"""Tests comparing the skew-tolerant operators with built-in windows and joins on input with one hot key."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rollbook.operators import groups, joins, ordered
from tests.builders import collect_multiset, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return 600 rows, over half of which share one key. Includes null keys, null values and tied values."""
    rng = random.Random(11)
    keys = ["hot"] * 12 + [None, None, "a", "b", "m", "x", "z"]
    rows = [
        (rng.choice(keys), row_id, rng.choice([None, *range(-5, 20)]))
        for row_id in range(598)
    ]
    return make_df(
        spark,
        [*rows, ("single", 598, 4), ("void", 599, None)],
        key="string",
        row="int",
        value="int",
    )


def test_running_aggregates_match_window_functions(skewed):
    actual = ordered.with_running_aggregates(
        skewed,
        ["key"],
        ["row"],
        total=ordered.sum_before("value"),
        peak=ordered.max_before("value"),
        recent=ordered.values_before("row", 100),
        whole=ordered.group_sum("value"),
    )
    over_clause = (
        "OVER (PARTITION BY key ORDER BY row ROWS BETWEEN {} PRECEDING AND 1 PRECEDING)"
    )
    expected = skewed.selectExpr(
        "*",
        f"coalesce(sum(value) {over_clause.format('UNBOUNDED')}, 0)",
        f"max(value) {over_clause.format('UNBOUNDED')}",
        f"collect_list(row) {over_clause.format(100)}",
        "sum(value) OVER (PARTITION BY key)",
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_running_aggregates_spread_hot_key_across_partitions(skewed):
    actual = ordered.with_running_aggregates(
        skewed, ["key"], ["row"], total=ordered.sum_before("value")
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    actual.filter("key = 'hot'"), "spark_partition_id()"
                )
            )
        )
        > 2
    )


def test_sequence_is_dense_and_ordered(skewed):
    numbered_df = ordered.with_sequence(skewed, "number", ["row"], after=10)
    assert collect_sorted_rows(numbered_df, "row", "number") == [
        (row_id, row_id + 11) for row_id in range(600)
    ]
    assert (
        ordered.with_sequence(skewed.filter("row < 0"), "number", ["row"]).count() == 0
    )


def test_rank_matches_window_function_with_ties_across_partitions(skewed):
    df = skewed.selectExpr("key", "row", "value % 2 AS value")
    expected = df.selectExpr("*", "rank() OVER (PARTITION BY key ORDER BY value)")
    assert collect_multiset(
        ordered.with_rank(df, "rank", ["key"], "value", tie_break="row")
    ) == collect_multiset(expected)


def test_quantiles_match_numpy(skewed):
    quantiles = {"low": 0.0, "p25": 0.25, "p90": 0.9, "high": 1.0}
    values_by_key = {}
    for key, _, value in skewed.dropna(subset="value").collect():
        values_by_key.setdefault(key, []).append(value)
    actual = {
        key: stats
        for key, *stats in ordered.distribution(
            skewed, ["key"], "value", quantiles
        ).collect()
    }
    assert actual.keys() == values_by_key.keys()
    for key, values in values_by_key.items():
        assert actual[key] == pytest.approx(
            [
                len(values),
                np.mean(values),
                *np.quantile(values, list(quantiles.values())),
            ]
        )


def test_as_of_join_selects_latest_event_at_or_before_each_row(spark, skewed):
    events = [
        ("hot", 100, "first"),
        ("hot", 450, "second"),
        ("single", 598, "same instant"),
        ("other", 0, "unused"),
    ]
    expected = [
        (
            row_id,
            max(
                (
                    (ts, note)
                    for event_key, ts, note in events
                    if event_key == key and ts <= row_id
                ),
                default=(None, None),
            )[1],
        )
        for key, row_id, _ in skewed.collect()
    ]
    actual = ordered.as_of_join(
        skewed,
        make_df(spark, events, key="string", at="int", note="string"),
        ["key"],
        "row",
        "at",
    )
    assert collect_sorted_rows(actual, "row", "note") == expected


def test_latest_per_key_treats_null_as_smallest(skewed):
    expected = skewed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY value DESC NULLS LAST, row DESC) AS n",
    )
    assert collect_multiset(
        groups.latest_per_key(skewed, ["key"], ["value", "row"])
    ) == collect_multiset(expected.filter("n = 1").drop("n"))


def test_group_totals_match_window_functions(skewed):
    actual = groups.with_group_totals(
        skewed, ["key"], "row", {"least": ("min", "value"), "size": ("sum", "1")}
    )
    expected = skewed.dropna(subset="key").selectExpr(
        "*",
        *(
            f"{agg_expr} OVER (PARTITION BY key)"
            for agg_expr in ("min(value)", "count(*)")
        ),
    )
    assert collect_multiset(actual) == collect_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_lookup_matches_join_with_different_key_types(spark, skewed, how):
    df = skewed.selectExpr("row", "if(key = 'hot', row % 2, value) AS value")
    lookup_df = make_df(
        spark,
        [(value, "found") for value in (None, 0, 2, 4, 2**40)],
        value="bigint",
        note="string",
    )
    assert collect_multiset(
        joins.lookup(df, lookup_df, ["value"], how)
    ) == collect_multiset(df.join(lookup_df, "value", how))


def test_fan_out_matches_join_and_spreads_hot_key_across_partitions(spark, skewed):
    items_df = make_df(
        spark,
        [(key, item) for key in ("hot", "a", "other", None) for item in range(5)],
        key="string",
        item="int",
    )
    actual = joins.fan_out(skewed, items_df, ["key"])
    assert collect_multiset(actual) == collect_multiset(skewed.join(items_df, "key"))
    assert (
        len(
            set(
                collect_sorted_rows(
                    actual.selectExpr("key", "spark_partition_id()").filter(
                        "key = 'hot'"
                    )
                )
            )
        )
        > 2
    )
