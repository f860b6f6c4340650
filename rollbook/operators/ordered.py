"""Running totals, ranks, quantiles and as-of joins over groups of any size.

A regular window processes an entire group in one task. Here, rows are evenly range-partitioned by
group key and sort order, so a skewed group spans many partitions. The window is evaluated within each
partition, which then carries a single value over to later partitions to be combined with their results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from rollbook.functions.sql import exprs, let
from rollbook.runtime import checkpoint_with_metrics

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative window aggregate of `value`.

    `over(value, window)` builds the window expression; it is applied within partitions and then across them.
    `joined(earlier, later)` combines two partial results, where `earlier` may be null.
    """

    value: str
    over: Callable[[str, str], str]
    joined: Callable[[str, str], str]


def sum_before(value: str) -> RunningAggregate:
    """Build an aggregate that sums `value` over the group's preceding rows, or is 0 if there are none."""
    return RunningAggregate(
        value,
        lambda expr, window: f"sum({expr}) OVER ({window} {_PRECEDING_FRAME})",
        lambda earlier, later: f"coalesce({earlier}, 0) + coalesce({later}, 0)",
    )


def max_before(value: str) -> RunningAggregate:
    """Build an aggregate for the maximum non-null `value` in the group's preceding rows."""
    return RunningAggregate(
        value,
        lambda expr, window: f"max({expr}) OVER ({window} {_PRECEDING_FRAME})",
        lambda earlier, later: f"greatest({earlier}, {later})",
    )


def values_before(value: str, count: int) -> RunningAggregate:
    """Build an aggregate that collects `value` from up to `count` immediately preceding rows, oldest first."""
    frame = f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING"

    def take_last(values: str) -> str:
        return let(
            values,
            lambda array: f"slice({array}, greatest(size({array}) - {count}, 0) + 1, {count})",
        )

    return RunningAggregate(
        f"array({value})",
        lambda expr, window: take_last(
            f"flatten(collect_list({expr}) OVER ({window} {frame}))"
        ),
        lambda earlier, later: take_last(
            f"concat(coalesce({earlier}, array()), {later})"
        ),
    )


def group_sum(value: str) -> RunningAggregate:
    """Build an aggregate that sums `value` over the entire group."""
    return RunningAggregate(
        value,
        lambda expr, window: f"sum({expr}) OVER ({window} {_UNBOUNDED_FRAME})",
        lambda total, subtotal: f"coalesce({total}, {subtotal})",
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over each key's rows in ascending `order_by` order.

    `order_by` must be unique within each key. Range partitioning samples `df`, which runs its last
    stage twice, so checkpoint it first if that stage is expensive.
    """
    local_window = (
        f"PARTITION BY _slice, {', '.join(key)} ORDER BY {', '.join(order_by)}"
    )
    partials, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*key, *order_by)
        .selectExpr("*", "spark_partition_id() AS _slice")
        .selectExpr(
            "*",
            *(
                f"{agg.over(agg.value, local_window)} AS {name}"
                for name, agg in aggregates.items()
            ),
        ),
        "min(_slice) < max(_slice) AS several",
    )
    if metrics["several"]:
        grouped = partials.selectExpr("*", f"struct({', '.join(key)}) AS _group")
        partials = grouped.join(
            broadcast(_partition_carryover(grouped, order_by, aggregates)),
            ["_slice", "_group"],
            "left",
        )
    combined_exprs = (
        f"{agg.joined(f'_carried.{name}' if metrics['several'] else 'NULL', name)} AS {name}"
        for name, agg in aggregates.items()
    )
    return partials.selectExpr(*df.columns, *combined_exprs)


def _partition_carryover(
    partials: DataFrame,
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute the values carried over from other partitions into each partition's first and last group.

    Only those groups can cross a partition boundary, so the result has at most two rows per shuffle partition.
    """
    inclusive_exprs = ", ".join(
        f"{agg.joined(name, agg.value)} AS {name}" for name, agg in aggregates.items()
    )
    boundary_row = f"struct(_group, {inclusive_exprs})"
    sort_key = f"struct(_group, {', '.join(order_by)})"
    global_window = "PARTITION BY _group ORDER BY _slice"
    carryover_exprs = ", ".join(
        f"{agg.over(name, global_window)} AS {name}" for name, agg in aggregates.items()
    )
    return (
        partials.groupBy("_slice")
        .agg(
            *exprs(
                f"min_by({boundary_row}, {sort_key}) AS head",
                f"max_by({boundary_row}, {sort_key}) AS tail",
            )
        )
        .selectExpr(
            "_slice",
            "inline(if(head._group <=> tail._group, array(tail), array(head, tail)))",
        )
        .selectExpr("_slice", "_group", f"struct({carryover_exprs}) AS _carried")
    )


def with_sequence(
    df: DataFrame, output_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add a gapless sequence number in `order_by` order, starting at `after` + 1."""
    numbered = with_running_aggregates(
        df.selectExpr("*", "0 AS _all"), ["_all"], order_by, _before=sum_before("1")
    )
    return numbered.selectExpr(*df.columns, f"_before + {after + 1} AS {output_col}")


def with_rank(
    df: DataFrame, output_col: str, key: Sequence[str], value: str, tie_break: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a smaller `value`, so ties share a rank.

    Each row is exploded into a probe copy and a counted copy. Probes sort first among equal values, so
    ties are not counted. `tie_break` only allows a large set of ties to be split across partitions.
    """
    exploded = df.selectExpr(
        "*", f"{value} AS _value", "explode(array(0, 1)) AS _counted"
    )
    ranked = with_running_aggregates(
        exploded,
        key,
        ["_value", "_counted", tie_break],
        _smaller=sum_before("_counted"),
    )
    return ranked.filter("_counted = 0").selectExpr(
        *df.columns, f"_smaller + 1 AS {output_col}"
    )


def distribution(
    df: DataFrame, key: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the `size`, `mean` and named quantiles of `value` for each key that has a non-null value.

    Quantile p of n sorted values lies at position p * (n - 1), interpolated linearly. Spark's built-in
    `percentile` gives the same result but holds all of a group's distinct values in one task's memory.
    """
    histogram = (
        df.selectExpr(*key, f"CAST({value} AS double) AS _value")
        .filter("_value IS NOT NULL")
        .groupBy(*key, "_value")
        .agg(F.expr("count(*) AS _copies"))
    )
    cumulative = with_running_aggregates(
        histogram,
        key,
        ["_value"],
        _before=sum_before("_copies"),
        _total=group_sum("_copies"),
    )

    def build_quantile_expr(probability: float) -> str:
        position = f"{probability!r}D * (_total - 1)"
        lower, upper = (
            f"min(if(_before + _copies > {round_fn}({position}), _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"max({position} % 1)"
        return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    quantile_exprs = [
        f"{build_quantile_expr(probability)} AS {name}"
        for name, probability in quantiles.items()
    ]
    return cumulative.groupBy(*key).agg(
        *exprs(
            "sum(_copies) AS size",
            "sum(_value * _copies) / sum(_copies) AS mean",
            *quantile_exprs,
        )
    )


def as_of_join(
    df: DataFrame, events: DataFrame, key: Sequence[str], row_time: str, event_time: str
) -> DataFrame:
    """Join each row to its key's latest event at or before `row_time`. Event columns are null if there is none."""
    event_cols = ", ".join(
        [
            event_time,
            *(name for name in events.columns if name not in (*key, event_time)),
        ]
    )
    timeline = events.selectExpr(
        *key, f"{event_time} AS _time", f"struct({event_cols}) AS _event"
    ).unionByName(
        df.selectExpr(*key, f"{row_time} AS _time", "struct(*) AS _row"),
        allowMissingColumns=True,
    )
    # Events have a null `_row`, so they sort before rows with the same timestamp.
    matched = with_running_aggregates(
        timeline, key, ["_time", "_row", "_event"], _latest=max_before("_event")
    )
    return matched.filter("_row IS NOT NULL").select("_row.*", "_latest.*")
