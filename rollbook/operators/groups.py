"""Per-group operations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs, identifier
from rollbook.runtime import shuffle_partitions


def salt_expr(df: DataFrame, *columns: str) -> str:
    """Return SQL for a deterministic salt, so that task retries assign rows to the same buckets."""
    return (
        f"pmod(xxhash64({', '.join(columns)}), {shuffle_partitions(df.sparkSession)})"
    )


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *aggregates: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row per key by `order_by` (nulls first), plus any additional group `aggregates`.

    `keep` limits the columns taken from that row. Uses an aggregation instead of a window so that
    hot keys are partially aggregated before the shuffle.
    """
    value_cols = ", ".join(
        identifier(name) for name in keep or df.columns if name not in key
    )
    latest_expr = (
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _winner"
    )
    return (
        df.groupBy(*key)
        .agg(*exprs(latest_expr, *aggregates))
        .selectExpr("*", "_winner.*")
        .drop("_winner")
    )


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    salt_col: str,
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add group-level aggregates to every row. Rows with a null in any key column are dropped.

    `aggregates` maps each output column to a function ('sum', 'min' or 'max') and its argument. Groups
    are salted by `salt_col`, so the final aggregation sees only one row per group and salt. `df` is
    read twice.
    """
    salted = df.selectExpr("*", f"{salt_expr(df, salt_col)} AS _salt")
    partial_totals = salted.groupBy(*key, "_salt").agg(
        *exprs(
            *(
                f"{function}({value}) AS {name}"
                for name, (function, value) in aggregates.items()
            )
        )
    )
    window = f"OVER (PARTITION BY {', '.join(key)})"
    group_totals = partial_totals.selectExpr(
        *key,
        "_salt",
        *(
            f"{function}({name}) {window} AS {name}"
            for name, (function, _) in aggregates.items()
        ),
    )
    return salted.join(group_totals, [*key, "_salt"]).drop("_salt")
