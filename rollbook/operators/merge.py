"""Strategies for merging a batch into a table. Each returns the resulting rows without writing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs, identifier
from rollbook.operators.groups import latest_per_key
from rollbook.operators.joins import HotKeys, KeySet
from rollbook.runtime import fits_broadcast, collect_metrics


class DuplicateKeyError(ValueError):
    """Raised when a merge source contains duplicate keys, making the result ambiguous."""


def require_unique(keys: DataFrame) -> None:
    """Raise `DuplicateKeyError` with an example key if `keys` contains duplicates."""
    duplicates = (
        keys.groupBy(*keys.columns)
        .agg(*exprs("count(*) AS _copies"))
        .filter("_copies > 1")
    )
    example = collect_metrics(
        duplicates.selectExpr("to_json(struct(* EXCEPT (_copies))) AS key"),
        "min(key) AS key",
    )["key"]
    if example is not None:
        raise DuplicateKeyError(f"the source repeats the key {example}")


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key does not occur in `other`."""
    return df.join(other.select(*key), list(key), "left_anti")


def replace_matching(
    target: DataFrame, delete_keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Delete the target rows that match `delete_keys` on all of its columns, then append `new_rows`."""
    retained = KeySet(delete_keys.distinct()).others(
        target, HotKeys(target, delete_keys.columns)
    )
    return retained.unionByName(new_rows, allowMissingColumns=True)


def upsert(
    target: DataFrame,
    source: DataFrame,
    source_keys: DataFrame,
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source` into `target` (SCD Type 1) on the columns of `source_keys`, which holds the source's keys.

    Matched rows are overwritten with source values, including nulls, except in the `preserve` columns,
    which are only set on insert. Columns missing from the source are also preserved. Duplicate keys
    in the target are retained, and every copy is updated.
    """
    key = source_keys.columns
    source_cols = source.columns
    preserved_cols = [
        *preserve,
        *(
            name
            for name in target.columns
            if name not in source_cols and name not in preserve
        ),
    ]
    existing = target.selectExpr(
        *map(identifier, key),
        f"struct({', '.join(map(identifier, preserved_cols or key))}) AS _stored",
    )

    def build_merge_expr(name: str) -> str:
        column = identifier(name)
        if name not in preserved_cols:
            return column
        return f"if(_stored IS NULL, {column if name in source_cols else 'NULL'}, _stored.{column}) AS {column}"

    batch_keys = KeySet(source_keys)
    hot_keys = HotKeys(target, key)
    if not fits_broadcast(existing):
        existing = batch_keys.candidates(existing)
    upserted = hot_keys.join(existing, source, "right").selectExpr(
        *map(build_merge_expr, target.columns)
    )
    return upserted.unionByName(batch_keys.others(target, hot_keys))


def collapse_batches(
    batches: DataFrame, key: Sequence[str], order_col: str, preserve: Sequence[str] = ()
) -> DataFrame:
    """Collapse `batches` into one `upsert` source, equivalent to upserting them sequentially by `order_col`.

    Each key takes its values from its last batch, except the insert-only `preserve` columns, which come from its first.
    """
    update_cols = [name for name in batches.columns if name not in preserve]
    insert_only_exprs = (
        f"min_by({name}, {order_col}) AS {name}" for name in map(identifier, preserve)
    )
    return latest_per_key(
        batches, key, [order_col], *insert_only_exprs, keep=update_cols
    ).drop(order_col)


def with_merge_actions(
    merged: DataFrame, target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each merged row's `action` against the pre-merge `target`: 'inserted', 'updated' (even if unchanged) or 'kept'."""
    actions = (
        source.select(*key)
        .join(target.selectExpr(*key, "true AS _stored").distinct(), list(key), "left")
        .selectExpr(*key, "if(_stored, 'updated', 'inserted') AS action")
    )
    return merged.join(actions, list(key), "left").fillna("kept", ["action"])
