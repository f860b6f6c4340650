"""Joins that tolerate skewed join keys.

A side is broadcast only after a size check. Otherwise, hot keys are detected and salted: their rows
are distributed across many tasks, and only the few matching rows on the other side are replicated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rollbook.functions.sql import identifier
from rollbook.runtime import (
    checkpoint,
    fits_broadcast,
    checkpoint_with_metrics,
    shuffle_partitions,
)

# Roughly 10 MB of narrow rows.
_MAX_BROADCAST_ROWS = 100_000

# Maximum number of keys to salt. Any other key has under 1% of the rows and is left to adaptive query execution.
_MAX_HOT_KEYS = 100

# Salts are hash-partitioned, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 8

# Bloom filter sizing. Each key sets its bits in a single 64-bit word, for a false positive rate of about 2%.
# The word count is capped because the filter is broadcast. Exceeding its capacity only raises that rate.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 6
_MAX_WORDS = 1 << 20


class HotKeys:
    """Joins on a key that may be skewed in `df`, which must be cheap to scan, such as a table or checkpoint."""

    def __init__(self, df: DataFrame, key: Sequence[str]) -> None:
        self._rows, self._key = df, list(key)

    @cached_property
    def _salts(self) -> dict[int, int]:
        """Salt counts by key hash. A bounded top-k sketch finds the hot keys without a shuffle."""
        top_k_expr = f"approx_top_k({_hash_expr(self._key)}, {_MAX_HOT_KEYS})"
        row_count, key_counts = self._rows.selectExpr("count(*)", top_k_expr).first()
        return _allocate_salts(self._rows, key_counts, row_count)

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to `lookup_df`, which has one row per key. Broadcast if possible, otherwise salt the hot keys."""
        if fits_broadcast(df if how == "right" else lookup_df) or not self._salts:
            return df.join(lookup_df, self._key, how)
        return _salted_join(
            _with_salt(df, self._key, self._salts),
            lookup_df,
            self._key,
            self._salts,
            how,
        )


class KeySet:
    """Filters a table by a batch's keys without shuffling the whole table. The keys are read several times.

    Small key sets are broadcast. Larger ones broadcast a Bloom filter, and only rows that pass it need an exact join.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys, self._few = keys, fits_broadcast(keys)
        self._hash = _hash_expr([identifier(name) for name in keys.columns])
        bit_positions = (
            f"int(shiftright({self._hash}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
        )
        self._bits = " | ".join(
            f"shiftleft(1L, {position})" for position in bit_positions
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows of `df` that match a key, possibly with false positives."""
        return (
            self._sifted(df)[0]
            if self._needs_filter(df)
            else prefilter_by_keys(df, self._keys)
        )

    def others(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Return the rows of `df` that match none of the keys (an exact anti join)."""
        if not self._needs_filter(df):
            return hot_keys.join(df, self._keys, "left_anti")
        candidates, unmatched = self._sifted(df)
        return hot_keys.join(candidates, self._keys, "left_anti").unionByName(unmatched)

    def _needs_filter(self, df: DataFrame) -> bool:
        """Return whether to use the Bloom filter. Key types must match, because a value's hash depends on its type."""
        return (
            not self._few
            and not fits_broadcast(df)
            and set(self._keys.dtypes) <= set(df.dtypes)
        )

    @cached_property
    def _word(self) -> str:
        num_words = min(self._keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        return (
            f"pmod(shiftright({self._hash}, {6 * _BITS_PER_KEY}), {num_words}) AS _word"
        )

    def _sifted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows that pass the Bloom filter and those that do not."""
        bloom_filter = self._keys.groupBy(expr(self._word)).agg(
            expr(f"bit_or({self._bits}) AS _set")
        )
        probed = df.selectExpr("*", self._word).join(
            broadcast(bloom_filter), "_word", "left"
        )
        might_match = f"(({self._bits}) & ~coalesce(_set, 0L)) = 0"
        return probed.filter(might_match).drop("_word", "_set"), probed.filter(
            f"NOT ({might_match})"
        ).drop("_word", "_set")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join key may be skewed or often null, to `lookup_df`, which has one row per key.

    If `lookup_df` is too large to broadcast, an extra pass detects the hot keys. It scans `same_keys`,
    a cheap DataFrame with the same key distribution as `df`, which defaults to a checkpoint of `df`.
    """
    if same_keys is None:
        df = same_keys = df if fits_broadcast(lookup_df) else checkpoint(df)
    return HotKeys(same_keys, key).join(df, lookup_df, how)


def lookup_small(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup`, for a narrow `lookup_df` that is usually small but derived from a large input.

    Spark would only discover its size after shuffling `df`, so it is materialized and counted first.
    """
    lookup_df, metrics = checkpoint_with_metrics(lookup_df, "count(*) AS rows")
    if metrics["rows"] <= _MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(key), how)
    return lookup(df, lookup_df, key, how, same_keys=df)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `df` to `keys` if they are small enough to broadcast, otherwise return `df` unchanged.

    The preserved side of an outer join cannot be broadcast, so even a small batch would otherwise shuffle all of `df`.
    """
    return (
        df.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else df
    )


def fan_out(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting keys by their share of the output. Both inputs are read twice."""
    tagged_keys = left.selectExpr(*key, "true AS _left").union(
        right.selectExpr(*key, "false")
    )
    pair_counts, metrics = checkpoint_with_metrics(
        tagged_keys.groupBy(*key)
        .agg(expr("double(count_if(_left)) * count_if(NOT _left) AS _pairs"))
        .filter("_pairs > 0"),
        "sum(_pairs) AS pairs",
    )
    hot_keys = (
        pair_counts.selectExpr(_hash_expr(key), "_pairs")
        .orderBy("_pairs", ascending=False)
        .take(_MAX_HOT_KEYS)
    )
    salt_counts = _allocate_salts(left, hot_keys, metrics["pairs"])
    # A fixed partition count keeps small inputs with a large output from being coalesced into one task.
    salted = _with_salt(left, key, salt_counts).repartition(
        shuffle_partitions(left.sparkSession), *key, "_salt"
    )
    return _salted_join(salted, right, key, salt_counts, "inner")


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def _allocate_salts(
    df: DataFrame, weights: Iterable[tuple[int, float]], total_weight: float
) -> dict[int, int]:
    """Map key hashes to salt counts in proportion to weight, omitting keys that need at most one salt."""
    total_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return {
        key_hash: count
        for key_hash, weight in weights
        if (count := int(total_salts * weight / total_weight)) > 1
    }


def _salt_count(key: Sequence[str], salt_counts: Mapping[int, int]) -> str:
    entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    return f"coalesce(map({entries})[{_hash_expr(key)}], 1)" if entries else "1"


def _with_salt(
    df: DataFrame, key: Sequence[str], salt_counts: Mapping[int, int]
) -> DataFrame:
    """Add a deterministic salt so that task retries neither drop nor duplicate rows.

    The partition id spreads out identical rows. Floats are excluded because a sum's last digit can vary.
    """
    stable_cols = [
        identifier(name)
        for name, data_type in df.dtypes
        if not re.search("double|float|map<", data_type)
    ]
    hash_args = ", ".join([*stable_cols, "spark_partition_id()"])
    return df.selectExpr(
        "*", f"pmod(hash({hash_args}), {_salt_count(key, salt_counts)}) AS _salt"
    )


def _salted_join(
    salted: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    salt_counts: Mapping[int, int],
    how: str,
) -> DataFrame:
    # A value's hash depends on its type, so cast the right side's key to the left side's types before hashing.
    dtypes = dict(salted.dtypes)
    num_salts = _salt_count(
        [f"try_cast({name} AS {dtypes[name]})" for name in key], salt_counts
    )
    replicated = right.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    if how != "right":
        return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
    # A salted key always has a match, so its unmatched replicas must not be emitted as unmatched rows.
    joined = salted.selectExpr("*", "true AS _matched").join(
        replicated, [*key, "_salt"], how
    )
    return joined.filter(f"_matched OR {num_salts} = 1").drop("_salt", "_matched")
