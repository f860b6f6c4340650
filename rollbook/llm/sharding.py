"""Two-pass external shuffle of a table into shards, using only built-in functions.

The first pass partitions rows by a seeded hash into buckets that fit in a task's memory. The second loads each
bucket, applies a Fisher-Yates shuffle and writes it. The concatenated buckets form a uniformly random
permutation of the table, which is split into shards whose row counts differ by at most one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.sql import exprs, identifier, let
from rollbook.llm.records import replicate_rows, with_copy_numbers, wrap_records
from rollbook.operators.ordered import sum_before, with_running_aggregates
from rollbook.runtime import stage_with_metrics

BUCKET_BYTES = 32 << 20

# Estimated memory per row, excluding strings and nested values.
_ROW_BYTES = 256

# SQL arrays are immutable. The array being shuffled is split into pages so that a swap copies only two of them.
_PAGE_SIZE = 128


def shuffle(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row as a `record` struct with its `shard` and its consecutive, zero-based `slot` in that shard.

    The result depends on row values, `seed` and `bucket_bytes`, but not on input order or partitioning. Nulls are
    treated as ordinary values, and duplicate rows are kept and shuffled independently. If there are fewer rows than
    shards, the surplus shards are empty. A row larger than `bucket_bytes` is not split, and input column names cannot
    collide with output columns.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = wrap_records(df)
    digests, metrics = stage_with_metrics(
        records.selectExpr("digest", f"{_estimate_row_bytes(df)} AS size"),
        "sum(size) AS bytes",
    )
    num_rows = metrics["rows"] or 1
    num_buckets = math.ceil((metrics["bytes"] or 1) / bucket_bytes)
    bucket_expr = (
        f"CAST(pmod(xxhash64({seed}L, digest, copy), {num_buckets}) AS int) AS bucket"
    )

    copies = replicate_rows(
        digests.groupBy("digest").agg(expr("count(*) AS copies")), "copies"
    )
    bucket_sizes = (
        copies.selectExpr(bucket_expr)
        .groupBy("bucket")
        .agg(*exprs("count(*) AS size", "0 AS whole"))
    )
    bucket_offsets = with_running_aggregates(
        bucket_sizes, ["whole"], ["bucket"], start=sum_before("size")
    ).select("bucket", "start")

    # Union the bucket offsets with the records to avoid a join.
    bucketed_df = with_copy_numbers(records, digests).selectExpr(
        bucket_expr, "struct(digest, copy, record) AS card"
    )
    grouped_df = (
        bucketed_df.unionByName(bucket_offsets, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(*exprs("max(start) AS start", "collect_list(card) AS cards"))
    )
    # collect_list order is nondeterministic, so sort first to get the same permutation on task retries.
    sorted_indices = "sort_array(transform(cards, (card, place) -> struct(card.digest, card.copy, place AS place))).place"
    shuffled_indices = fisher_yates(sorted_indices, f"{seed}L, bucket")
    shuffled_df = grouped_df.selectExpr(
        "start",
        f"posexplode(transform({shuffled_indices}, place -> cards[place].record)) AS (n, record)",
    )
    sharded_df = shuffled_df.selectExpr(
        "*", f"CAST((start + n) * {num_shards} DIV {num_rows} AS int) AS shard"
    )
    slot_expr = (
        f"start + n - (shard * {num_rows}L + {num_shards - 1}) DIV {num_shards} AS slot"
    )
    return sharded_df.selectExpr("shard", slot_expr, "record")


def write_shards(
    df: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the result of `shuffle` to a new folder and read it back.

    Each shard is a `shard=<number>` subfolder. Reading its files in part-number order yields rows in slot order.
    """
    sharded_df = shuffle(df, num_shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return (
        df.sparkSession.read.schema(sharded_df.schema)
        .parquet(folder)
        .select(*sharded_df.columns)
    )


def fisher_yates(items: str, seeds: str) -> str:
    """Build SQL for a Fisher-Yates shuffle of a non-empty array.

    From the last index down, element i is swapped with the element at `xxhash64(seeds, i)` modulo i + 1.
    """

    def get_item(pages: str, index: str) -> str:
        return f"{pages}[int({index} DIV {_PAGE_SIZE})][{index} % {_PAGE_SIZE}]"

    def replace_at(array: str, index: str, value: str) -> str:
        return f"concat(slice({array}, 1, {index}), array({value}), slice({array}, {index} + 2, size({array})))"

    def set_item(pages: str, index: str, value: str) -> str:
        page_index = f"int({index} DIV {_PAGE_SIZE})"
        return replace_at(
            pages,
            page_index,
            replace_at(f"{pages}[{page_index}]", f"{index} % {_PAGE_SIZE}", value),
        )

    def swap(j: str) -> str:
        return let(
            set_item("deck", "i", get_item("deck", j)),
            lambda pages: set_item(pages, j, get_item("deck", "i")),
        )

    def shuffle_array(array: str) -> str:
        pages = f"transform(sequence(1, size({array}), {_PAGE_SIZE}), head -> slice({array}, head, {_PAGE_SIZE}))"
        swap_expr = let(f"int(pmod(xxhash64({seeds}, i), i + 1))", swap)
        return f"flatten(aggregate(sequence(size({array}) - 1, 0, -1), {pages}, (deck, i) -> {swap_expr}))"

    return let(items, shuffle_array)


def _estimate_row_bytes(df: DataFrame) -> str:
    """Build SQL that estimates the in-memory size of a wrapped row in bytes."""
    size_exprs = [f"{_ROW_BYTES}L"]
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(
                f"nvl(octet_length(CAST(record.{identifier(name)} AS string)), 0)"
            )
    return " + ".join(size_exprs)
