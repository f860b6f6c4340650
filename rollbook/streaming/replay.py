"""Replay archived rows through a stream for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

from pyspark.sql import DataFrame

from rollbook.functions.sql import time_literal
from rollbook.runtime import create_scratch_folder, repartition_small_scan
from rollbook.streaming.journal import read_parquet_stream

Result = TypeVar("Result")


def split_by_time(
    df: DataFrame, time_column: str, cut: str = "approx_percentile({}, 0.5)"
) -> Iterator[DataFrame]:
    """Yield the rows up to a cutoff time (including null times), then the rows after it.

    `cut` is the SQL aggregate template that computes the cutoff, by default the approximate median.
    """
    (cutoff,) = df.selectExpr(cut.format(time_column)).first()
    is_after_cutoff = f"{time_column} > {time_literal(cutoff)}"
    yield df.filter(f"({is_after_cutoff}) IS NOT TRUE")
    yield df.filter(is_after_cutoff)


def replay(
    df: DataFrame, time_column: str, consume: Callable[[DataFrame], Result]
) -> Result:
    """Feed `df` to a file stream in batches, calling `consume(stream)` after each to simulate job restarts."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    for batch in split_by_time(df, time_column):
        repartition_small_scan(batch).write.mode("append").parquet(folder)
        result = consume(read_parquet_stream(spark, folder, df.schema))
    return result
