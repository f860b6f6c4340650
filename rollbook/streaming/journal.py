"""Shared micro-batch loop for streams that maintain tables: journal new rows, then apply them.

Structured Streaming tracks the input, runs the row-level transformations and appends the result to a
Parquet journal exactly once. Each batch has an ID (the `landing` column), which the warehouse records
in the same commit as the table changes. If the job stops before that commit, the batch stays pending
and the next run applies it, so no row is applied twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rollbook.sources.warehouse import Warehouse


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader. Overrides `maxFileAge`, which by default silently skips files a week older than the newest."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a streaming DataFrame."""
    return create_file_stream_reader(spark, schema).parquet(folder)


def append_available_rows(
    stream_df: DataFrame, folder: str, *partition_by: str
) -> DataFrame:
    """Append the rows that arrived since the last call to the table in `folder`, and return the full table."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(
        f"{folder}/rows", format="parquet"
    ).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{folder}/rows"
    )


def get_stream_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/streams/{name}"


@dataclass(frozen=True)
class TableStream:
    """A stream that updates tables by calling `apply(warehouse, batch)` on each batch of `rows`. All state is in the warehouse."""

    warehouse: Warehouse
    name: str
    rows: DataFrame
    apply: Callable[[Warehouse, DataFrame], None]

    def catch_up(self) -> bool:
        """Process all available rows as one batch. Return False if there were none."""
        with self.warehouse.transaction() as txn:
            batch_id = txn.progress(self.name) + 1
            tagged_df = self.rows.selectExpr("*", f"{batch_id}L AS landing")
            batch = append_available_rows(
                tagged_df, get_stream_folder(txn, self.name), "landing"
            ).filter(f"landing = {batch_id}")
            if batch.isEmpty():
                return False
            self.apply(txn, batch.drop("landing"))
            txn.advance(self.name, batch_id)
        return True

    def follow(
        self, idle_seconds: float = 30, until: Callable[[], bool] = lambda: False
    ) -> None:
        """Process batches until `until()` is true, sleeping for `idle_seconds` whenever there is no new data."""
        while not until():
            if not self.catch_up():
                time.sleep(idle_seconds)
