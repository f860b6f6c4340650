"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.runtime import ship_library

Columns = Mapping[str, Any]

# Intermediate arrays use about 20 times the memory of a batch's text, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and limit the Arrow batch size, unless the session already sets a limit."""
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `function` with `mapInArrow`. It receives non-empty batches and yields arrays or lists by column name."""
    prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(filter(len, batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(df, partial(map, function), schema)


def with_batch_columns(batch: pa.RecordBatch, **new_columns: Any) -> Columns:
    return dict(zip(batch.column_names, batch.columns, strict=True), **new_columns)


def utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return the `text` column as bytes, so `split` and `lower` apply only to ASCII whitespace and letters."""
    return batch["text"].cast(pa.large_binary()).to_pylist()
