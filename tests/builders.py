"""Builders for small test inputs. All people, addresses and malformed text in the tests are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.runtime import create_local_dataframe
from rollbook.schemas import RAW, RAW_COLUMNS, columns
from rollbook.sources.jsonl import Delivery
from rollbook.sources.warehouse import Warehouse


def day(offset: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=offset)


def iso(offset: float) -> str:
    return f"{day(offset).isoformat()}Z"


def as_text(payload: Any) -> str | None:
    """Serialize a dict to JSON. Return strings and None unchanged."""
    return (
        json.dumps(payload, ensure_ascii=False)
        if isinstance(payload, dict)
        else payload
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: StructType | None = None,
    **types: str,
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    schema = schema or columns(**types)
    return create_local_dataframe(
        spark, (dict(zip(schema.names, row, strict=False)) for row in rows), schema
    )


def make_raw_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a raw-layer DataFrame from (id, payload) or (id, payload, ingested_at) tuples."""
    return make_df(
        spark,
        ((str(key), as_text(payload), None, *rest) for key, payload, *rest in rows),
        RAW_COLUMNS,
    )


def append_raw_rows(warehouse: Warehouse, feed: str, *rows: tuple) -> None:
    warehouse.append(RAW[feed], make_raw_df(warehouse.spark, rows))


def write_delivery(
    inbox: Path, feed: str, delivered_at: datetime, *lines: Any
) -> Delivery:
    folder = inbox / f"feed={feed}" / f"delivered={delivered_at:%Y-%m-%dT%H%M%S}"
    folder.mkdir(parents=True)
    (folder / "export.jsonl").write_text(
        "".join(f"{as_text(line)}\n" for line in lines), encoding="utf-8"
    )
    return Delivery(delivered_at, str(folder))


def collect_sorted_rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = (df.selectExpr(*expressions) if expressions else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return its shuffle write size in bytes."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_write_to(table_name: str) -> Iterator[None]:
    """Inject a failure just before the enclosed job writes to `table_name`, and assert that it is raised."""
    original_write = Warehouse._write

    def write_or_fail(self: Warehouse, name: str, *args: Any) -> str:
        if name == table_name:
            raise SimulatedJobFailure(name)
        return original_write(self, name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Warehouse, "_write", write_or_fail)
        yield
