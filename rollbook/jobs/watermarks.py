"""Persisted watermarks that tell incremental jobs where to resume.

Each watermark type has its own prefix because they track different timestamps: `load:` watermarks
use the source's update time, and `build:` watermarks use ingestion time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from rollbook.functions.sql import string_literal
from rollbook.runtime import create_local_dataframe, utc_now
from rollbook.schemas import WATERMARK
from rollbook.sources.warehouse import Warehouse

_LOAD_PREFIX = "load:"


def load_source(feed: str) -> str:
    return _LOAD_PREFIX + feed


def get_watermarks_by_feed(watermarks: DataFrame) -> DataFrame:
    """Return the load watermarks as `feed` and `stored_mark` columns."""
    return watermarks.filter(f"startswith(source_name, '{_LOAD_PREFIX}')").selectExpr(
        f"substr(source_name, {len(_LOAD_PREFIX) + 1}) AS feed",
        "last_updated_at AS stored_mark",
    )


def read_watermarks(warehouse: Warehouse, *sources: str) -> list[datetime | None]:
    """Return the watermark for each given source, or None if it has no watermark."""
    if not warehouse.exists(WATERMARK):
        return [None] * len(sources)
    stored = dict(
        warehouse.read(WATERMARK)
        .filter(_build_source_filter(sources))
        .select("source_name", "last_updated_at")
        .collect()
    )
    return [stored.get(source) for source in sources]


def write_watermarks(
    warehouse: Warehouse, marks: Mapping[str, datetime], now: datetime | None = None
) -> None:
    """Update multiple watermarks atomically. Call this only after the data they cover has been written."""
    warehouse.with_retries(lambda view: write_marks(view, marks, now))


def write_marks(
    view: Warehouse, marks: Mapping[str, datetime], now: datetime | None = None
) -> None:
    """Update watermarks within an existing transaction. See `write_watermarks`."""
    if marks:
        unchanged = view.read(WATERMARK).filter(f"NOT {_build_source_filter(marks)}")
        # The table has only one row per source, so coalesce it into a single file.
        view.overwrite(
            WATERMARK, unchanged.unionByName(_rows(view, marks, now)).coalesce(1)
        )


def register_sources(
    warehouse: Warehouse, sources: Iterable[str], now: datetime | None = None
) -> None:
    """Insert new sources with a null watermark, leaving existing sources unchanged."""
    initial_rows = _rows(warehouse, dict.fromkeys(sources), now)
    warehouse.with_retries(lambda view: view.insert_missing(WATERMARK, initial_rows))


def _build_source_filter(sources: Iterable[str]) -> str:
    return f"source_name IN ({', '.join(map(string_literal, sources))})"


def _rows(
    warehouse: Warehouse, marks: Mapping[str, datetime | None], now: datetime | None
) -> DataFrame:
    now = now or utc_now()
    rows = (
        {"source_name": name, "last_updated_at": watermark, "updated_at": now}
        for name, watermark in marks.items()
    )
    return create_local_dataframe(warehouse.spark, rows, WATERMARK.schema)
