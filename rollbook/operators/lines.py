"""Validation and watermark filtering of export lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.payload import with_json_fields
from rollbook.functions.sql import exprs
from rollbook.functions.text import trim_whitespace
from rollbook.operators.groups import latest_per_key
from rollbook.operators.joins import lookup_small
from rollbook.runtime import repartition_small_scan

REJECT_REASONS = ("invalid_json", "not_object", "missing_id")

IS_GOOD = "verdict = 'good'"
IS_REJECT = "verdict NOT IN ('good', 'blank')"


def non_blank_lines(lines: DataFrame) -> DataFrame:
    """Trim whitespace from `line_text` and drop blank lines."""
    return lines.selectExpr(
        "* EXCEPT (line_text)", f"{trim_whitespace('line_text')} AS line_text"
    ).filter("line_text != ''")


def classify_lines(
    lines: DataFrame, id_field: str = "id", updated_field: str = "updated_at"
) -> DataFrame:
    """Validate each `line_text`, adding a `verdict` and the raw columns `id`, `raw_payload` and `updated_at`.

    The verdict is 'blank', 'good' or one of `REJECT_REASONS`. Only good lines have an id and a timestamp,
    and an invalid timestamp does not cause a line to be rejected. `updated_field` may be a dotted path.
    """
    parsed = with_json_fields(
        repartition_small_scan(lines).selectExpr(
            "*", f"{trim_whitespace('line_text')} AS raw_payload"
        ),
        "raw_payload",
        lambda payload: {
            "_kind": payload.kind(),
            "id": payload.key(id_field),
            "_time": payload.field(updated_field).time(),
        },
    )
    verdict = """CASE WHEN id IS NOT NULL THEN 'good' WHEN raw_payload = '' THEN 'blank'
        WHEN _kind = 'invalid' THEN 'invalid_json' WHEN _kind = 'object' THEN 'missing_id' ELSE 'not_object' END"""
    return parsed.selectExpr(
        *lines.columns,
        f"{verdict} AS verdict",
        "id",
        "raw_payload",
        "if(id IS NULL, NULL, _time) AS updated_at",
    )


def is_covered_by_watermark(watermark: str) -> str:
    """Return a SQL predicate for `updated_at` being at or before the watermark. It is false if either is null."""
    return f"coalesce(updated_at <= {watermark}, false)"


def is_loadable(watermark: str) -> str:
    return f"({IS_GOOD} AND NOT {is_covered_by_watermark(watermark)})"


def load_counts(watermark: str) -> list[str]:
    """Return SQL aggregates for load metrics. Superseded lines are still counted and advance the watermark."""
    return [
        f"count_if({is_loadable(watermark)}) AS success",
        f"count_if({is_covered_by_watermark(watermark)}) AS skipped",
        f"count_if({IS_REJECT}) AS failed",
        f"max(if({is_loadable(watermark)}, updated_at, NULL)) AS new_watermark",
    ]


def last_line_per_id(
    valid_lines: DataFrame, order_by: Sequence[str] = ("delivered_at", "line_id")
) -> DataFrame:
    """Deduplicate by id, keeping the last line regardless of `updated_at`, and add the id's `first_delivered_at`."""
    return latest_per_key(
        valid_lines.drop("line_text", "verdict"),
        ["id"],
        order_by,
        "min(delivered_at) AS first_delivered_at",
    )


def with_watermarks(
    lines: DataFrame,
    stored_watermarks: DataFrame,
    output_col: str = "mark",
    condition: str = "true",
) -> DataFrame:
    """Add the watermark that would apply to each classified line if files were loaded sequentially.

    This is the greater of the feed's `stored_mark` and the latest `updated_at` of lines matching `condition`
    in its earlier files. Skipped lines never exceed the watermark and cannot advance it, so files need not
    be processed in order. `lines` is read twice.
    """
    earlier_files = "PARTITION BY feed ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    watermarks = (
        lines.groupBy("feed", "delivered_at")
        .agg(*exprs(f"max(updated_at) FILTER (WHERE {condition}) AS newest"))
        .join(stored_watermarks, "feed", "left")
        .selectExpr(
            "feed",
            "delivered_at",
            f"greatest(stored_mark, max(newest) OVER ({earlier_files})) AS {output_col}",
        )
    )
    return lookup_small(lines, watermarks, ["feed", "delivered_at"])
