"""Detect drift in value distributions, which schema and key checks miss.

Incoming files and stored rows are first aggregated into histograms. Each file is then compared with the stored
rows only at the values it contains, so the stored histogram is never replicated per file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rollbook.entities import COURSE, ENROLLMENT, SUBMISSION, Entity
from rollbook.functions.payload import Json
from rollbook.functions.sql import exprs
from rollbook.operators.groups import latest_per_key
from rollbook.operators.joins import lookup, lookup_small
from rollbook.operators.lines import IS_GOOD
from rollbook.operators.ordered import sum_before, with_running_aggregates
from rollbook.runtime import stage_with_metrics, union_all

MONITORED_FIELDS = (
    (SUBMISSION, ("score", "workflow_state", "late_flag", "missing_flag")),
    (ENROLLMENT, ("status",)),
    (COURSE, ("workflow_state", "term_name")),
)

_FIELD_KEY = ["feed", "field"]
_FILE_FIELD_KEY = ["feed", "delivered_at", "field"]


def value_drift(
    raw_tables: Mapping[str, DataFrame],
    lines: DataFrame,
    monitored_fields: Sequence[tuple[Entity, Sequence[str]]] = MONITORED_FIELDS,
) -> DataFrame:
    """Compute the `distance` (0 to 1) from the stored records per monitored field and file in classified `lines`.

    Each file is deduplicated to the last valid line per ID. Numeric fields use the Kolmogorov-Smirnov statistic and
    others use total variation distance. Both are exact and exclude nulls; null rates are reported separately.
    """
    lines, _ = stage_with_metrics(lines.drop("line_text"))
    latest_lines = latest_per_key(
        lines.filter(IS_GOOD), ["feed", "delivered_at", "id"], ["line_id"]
    )
    unpivoted_dfs = [
        _unpivot_fields(entity, df, field_names)
        for entity, field_names in monitored_fields
        for df in (
            raw_tables[entity.feed].selectExpr(
                "*", "CAST(NULL AS timestamp_ntz) AS delivered_at"
            ),
            latest_lines.filter(f"feed = '{entity.feed}'"),
        )
    ]
    histogram, _ = stage_with_metrics(
        union_all(unpivoted_dfs).groupBy(*_FILE_FIELD_KEY, "number", "label").count()
    )
    is_null = "number IS NULL AND label IS NULL"
    totals = histogram.groupBy(*_FILE_FIELD_KEY).agg(
        *exprs(
            f"sum(if({is_null}, 0, count))",
            f"sum(if({is_null}, count, 0)) / sum(count)",
        )
    )
    stored_totals = totals.filter("delivered_at IS NULL").drop("delivered_at")

    path_cases = " ".join(
        f"WHEN '{entity.feed}' THEN array({', '.join(repr(entity.fields[name][0]) for name in field_names)})"
        for entity, field_names in monitored_fields
    )
    file_fields = (
        lines.select("feed", "delivered_at")
        .distinct()
        .selectExpr("*", f"explode(CASE feed {path_cases} END) AS field")
    )
    file_totals = file_fields.join(
        totals.toDF(*_FILE_FIELD_KEY, "file_values", "file_null_rate"),
        _FILE_FIELD_KEY,
        "left",
    )
    summary, _ = stage_with_metrics(
        file_totals.join(
            stored_totals.toDF(*_FIELD_KEY, "stored_values", "stored_null_rate"),
            _FIELD_KEY,
            "left",
        )
    )

    gap_expr = "try_divide(in_file, file_values) - try_divide(in_stored, stored_values)"
    distances = (
        lookup_small(
            _label_counts(histogram).unionByName(_cumulative_counts(histogram)),
            summary,
            _FILE_FIELD_KEY,
        )
        .selectExpr("*", f"{gap_expr} AS gap")
        .groupBy(*_FILE_FIELD_KEY)
        .agg(
            *exprs(
                "if(every(cumulative), max(abs(gap)), sum(if(gap < 0, 0, gap))) AS distance"
            )
        )
    )
    return summary.join(distances, _FILE_FIELD_KEY, "left").selectExpr(
        *_FILE_FIELD_KEY,
        *(
            f"coalesce({side}_values, 0) AS {side}_values"
            for side in ("stored", "file")
        ),
        "stored_null_rate",
        "file_null_rate",
        "distance",
    )


def _unpivot_fields(
    entity: Entity, df: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    def build_stack_args(name: str) -> str:
        path, reader = entity.fields[name]
        number, label = (name, "NULL") if reader is Json.number else ("NULL", name)
        return f"'{path}', double({number}), string({label})"

    stack_expr = f"stack({len(field_names)}, {', '.join(map(build_stack_args, field_names))}) AS (field, number, label)"
    return entity.records(df, *field_names).selectExpr(
        f"'{entity.feed}' AS feed", "delivered_at", stack_expr
    )


def _label_counts(histogram: DataFrame) -> DataFrame:
    """Return file and stored counts for each file's labels. Positive differences in proportion sum to the distance."""
    labels = histogram.filter("label IS NOT NULL")
    stored_counts = labels.filter("delivered_at IS NULL").selectExpr(
        *_FIELD_KEY, "label", "count AS stored"
    )
    file_counts = labels.filter("delivered_at IS NOT NULL")
    return lookup(
        file_counts, stored_counts, [*_FIELD_KEY, "label"], same_keys=file_counts
    ).selectExpr(
        *_FILE_FIELD_KEY,
        "count AS in_file",
        "coalesce(stored, 0) AS in_stored",
        "false AS cumulative",
    )


def _cumulative_counts(histogram: DataFrame) -> DataFrame:
    """Return cumulative file and stored counts just below and at each file value, as the CDF gap peaks only there."""
    edge_expr = "explode(if(delivered_at IS NULL, array(0), array(-1, 1))) AS edge"
    numbers = histogram.filter("number IS NOT NULL").selectExpr("*", edge_expr)
    stored_running_sum = sum_before("if(edge = 0, count, 0)")
    with_stored_counts = with_running_aggregates(
        numbers,
        _FIELD_KEY,
        ["number", "edge", "delivered_at"],
        in_stored=stored_running_sum,
    ).filter("edge != 0")
    cumulative_counts = with_running_aggregates(
        with_stored_counts,
        _FILE_FIELD_KEY,
        ["number", "edge"],
        in_file=sum_before("if(edge < 0, count, 0)"),
    )
    return cumulative_counts.selectExpr(
        *_FILE_FIELD_KEY, "in_file", "in_stored", "true AS cumulative"
    )
