"""Monitoring reports over the job run audit table, data quality check results and schema change log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.payload import with_json_fields
from rollbook.functions.sql import exprs, to_json
from rollbook.functions.text import is_finite
from rollbook.jobs.quality import ORPHAN_CHECKS
from rollbook.operators.groups import latest_per_key, with_group_totals
from rollbook.operators.joins import lookup
from rollbook.operators.ordered import (
    as_of_join,
    distribution,
    max_before,
    sum_before,
    values_before,
    with_running_aggregates,
)
from rollbook.runtime import repartition_small_scan
from rollbook.schemas import CHECK_RESULT, JOB_RUN, SCHEMA_CHANGE_LOG
from rollbook.sources.warehouse import Warehouse

# A skipped check is stored as a warning with null counts, and is not a failure.
IS_FAILURE = "(severity IN ('warn', 'error') AND numerator > 0)"

_RUN_ORDER = ("start_time", "job_run_id")
_SERIES_KEY = ("job_name", "check_name")


def register_views(warehouse: Warehouse) -> list[str]:
    """Register the three monitoring temp views over a snapshot of the current data and return their names."""
    runs = warehouse.read(JOB_RUN)
    views = {
        "v_job_run_latest": latest_runs(runs),
        "v_dq_latest_summary": latest_check_summary(runs, warehouse.read(CHECK_RESULT)),
        "v_schema_changes_latest": latest_changes(warehouse.read(SCHEMA_CHANGE_LOG)),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return each job's most recently started run, regardless of status."""
    return latest_per_key(runs, ["job_name"], _RUN_ORDER)


def successful_runs(runs: DataFrame) -> DataFrame:
    """Return only successful runs, since other runs may have written partial results."""
    return runs.filter("status = 'success'").select(
        "job_run_id", "job_name", "start_time"
    )


def latest_check_summary(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Count checks and failing rows by severity for each job's latest successful run."""
    severity_counts = results.groupBy("job_run_id", "severity").agg(
        *exprs(
            "count(*) AS checks",
            "coalesce(sum(numerator), 0) AS offending_rows",
            "count_if(numerator IS NULL) AS skipped_checks",
        )
    )
    return severity_counts.join(
        latest_runs(successful_runs(runs)), "job_run_id"
    ).select(
        "job_name",
        "severity",
        "job_run_id",
        "start_time",
        "checks",
        "offending_rows",
        "skipped_checks",
    )


def latest_changes(events: DataFrame) -> DataFrame:
    """Return all schema change events with each table's latest `detected_at`. Reads `events` twice."""
    with_latest_time = with_group_totals(
        events,
        ["table_name"],
        "detected_at, column_name",
        {"newest": ("max", "detected_at")},
    )
    return with_latest_time.filter("detected_at = newest").select(*events.columns)


def run_metrics(results: DataFrame) -> DataFrame:
    """Compute each data quality run's metrics and a JSON array of its checks, using only the stored results."""
    entry_expr = "struct(check_name, severity, numerator, denominator) AS entry"
    return results.groupBy("job_run_id").agg(
        *exprs(
            "coalesce(sum(denominator), 0) AS records_read",
            "count(*) AS records_written",
            "count_if(severity = 'warn' AND numerator > 0) AS checks_fail_warn",
            "count_if(severity = 'error' AND numerator > 0) AS checks_fail_error",
            *(
                f"max_by(numerator, dq_result_id) FILTER (WHERE check_name = '{check_name}') AS {metric_name}"
                for metric_name, check_name in ORPHAN_CHECKS.items()
            ),
            f"{to_json(f'sort_array(collect_list(struct(dq_result_id, {entry_expr}))).entry')} AS checks_json",
        )
    )


def _check_history(runs: DataFrame, results: DataFrame, *columns: str) -> DataFrame:
    """Return results of successful runs, deduplicated to the latest result per run and check."""
    return latest_per_key(
        results, ["job_run_id", "check_name"], ["dq_result_id"], keep=columns
    ).join(successful_runs(runs), "job_run_id")


def metric_trend(
    runs: DataFrame, results: DataFrame, window_size: int = 7
) -> DataFrame:
    """Return each finite metric with the check's previous value and its mean over the prior `window_size` runs."""
    metrics = _check_history(
        runs, results.filter(is_finite("metric_value")), "metric_value"
    )
    return with_running_aggregates(
        metrics,
        _SERIES_KEY,
        _RUN_ORDER,
        recent=values_before("metric_value", window_size),
    ).selectExpr(
        "job_run_id",
        "check_name",
        "job_name",
        "metric_value",
        "try_element_at(recent, -1) AS previous_value",
        "try_divide(aggregate(recent, 0D, (total, value) -> total + value), size(recent)) AS recent_mean",
    )


def failure_streaks(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Group each check's consecutive failures into incidents, with the recovery time if any."""
    outcomes = _check_history(
        runs, results.filter("numerator IS NOT NULL"), "severity", "numerator"
    ).selectExpr("*", f"{IS_FAILURE} AS failing")
    # Gaps and islands: a failure streak and the pass that ends it share the same count of prior passes.
    return (
        with_running_aggregates(
            outcomes, _SERIES_KEY, _RUN_ORDER, passes=sum_before("if(failing, 0, 1)")
        )
        .groupBy(*_SERIES_KEY, "passes")
        .agg(
            *exprs(
                "min_by(job_run_id, struct(start_time, job_run_id)) AS first_run_id",
                "min(start_time) AS started_at",
                "count_if(failing) AS failed_runs",
                "max(numerator) FILTER (WHERE failing) AS worst_numerator",
                "max(start_time) FILTER (WHERE NOT failing) AS recovered_at",
            )
        )
        .filter("failed_runs > 0")
        .drop("passes")
    )


def repeat_offenders(
    runs: DataFrame, results: DataFrame, min_runs: int = 2
) -> DataFrame:
    """Find keys that appear in a check's `sample_keys` in at least `min_runs` successful runs."""
    samples = with_json_fields(
        repartition_small_scan(results).filter("sample_keys != '[]'"),
        "sample_keys",
        lambda payload: {
            "keys": payload.root.elements(lambda element, _: element.string())
        },
    )
    sampled_keys = samples.selectExpr(
        "job_run_id", "check_name", "explode(keys) AS sample_key"
    )
    return (
        lookup(
            sampled_keys.filter("sample_key IS NOT NULL").distinct(),
            successful_runs(runs),
            ["job_run_id"],
            "inner",
        )
        .groupBy(*_SERIES_KEY, "sample_key")
        .agg(
            *exprs(
                "count(*) AS runs",
                "min(start_time) AS first_seen_at",
                "max(start_time) AS last_seen_at",
            )
        )
        .filter(f"runs >= {min_runs}")
    )


def monthly_reliability(runs: DataFrame) -> DataFrame:
    """Compute each job's success rate, median duration and most frequent error type by month."""
    group_keys = ["job_name", "month"]
    runs = runs.selectExpr("*", "trunc(CAST(start_time AS date), 'month') AS month")
    status_counts = runs.groupBy(*group_keys).agg(
        *exprs(
            "count(*) AS runs",
            "count_if(status = 'success') AS successes",
            "count_if(status = 'failed') AS failures",
        )
    )
    durations = distribution(
        runs.filter("status = 'success'"),
        group_keys,
        "duration_ms",
        {"median_duration_ms": 0.5},
    )
    top_errors = (
        runs.filter("status = 'failed' AND error_message IS NOT NULL")
        .groupBy(
            *group_keys, *exprs("substring_index(error_message, ':', 1) AS error_type")
        )
        .agg(*exprs("count(*) AS times"))
        .groupBy(*group_keys)
        .agg(*exprs("min_by(error_type, struct(-times, error_type)) AS top_error_type"))
    )
    return (
        status_counts.join(durations, group_keys, "left")
        .join(top_errors, group_keys, "left")
        .selectExpr(
            *status_counts.columns,
            "runs - successes - failures AS unfinished",
            "try_divide(successes, successes + failures) AS success_rate",
            "median_duration_ms",
            "top_error_type",
        )
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that started before an earlier run of the same job ended, which is unsafe for merges and watermarks."""
    # The bitwise complement breaks ties on end time in favor of the smallest ID.
    latest_prior_end = max_before(
        "if(end_time IS NULL, NULL, struct(end_time, ~job_run_id AS inverted_id))"
    )
    return (
        with_running_aggregates(
            runs.select("job_name", *_RUN_ORDER, "end_time"),
            ["job_name"],
            _RUN_ORDER,
            blocker=latest_prior_end,
        )
        .filter("blocker.end_time > start_time")
        .selectExpr(
            "job_run_id",
            "job_name",
            "start_time",
            "~blocker.inverted_id AS blocking_run_id",
            "blocker.end_time AS blocked_until",
        )
    )


def drift_before_failures(runs: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join each failed run to the latest column drift at its site (the name prefix before the first dot)."""
    detections = (
        events.filter("column_name != ''")
        .groupBy(
            *exprs(
                "substring_index(table_name, '.', 1) AS site",
                "detected_at AS last_drift_at",
            )
        )
        .agg(
            *exprs(
                "count(*) AS changes", "count(DISTINCT table_name) AS tables_changed"
            )
        )
    )
    failures = runs.filter("status = 'failed'").selectExpr(
        "job_run_id",
        "job_name",
        "start_time",
        "substring_index(job_name, '.', 1) AS site",
    )
    return as_of_join(
        failures, detections, ["site"], "start_time", "last_drift_at"
    ).selectExpr(
        "job_run_id",
        "job_name",
        "start_time",
        "last_drift_at",
        "coalesce(changes, 0) AS changes",
        "coalesce(tables_changed, 0) AS tables_changed",
    )
