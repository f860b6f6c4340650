"""Data quality job that runs six checks over the warehouse's raw, identity and curated layers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from rollbook.functions.sql import string_literal
from rollbook.jobs.audit import JobRun, audited, serialize_json, get_max_id
from rollbook.operators import checks
from rollbook.runtime import run_in_parallel, create_local_dataframe, union_all
from rollbook.schemas import (
    CHECK_RESULT,
    DIM_COURSE,
    DIM_STUDENT,
    FACT_SUBMISSION,
    IDENTITY_MAP,
)
from rollbook.sources.warehouse import Warehouse

DEFAULT_JOB_NAME = "dq.run_checks"

# Check names as stored in the results table, in suite order.
USER_KEY_CHECK = "raw.users.pk_unique.duplicate_rows"
MISSING_EMAIL_CHECK = "raw.users.email_missing_rate"
DUPLICATE_EMAIL_CHECK = "identity_map.email_duplicate_rate"
PERSON_COVERAGE_CHECK = "fact_submission.person_fk_coverage"
COURSE_COVERAGE_CHECK = "fact_submission.course_fk_coverage"
RECONCILIATION_CHECK = "reconcile.raw_submissions_vs_fact_submission"

# Checks whose failing rows are reported as orphans in the run metrics.
ORPHAN_CHECKS = {
    "person_fk_missing": PERSON_COVERAGE_CHECK,
    "course_fk_missing": COURSE_COVERAGE_CHECK,
}

# Maximum fraction of rows that can be missing a required field without triggering a warning.
MISSING_RATE_THRESHOLD = 0.05


@dataclass(frozen=True)
class RawSource:
    """A raw source that resolves to the first existing table in `candidates`."""

    name: str
    candidates: Sequence[str]
    required: bool = True


RAW_SOURCES = (
    RawSource("users", ("raw.users", "raw_users")),
    RawSource("submissions", ("raw.submissions", "raw_submissions")),
    RawSource("courses", ("raw.courses", "raw_courses"), required=False),
)


@dataclass(frozen=True)
class CheckResult:
    """Result of a check: `numerator` failing rows out of `denominator` checked. Metrics are None if skipped."""

    check_name: str
    severity: str
    details: dict[str, Any]
    metric_value: float | None = None
    numerator: int | None = None
    denominator: int | None = None
    sample_keys: list[str] = field(default_factory=list)

    def fails_as(self, severity: str) -> bool:
        return self.severity == severity and bool(self.numerator)


@dataclass(frozen=True)
class Check:
    """A data quality check on warehouse tables.

    `measure` takes `tables` as DataFrames, in order, and returns a single row in the format used by
    `operators.checks`. `metric`, `numerator` and `denominator` are SQL expressions over that row. The result
    details contain the table names, `settings` and every column except `severity` and `sample_keys`, renamed
    according to `detail_names`. If a table is missing, a `skippable` check is recorded as skipped; any other
    check fails the run.
    """

    name: str
    tables: Mapping[str, str]
    measure: Callable[..., DataFrame]
    metric: str
    numerator: str
    denominator: str
    skippable: bool = False
    detail_names: Mapping[str, str] = field(default_factory=dict)
    settings: Mapping[str, Any] = field(default_factory=dict)

    def absent_tables(self, warehouse: Warehouse) -> list[str]:
        return [
            name
            for name in self.tables.values()
            if not warehouse.resolve([name], required=not self.skippable)
        ]

    def run(self, warehouse: Warehouse) -> CheckResult:
        if missing := self.absent_tables(warehouse):
            return CheckResult(
                self.name,
                "warn",
                {"skipped": True, "reason": f"no table {' or '.join(missing)}"},
            )
        result_df = self.measure(*map(warehouse.read, self.tables.values())).selectExpr(
            "severity",
            "sample_keys",
            f"CAST({self.metric} AS double) AS metric_value",
            f"{self.numerator} AS numerator",
            f"{self.denominator} AS denominator",
            "struct(* EXCEPT (severity, sample_keys)) AS details",
        )
        values = result_df.first().asDict(recursive=True)
        counts = {
            self.detail_names.get(name, name): value
            for name, value in values.pop("details").items()
        }
        return CheckResult(
            self.name, details={**self.tables, **counts, **self.settings}, **values
        )


def reconcile_submissions(
    raw_submissions: DataFrame, facts: DataFrame, sampled: bool = False
) -> DataFrame:
    """Run `checks.reconcile` on the submission fact table, also counting rows with a null person or course key."""
    orphan_conditions = {
        "null_person_rows": "person_key IS NULL",
        "null_course_rows": "course_key IS NULL",
    }
    return checks.reconcile(
        raw_submissions, facts, "submission_id", orphan_conditions, sampled
    )


def standard_checks(raw_tables: Mapping[str, str]) -> list[Check]:
    """Build the six standard checks from each raw source's table name. Dashboards depend on the detail keys."""
    user_tables = {"table": raw_tables["users"]}

    def build_coverage_check(name: str, dimension: str, key: str) -> Check:
        return Check(
            name,
            {"table": FACT_SUBMISSION.name, "dimension": dimension},
            partial(checks.key_coverage, key=key, sample_by="submission_id"),
            metric="coverage_rate",
            numerator="total_rows - covered_rows",
            denominator="total_rows",
            skippable=True,
            detail_names={"null_key_rows": f"null_{key}_rows"},
        )

    return [
        Check(
            USER_KEY_CHECK,
            user_tables,
            partial(checks.key_uniqueness, key=["id"], sampled=True),
            metric="duplicate_rows",
            numerator="duplicate_rows",
            denominator="total_rows",
            detail_names={"distinct_keys": "distinct_ids"},
        ),
        Check(
            MISSING_EMAIL_CHECK,
            user_tables,
            partial(
                checks.missing_rate,
                path="email",
                threshold=MISSING_RATE_THRESHOLD,
                sampled=True,
            ),
            metric="missing_rate",
            numerator="missing_rows",
            denominator="total_rows",
            detail_names={"missing_rows": "missing_email_rows"},
            settings={
                "email_json_path": "$.email",
                "threshold": MISSING_RATE_THRESHOLD,
            },
        ),
        Check(
            DUPLICATE_EMAIL_CHECK,
            {"table": IDENTITY_MAP.name},
            partial(checks.duplicate_rate, column="email_normalized", sampled=True),
            metric="duplicate_rate",
            numerator="duplicated_rows",
            denominator="rows_with_value",
            detail_names={
                "rows_with_value": "rows_with_email",
                "duplicated_values": "duplicated_email_values",
            },
        ),
        build_coverage_check(PERSON_COVERAGE_CHECK, DIM_STUDENT.name, "person_key"),
        build_coverage_check(COURSE_COVERAGE_CHECK, DIM_COURSE.name, "course_key"),
        Check(
            RECONCILIATION_CHECK,
            {
                "raw_table": raw_tables["submissions"],
                "fact_table": FACT_SUBMISSION.name,
            },
            partial(reconcile_submissions, sampled=True),
            metric="diff_fact_minus_raw",
            numerator="missing_in_fact + extras_in_fact",
            denominator="raw_rows",
            skippable=True,
            detail_names={
                "invalid_json_rows": "parse_fail_raw_invalid_json",
                "null_person_rows": "orphans_in_fact_person_null",
                "null_course_rows": "orphans_in_fact_course_null",
            },
        ),
    ]


def count_source_rows(warehouse: Warehouse, sources: Sequence[RawSource]) -> DataFrame:
    """Return the `table_name` and `row_count` of each `source`, or null and 0 if an optional table is missing."""

    def count_rows(source: RawSource) -> DataFrame:
        name = warehouse.resolve(source.candidates, source.required)
        df, name_sql = (
            (warehouse.read(name), string_literal(name))
            if name
            else (warehouse.spark.range(0), "NULL")
        )
        return df.selectExpr(
            f"{string_literal(source.name)} AS source",
            f"CAST({name_sql} AS string) AS table_name",
            "count(*) AS row_count",
        )

    return union_all(map(count_rows, sources))


def run_checks(
    warehouse: Warehouse,
    job_name: str = DEFAULT_JOB_NAME,
    *,
    sources: Sequence[RawSource] = RAW_SOURCES,
    suite: Callable[[Mapping[str, str]], Sequence[Check]] = standard_checks,
    now: datetime | None = None,
) -> JobRun:
    """Run a suite of checks in parallel as one audited run, and write the results atomically.

    Data quality violations never fail the run, regardless of severity. It fails only if checks cannot be executed.
    """
    with audited(warehouse, job_name, now) as run:
        view = run.warehouse
        tables = {
            source.name: view.resolve(source.candidates, source.required)
            for source in sources
        }
        run.metrics["tables"] = {
            f"raw_{source}": table for source, table in tables.items() if table
        }
        planned = suite(tables)
        # This also fails fast on a missing required table, before any check starts.
        run.metrics["checks_skipped"] = sum(
            bool(check.absent_tables(view)) for check in planned
        )

        counts, *results = run_in_parallel(
            warehouse.spark,
            count_source_rows(view, sources).collect,
            *(partial(check.run, view) for check in planned),
        )
        run.metrics.update(
            {f"raw_{row.source}_read": row.row_count for row in counts},
            **_summarize_results(results),
        )
        run.records_read = sum(result.denominator or 0 for result in results)
        run.records_written = len(results)
        run.closing_steps.append(partial(_write_results, run, results))
    return run


def _write_results(
    run: JobRun, results: Sequence[CheckResult], view: Warehouse
) -> None:
    rows = (
        _build_result_row(run, *entry)
        for entry in enumerate(results, get_max_id(view, CHECK_RESULT) + 1)
    )
    view.append(
        CHECK_RESULT, create_local_dataframe(view.spark, rows, CHECK_RESULT.schema)
    )


def _build_result_row(
    run: JobRun, result_id: int, result: CheckResult
) -> dict[str, Any]:
    return {
        **asdict(result),
        "dq_result_id": result_id,
        "job_run_id": run.job_run_id,
        "created_at": run.start_time,
        "details_json": serialize_json(result.details),
        "sample_keys": serialize_json(result.sample_keys),
    }


def _summarize_results(results: Sequence[CheckResult]) -> dict[str, Any]:
    violations = {
        result.check_name: result.numerator
        for result in results
        if result.numerator is not None
    }
    return {
        "checks_total": len(results),
        "checks_fail_warn": sum(result.fails_as("warn") for result in results),
        "checks_fail_error": sum(result.fails_as("error") for result in results),
        "orphans": {
            label: violations[check]
            for label, check in ORPHAN_CHECKS.items()
            if check in violations
        },
        "checks": [
            {
                **{
                    name: getattr(result, name)
                    for name in ("check_name", "severity", "numerator", "denominator")
                },
                "sample_keys_count": len(result.sample_keys),
                "skipped": result.numerator is None,
            }
            for result in results
        ],
    }
