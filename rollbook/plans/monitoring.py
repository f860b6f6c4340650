"""Plans for monitoring the history of job runs and data quality check results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.drift import change_history
from rollbook.reports import operations
from rollbook.schemas import CHECK_RESULT, JOB_RUN, SCHEMA_SNAPSHOT
from rollbook.sources.extracts import Extracts


def v_job_run_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run of every job, whatever its status."""
    run_columns = (
        "job_run_id",
        "start_time",
        "end_time",
        "status",
        "records_read",
        "records_written",
        "duration_ms",
    )
    return operations.latest_runs(
        Extracts(spark, data_dir)
        .read(JOB_RUN)
        .select("job_name", *run_columns, "error_message")
    )


def v_dq_latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checks and failing rows by severity for each job's latest successful run."""
    return operations.latest_check_summary(*_read_runs_and_results(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters and list of checks for each data quality run."""
    return operations.run_metrics(Extracts(spark, data_dir).read(CHECK_RESULT))


def dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's metric across a job's runs, with its previous value and rolling mean."""
    return operations.metric_trend(*_read_runs_and_results(spark, data_dir))


def dq_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive check failures into incidents, each with its start, length and recovery."""
    return operations.failure_streaks(*_read_runs_and_results(spark, data_dir))


def dq_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that recur in a check's failure samples."""
    return operations.repeat_offenders(*_read_runs_and_results(spark, data_dir))


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's monthly success rate, median duration and most common error type."""
    return operations.monthly_reliability(Extracts(spark, data_dir).read(JOB_RUN))


def job_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that started while an earlier run of the same job was still in progress."""
    return operations.overlapping_runs(Extracts(spark, data_dir).read(JOB_RUN))


def drift_before_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed run to the latest preceding schema drift at its site, to help with triage."""
    extracts = Extracts(spark, data_dir)
    return operations.drift_before_failures(
        extracts.read(JOB_RUN), change_history(extracts.read(SCHEMA_SNAPSHOT))
    )


def _read_runs_and_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    extracts = Extracts(spark, data_dir)
    return extracts.read(JOB_RUN), extracts.read(CHECK_RESULT)
