"""Shared helpers for the named queries: fixed run timestamps and typed views of the extracts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities import Entity
from rollbook.jobs.load import load_inbox
from rollbook.operators.identity import primary_accounts, user_emails
from rollbook.runtime import run_in_parallel, create_scratch_folder
from rollbook.sources import jdbc
from rollbook.sources.extracts import Extracts
from rollbook.sources.warehouse import Warehouse

# Queries use fixed timestamps so that their results are reproducible. Consecutive runs are one day apart.
FIRST_RUN_AT = datetime(2025, 12, 2)

JDBC_URL_SETTING = "spark.rollbook.jdbc.url"


def run_timestamp(run: int) -> datetime:
    return FIRST_RUN_AT + timedelta(days=run - 1)


def run_number(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp from `run_timestamp` back to its 1-based run number."""
    return (
        f"(datediff(CAST({timestamp_expr} AS date), DATE '{FIRST_RUN_AT.date()}') + 1)"
    )


def records(extracts: Extracts, entity: Entity, *columns: str) -> DataFrame:
    return entity.records(extracts.raw(entity.feed), *columns)


def read_students(extracts: Extracts) -> DataFrame:
    return primary_accounts(user_emails(extracts.raw("users")))


def reporting_database(spark: SparkSession) -> jdbc.Database:
    """Return the database at `spark.rollbook.jdbc.url`. If it is unset, a local session uses an embedded database."""
    url = spark.conf.get(JDBC_URL_SETTING, None)
    return (
        jdbc.Database(url)
        if url
        else jdbc.embedded_database(spark, create_scratch_folder(spark))
    )


def run_before_and_after_load(
    extracts: Extracts,
    warehouse: Warehouse,
    feed: str,
    job: Callable[[datetime], object],
    restamp: bool = False,
) -> None:
    """Run `job(now)` as run 1, perform a full load of the feed's exports, then rerun the job as run 2."""
    _, inbox = run_in_parallel(
        extracts.spark, lambda: job(run_timestamp(1)), lambda: extracts.inbox(feed)
    )
    load_inbox(warehouse, inbox, incremental=False, restamp=restamp)
    job(run_timestamp(2))
