"""Job audit log: one row per job run, whose status moves from 'running' to 'success' or 'failed'."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, is_dataclass
from datetime import datetime, timedelta
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from rollbook.runtime import create_local_dataframe, utc_now
from rollbook.schemas import JOB_RUN, Table
from rollbook.sources.warehouse import Warehouse

MAX_ERROR_LENGTH = 8000

Arguments = ParamSpec("Arguments")
Report = TypeVar("Report")


@dataclass
class JobRun:
    """State of an in-progress run. The job populates the record counts and metrics as it executes."""

    job_run_id: int
    job_name: str
    start_time: datetime
    warehouse: Warehouse
    records_read: int | None = None
    records_written: int | None = None
    metrics: dict[str, Any] = field(default_factory=dict)
    closing_steps: list[Callable[[Warehouse], None]] = field(default_factory=list)


def serialize_json(value: Any) -> str:
    """Serialize a value to JSON for the audit and result tables.

    Non-ASCII characters are preserved, dataclasses become objects and timestamps become strings.
    """
    return json.dumps(
        value,
        ensure_ascii=False,
        default=lambda item: asdict(item) if is_dataclass(item) else str(item),
    )


def reporting(job: Callable[Arguments, Report]) -> Callable[Arguments, Report]:
    """Decorate a job to log its returned report and elapsed time."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Report:
        started = time.monotonic()
        report = job(*args, **kwargs)
        logging.getLogger(job.__module__).info(
            "%s in %.1f s", report, time.monotonic() - started
        )
        return report

    return wrapper


def get_max_id(warehouse: Warehouse, table: Table) -> int:
    """Return the maximum id in a log table, or 0 if the table is empty or does not exist."""
    if not warehouse.exists(table):
        return 0
    return (
        warehouse.read(table).selectExpr(f"coalesce(max({table.key[0]}), 0)").first()[0]
    )


@contextmanager
def audited(
    warehouse: Warehouse, job_name: str, now: datetime | None = None
) -> Iterator[JobRun]:
    """Record the enclosed block in the audit log as a run of `job_name`.

    Writes made through `run.warehouse` are committed atomically with the 'success' row. If the job
    raises, those writes are discarded, the error and the metrics collected so far are recorded, and
    the exception is re-raised. Put inexpensive writes to shared tables in `run.closing_steps`, which
    are retried on a commit conflict without rerunning the job.
    """
    started = time.monotonic()
    run = warehouse.with_retries(lambda txn: _open(txn, job_name, now or utc_now()))

    def record_outcome(txn: Warehouse, **outcome: Any) -> None:
        elapsed = timedelta(seconds=time.monotonic() - started)
        timing = {
            "end_time": run.start_time + elapsed,
            "duration_ms": elapsed // timedelta(milliseconds=1),
        }
        _upsert_job_run(
            txn, run, **timing, metrics_json=serialize_json(run.metrics), **outcome
        )

    def publish_run(txn: Warehouse) -> None:
        txn.publish(run.warehouse)
        for step in run.closing_steps:
            step(txn)
        record_outcome(
            txn,
            status="success",
            records_read=run.records_read,
            records_written=run.records_written,
        )

    try:
        run.warehouse = warehouse.draft()
        yield run
        warehouse.with_retries(publish_run)
    except Exception as error:
        run.metrics["exception"] = message = f"{type(error).__name__}: {error}"[
            :MAX_ERROR_LENGTH
        ]
        warehouse.with_retries(
            lambda txn: record_outcome(txn, status="failed", error_message=message)
        )
        raise


def _open(warehouse: Warehouse, job_name: str, start_time: datetime) -> JobRun:
    run = JobRun(get_max_id(warehouse, JOB_RUN) + 1, job_name, start_time, warehouse)
    _upsert_job_run(warehouse, run, status="running")
    return run


def _upsert_job_run(warehouse: Warehouse, run: JobRun, **values: Any) -> None:
    base_fields = {
        "job_run_id": run.job_run_id,
        "job_name": run.job_name,
        "start_time": run.start_time,
    }
    run_df = create_local_dataframe(
        warehouse.spark, [{**base_fields, **values}], JOB_RUN.schema
    )
    warehouse.rewrite(
        JOB_RUN,
        run_df.select("job_run_id"),
        lambda df: df.filter(f"job_run_id != {run.job_run_id}").unionByName(
            run_df, allowMissingColumns=True
        ),
    )
