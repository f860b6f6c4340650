"""Monitoring streams: data quality alerts from check results, and schema drift from schema snapshots.

Both expect batches in time order. Within a batch, rows may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs
from rollbook.jobs.drift import log_drift_events
from rollbook.operators.drift import change_history
from rollbook.operators.groups import latest_per_key
from rollbook.operators.joins import lookup, prefilter_by_keys
from rollbook.operators.ordered import values_before, with_running_aggregates
from rollbook.reports.operations import IS_FAILURE, successful_runs
from rollbook.runtime import checkpoint, run_in_parallel, stage_with_metrics
from rollbook.schemas import JOB_RUN, Table, columns
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.journal import TableStream

ALERTS = Table(
    "meta.dq_alert",
    columns(
        dq_result_id="bigint!",
        job_name="string!",
        check_name="string!",
        created_at="time!",
        severity="string!",
        alert="string!",
    ),
    ("dq_result_id",),
)

_CHECK_STATES = Table(
    "stream.check_states",
    columns(job_name="string!", check_name="string!", failing="boolean!"),
    ("job_name", "check_name"),
)

_EVENT_COUNTS = {
    "times_added": "table_added",
    "columns_added": "column_added",
    "columns_removed": "column_removed",
    "columns_changed": "column_changed",
}

# Running counts and the latest schema snapshot for each table.
DRIFT_STATES = Table(
    "stream.drift_states",
    columns(
        table_name="string!",
        snapshots="bigint!",
        **dict.fromkeys(_EVENT_COUNTS, "bigint!"),
        last_event_at="time",
        snapshot_time="time!",
        schema_json="string!",
    ),
    ("table_name",),
)


def alert_stream(warehouse: Warehouse, results_df: DataFrame) -> TableStream:
    """Build a stream that appends to `ALERTS` when a job's check starts failing ('opened') or passes again ('cleared').

    Skipped checks and results from unsuccessful runs are ignored. The run audit table is reloaded for each
    batch. A quality run commits its results together with its success status, so a result never arrives first.
    """
    outcomes_df = results_df.filter("numerator IS NOT NULL").selectExpr(
        "dq_result_id",
        "job_run_id",
        "check_name",
        "created_at",
        "severity",
        f"{IS_FAILURE} AS failing",
    )
    return TableStream(warehouse, "dq_alerts", outcomes_df, _process_alert_batch)


def _process_alert_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    key_cols = _CHECK_STATES.key
    order_cols = ["created_at", "dq_result_id"]
    runs_df = successful_runs(warehouse.read(JOB_RUN)).drop("start_time")
    outcomes_df, _ = stage_with_metrics(
        lookup(batch, runs_df, ["job_run_id"], "inner", same_keys=batch)
    )
    failing_df = prefilter_by_keys(
        warehouse.read(_CHECK_STATES).filter("failing"), outcomes_df.select(*key_cols)
    )
    # Stored state rows have a null timestamp, so they sort before the batch's results.
    timeline_df = outcomes_df.unionByName(failing_df, allowMissingColumns=True)
    alerts_df = (
        with_running_aggregates(
            timeline_df, key_cols, order_cols, before=values_before("failing", 1)
        )
        .filter("dq_result_id IS NOT NULL AND failing != array_contains(before, true)")
        .selectExpr("*", "if(failing, 'opened', 'cleared') AS alert")
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(ALERTS, alerts_df),
        lambda: warehouse.replace(
            _CHECK_STATES,
            latest_per_key(outcomes_df, key_cols, order_cols, keep=["failing"]),
        ),
    )


def drift_stream(warehouse: Warehouse, snapshots_df: DataFrame) -> TableStream:
    """Build a stream that logs schema changes between each table's consecutive snapshots and updates `DRIFT_STATES`."""
    return TableStream(warehouse, "schema_drift", snapshots_df, _process_drift_batch)


def _process_drift_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    states_df = warehouse.read(DRIFT_STATES).join(
        batch.select("table_name").distinct(), "table_name", "left_semi"
    )
    baselines_df = states_df.select(*batch.columns)
    events_df = checkpoint(change_history(batch, baselines_df))

    event_counts_df = events_df.selectExpr(
        "table_name",
        "detected_at AS last_event_at",
        *(
            f"CAST(change_type = '{change_type}' AS bigint) AS {name}"
            for name, change_type in _EVENT_COUNTS.items()
        ),
    )
    updated_states_df = (
        states_df.unionByName(
            batch.selectExpr("*", "1L AS snapshots"), allowMissingColumns=True
        )
        .unionByName(event_counts_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *exprs(
                *(
                    f"coalesce(sum({name}), 0) AS {name}"
                    for name in ("snapshots", *_EVENT_COUNTS)
                ),
                "max(last_event_at) AS last_event_at",
                "max(snapshot_time) AS snapshot_time",
                "max_by(schema_json, snapshot_time) AS schema_json",
            )
        )
    )
    run_in_parallel(
        warehouse.spark,
        lambda: log_drift_events(warehouse, events_df),
        lambda: warehouse.replace(
            DRIFT_STATES, updated_states_df, matching=states_df.select("table_name")
        ),
    )
