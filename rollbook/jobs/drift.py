"""Detect schema drift: log the changes since the last schema snapshot and take a new one.

Drift is recorded, never blocked.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StringType, StructType

from rollbook import schemas
from rollbook.jobs.audit import get_max_id, reporting
from rollbook.operators import drift
from rollbook.operators.merge import anti_join
from rollbook.operators.ordered import with_sequence
from rollbook.runtime import (
    run_in_parallel,
    create_local_dataframe,
    checkpoint_with_metrics,
    utc_now,
)
from rollbook.schemas import CATALOG_COLUMNS, SCHEMA_CHANGE_LOG, SCHEMA_SNAPSHOT
from rollbook.sources import jdbc
from rollbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_WATCH_LIST = tuple(
    table.name
    for table in (
        *schemas.RAW.values(),
        schemas.IDENTITY_MAP,
        schemas.IDENTITY_EXCEPTIONS,
        schemas.DIM_STUDENT,
        schemas.DIM_COURSE,
        schemas.FACT_SUBMISSION,
        schemas.JOB_RUN,
        schemas.CHECK_RESULT,
    )
)

# Precision and scale as SQL catalogs report them: decimal digits for integers, bits for floats.
_PRECISION_AND_SCALE = {
    "tinyint": (3, 0),
    "smallint": (5, 0),
    "int": (10, 0),
    "bigint": (19, 0),
    "float": (24, None),
    "double": (53, None),
}

SchemaLookup = Callable[[str], StructType | None]


@dataclass(frozen=True)
class DriftReport:
    """Summary of a drift detection run.

    `missing` counts monitored tables that do not exist; `failed` lists those that could not be inspected.
    """

    snapped: int
    changes: int
    missing: int
    failed: tuple[str, ...] = ()


def make_spark_schema_lookup(spark: SparkSession) -> SchemaLookup:
    """Return a schema lookup for `detect_table_drift` that uses the Spark catalog instead of the warehouse."""
    return lambda name: (
        spark.table(name).schema if spark.catalog.tableExists(name) else None
    )


def detect_table_drift(
    warehouse: Warehouse,
    tables: Sequence[str] = DEFAULT_WATCH_LIST,
    *,
    schema_of: SchemaLookup | None = None,
    job_run_id: int | None = None,
    now: datetime | None = None,
) -> DriftReport:
    """Run `watch_catalog` on live table schemas, read from the warehouse by default.

    A table that cannot be inspected is skipped for this run and reported as failed, not missing.
    """
    schema_of = schema_of or (
        lambda name: warehouse.schema(name) if warehouse.exists(name) else None
    )
    catalog_rows, failed_tables = [], []
    for name in dict.fromkeys(tables):
        try:
            catalog_rows += list(_iter_catalog_rows(name, schema_of))
        except Exception as error:
            logger.warning("cannot examine table %r: %s", name, error)
            failed_tables.append(name)
    catalog = create_local_dataframe(warehouse.spark, catalog_rows, CATALOG_COLUMNS)
    monitored_tables = [name for name in tables if name not in failed_tables]
    return replace(
        watch_catalog(
            warehouse, catalog, monitored_tables, job_run_id=job_run_id, now=now
        ),
        failed=tuple(failed_tables),
    )


def detect_database_drift(
    warehouse: Warehouse,
    database: jdbc.Database,
    tables: Sequence[str],
    job_run_id: int | None = None,
    now: datetime | None = None,
) -> DriftReport:
    """Run `watch_catalog` on tables in a relational database.

    Names must have the form `schema.table` and match the catalog exactly; malformed names are reported as failed.
    Only the catalog is queried, so a locked or corrupt table does not block the run.
    """
    failed_tables = tuple(name for name in tables if not all(name.partition(".")))
    monitored_tables = sorted(set(tables).difference(failed_tables))
    catalog = jdbc.read_catalog(warehouse.spark, database)
    return replace(
        watch_catalog(
            warehouse, catalog, monitored_tables, job_run_id=job_run_id, now=now
        ),
        failed=failed_tables,
    )


@reporting
def watch_catalog(
    warehouse: Warehouse,
    catalog: DataFrame,
    tables: Sequence[str] | None = None,
    *,
    job_run_id: int | None = None,
    now: datetime | None = None,
) -> DriftReport:
    """Log drift between a catalog and the stored snapshots, and snapshot each table's schema even if unchanged.

    `catalog` has the schema `schemas.CATALOG_COLUMNS`. `tables` limits the run to the given fully
    qualified names; by default, every table in the catalog or the snapshots is monitored. A missing
    table gets no new snapshot, so every run logs it again. Events and snapshots are committed atomically.
    """
    now = now or utc_now()
    previous_df, current_df = warehouse.read(SCHEMA_SNAPSHOT), drift.take_snapshots(
        catalog, now
    )
    monitored_df = previous_df.select("table_name")
    if tables is not None:
        monitored_df = create_local_dataframe(
            warehouse.spark,
            ({"table_name": name} for name in tables),
            monitored_df.schema,
        )
        previous_df, current_df = (
            df.join(monitored_df, "table_name", "left_semi")
            for df in (previous_df, current_df)
        )
    current_df, metrics = checkpoint_with_metrics(current_df, "count(*) AS snapped")

    with warehouse.transaction() as txn:
        change_count, missing_count, _ = run_in_parallel(
            warehouse.spark,
            lambda: log_drift_events(
                txn, drift.changes_since(previous_df, current_df, now), job_run_id
            ),
            anti_join(monitored_df.distinct(), current_df, ["table_name"]).count,
            lambda: txn.append(SCHEMA_SNAPSHOT, current_df),
        )
    return DriftReport(metrics["snapped"], change_count, missing_count)


def log_drift_events(
    warehouse: Warehouse, events_df: DataFrame, job_run_id: int | None = None
) -> int:
    """Append drift events to the change log with sequential ids and return the event count."""
    events_df, metrics = checkpoint_with_metrics(
        events_df.drop("before", "after"), "count(*) AS events"
    )
    if metrics["events"]:
        # Within each table, sort additions first, then removals, then column changes.
        events_df = events_df.selectExpr(
            "*", "change_type = 'column_changed' AS is_change"
        )
        sort_columns = [
            "detected_at",
            "table_name",
            "is_change",
            "change_type",
            "column_name",
        ]
        numbered_df = with_sequence(
            events_df,
            "change_id",
            sort_columns,
            after=get_max_id(warehouse, SCHEMA_CHANGE_LOG),
        )
        run_id_literal = "NULL" if job_run_id is None else int(job_run_id)
        warehouse.append(
            SCHEMA_CHANGE_LOG,
            numbered_df.selectExpr("*", f"{run_id_literal} AS job_run_id"),
        )
    return metrics["events"]


def _iter_catalog_rows(
    qualified_name: str, schema_of: SchemaLookup
) -> Iterator[dict[str, Any]]:
    """Yield an `information_schema`-style row for each column, or no rows if the table does not exist."""
    schema_name, _, table_name = qualified_name.partition(".")
    if not schema_name or not table_name:
        raise ValueError("the name is not of the form schema.table")
    for ordinal, column in enumerate(schema_of(qualified_name) or [], start=1):
        data_type = column.dataType
        declared_type = column.metadata.get(
            "__CHAR_VARCHAR_TYPE_STRING", data_type.simpleString()
        )
        char_match = re.fullmatch(r"((?:var)?char)\((\d+)\)", declared_type)
        row = {
            "table_schema": schema_name,
            "table_name": table_name,
            "column_name": column.name,
            "ordinal_position": ordinal,
            "data_type": declared_type,
            "is_nullable": "YES" if column.nullable else "NO",
            "column_default": column.metadata.get("CURRENT_DEFAULT"),
            "collation_name": getattr(data_type, "collation", None),
        }
        if char_match:
            row.update(
                data_type=char_match[1], character_maximum_length=int(char_match[2])
            )
        elif isinstance(data_type, StringType):
            row.update(
                data_type="string", character_maximum_length=drift.UNLIMITED_LENGTH
            )
        elif isinstance(data_type, DecimalType):
            row.update(
                data_type="decimal",
                numeric_precision=data_type.precision,
                numeric_scale=data_type.scale,
            )
        elif declared_type in _PRECISION_AND_SCALE:
            row["numeric_precision"], row["numeric_scale"] = _PRECISION_AND_SCALE[
                declared_type
            ]
        yield row
