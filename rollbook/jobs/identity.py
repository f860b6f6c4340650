"""Maintain the identity map and its exception table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from rollbook.entities import parse_raw_rows
from rollbook.functions.sql import time_literal
from rollbook.functions.text import to_integer_id
from rollbook.jobs.audit import reporting
from rollbook.operators import identity
from rollbook.runtime import run_in_parallel, checkpoint_with_metrics, utc_now
from rollbook.schemas import IDENTITY_EXCEPTIONS, IDENTITY_MAP, RAW, row_quarantine
from rollbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IdentityReport:
    """Counts of rows written to each identity table and of raw rows quarantined for an invalid id."""

    primaries: int
    exceptions: int
    rejected: int


@reporting
def build_identity_map(
    warehouse: Warehouse, now: datetime | None = None
) -> IdentityReport:
    """Resolve all raw users by email and atomically update the identity map and exception table.

    Each table is upserted by user id. A primary account that was demoted or no longer has an email
    therefore stays in the map, where the duplicate-email check reports it, and its facts keep their
    student key. `streaming.identity` maintains the tables without leaving these stale rows.
    """
    with warehouse.transaction() as txn:
        metrics, rejected_count = run_in_parallel(
            warehouse.spark,
            lambda: _resolve_and_write_identities(txn, now or utc_now()),
            lambda: _quarantine_invalid_ids(txn),
        )
    return IdentityReport(**metrics, rejected=rejected_count)


def _resolve_and_write_identities(
    warehouse: Warehouse, now: datetime
) -> dict[str, int]:
    emails_df = identity.user_emails(warehouse.read(RAW["users"].name))
    resolved_df, metrics = checkpoint_with_metrics(
        identity.with_primary_user_id(emails_df).selectExpr(
            "*", f"{time_literal(now)} AS updated_at"
        ),
        "count_if(user_id = primary_user_id) AS primaries",
        "count_if(user_id != primary_user_id) AS exceptions",
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(
            IDENTITY_MAP, identity.identity_map_rows(resolved_df)
        ),
        lambda: warehouse.replace(
            IDENTITY_EXCEPTIONS, identity.exception_rows(resolved_df)
        ),
    )
    return metrics


def _quarantine_invalid_ids(warehouse: Warehouse) -> int:
    table_name = RAW["users"].name
    rejected_df, metrics = checkpoint_with_metrics(
        parse_raw_rows(
            warehouse.read(table_name).filter(f"{to_integer_id('id')} IS NULL")
        ),
        "count(*) AS n",
    )
    if metrics["n"]:
        warehouse.replace(row_quarantine(table_name), rejected_df)
    return metrics["n"]
