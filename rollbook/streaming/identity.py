"""Keep the identity tables in sync with incoming user changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rollbook.functions.emails import first_email
from rollbook.functions.payload import with_json_fields
from rollbook.functions.sql import time_literal
from rollbook.operators import identity
from rollbook.operators.joins import lookup
from rollbook.operators.lines import IS_GOOD
from rollbook.runtime import checkpoint, run_in_parallel, utc_now
from rollbook.schemas import IDENTITY_EXCEPTIONS, IDENTITY_MAP, RAW
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.changes import feed_changes, state_table, latest_unapplied_lines
from rollbook.streaming.journal import TableStream

_USER_EMAILS = state_table("stream.user_emails", "user_id", email_normalized="string")


def identity_stream(warehouse: Warehouse, lines: DataFrame) -> TableStream:
    """Reassign primary users as emails are added, changed or removed, deleting any stale rows.

    The first call bootstraps both identity tables from the raw users. After that, each micro-batch
    resolves only its users' previous and current emails.
    """
    if not warehouse.exists(_USER_EMAILS):
        _bootstrap_from_raw_users(warehouse)
    changes = feed_changes(lines, "users").filter(IS_GOOD)
    emails = with_json_fields(
        changes,
        "raw_payload",
        lambda payload: {"email_normalized": first_email(payload)},
    )
    updates = emails.selectExpr(
        "CAST(id AS bigint) AS user_id", "delivered_at", "line_id", "email_normalized"
    )
    return TableStream(warehouse, "identity", updates, _apply_changes)


def _bootstrap_from_raw_users(warehouse: Warehouse) -> None:
    with warehouse.transaction() as txn:
        emails = identity.user_emails(txn.read(RAW["users"]))
        min_position_exprs = (
            f"{time_literal(datetime.min)} AS delivered_at",
            "0 AS line_id",
        )
        txn.overwrite(_USER_EMAILS, emails.selectExpr("*", *min_position_exprs))
        txn.drop(IDENTITY_MAP)
        txn.drop(IDENTITY_EXCEPTIONS)
        _resolve_identities(txn, txn.read(_USER_EMAILS), None)


def _apply_changes(warehouse: Warehouse, batch: DataFrame) -> None:
    latest_changes = latest_unapplied_lines(warehouse, _USER_EMAILS, batch)
    warehouse.replace(_USER_EMAILS, latest_changes)
    affected_emails = (
        latest_changes.filter("NOT email_normalized <=> previous.email_normalized")
        .selectExpr(
            "explode(array(email_normalized, previous.email_normalized)) AS email_normalized"
        )
        .distinct()
    )
    users = warehouse.read(_USER_EMAILS)
    _resolve_identities(
        warehouse,
        lookup(
            users, affected_emails, ["email_normalized"], "left_semi", same_keys=users
        ),
        affected_emails,
    )


def _resolve_identities(
    warehouse: Warehouse, users: DataFrame, affected_emails: DataFrame | None
) -> None:
    resolved = checkpoint(
        identity.with_primary_user_id(users).selectExpr(
            "*", f"{time_literal(utc_now())} AS updated_at"
        )
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(
            IDENTITY_MAP, identity.identity_map_rows(resolved), affected_emails
        ),
        lambda: warehouse.replace(
            IDENTITY_EXCEPTIONS, identity.exception_rows(resolved), affected_emails
        ),
    )
