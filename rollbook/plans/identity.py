"""Plans for email extraction and identity resolution."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook import entities
from rollbook.functions.emails import first_email, extract_top_level_email
from rollbook.jobs.identity import build_identity_map
from rollbook.operators import identity
from rollbook.plans.common import (
    run_before_and_after_load,
    run_timestamp,
    run_number,
    read_students,
)
from rollbook.schemas import IDENTITY_EXCEPTIONS, IDENTITY_MAP, RAW
from rollbook.sources.extracts import Extracts
from rollbook.sources.warehouse import Warehouse


def email_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each user's normalized email from anywhere in the payload, flagging top-level matches."""
    return entities.users(
        Extracts(spark, data_dir).raw("users"),
        email_normalized=first_email,
        top_level=lambda payload: f"{extract_top_level_email(payload)} IS NOT NULL",
    )


def identity_map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial identity map and its exceptions, with one primary account per email."""
    warehouse = Extracts(spark, data_dir).sandbox(RAW["users"])
    build_identity_map(warehouse, run_timestamp(1))
    return read_identity_tables(warehouse).select(
        "user_id",
        "target",
        "email_normalized",
        "match_method",
        "match_confidence",
        "reason",
        "severity",
        "primary_user_id",
    )


def identity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both identity tables after a refresh from the user exports, with the run that last wrote each row."""
    return read_identity_tables(
        build_identity_sandbox(Extracts(spark, data_dir))
    ).selectExpr(
        "target",
        "user_id",
        "email_normalized",
        "primary_user_id",
        f"{run_number('updated_at')} AS last_run",
    )


def identity_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows left stale in either identity table by a refresh from the user exports, with reasons."""
    warehouse = build_identity_sandbox(Extracts(spark, data_dir))
    return identity.stale_rows(
        warehouse.read(IDENTITY_MAP),
        warehouse.read(IDENTITY_EXCEPTIONS),
        run_timestamp(2),
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user accounts into connected components linked by shared email addresses."""
    return identity.cluster_users(
        identity.user_addresses(Extracts(spark, data_dir).raw("users"))
    )


def identity_near_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of students whose emails differ by a single typo."""
    return identity.near_duplicate_emails(read_students(Extracts(spark, data_dir)))


def build_identity_sandbox(extracts: Extracts) -> Warehouse:
    """Create a sandbox and run identity resolution before and after loading the user exports."""
    warehouse = extracts.sandbox(RAW["users"])
    run_before_and_after_load(
        extracts, warehouse, "users", partial(build_identity_map, warehouse)
    )
    return warehouse


def read_identity_tables(warehouse: Warehouse) -> DataFrame:
    return identity.union_identity_tables(
        warehouse.read(IDENTITY_MAP), warehouse.read(IDENTITY_EXCEPTIONS)
    )
