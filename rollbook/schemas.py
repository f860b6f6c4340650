"""Warehouse table definitions: names, schemas and keys.

Layers: `raw` stores the latest payload for each source id, `cur` is the typed star schema, `meta`
holds job metadata, `quarantine` holds rejected records and `stream` holds the state of the
streaming jobs. All timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEEDS = ("users", "courses", "enrollments", "submissions")

_TYPES = {
    "bigint": LongType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "time": TimestampNTZType(),
}


def columns(**types: str) -> StructType:
    """Build a schema from short type names. A trailing '!' marks a column as non-nullable."""
    return StructType(
        [
            StructField(name, _TYPES[dtype.rstrip("!")], not dtype.endswith("!"))
            for name, dtype in types.items()
        ]
    )


@dataclass(frozen=True)
class Table:
    """A table definition, as declared by its writer. `key` lists the columns used for merging and bucketing."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()


RAW_COLUMNS = columns(
    id="string!", raw_payload="string", updated_at="time", ingested_at="time"
)


def raw_table(name: str) -> Table:
    """Define a raw table. `updated_at` is the source update time; `ingested_at` is when the id was first ingested."""
    return Table(name, RAW_COLUMNS, ("id",))


def line_quarantine(raw_name: str) -> Table:
    """Define the quarantine table for lines rejected by a raw load. `line_no` is the line number within `export`."""
    return Table(
        f"quarantine.{raw_name.replace('.', '_')}_lines",
        columns(
            delivered_at="time!",
            export="string!",
            line_no="bigint!",
            reason="string!",
            line_text="string!",
        ),
        ("delivered_at", "export", "line_no"),
    )


def row_quarantine(raw_name: str) -> Table:
    """Define the quarantine table for raw rows with an invalid id or payload."""
    dq_fields = columns(bad_id="boolean!", payload_kind="string!")
    return Table(
        f"quarantine.{raw_name.replace('.', '_')}_rows",
        StructType([*RAW_COLUMNS, *dq_fields]),
        ("id",),
    )


RAW = {feed: raw_table(f"raw.{feed}") for feed in FEEDS}

EXPORT_LINE_COLUMNS = columns(
    line_id="bigint!", feed="string!", delivered_at="time!", line_text="string!"
)

EXPORT_QUARANTINE = Table(
    "quarantine.export_lines",
    columns(
        line_id="bigint!",
        feed="string!",
        delivered_at="time!",
        reason="string!",
        line_text="string!",
    ),
    ("line_id",),
)

REPAIR_COLUMNS = columns(
    repair_id="bigint!", line_id="bigint!", repaired_at="time!", line_text="string!"
)

# Quarantined lines resolved by a repair, with the outcome of each replay.
REPLAYED_LINE = Table(
    "meta.replayed_line",
    columns(
        line_id="bigint!",
        feed="string!",
        delivered_at="time!",
        id="string",
        outcome="string!",
    ),
    ("line_id",),
)

DELETION_COLUMNS = columns(
    deletion_id="bigint!", feed="string!", id="string", deleted_at="time!"
)

IDENTITY_MAP = Table(
    "cur.person_identity_map",
    columns(
        user_id="bigint!",
        email_normalized="string!",
        match_method="string!",
        match_confidence="int!",
        updated_at="time!",
    ),
    ("user_id",),
)

IDENTITY_EXCEPTIONS = Table(
    "cur.person_identity_map_dq",
    columns(
        user_id="bigint",
        email_normalized="string",
        reason="string",
        severity="string",
        primary_user_id="bigint",
        updated_at="time!",
    ),
    ("user_id",),
)

# In the curated tables, `raw_updated_at` is the source update time, `updated_at` is the time of the
# build that last wrote the row and `ingested_at` is the time of the build that inserted it.
DIM_STUDENT = Table(
    "cur.dim_student",
    columns(
        person_key="bigint!",
        user_id="bigint!",
        email_normalized="string",
        match_method="string",
        match_confidence="double",
        updated_at="time",
        ingested_at="time!",
    ),
    ("user_id",),
)

DIM_COURSE = Table(
    "cur.dim_course",
    columns(
        course_key="int!",
        course_id="bigint!",
        name="string",
        course_code="string",
        workflow_state="string",
        start_at="time",
        end_at="time",
        term_name="string",
        sis_course_id="string",
        account_id="bigint",
        raw_updated_at="time",
        updated_at="time",
        ingested_at="time!",
    ),
    ("course_id",),
)

FACT_SUBMISSION = Table(
    "cur.fact_submission",
    columns(
        submission_id="bigint!",
        person_key="bigint",
        course_key="int",
        user_id="bigint",
        course_id="bigint",
        assignment_id="bigint",
        submitted_at="time",
        graded_at="time",
        score="double",
        attempt="int",
        late_flag="boolean",
        missing_flag="boolean",
        due_at="time",
        on_time_flag="boolean",
        workflow_state="string",
        raw_updated_at="time",
        updated_at="time",
        ingested_at="time!",
    ),
    ("submission_id",),
)

FACT_ENROLLMENT = Table(
    "cur.fact_enrollment",
    columns(
        enrollment_id="bigint!",
        person_key="bigint",
        course_key="int",
        user_id="bigint",
        course_id="bigint",
        status="string",
        is_current="boolean!",
        raw_updated_at="time",
        updated_at="time",
    ),
    ("enrollment_id",),
)

DAILY_USERS = Table(
    "cur.daily_user_sketch",
    columns(activity_date="date!", submissions="bigint!", users="binary!"),
    ("activity_date",),
)

WATERMARK = Table(
    "meta.watermark",
    columns(source_name="string!", last_updated_at="time", updated_at="time!"),
    ("source_name",),
)

# Inbox files fully processed by incremental loads. Each path starts at the file's delivery folder.
LOADED_FILE = Table(
    "meta.loaded_file",
    columns(source_name="string!", file="string!"),
    ("source_name", "file"),
)

JOB_RUN = Table(
    "meta.job_run",
    columns(
        job_run_id="bigint!",
        job_name="string!",
        start_time="time!",
        end_time="time",
        status="string!",
        records_read="bigint",
        records_written="bigint",
        error_message="string",
        duration_ms="bigint",
        metrics_json="string",
    ),
    ("job_run_id",),
)

CHECK_RESULT = Table(
    "meta.dq_check_result",
    columns(
        dq_result_id="bigint!",
        job_run_id="bigint!",
        check_name="string!",
        severity="string!",
        metric_value="double",
        numerator="bigint",
        denominator="bigint",
        details_json="string",
        created_at="time!",
        sample_keys="string",
    ),
    ("dq_result_id",),
)

SCHEMA_SNAPSHOT = Table(
    "meta.schema_snapshot",
    columns(snapshot_time="time!", table_name="string!", schema_json="string!"),
    ("snapshot_time", "table_name"),
)

SCHEMA_CHANGE_LOG = Table(
    "meta.schema_change_log",
    columns(
        change_id="bigint!",
        detected_at="time!",
        table_name="string!",
        change_type="string!",
        column_name="string!",
        changed_attributes="string",
        change_detail_json="string!",
        job_run_id="bigint",
    ),
    ("change_id",),
)

# Catalog column metadata. Field names follow the standard INFORMATION_SCHEMA.COLUMNS view.
CATALOG_COLUMNS = columns(
    table_schema="string!",
    table_name="string!",
    column_name="string!",
    ordinal_position="int!",
    data_type="string",
    character_maximum_length="int",
    numeric_precision="int",
    numeric_scale="int",
    is_nullable="string",
    column_default="string",
    collation_name="string",
)
