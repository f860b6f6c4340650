"""Schema snapshots and drift detection for an entire catalog in a single job.

A snapshot is a JSON object with `table_name` and a `columns` array. If a snapshot is not a valid
JSON object, its table is treated as previously unseen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rollbook.functions.payload import Json, Payload, with_json_fields
from rollbook.functions.sql import exprs, let, time_literal, to_json
from rollbook.operators.groups import latest_per_key
from rollbook.operators.ordered import max_before, with_running_aggregates
from rollbook.runtime import repartition_across_cores

# Maps each column attribute to its snapshot JSON reader and its catalog SQL expression.
# The ordinal is included, so a column that was only reordered is reported as changed.
ATTRIBUTES = {
    "ordinal": (Json.integer, "ordinal_position"),
    "data_type": (Json.text, "lower(data_type)"),
    "char_max_length": (Json.integer, "character_maximum_length"),
    "numeric_precision": (Json.integer, "numeric_precision"),
    "numeric_scale": (Json.integer, "numeric_scale"),
    "is_nullable": (Json.flag, "lower(is_nullable) = 'yes'"),
    "default": (Json.text, "column_default"),
    "collation": (Json.text, "collation_name"),
}

# Sorted by name so that identical schemas serialize to identical JSON.
_SNAPSHOT_FIELDS = dict(
    sorted({"name": (Json.text, "column_name"), **ATTRIBUTES}.items())
)

UNLIMITED_LENGTH = -1


def take_snapshots(catalog: DataFrame, now: datetime) -> DataFrame:
    """Return one snapshot per table, timestamped `now`. `catalog` must match `schemas.CATALOG_COLUMNS`."""
    entry_fields = ", ".join(
        f"{source_expr} AS `{name}`"
        for name, (_, source_expr) in _SNAPSHOT_FIELDS.items()
    )
    return (
        catalog.selectExpr(
            "concat(table_schema, '.', table_name) AS table_name",
            f"struct(ordinal_position, column_name, struct({entry_fields}) AS entry) AS placed",
        )
        .groupBy("table_name")
        .agg(*exprs("sort_array(collect_list(placed)).entry AS columns"))
        .selectExpr(
            f"{time_literal(now)} AS snapshot_time",
            "table_name",
            f"{to_json('struct(columns, table_name)')} AS schema_json",
        )
    )


def with_snapshot_columns(snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's `columns` as an array sorted by name, or null if the snapshot is invalid.

    Unnamed entries are dropped. Entries are deduplicated by name, keeping the last occurrence.
    """
    return _parse_schema_json(
        repartition_across_cores(snapshots, "table_name", "snapshot_time"),
        "schema_json",
        "columns",
    )


def _parse_schema_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    def parse_entry(column: Json, position: str) -> str:
        fields = ", ".join(
            f"{reader(column.member(key))} AS `{key}`"
            for key, (reader, _) in _SNAPSHOT_FIELDS.items()
        )
        return let(
            f"struct({fields})",
            lambda entry: f"struct({entry}.name AS name, {position} AS position, {entry} AS entry)",
        )

    def deduplicate_by_name(entries: str) -> str:
        is_superseded = f"_one.name <=> get({entries}, _at + 1).name"
        return f"filter({entries}, (_one, _at) -> _one.name != '' AND NOT {is_superseded}).entry"

    def parse_columns(payload: Payload) -> dict[str, str]:
        entries = f"sort_array(coalesce({payload.root.member('columns').elements(parse_entry)}, array()))"
        return {
            output_col: f"if({payload.kind()} = 'object', {let(entries, deduplicate_by_name)}, NULL)"
        }

    return with_json_fields(df, json_col, parse_columns)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each table's latest snapshot, valid or not, with its snapshot count in `snapshots`."""
    return latest_per_key(
        snapshots, ["table_name"], ["snapshot_time"], "count(*) AS snapshots"
    )


def changes_since(stored: DataFrame, current: DataFrame, now: datetime) -> DataFrame:
    """Return the change events between each table's latest `stored` snapshot and its `current` one, if any."""
    before = latest_snapshots(stored).selectExpr(
        "table_name", "schema_json AS before_json"
    )
    pairs = before.join(
        current.selectExpr("table_name", "schema_json AS after_json"),
        "table_name",
        "full",
    )
    return _diff_schemas(pairs.selectExpr("*", f"{time_literal(now)} AS detected_at"))


def change_history(
    snapshots: DataFrame, baselines: DataFrame | None = None
) -> DataFrame:
    """Return the change events between consecutive snapshots of each table.

    `baselines` are earlier, already processed snapshots that are used only as predecessors.
    """
    timeline = snapshots.selectExpr("*", "true AS is_new")
    if baselines is not None:
        timeline = timeline.unionByName(baselines, allowMissingColumns=True)
    previous = max_before("struct(snapshot_time, schema_json)")
    pairs = with_running_aggregates(
        timeline, ["table_name"], ["snapshot_time"], previous=previous
    ).filter("is_new")
    return _diff_schemas(
        pairs.selectExpr(
            "table_name",
            "snapshot_time AS detected_at",
            "previous.schema_json AS before_json",
            "schema_json AS after_json",
        )
    )


def _diff_schemas(pairs: DataFrame) -> DataFrame:
    """Return one row per difference between `before_json` and `after_json` (null for a missing table).

    Columns are matched by exact name, so a rename appears as a removal and an addition. Table events have
    an empty column name and emit no column events. `before` and `after` hold the column's attributes.
    """
    # Most snapshots are unchanged, and identical JSON cannot produce events, so filter before parsing.
    changed_pairs = repartition_across_cores(
        pairs.filter("NOT before_json <=> after_json"), "table_name", "detected_at"
    )
    parsed = _parse_schema_json(
        _parse_schema_json(changed_pairs, "before_json", "old"), "after_json", "new"
    )
    column_pairs = """map_values(map_zip_with(map_from_arrays(old.name, old), map_from_arrays(new.name, new),
        (_name, before, after) -> struct(before AS before, after AS after)))"""
    table_event = """CASE WHEN old IS NULL AND new IS NOT NULL THEN 'table_added'
        WHEN old IS NOT NULL AND after_json IS NULL THEN 'table_missing' END"""
    column_event = """CASE WHEN before IS NULL THEN 'column_added'
        WHEN after IS NULL THEN 'column_removed' ELSE 'column_changed' END"""
    changed_attrs = ", ".join(
        f"if(before.`{name}` <=> after.`{name}`, NULL, '{name}')"
        for name in sorted(ATTRIBUTES)
    )
    signature_fields = ", ".join(
        f"{side}, struct({', '.join(f'{side}.`{name}`' for name in sorted(ATTRIBUTES))}) AS {side}_sig"
        for side in ("after", "before")
    )
    added_or_removed_detail = to_json(
        "struct(after, before, coalesce(after.name, before.name) AS column)"
    )
    changed_detail = to_json(f"struct({signature_fields}, after.name AS column)")
    column_detail = f"if(before IS NULL OR after IS NULL, {added_or_removed_detail}, {changed_detail})"
    ordered_names = "sort_array(transform(coalesce(new, old), _one -> struct(_one.ordinal, _one.name))).name"
    table_detail = to_json(f"struct({ordered_names} AS columns, table_name)")
    return (
        parsed.selectExpr(
            "table_name",
            "detected_at",
            f"{table_event} AS table_event",
            f"if({table_event} IS NULL, NULL, {table_detail}) AS table_detail",
            f"filter({column_pairs}, _pair -> NOT _pair.before <=> _pair.after) AS differences",
        )
        .selectExpr("*", "inline_outer(differences)")
        .filter("table_event IS NOT NULL OR coalesce(after, before) IS NOT NULL")
        .selectExpr(
            "table_name",
            "detected_at",
            f"coalesce(table_event, {column_event}) AS change_type",
            "coalesce(after.name, before.name, '') AS column_name",
            f"if(before IS NULL OR after IS NULL, NULL, concat_ws(',', {changed_attrs})) AS changed_attributes",
            f"coalesce(table_detail, {column_detail}) AS change_detail_json",
            "before",
            "after",
        )
    )


def breaking_changes(events: DataFrame) -> DataFrame:
    """Return the events that can break a load or report, each with the first matching `reason`."""
    is_length_reduced = f"""after.char_max_length != {UNLIMITED_LENGTH}
        AND (before.char_max_length = {UNLIMITED_LENGTH} OR after.char_max_length < before.char_max_length)"""
    reason = f"""CASE
        WHEN change_type IN ('table_missing', 'column_removed') THEN change_type
        WHEN change_type = 'column_added'
            THEN if(NOT after.is_nullable AND after.default IS NULL, 'required_added', NULL)
        WHEN NOT before.data_type <=> after.data_type THEN 'type_changed'
        WHEN ({is_length_reduced}) OR after.numeric_precision < before.numeric_precision
            OR after.numeric_scale < before.numeric_scale THEN 'narrowed'
        WHEN before.is_nullable AND NOT after.is_nullable THEN 'now_required' END"""
    return events.selectExpr("table_name", "column_name", f"{reason} AS reason").filter(
        "reason IS NOT NULL"
    )
