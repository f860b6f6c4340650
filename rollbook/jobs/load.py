"""Load JSONL exports into raw tables, either in full or incrementally from a watermark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rollbook.functions.sql import string_literal, time_literal
from rollbook.jobs import watermarks
from rollbook.jobs.audit import reporting
from rollbook.operators import merge
from rollbook.operators.joins import KeySet, lookup
from rollbook.operators.lines import (
    IS_REJECT,
    classify_lines,
    last_line_per_id,
    load_counts,
    is_loadable,
)
from rollbook.runtime import (
    fits_broadcast,
    run_in_parallel,
    create_local_dataframe,
    checkpoint_with_metrics,
)
from rollbook.schemas import (
    EXPORT_QUARANTINE,
    FEEDS,
    LOADED_FILE,
    RAW,
    Table,
    columns,
    line_quarantine,
    raw_table,
)
from rollbook.sources.jsonl import (
    FEED_RELATIVE_PATH,
    Delivery,
    group_into_deliveries,
    list_deliveries,
    list_files,
    read_lines,
    with_line_numbers,
)
from rollbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadReport:
    """Counts of a run's non-blank lines by outcome. The watermarks are None for a full load."""

    success: int = 0
    skipped: int = 0
    failed: int = 0
    last_watermark: datetime | None = None
    new_watermark: datetime | None = None

    def read_and_written(self) -> tuple[int, int]:
        return self.success + self.skipped + self.failed, self.success


@reporting
def load_raw(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    table_name: str,
    *,
    id_field: str = "id",
    updated_field: str = "updated_at",
    incremental: bool = False,
    source_name: str | None = None,
    restamp: bool = False,
    queued: bool = False,
    now: datetime | None = None,
) -> LoadReport:
    """Upsert the lines of the given deliveries into a raw table in a single run.

    Lines are deduplicated by id, keeping the last one even if its timestamp is older or missing.
    Invalid lines are quarantined with their line number and reason, and do not fail the load.

    An `incremental` run skips lines timestamped at or before the watermark of `source_name`, and writes
    the new watermark after the rows. If it fails between the two, a rerun writes the same rows again.

    Updates preserve `ingested_at`, so incremental builds do not pick them up. With `restamp`, a row
    whose payload changed has `ingested_at` set to the delivery time, so it is reprocessed.

    A `queued` run commits through `Warehouse.queue_merge` to avoid rewriting the table on every run.
    It cannot be combined with `restamp`, which needs to read the existing payloads.
    """
    if incremental and not source_name:
        raise ValueError("an incremental load needs a source name")
    if queued and restamp:
        raise ValueError("a restamping load cannot be queued")
    if not deliveries:
        return LoadReport()
    table = raw_table(table_name)
    (last_watermark,) = (
        watermarks.read_watermarks(warehouse, source_name) if incremental else (None,)
    )
    watermark_literal = time_literal(last_watermark)
    classified_df = classify_lines(
        read_lines(warehouse.spark, deliveries), id_field, updated_field
    )
    # Keep only one copy of each line's text: trimmed for loadable lines, untrimmed for quarantined lines.
    pruned_df = classified_df.selectExpr(
        "* EXCEPT (line_text, raw_payload)",
        f"if({IS_REJECT}, line_text, NULL) AS line_text",
        f"if({is_loadable(watermark_literal)}, raw_payload, NULL) AS raw_payload",
    )
    with warehouse.transaction() as txn:
        buckets_expr = f"collect_set(if({is_loadable(watermark_literal)}, {txn.bucket_of(table)}, NULL)) AS buckets"
        lines, metrics = checkpoint_with_metrics(
            pruned_df, buckets_expr, *load_counts(watermark_literal)
        )
        buckets, write_tasks = metrics.pop("buckets"), []
        if metrics["success"] or not txn.exists(table):
            write_tasks.append(
                partial(
                    _upsert_lines,
                    txn,
                    table,
                    lines.filter(is_loadable(watermark_literal)),
                    buckets,
                    restamp,
                    queued,
                )
            )
        if metrics["failed"]:
            write_tasks.append(
                partial(_quarantine_lines, txn, table, lines, deliveries)
            )
        run_in_parallel(warehouse.spark, *write_tasks)

    if not incremental:
        return LoadReport(metrics["success"], failed=metrics["failed"])

    def record_progress(txn: Warehouse) -> None:
        new_watermarks = (
            {source_name: metrics["new_watermark"]} if metrics["new_watermark"] else {}
        )
        run_in_parallel(
            txn.spark,
            partial(watermarks.write_marks, txn, new_watermarks, now),
            partial(
                _record_loaded_files,
                txn,
                source_name,
                [part for delivery in deliveries for part in delivery.parts],
            ),
        )

    warehouse.with_retries(record_progress)
    return LoadReport(**metrics, last_watermark=last_watermark)


def load_new_deliveries(
    warehouse: Warehouse,
    feed: str,
    deliveries: Sequence[Delivery],
    restamp: bool = False,
) -> dict[Delivery, LoadReport]:
    """Run `load_new_files` on all files in the given inbox deliveries."""
    reports = (
        load_new_files(
            warehouse, feed, list_files(warehouse.spark, deliveries), restamp
        )
        if deliveries
        else {}
    )
    deliveries_by_time = {delivery.delivered_at: delivery for delivery in deliveries}
    return {
        deliveries_by_time.get(delivery.delivered_at, delivery): report
        for delivery, report in reports.items()
    }


def load_new_files(
    warehouse: Warehouse,
    feed: str,
    files_df: DataFrame,
    restamp: bool = False,
    queued_share: float = 0,
) -> dict[Delivery, LoadReport]:
    """Load a feed's unprocessed inbox files (column `path`), one delivery at a time, oldest first.

    Each file is recorded atomically with its watermark and never reprocessed: replaying it against the advanced
    watermark would let lines without a timestamp overwrite the timestamped lines that superseded them.
    Late-arriving deliveries and part files are filtered line by line against the watermark as usual.

    Each delivery's rows are committed and visible before its watermark is. Unless `restamp` is set, the table's
    other rows are rewritten only once, regardless of the number of deliveries. Callers that load repeatedly can
    defer the rewrite until the queued rows reach `queued_share` of the table's size.
    """
    source_name = watermarks.load_source(feed)
    loaded_files_df = warehouse.read(LOADED_FILE).filter(
        f"source_name = {string_literal(source_name)}"
    )
    new_files_df = merge.anti_join(
        files_df.selectExpr("path", f"{FEED_RELATIVE_PATH} AS file"),
        loaded_files_df,
        ["file"],
    )
    deliveries = group_into_deliveries(row.path for row in new_files_df.collect())
    queued = not restamp and (len(deliveries) > 1 or queued_share > 0)
    load_incremental = partial(
        load_raw,
        incremental=True,
        source_name=source_name,
        restamp=restamp,
        queued=queued,
    )
    reports = {
        delivery: load_incremental(warehouse, [delivery], RAW[feed].name)
        for delivery in deliveries
    }
    warehouse.apply_queued(RAW[feed], queued_share)
    return reports


def load_inbox(
    warehouse: Warehouse, inbox: str, *, incremental: bool, restamp: bool = False
) -> dict[str, list[LoadReport]]:
    """Load every feed in an inbox into its raw table. Feeds are independent and are loaded in parallel."""

    def load_feed(feed: str) -> list[LoadReport]:
        deliveries = list_deliveries(warehouse.spark, inbox, feed)
        if incremental:
            return list(
                load_new_deliveries(warehouse, feed, deliveries, restamp).values()
            )
        # `restamp` compares each delivery with the result of the previous one; otherwise a single batch suffices.
        batches = [[delivery] for delivery in deliveries] if restamp else [deliveries]
        return [
            load_raw(warehouse, batch, RAW[feed].name, restamp=restamp)
            for batch in batches
            if batch
        ]

    return dict(
        zip(
            FEEDS,
            run_in_parallel(
                warehouse.spark, *(partial(load_feed, feed) for feed in FEEDS)
            ),
            strict=True,
        )
    )


def quarantine_export_lines(warehouse: Warehouse, classified_df: DataFrame) -> None:
    """Quarantine rejected lines from archived exports, skipping lines that are already quarantined."""
    warehouse.insert_missing(
        EXPORT_QUARANTINE,
        classified_df.filter(IS_REJECT).withColumnRenamed("verdict", "reason"),
    )


def _record_loaded_files(
    warehouse: Warehouse, source_name: str, paths: Sequence[str]
) -> None:
    if paths:
        files_df = create_local_dataframe(
            warehouse.spark, ({"path": path} for path in paths), columns(path="string")
        )
        source_expr = f"{string_literal(source_name)} AS source_name"
        warehouse.append(
            LOADED_FILE,
            files_df.selectExpr(source_expr, f"{FEED_RELATIVE_PATH} AS file"),
        )


def _upsert_lines(
    warehouse: Warehouse,
    table: Table,
    passing: DataFrame,
    buckets: list[int],
    restamp: bool,
    queued: bool,
) -> None:
    deduplicated_df = last_line_per_id(passing, ["delivered_at", "position"])
    all_ids_df = passing.select("id")
    base_columns = ("id", "raw_payload", "updated_at")
    # Duplicate ids are harmless in a broadcast join but would skew a shuffle.
    ids_df = all_ids_df if fits_broadcast(all_ids_df) else deduplicated_df.select("id")
    incoming_df = deduplicated_df.selectExpr(
        *base_columns, "first_delivered_at AS ingested_at"
    )

    def upsert_preserving_ingested_at(existing_df: DataFrame) -> DataFrame:
        return merge.upsert(existing_df, incoming_df, ids_df, preserve=["ingested_at"])

    def upsert_refreshing_ingested_at(existing_df: DataFrame) -> DataFrame:
        previous_df = (
            KeySet(ids_df)
            .candidates(existing_df)
            .selectExpr("id", "raw_payload AS stored_payload", "ingested_at")
        )
        ingested_at_expr = "if(raw_payload <=> stored_payload, ingested_at, delivered_at) AS ingested_at"
        batch_df = lookup(
            previous_df, deduplicated_df, ["id"], "right", same_keys=existing_df
        ).selectExpr(*base_columns, ingested_at_expr)
        return merge.replace_matching(existing_df, ids_df, batch_df)

    if queued:
        warehouse.queue_merge(table, incoming_df, preserve=["ingested_at"])
    else:
        warehouse.rewrite(
            table,
            buckets,
            upsert_refreshing_ingested_at if restamp else upsert_preserving_ingested_at,
        )


def _quarantine_lines(
    warehouse: Warehouse, table: Table, lines: DataFrame, deliveries: Sequence[Delivery]
) -> None:
    rejected_df = with_line_numbers(
        lines.filter(IS_REJECT), lines, ["delivered_at", "export"]
    )
    lower_bound, upper_bound = (
        time_literal(agg_fn(deliveries).delivered_at) for agg_fn in (min, max)
    )
    delivery_filter = f"delivered_at BETWEEN {lower_bound} AND {upper_bound}"
    warehouse.insert_missing(
        line_quarantine(table.name),
        rejected_df.withColumnRenamed("verdict", "reason"),
        among=delivery_filter,
    )
