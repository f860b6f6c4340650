"""Replay quarantined export lines after they have been repaired."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs, time_literal
from rollbook.jobs.audit import reporting
from rollbook.operators.groups import latest_per_key
from rollbook.operators.joins import lookup, prefilter_by_keys
from rollbook.operators.lines import IS_GOOD, IS_REJECT, classify_lines
from rollbook.runtime import run_in_parallel, stage_with_metrics, union_all, utc_now
from rollbook.schemas import EXPORT_QUARANTINE, RAW, REPLAYED_LINE
from rollbook.sources.warehouse import Warehouse

_OUTCOMES = ("loaded", "superseded", "discarded")


@dataclass(frozen=True)
class ReplayReport:
    """Line counts: loaded, superseded by a later line with the same id, discarded as blank, or still quarantined."""

    loaded: int
    superseded: int
    discarded: int
    still_quarantined: int


@reporting
def replay_repairs(
    warehouse: Warehouse,
    repairs: DataFrame,
    export_lines: DataFrame,
    now: datetime | None = None,
) -> ReplayReport:
    """Apply the latest repair to each quarantined line and revalidate it with the loader's rules.

    A valid line is upserted regardless of watermarks, unless a later line with the same id exists in the loaded
    `export_lines`, this replay or an earlier one. New ids get `now` as their ingestion time. Valid and blank lines
    are removed from quarantine; invalid lines remain, with their text and rejection reason updated.

    The quarantine table is updated only after the upserts finish, so an interrupted replay can safely be rerun.
    """
    ingested = f"{time_literal(now or utc_now())} AS ingested_at"
    latest_repairs = latest_per_key(
        repairs, ["line_id"], ["repaired_at", "repair_id"], keep=["line_text"]
    )
    quarantined = warehouse.read(EXPORT_QUARANTINE).drop("reason", "line_text")
    repaired, _ = stage_with_metrics(
        classify_lines(quarantined.join(latest_repairs, "line_id"))
    )
    lines, metrics = stage_with_metrics(
        _with_outcome(
            repaired, classify_lines(export_lines), warehouse.read(REPLAYED_LINE)
        ),
        *(f"count_if(outcome = '{outcome}') AS {outcome}" for outcome in _OUTCOMES),
        "collect_set(if(outcome = 'loaded', feed, NULL)) AS feeds",
    )

    def upsert(feed: str) -> None:
        df = lines.filter(f"outcome = 'loaded' AND feed = '{feed}'")
        warehouse.merge(
            RAW[feed],
            df.selectExpr("id", "raw_payload", "updated_at", ingested),
            preserve=["ingested_at"],
        )

    run_in_parallel(
        warehouse.spark, *(partial(upsert, feed) for feed in metrics["feeds"])
    )
    if metrics["rows"]:
        rejected = lines.filter(IS_REJECT).withColumnRenamed("verdict", "reason")
        with warehouse.transaction() as view:
            run_in_parallel(
                warehouse.spark,
                lambda: view.replace(
                    EXPORT_QUARANTINE, rejected, matching=lines.select("line_id")
                ),
                lambda: view.replace(
                    REPLAYED_LINE, lines.filter("outcome IS NOT NULL")
                ),
            )
    return ReplayReport(
        *(metrics[outcome] for outcome in _OUTCOMES),
        warehouse.read(EXPORT_QUARANTINE).count(),
    )


def _with_outcome(repaired: DataFrame, *other_lines: DataFrame) -> DataFrame:
    keys = ["feed", "id"]
    versions = union_all(
        lines.select(*keys, "delivered_at", "line_id")
        for lines in (repaired, *other_lines)
    )
    latest = (
        prefilter_by_keys(versions, repaired.select(*keys))
        .groupBy(*keys)
        .agg(*exprs("max(struct(delivered_at, line_id)).line_id AS last_line_id"))
    )
    outcome = f"""CASE WHEN verdict = 'blank' THEN 'discarded'
        WHEN {IS_GOOD} THEN if(line_id = last_line_id, 'loaded', 'superseded') END"""
    return lookup(repaired, latest, keys, same_keys=repaired).selectExpr(
        *repaired.columns, f"{outcome} AS outcome"
    )
