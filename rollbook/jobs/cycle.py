"""Run the end-to-end warehouse pipeline, from loading pending exports to data quality checks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from rollbook.jobs.curate import BuildReport, build_curated
from rollbook.jobs.drift import DriftReport, detect_table_drift
from rollbook.jobs.identity import IdentityReport, build_identity_map
from rollbook.jobs.load import LoadReport, load_inbox
from rollbook.jobs.quality import run_checks
from rollbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CycleReport:
    loads: dict[str, list[LoadReport]]
    identity: IdentityReport
    build: BuildReport
    drift: DriftReport
    quality_run_id: int


def run_cycle(
    warehouse: Warehouse,
    inbox: str | None = None,
    *,
    restamp: bool = False,
    now: datetime | None = None,
) -> CycleReport:
    """Load new deliveries, resolve identities, build the star schema, snapshot schemas and run quality checks.

    Each job reads only the persisted output of upstream jobs and is safe to rerun, so an interrupted
    cycle can be completed by running it again.
    """
    return CycleReport(
        loads=(
            load_inbox(warehouse, inbox, incremental=True, restamp=restamp)
            if inbox
            else {}
        ),
        identity=build_identity_map(warehouse, now),
        build=build_curated(warehouse, now=now),
        drift=detect_table_drift(warehouse, now=now),
        quality_run_id=run_checks(warehouse, now=now).job_run_id,
    )
