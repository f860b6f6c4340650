"""Streams that incrementally update submission facts and daily aggregates from incoming export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.entities import SUBMISSION
from rollbook.functions.sql import exprs
from rollbook.jobs.curate import merge_submissions
from rollbook.jobs.load import quarantine_export_lines
from rollbook.operators.joins import lookup
from rollbook.operators.lines import IS_GOOD, IS_REJECT
from rollbook.runtime import run_in_parallel, utc_now
from rollbook.schemas import Table, columns
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.changes import feed_changes, state_table, latest_unapplied_lines
from rollbook.streaming.journal import TableStream

FACT_LINES = state_table("stream.fact_lines", "submission_id")

_CONTRIBUTIONS = state_table(
    "stream.daily_contributions",
    "submission_id",
    course_id="bigint",
    submitted_date="date",
    score="double",
    past_due="boolean",
)

DAILY_SUBMISSIONS = Table(
    "cur.daily_submissions",
    columns(
        course_id="bigint!",
        submitted_date="date!",
        submissions="bigint!",
        scored="bigint!",
        avg_score="double",
        past_due="bigint!",
    ),
    ("course_id", "submitted_date"),
)


def fact_stream(warehouse: Warehouse, lines_df: DataFrame) -> TableStream:
    """Build a stream that merges submission lines directly into the fact table and quarantines invalid lines.

    Dimension keys are looked up in the stored dimension tables.
    """
    typed_df = SUBMISSION.inspect(feed_changes(lines_df, SUBMISSION.feed)).selectExpr(
        "* EXCEPT (line_text, raw_payload, id, updated_at, bad_id, payload_kind)",
        f"if({IS_REJECT}, line_text, NULL) AS line_text",
    )

    def merge_batch(txn: Warehouse, batch: DataFrame) -> None:
        latest_df = latest_unapplied_lines(txn, FACT_LINES, batch.filter(IS_GOOD))
        run_in_parallel(
            txn.spark,
            lambda: merge_submissions(txn, latest_df, utc_now()),
            lambda: txn.replace(FACT_LINES, latest_df),
            lambda: quarantine_export_lines(txn, batch),
        )

    return TableStream(warehouse, "fact_submission", typed_df, merge_batch)


def daily_submissions_stream(warehouse: Warehouse, lines_df: DataFrame) -> TableStream:
    """Build a stream that maintains `DAILY_SUBMISSIONS`, retracting changed submissions from their previous day and course.

    Streaming window aggregations do not support retractions, so the days affected by a batch are recomputed
    from the state table. This also prevents floating-point error from accumulating in the averages.
    """
    key_cols = list(DAILY_SUBMISSIONS.key)
    changes_df = feed_changes(lines_df, SUBMISSION.feed).filter(IS_GOOD)
    contributions_df = SUBMISSION.records(
        changes_df, "course_id", "submitted_at", "due_at", "score"
    ).selectExpr(
        "*",
        "CAST(submitted_at AS date) AS submitted_date",
        "submitted_at > due_at AS past_due",
    )

    def recompute_aggregates(txn: Warehouse, batch: DataFrame) -> None:
        latest_df = latest_unapplied_lines(txn, _CONTRIBUTIONS, batch)
        txn.replace(_CONTRIBUTIONS, latest_df)
        affected_keys_df = (
            latest_df.select(*key_cols)
            .union(latest_df.select("previous.*").select(*key_cols))
            .distinct()
        )
        state_df = txn.read(_CONTRIBUTIONS)
        aggregates_df = (
            lookup(
                state_df, affected_keys_df, key_cols, "left_semi", same_keys=state_df
            )
            .groupBy(*key_cols)
            .agg(
                *exprs(
                    "count(*) AS submissions",
                    "count(score) AS scored",
                    "avg(score) AS avg_score",
                    "count_if(past_due) AS past_due",
                )
            )
        )
        txn.replace(DAILY_SUBMISSIONS, aggregates_df, matching=affected_keys_df)

    return TableStream(
        warehouse,
        "daily_submissions",
        contributions_df.select(*_CONTRIBUTIONS.schema.names),
        recompute_aggregates,
    )
