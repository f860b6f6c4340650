"""Process a stream of export lines as a change feed with last-write-wins semantics per id.

Lines may arrive out of order, so each stream uses a state table to track the last line applied for
each id, along with any values it may need to retract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.text import to_integer_id
from rollbook.operators.groups import latest_per_key
from rollbook.operators.joins import prefilter_by_keys
from rollbook.operators.lines import IS_GOOD, classify_lines
from rollbook.runtime import stage_with_metrics
from rollbook.schemas import Table, columns
from rollbook.sources.warehouse import Warehouse


def state_table(name: str, id_column: str, **state_columns: str) -> Table:
    return Table(
        name,
        columns(
            **{id_column: "bigint!"},
            delivered_at="time!",
            line_id="bigint!",
            **state_columns,
        ),
        (id_column,),
    )


def feed_changes(lines: DataFrame, feed: str) -> DataFrame:
    """Classify a feed's lines, marking otherwise valid lines with a non-integer id as 'bad_id'."""
    verdict_expr = (
        f"if({IS_GOOD} AND {to_integer_id('id')} IS NULL, 'bad_id', verdict) AS verdict"
    )
    return classify_lines(lines.filter(f"feed = '{feed}'")).selectExpr(
        "* EXCEPT (verdict)", verdict_expr
    )


def latest_unapplied_lines(
    warehouse: Warehouse, state: Table, batch: DataFrame
) -> DataFrame:
    """Return the batch's latest line per id, if newer than the last applied line, with its `previous` state row."""
    candidates, _ = stage_with_metrics(
        latest_per_key(batch, state.key, ["delivered_at", "line_id"])
    )
    applied = prefilter_by_keys(warehouse.read(state), candidates.select(*state.key))
    joined = candidates.join(
        applied.selectExpr(*state.key, "struct(*) AS previous"), list(state.key), "left"
    )
    is_newer = "previous IS NULL OR (delivered_at, line_id) > (previous.delivered_at, previous.line_id)"
    return stage_with_metrics(joined.filter(is_newer))[0]
