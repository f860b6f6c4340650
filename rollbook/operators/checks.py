"""Data-quality checks for any table.

Each check returns one row with its counts, a `severity` and, optionally, `sample_keys`: an array of
the first failing keys. Counts and samples are computed in a single pass. A rate over zero rows is
null and does not trigger an alert.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.entities import parse_raw_rows
from rollbook.functions.sql import exprs
from rollbook.operators.groups import salt_expr
from rollbook.operators.joins import lookup

SAMPLE_SIZE = 10

# Matches payloads that are not a JSON object or array.
_INVALID_JSON = "payload_kind IN ('invalid', 'scalar')"


@dataclass(frozen=True)
class SampleSpec:
    """Settings for sampling failing rows: the failure condition (`offends`), the key to report and the sort order."""

    offends: str
    key: str
    order: Sequence[str] = ()


def aggregate_with_samples(
    rows: DataFrame,
    counts: Mapping[str, str],
    sample: SampleSpec | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum numeric or boolean expressions grouped by `by`, and sample each group's first failing keys.

    Failing rows are salted into buckets and only the top few per bucket reach the final sort, so the
    data collected in one task stays bounded even when every row fails the check.
    """
    sum_exprs = [
        f"coalesce(sum(CAST({value} AS bigint)), 0) AS {name}"
        for name, value in counts.items()
    ]
    if sample is None:
        return rows.groupBy(*by).agg(*exprs(*sum_exprs))

    failure_struct = f"struct(struct({', '.join([*sample.order, sample.key])}) AS place, CAST({sample.key} AS string) AS key)"
    partition_by = ", ".join([*by, salt_expr(rows, "_offender")])
    is_top_n = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY _offender NULLS LAST) <= {SAMPLE_SIZE}"
    candidates = "sort_array(collect_list(if(_leading AND _offender IS NOT NULL, struct(_offender, _times), NULL)))"
    sample_keys_expr = f"""flatten(transform(slice({candidates}, 1, {SAMPLE_SIZE}),
        entry -> array_repeat(entry._offender.key, CAST(least(entry._times, {SAMPLE_SIZE}) AS int))))"""
    return (
        rows.selectExpr(
            "*", f"if({sample.offends}, {failure_struct}, NULL) AS _offender"
        )
        .groupBy(*by, "_offender")
        .agg(*exprs(*sum_exprs, "count(*) AS _times"))
        .selectExpr("*", f"{is_top_n} AS _leading")
        .groupBy(*by)
        .agg(
            *exprs(
                *(f"coalesce(sum({name}), 0) AS {name}" for name in counts),
                f"array_compact(slice({sample_keys_expr}, 1, {SAMPLE_SIZE})) AS sample_keys",
            )
        )
    )


def _with_severity(result: DataFrame, severity: str, condition: str) -> DataFrame:
    return result.selectExpr("*", f"if({condition}, '{severity}', 'info') AS severity")


def _count_duplicates(
    rows: DataFrame, key: Sequence[str], counts: Mapping[str, str], sampled: bool
) -> DataFrame:
    """Aggregate `counts` over distinct keys, optionally sampling the most duplicated ones.

    Expressions can reference `copies` (the key's row count) and `complete` (true if no key column is null).
    """
    key_counts = rows.groupBy(*key).agg(*exprs("count(*) AS copies"))
    key_counts = key_counts.selectExpr(
        "*", " AND ".join(f"{name} IS NOT NULL" for name in key) + " AS complete"
    )
    key_expr = " || '/' || ".join(f"CAST({name} AS string)" for name in key)
    return aggregate_with_samples(
        key_counts,
        counts,
        SampleSpec("copies > 1", key_expr, ["-copies"]) if sampled else None,
    )


def key_uniqueness(
    rows: DataFrame, key: Sequence[str], sampled: bool = False
) -> DataFrame:
    """Count duplicate rows by `key`. A key occurring three times adds two; each row with a null key column adds one."""
    counts = {
        "total_rows": "copies",
        "distinct_keys": "complete",
        "null_key_rows": "if(complete, 0, copies)",
    }
    result = _count_duplicates(rows, key, counts, sampled).selectExpr(
        "*", "total_rows - distinct_keys AS duplicate_rows"
    )
    return _with_severity(result, "error", "duplicate_rows > 0")


def duplicate_rate(
    rows: DataFrame, column: str, threshold: float = 0.0, sampled: bool = False
) -> DataFrame:
    """Compute the fraction of non-blank values that are duplicated. A value occurring three times adds three."""
    counts = {
        "rows_with_value": "copies",
        "duplicated_rows": "if(copies > 1, copies, 0)",
        "duplicated_values": "copies > 1",
    }
    result = _count_duplicates(
        rows.filter(f"trim({column}) != ''"), [column], counts, sampled
    )
    result = result.selectExpr(
        "*", "try_divide(duplicated_rows, rows_with_value) AS duplicate_rate"
    )
    return _with_severity(result, "warn", f"duplicate_rate > {threshold}D")


def missing_rate(
    raw: DataFrame, path: str, threshold: float, sampled: bool = False
) -> DataFrame:
    """Compute the fraction of raw rows without a non-blank scalar at a dotted path, including malformed payloads."""
    rows = parse_raw_rows(
        raw,
        lambda payload: {
            "missing": f"coalesce(trim({payload.field(path).scalar()}), '') = ''"
        },
    )
    counts = {
        "total_rows": "1",
        "invalid_json_rows": _INVALID_JSON,
        "missing_rows": "missing",
    }
    result = aggregate_with_samples(
        rows, counts, SampleSpec("missing", "id") if sampled else None
    )
    result = result.selectExpr(
        "*", "try_divide(missing_rows, total_rows) AS missing_rate"
    )
    return _with_severity(result, "warn", f"missing_rate > {threshold}D")


def key_coverage(
    rows: DataFrame,
    known: DataFrame,
    key: str,
    sample_by: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows whose foreign `key` is null, missing from `known`, or matched. `rows` may be read twice."""
    if sample_by:
        key_counts = rows.selectExpr(*by, key, sample_by, "1 AS copies")
    else:
        key_counts = rows.groupBy(*by, key).agg(*exprs("count(*) AS copies"))
    joined_df = lookup(
        key_counts,
        known.selectExpr(key, "true AS _known").distinct(),
        [key],
        same_keys=rows,
    )
    counts = {
        "total_rows": "copies",
        "null_key_rows": f"if({key} IS NULL, copies, 0)",
        "covered_rows": "if(_known, copies, 0)",
    }
    result = aggregate_with_samples(
        joined_df,
        counts,
        SampleSpec("_known IS NULL", sample_by) if sample_by else None,
        by,
    ).selectExpr(
        "*",
        "total_rows - null_key_rows - covered_rows AS bad_fk_rows",
        "try_divide(covered_rows, total_rows) AS coverage_rate",
    )
    return _with_severity(result, "warn", "covered_rows < total_rows")


def _count_rows_per_id(
    raw: DataFrame, facts: DataFrame, fact_id: str, flags: Sequence[str] = ()
) -> DataFrame:
    """Count `raw_rows`, `fact_rows` and the true values of each flag column from either side, per id.

    Ids are compared as strings, so a raw id that is not a plain integer stays unmatched without causing an error.
    """
    combined_df = raw.selectExpr("*", "true AS raw_rows").unionByName(
        facts.selectExpr("*", f"CAST({fact_id} AS string) AS id", "true AS fact_rows"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy("id").agg(
        *exprs(
            *(
                f"count_if({name}) AS {name}"
                for name in ("raw_rows", "fact_rows", *flags)
            )
        )
    )


def reconcile(
    raw: DataFrame,
    facts: DataFrame,
    fact_id: str,
    fact_flags: Mapping[str, str],
    sampled: bool = False,
) -> DataFrame:
    """Reconcile a raw table with its fact table in both directions, using one shuffle.

    `fact_flags` maps names to additional conditions to count on the facts. The sample lists raw ids
    missing from the facts or, if there are none, fact ids missing from the raw table.
    """
    flags = ["invalid_json_rows", *fact_flags]
    id_counts = _count_rows_per_id(
        parse_raw_rows(raw).selectExpr("id", f"{_INVALID_JSON} AS invalid_json_rows"),
        facts.selectExpr(
            fact_id,
            *(f"{condition} AS {name}" for name, condition in fact_flags.items()),
        ),
        fact_id,
        flags,
    )
    counts = {
        **{name: name for name in ("raw_rows", "fact_rows", *flags)},
        "missing_in_fact": "if(fact_rows = 0, raw_rows, 0)",
        "extras_in_fact": "if(raw_rows = 0, fact_rows, 0)",
    }
    sample = SampleSpec(
        "raw_rows = 0 OR fact_rows = 0",
        "id",
        ["raw_rows = 0", "if(raw_rows = 0, try_cast(id AS bigint), NULL)"],
    )
    result = aggregate_with_samples(id_counts, counts, sample if sampled else None)
    if sampled:
        missing_keys_expr = (
            f"slice(sample_keys, 1, CAST(least(missing_in_fact, {SAMPLE_SIZE}) AS int))"
        )
        result = result.selectExpr(
            *counts,
            f"if(missing_in_fact > 0, {missing_keys_expr}, sample_keys) AS sample_keys",
        )
    result = result.selectExpr("*", "fact_rows - raw_rows AS diff_fact_minus_raw")
    return _with_severity(result, "warn", "missing_in_fact + extras_in_fact > 0")


def mismatched_ids(raw: DataFrame, facts: DataFrame, fact_id: str) -> DataFrame:
    """Return the `side` and `id` of every row that `reconcile` counts as missing or extra."""
    raw_ids = raw.select("id")
    fact_ids = facts.selectExpr(f"CAST({fact_id} AS string) AS fact_id")
    unmatched_df = raw_ids.join(fact_ids, exprs("id = fact_id"), "full").filter(
        "id IS NULL OR fact_id IS NULL"
    )
    return unmatched_df.selectExpr(
        "if(fact_id IS NULL, 'missing_in_fact', 'extra_in_fact') AS side",
        "coalesce(id, fact_id) AS id",
    )
