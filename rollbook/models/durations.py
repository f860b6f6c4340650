"""Job run duration prediction and detection of unusually slow runs."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs, time_literal
from rollbook.operators.joins import lookup_small

SLOW_FACTOR = 3

# Ridge penalty, which flattens the curve for job kinds with few runs.
_RIDGE_PENALTY = 0.01

# Avoids a singular system when a job kind has very many runs but only two distinct input volumes.
_MIN_RIDGE = 1e-6

# Fallback when there is no history: predict one minute at any input volume.
_DEFAULT_CURVE = {
    "level": math.log(60_000),
    "slope": 0.0,
    "bend": 0.0,
    "low": 0.0,
    "high": 0.0,
}

# Outside the observed volume range, extrapolate along the tangent, with duration growing at most linearly in volume.
_CLAMPED_X = "least(greatest(x, low), high)"
_LOG_EXPECTED = f"""level + slope * {_CLAMPED_X} + bend * pow({_CLAMPED_X}, 2)
    + least(greatest(slope + 2 * bend * {_CLAMPED_X}, 0), 1) * (x - {_CLAMPED_X})"""


def predict_durations(runs: DataFrame, cutoff_time: datetime) -> DataFrame:
    """Train on successful runs started before `cutoff_time`, then predict later ones' durations and flag slow runs.

    A start-up cost plus a per-record cost makes log duration nonlinear in log volume, so a quadratic
    is fitted per job kind (the job name without its site prefix). It is then refitted without the runs
    that the first fit flags as slow. Unseen kinds fall back to a curve fitted on all historical runs.
    """
    runs = runs.filter(
        "status = 'success' AND records_read >= 0 AND duration_ms > 0"
    ).selectExpr(
        "job_run_id",
        "duration_ms",
        "substr(job_name, instr(job_name, '.') + 1) AS kind",
        "log1p(records_read) AS x",
        "ln(duration_ms) AS y",
        f"start_time < {time_literal(cutoff_time)} AS past",
    )
    history = runs.filter("past")
    inliers = lookup_small(history, _fit_curves(history, "kind"), ["kind"]).filter(
        f"y - ({_LOG_EXPECTED}) <= ln({SLOW_FACTOR})"
    )
    global_curve = _fit_curves(history).first().asDict()
    fallback = _DEFAULT_CURVE if global_curve["level"] is None else global_curve
    return (
        lookup_small(
            runs.filter("NOT past"),
            _fit_curves(inliers.select("kind", "x", "y"), "kind"),
            ["kind"],
        )
        .fillna(fallback)
        .selectExpr("job_run_id", "duration_ms", f"exp({_LOG_EXPECTED}) AS expected_ms")
        .selectExpr("*", f"duration_ms > {SLOW_FACTOR} * expected_ms AS is_slow")
    )


def _fit_curves(runs: DataFrame, *group_cols: str) -> DataFrame:
    """Fit a ridge regression of y on x and q = x * x per group, solved in closed form from the covariances."""
    ridge_expr = f"greatest(try_divide({_RIDGE_PENALTY}D, count(*)), {_MIN_RIDGE}D)"
    moments = exprs(
        "avg(x) AS mean_x",
        "avg(q) AS mean_q",
        "avg(y) AS mean_y",
        "min(x) AS low",
        "max(x) AS high",
        f"var_pop(x) + {ridge_expr} AS xx",
        f"var_pop(q) + {ridge_expr} AS qq",
        "covar_pop(x, q) AS xq",
        "covar_pop(x, y) AS xy",
        "covar_pop(q, y) AS qy",
    )
    linear_coef = "(xy * qq - qy * xq) / (xx * qq - xq * xq)"
    quadratic_coef = "(qy * xx - xy * xq) / (xx * qq - xq * xq)"
    return (
        runs.selectExpr("*", "x * x AS q")
        .groupBy(*group_cols)
        .agg(*moments)
        .selectExpr("*", f"{linear_coef} AS slope", f"{quadratic_coef} AS bend")
        .selectExpr(
            *group_cols,
            "mean_y - slope * mean_x - bend * mean_q AS level",
            "slope",
            "bend",
            "low",
            "high",
        )
    )
