"""Resampling a corpus to target domain weights when domain membership is probabilistic.

A document with t tokens, posteriors p and sampling rate r adds r * t * p to the domains' expected token totals.
The rates are fitted by projected gradient descent with Nesterov momentum, minimising the squared error between
those totals and their targets.

Each step's gradient has one value per domain, and a document's rate can be recomputed from its posteriors and the
gradient history. Rates are therefore not stored between steps: each step is a single scan of a narrow table, which
can be retried on any executor.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import flatten_lists
from rollbook.llm.domains import MAX_LABELLED, fit_classifier
from rollbook.llm.records import replicate_rows, wrap_records
from rollbook.llm.tasks import Columns, with_batch_columns, map_batches
from rollbook.operators.joins import lookup_small
from rollbook.runtime import stage_with_metrics

MAX_RATE = 4.0
TOLERANCE = 1e-4

# Stop early once the relative error improvement over _PATIENCE steps falls below _LEAST_GAIN.
_PATIENCE, _LEAST_GAIN = 5, 0.005


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. `rates` adds each row's `rate` and integer `copies`. Token totals are in weight order."""

    rates: DataFrame
    available: np.ndarray
    targets: np.ndarray
    expected: np.ndarray

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each row of the corpus the plan was fitted on `copies` times, preserving all columns."""
        copy_overrides = (
            self.rates.filter("copies != 1")
            .groupBy("digest")
            .max("copies")
            .toDF("digest", "planned")
        )
        records_with_copies = lookup_small(
            wrap_records(docs), copy_overrides, ["digest"]
        ).selectExpr("record", "nvl(planned, 1) AS copies")
        return replicate_rows(records_with_copies, "copies").select("record.*")


def plan_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = MAX_RATE,
    max_labelled: int = MAX_LABELLED,
    seed: int = 0,
) -> Mixture:
    """Train a classifier for the domains in `weights` on up to `max_labelled` rows of `labels`, then fit row rates.

    Tokens are words. Null text is treated as empty; a row without words contributes no tokens and gets the rate
    implied by its posteriors. Null ids get no special handling, and duplicate rows get the same number of copies.
    Texts are never truncated, other columns only affect the seeded hash, and empty input produces no rows.
    """
    classifier = fit_classifier(docs, labels, list(weights), max_labelled)
    return fit_rates(
        classifier.memberships(docs), list(weights.values()), budget, max_rate, seed
    )


def fit_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    budget: float | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] for rows with a `digest`, a `tokens` count and `posteriors`.

    The token `budget` is allocated by weight across non-empty domains. It defaults to the largest budget that
    requires no domain to be upsampled. The fit converges when every total is within `tolerance * budget` of its
    target. For infeasible targets it stops when the squared error plateaus, and `Mixture.expected` reports the totals
    reached. Rates are stochastically rounded to `copies` using a seeded hash: the fractional part is the probability
    of rounding up.
    """
    domain_weights = np.array(weights, np.float64)
    if (
        (domain_weights < 0).any()
        or not domain_weights.sum() > 0
        or not tolerance > 0
        or (budget or 0) < 0
    ):
        raise ValueError(
            "weights and budget must not be negative, and some weight and the tolerance must be positive"
        )
    domains = range(len(domain_weights))
    staged_df, metrics = stage_with_metrics(
        memberships,
        *(f"sum(tokens * posteriors[{domain}]) AS in_{domain}" for domain in domains),
    )
    available = np.array([metrics[f"in_{domain}"] or 0.0 for domain in domains])
    targets = _compute_token_targets(domain_weights, available, budget)
    initial_state = _DescentState(
        min(targets.sum() / max(available.sum(), 1), max_rate), max_rate
    )
    fitted_state, expected = _run_gradient_descent(
        initial_state,
        lambda state: state.totals(staged_df),
        available,
        targets,
        tolerance * targets.sum(),
    )

    def with_rates(batch: pa.RecordBatch) -> Columns:
        return with_batch_columns(
            batch, rate=fitted_state.rates(_posterior_matrix(batch))
        )

    uniform_expr = (
        f"shiftrightunsigned(xxhash64({seed}L, digest), 11) / {float(1 << 53)}D"
    )
    rates_df = map_batches(
        staged_df, with_rates, f"{staged_df.schema.toDDL()}, rate double"
    )
    return Mixture(
        rates_df.selectExpr("*", f"floor(rate + {uniform_expr}) AS copies"),
        available,
        targets,
        expected,
    )


def _compute_token_targets(
    weights: np.ndarray, available: np.ndarray, budget: float | None
) -> np.ndarray:
    """Allocate the budget by weight, excluding empty domains, which would force the default budget to zero."""
    is_active = (weights > 0) & (available > 0)
    if not is_active.any():
        return np.zeros(len(weights))
    proportions = weights * is_active / weights[is_active].sum()
    return proportions * (
        (available[is_active] / proportions[is_active]).min()
        if budget is None
        else budget
    )


def _run_gradient_descent(
    state: _DescentState,
    compute_totals: Callable[[_DescentState], np.ndarray],
    available: np.ndarray,
    targets: np.ndarray,
    abs_tolerance: float,
) -> tuple[_DescentState, np.ndarray]:
    """Minimise the squared error. Weighting residuals by domain size and rates by tokens makes step size 1 safe."""
    domain_sizes = np.maximum(available, 1)
    previous = expected = state.start * available
    errors, improving_steps = [], 0
    while np.abs(expected - targets).max() > abs_tolerance:
        errors.append(((expected - targets) ** 2 / domain_sizes).sum())
        if len(errors) > _PATIENCE and min(errors[-_PATIENCE:]) > (
            1 - _LEAST_GAIN
        ) * min(errors[:-_PATIENCE]):
            break
        improving_steps = (
            improving_steps + 1 if errors[-1] < min(errors[:-1], default=0) else 0
        )
        momentum = improving_steps / (improving_steps + 3)
        state = state.after(
            momentum,
            (expected + momentum * (expected - previous) - targets) / domain_sizes,
        )
        previous = expected
        expected = compute_totals(state)
    return state, expected


@dataclass(frozen=True)
class _DescentState:
    """Optimiser state. Rates are computed by replaying (momentum, gradient) `steps` from the uniform rate `start`."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def after(self, momentum: float, gradient: np.ndarray) -> _DescentState:
        return _DescentState(
            self.start, self.max_rate, (*self.steps, (momentum, gradient))
        )

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        previous = rates = np.full(len(posteriors), float(self.start))
        for momentum, gradient in self.steps:
            lookahead = rates + momentum * (rates - previous)
            previous = rates
            rates = np.clip(lookahead - posteriors @ gradient, 0, self.max_rate)
        return rates

    def totals(self, memberships: DataFrame) -> np.ndarray:
        num_domains = len(self.steps[0][1])

        def compute_subtotals(batch: pa.RecordBatch) -> Columns:
            posteriors = _posterior_matrix(batch)
            return {
                "totals": [
                    (self.rates(posteriors) * batch["tokens"].to_numpy()) @ posteriors
                ]
            }

        subtotals = map_batches(
            memberships.select("tokens", "posteriors"),
            compute_subtotals,
            "totals array<double>",
        )
        return np.array(
            subtotals.selectExpr(
                *(f"nvl(sum(totals[{domain}]), 0D)" for domain in range(num_domains))
            ).first()
        )


def _posterior_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_lists(batch["posteriors"])[0].reshape(len(batch), -1)
