"""Predictive probabilities and Gibbs sampling for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish, so only those counts are
sampled (Buntine and Hutter, 2010). The arrangements of c customers at t tables have total weight S(c, t), a
generalised Stirling number, and each table contributes a factor of the dish's new-table weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from rollbook.llm.arrays import iter_run_bounds

_TABULATED_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYor:
    discount: float = 0.8
    strength: float = 1.0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength be positive"
            )

    def opening_weight(
        self, total_tables: np.ndarray | float, parent_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the new-table weight for a dish with probability `parent_prob` in the parent restaurant."""
        return (self.strength + self.discount * total_tables) * parent_prob

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | float,
        total_tables: np.ndarray | float,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish given its customer and table counts."""
        weight = (
            customers
            - self.discount * tables
            + self.opening_weight(total_tables, parent_prob)
        )
        return weight / (self.strength + total_customers)

    def reseat(
        self,
        customers: np.ndarray,
        new_table_weight: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample each dish's table count t with probability proportional to S(c, t) * new_table_weight ** t.

        Sampling is exact for up to 256 customers and uses a saddle-point approximation above that.
        """
        new_table_weight = np.broadcast_to(new_table_weight, customers.shape)
        tables = np.minimum(customers, 1)
        exact_indices = np.flatnonzero(
            (customers > 1) & (customers <= _TABULATED_CUSTOMERS)
        )
        exact_indices = exact_indices[
            np.argsort(customers[exact_indices], kind="stable")
        ]
        for start, end in iter_run_bounds(customers[exact_indices]):
            dishes = exact_indices[start:end]
            count = customers[dishes[0]]
            log_weights = _log_stirling(self.discount)[count, 1 : count + 1] + np.log(
                new_table_weight[dishes, None]
            ) * np.arange(count)
            cumulative = np.exp(
                log_weights - log_weights.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            tables[dishes] = 1 + (
                cumulative < rng.random((len(dishes), 1)) * cumulative[:, -1:]
            ).sum(axis=1)
        approx_mask = customers > _TABULATED_CUSTOMERS
        tables[approx_mask] = 1 + self._further_tables(
            customers[approx_mask] - 1, new_table_weight[approx_mask], rng
        )
        return tables

    def _further_tables(
        self,
        other_customers: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the number of additional tables from a binomial distribution.

        Its mean and variance match those of the generating function at the saddle point x.
        """
        discount = self.discount
        x = np.full(len(other_customers), 0.5)
        for bisection_step in range(2, 52):
            x += (
                np.where(
                    new_table_weight * x * (1 - x) ** (discount - 1) < other_customers,
                    1,
                    -1,
                )
                * 0.5**bisection_step
            )
        mean = -new_table_weight * np.expm1(discount * np.log1p(-x)) / discount
        variance_shortfall = other_customers * (1 - x) / (1 - discount * x)
        trials = np.maximum(np.rint(mean * mean / variance_shortfall), np.ceil(mean))
        return np.minimum(
            rng.binomial(trials.astype(np.int64), mean / trials), other_customers
        )


@lru_cache
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) using the recurrence S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)."""
    log_stirling = np.full(
        (_TABULATED_CUSTOMERS + 1, _TABULATED_CUSTOMERS + 1), -np.inf
    )
    np.fill_diagonal(log_stirling, 0)
    for customers in range(1, _TABULATED_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        log_existing_weight = (
            np.log(customers - discount * tables) + log_stirling[customers, tables]
        )
        log_stirling[customers + 1, tables] = np.logaddexp(
            log_stirling[customers, tables - 1], log_existing_weight
        )
    return log_stirling
