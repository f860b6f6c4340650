"""Estimate user and assignment effects to separate student ability from assignment difficulty.

A score is modelled as the global mean plus a user effect plus an assignment effect, fitted by ridge
regression. Given the assignment effects, each user effect is a regularised mean. Substituting it
leaves a linear system in the assignment effects alone, which is solved with the conjugate gradient
variant of Chronopoulos and Gear (1989), where each iteration needs one pass and one set of aggregates.
All vectors are DataFrames; only those aggregates are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs
from rollbook.operators.joins import HotKeys
from rollbook.runtime import create_scratch_folder, union_all, write_with_metrics

_MAX_STEPS = 1000


def score_effects(
    submissions: DataFrame, penalty: float = 5.0, tolerance: float = 1e-6
) -> DataFrame:
    """Return the `adjusted_score` (global mean plus effect) per user and assignment, accurate to `tolerance`."""
    scratch_folder = create_scratch_folder(submissions.sparkSession)
    system = _RidgeSystem(submissions, penalty, scratch_folder)
    # The matrix is diagonally dominant by at least the penalty, so this residual bounds every effect's error.
    assignment_effects = _solve(system, tolerance * penalty, scratch_folder)
    return union_all(
        effects.selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS entity_id",
            "scores",
            f"{system.mean} + effect AS adjusted_score",
        )
        for kind, effects in (
            ("user", system.user_effects(assignment_effects)),
            ("assignment", assignment_effects),
        )
    )


class _RidgeSystem:
    """Linear system for the assignment effects, built from one row per user-assignment pair with score count `n`."""

    def __init__(
        self, submissions: DataFrame, penalty: float, scratch_folder: str
    ) -> None:
        self._pairs, metrics = write_with_metrics(
            submissions.filter(
                "user_id IS NOT NULL AND assignment_id IS NOT NULL AND score IS NOT NULL"
            )
            .groupBy("user_id", "assignment_id")
            .agg(*exprs("count(*) AS n", "sum(score) AS total")),
            scratch_folder,
            "sum(total) / sum(n) AS mean",
        )
        self.mean = f"{metrics['mean'] or 0.0!r}D"
        self._weight = f"(sum(n) + {penalty!r}D)"
        self._by_user = HotKeys(self._pairs, ["user_id"])
        self._by_assignment = HotKeys(self._pairs, ["assignment_id"])

    def start(self) -> DataFrame:
        """Return each assignment's `scores`, `weight` and initial `residual`, with all assignment effects at zero."""
        users = self._user_means(self._pairs, f"total - n * {self.mean}")
        residual_expr = f"sum(total - n * ({self.mean} + effect)) AS residual"
        return self._per_assignment(
            users, "sum(n) AS scores", f"{self._weight} AS weight", residual_expr
        )

    def with_product(self, assignments: DataFrame, vector_col: str) -> DataFrame:
        """Add a `product` column: the system matrix multiplied by the vector in `vector_col`."""
        users = self._user_means(
            self._pairs_with(assignments, vector_col), f"n * {vector_col}"
        )
        joined_df = assignments.join(
            self._per_assignment(users, "sum(n * effect) AS coupling"), "assignment_id"
        )
        return joined_df.selectExpr(
            *assignments.columns, f"weight * {vector_col} - coupling AS product"
        )

    def user_effects(self, assignments: DataFrame) -> DataFrame:
        return self._user_means(
            self._pairs_with(assignments, "effect"),
            f"total - n * ({self.mean} + effect)",
        )

    def _pairs_with(self, assignments: DataFrame, column: str) -> DataFrame:
        return self._by_assignment.join(
            self._pairs, assignments.select("assignment_id", column)
        )

    def _user_means(self, pairs: DataFrame, total_expr: str) -> DataFrame:
        return pairs.groupBy("user_id").agg(
            *exprs("sum(n) AS scores", f"sum({total_expr}) / {self._weight} AS effect")
        )

    def _per_assignment(self, users: DataFrame, *aggregates: str) -> DataFrame:
        pairs = self._by_user.join(self._pairs, users.select("user_id", "effect"))
        return pairs.groupBy("assignment_id").agg(*exprs(*aggregates))


def _solve(system: _RidgeSystem, max_residual: float, scratch_folder: str) -> DataFrame:
    """Solve for each assignment's `effect` with the preconditioned conjugate gradient method.

    `scaled` is the preconditioned residual, and `image` is the system matrix multiplied by `direction`.
    """
    state = system.start().selectExpr(
        "*", "0D AS effect", "0D AS direction", "0D AS image"
    )
    step_size, prev_energy = 1.0, float("inf")
    for _ in range(_MAX_STEPS):
        state, metrics = write_with_metrics(
            system.with_product(
                state.selectExpr("*", "residual / weight AS scaled"), "scaled"
            ),
            scratch_folder,
            "sum(residual * scaled) AS energy",
            "sum(product * scaled) AS curvature",
            "coalesce(max(abs(residual)), 0D) AS worst",
        )
        if metrics["worst"] <= max_residual:
            return state
        beta = metrics["energy"] / prev_energy
        prev_energy = metrics["energy"]
        step_size = metrics["energy"] / (
            metrics["curvature"] - beta * metrics["energy"] / step_size
        )
        direction_expr = f"(scaled + {beta!r}D * direction)"
        image_expr = f"(product + {beta!r}D * image)"
        state = state.selectExpr(
            "assignment_id",
            "scores",
            "weight",
            f"residual - {step_size!r}D * {image_expr} AS residual",
            f"effect + {step_size!r}D * {direction_expr} AS effect",
            f"{direction_expr} AS direction",
            f"{image_expr} AS image",
        )
    raise ArithmeticError(f"the effects did not settle within {_MAX_STEPS} steps")
