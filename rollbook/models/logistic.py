"""Logistic regression that exports the fitted model as a SQL expression, so scoring is a plain projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from rollbook.runtime import checkpoint_with_metrics

# Round well above the floating-point noise from summation order, so the same input gives the same scores.
_COEFFICIENT_DECIMALS = 5

_MAX_STEPS = 1000


def fit_probability(
    train_df: DataFrame, label: str, features: Sequence[str], penalty: float = 0.01
) -> str:
    """Fit a logistic regression and return a SQL expression for the probability of `label`.

    `features` are SQL expressions that must evaluate to finite, non-null numbers. If the training data
    does not contain both classes, fall back to a smoothed base rate.
    """
    examples, metrics = checkpoint_with_metrics(
        train_df.selectExpr(
            f"CAST({label} AS double) AS label",
            f"CAST(array({', '.join(features)}) AS array<double>) AS x",
        ),
        "count(*) AS examples",
        "count_if(label = 1) AS positives",
    )
    if metrics["positives"] in (0, metrics["examples"]):
        return f"{(metrics['positives'] + 1) / (metrics['examples'] + 2)!r}D"
    model = LogisticRegression(regParam=penalty, maxIter=_MAX_STEPS, tol=1e-4).fit(
        examples.select("label", array_to_vector("x").alias("features"))
    )
    if model.summary.totalIterations >= _MAX_STEPS:
        raise RuntimeError(f"the regression did not converge in {_MAX_STEPS} steps")
    terms = zip([model.intercept, *model.coefficients], ["1", *features], strict=True)
    logit_expr = " + ".join(
        f"{weight:.{_COEFFICIENT_DECIMALS}f}D * ({feature})"
        for weight, feature in terms
    )
    return f"1 / (1 + exp(-({logit_expr})))"
