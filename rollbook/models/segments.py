"""Cluster users by activity, scores and punctuality.

Implements k-means with k-means++ initialisation as a few aggregations. MLlib's initialisation depends
on partitioning, so its segments would be renumbered between runs; here the initial centroids are
sampled by hash. Initialising on an outlier wastes a segment, so several trials run in each pass and
the one with the lowest cost is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs
from rollbook.runtime import checkpoint_with_metrics

_FEATURES = {
    "activity": "ln(submissions)",
    "attainment": "avg_score",
    "punctuality": "on_time_rate",
}

_NUM_TRIALS = 5

# Stop once an iteration reduces the sum of squared distances by less than this fraction.
_MIN_RELATIVE_IMPROVEMENT = 0.01

Centroids = list[tuple[float, ...]]


def student_segments(submissions: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return submission statistics and a zero-based `segment` for each user with a score and an on-time rate."""
    users, metrics = checkpoint_with_metrics(
        submissions.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *exprs(
                "count(*) AS submissions",
                "avg(score) AS avg_score",
                "avg(int(on_time_flag)) AS on_time_rate",
            )
        )
        .filter("avg_score IS NOT NULL AND on_time_rate IS NOT NULL"),
        "count(*) AS users",
        *(f"avg({feature}) AS {name}_mean" for name, feature in _FEATURES.items()),
        *(
            f"stddev_pop({feature}) AS {name}_deviation"
            for name, feature in _FEATURES.items()
        ),
    )
    if not metrics["users"]:
        return users.selectExpr("*", "0 AS segment")

    def standardize(name: str) -> str:
        mean = metrics[f"{name}_mean"]
        stddev = metrics[f"{name}_deviation"]
        return (
            f"({_FEATURES[name]} - {mean!r}D) / {stddev!r}D AS {name}"
            if stddev
            else f"0D AS {name}"
        )

    points = users.selectExpr("*", *map(standardize, _FEATURES))
    centres = _fit_best_centroids(points, _init_centroids(points, num_segments))
    return points.selectExpr(
        *users.columns, f"{_nearest_centroid(centres)}.segment AS segment"
    )


def _nearest_centroid(centres: Centroids) -> str:
    """Return SQL for a struct of the squared `distance` to the nearest centroid and that centroid's `segment`."""
    centre_arrays = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centre)})" for centre in centres
    )
    distance = " + ".join(
        f"pow({name} - centre[{axis}], 2)" for axis, name in enumerate(_FEATURES)
    )
    return f"array_min(transform(array({centre_arrays}), (centre, at) -> struct({distance} AS distance, at AS segment)))"


def _init_centroids(points: DataFrame, k: int) -> list[Centroids]:
    """Sample up to `k` distinct points per trial, weighted by squared distance to the nearest one already chosen."""

    def build_sample_expr(trial: int, centres: Centroids) -> str:
        uniform = f"(shiftrightunsigned(xxhash64({trial}, {len(centres)}, user_id), 11) + 1) / pow(2, 53)"
        weight = f"{_nearest_centroid(centres)}.distance" if centres else "1"
        return f"min_by(struct({', '.join(_FEATURES)}), try_divide(-ln({uniform}), {weight})) AS trial_{trial}"

    trials: list[Centroids] = [[] for _ in range(_NUM_TRIALS)]
    for _ in range(k):
        samples = points.selectExpr(
            *(build_sample_expr(trial, centres) for trial, centres in enumerate(trials))
        ).first()
        trials = [
            [*centres, tuple(point)] if point else centres
            for centres, point in zip(trials, samples, strict=True)
        ]
    return trials


def _fit_best_centroids(points: DataFrame, trials: Sequence[Centroids]) -> Centroids:
    best_centres, best_cost = trials[0], float("inf")
    while True:
        results = _lloyd_step(points, trials)
        cost, centres, _ = min(results, default=(best_cost, best_centres, None))
        if cost >= best_cost * (1 - _MIN_RELATIVE_IMPROVEMENT):
            return centres if cost < best_cost else best_centres
        best_centres = centres
        best_cost = cost
        trials = [means for _, _, means in results]


def _lloyd_step(
    points: DataFrame, trials: Sequence[Centroids]
) -> list[tuple[float, Centroids, Centroids]]:
    """Run one Lloyd iteration and return (cost, centroids, updated centroids) for each trial with no empty segment."""
    clusters = sorted(
        points.selectExpr(
            *_FEATURES,
            f"posexplode(array({', '.join(map(_nearest_centroid, trials))})) AS (trial, nearest)",
        )
        .groupBy("trial", "nearest.segment")
        .agg(
            *exprs(
                "sum(nearest.distance) AS cost",
                *(f"round(avg({name}), 9) AS {name}" for name in _FEATURES),
            )
        )
        .collect()
    )
    results = []
    for trial, centres in enumerate(trials):
        trial_clusters = [cluster for cluster in clusters if cluster.trial == trial]
        if len(trial_clusters) == len(centres):
            # Round the cost so that floating-point summation order cannot break ties between trials.
            cost = float(f"{sum(cluster.cost for cluster in trial_clusters):.9g}")
            results.append(
                (
                    cost,
                    centres,
                    [
                        tuple(cluster[name] for name in _FEATURES)
                        for cluster in trial_clusters
                    ],
                )
            )
    return results
