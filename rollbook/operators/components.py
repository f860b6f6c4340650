"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs
from rollbook.operators.joins import lookup
from rollbook.runtime import create_scratch_folder, write_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`, ignoring self-loops.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash and
    drops the resulting self-loops. Reseeding the hash each time removes a constant fraction of the nodes
    on average, so even a long chain takes O(log n) iterations, each on a smaller graph than the last.
    """
    scratch_folder = create_scratch_folder(edges.sparkSession)
    edges = edges.toDF("a", "b")
    mappings = []
    for iteration in count():
        undirected_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = write_with_metrics(
            undirected_edges, scratch_folder, "count(*) AS edges"
        )
        if mappings and not metrics["edges"]:
            break
        mappings.append(_merge_targets(edges, iteration))
        edges = _relabel_edges(edges, mappings[-1])

    # Compose the mappings in reverse, smallest first, so each join is bounded by the size of its own iteration.
    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined_df = lookup(
            mapping, labels.toDF("target", "component"), ["target"], same_keys=mapping
        )
        labels = joined_df.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return labels


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    with_new_a = lookup(edges, mapping.toDF("a", "new_a"), ["a"], same_keys=edges)
    return lookup(
        with_new_a, mapping.toDF("b", "new_b"), ["b"], same_keys=edges
    ).selectExpr("new_a AS a", "new_b AS b")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS low",
    )
    return endpoints.groupBy("node").agg(
        *exprs(f"min_by(low, xxhash64({seed}, low)) AS target")
    )
