"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration
assigns new pseudo-random node priorities, merges nodes that select the same representative, and drops
the resulting self-loops. The graph shrinks by a constant factor per iteration in expectation, so even
a long chain converges in O(log n) iterations. Here a node selects among all nodes reachable within a
task's block of edges, not just its neighbours, which eliminates most of the iterations.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wellstar.functions.sql import aliased_columns
from wellstar.operators import block_roots
from wellstar.storage.scratch import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(block_roots)


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return one (node, component) row per node. Edges are not grouped by node, to avoid skew on hubs."""
    prioritised_edges = edges.selectExpr(
        "a",
        "b",
        f"xxhash64({seed}, a) AS a_priority",
        f"xxhash64({seed}, b) AS b_priority",
    )
    roots = prioritised_edges.mapInArrow(
        block_roots.block_roots, "node string, root string, priority bigint"
    )
    return roots.groupBy("node").agg(
        *aliased_columns(component="min_by(root, priority)")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component labels, leaving unlabelled nodes unchanged."""
    labels = labels.selectExpr(f"node AS {column}", "component AS label")
    other_columns = [name for name in df.columns if name != column]
    return df.join(labels, column, "left").selectExpr(
        *other_columns, f"coalesce(label, {column}) AS {column}"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "a", labels), "b", labels)
    return (
        relabelled.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected `edges`, which have two non-null string columns, `a` and `b`.

    Returns (node, component), where the label is an arbitrary member of the component. `edges` is
    read twice. Every iteration is materialized in the shared checkpoint directory.
    """
    iteration_labels: list[DataFrame] = []
    while not iteration_labels or not edges.isEmpty():
        iteration_labels.append(
            materialize(
                _select_representatives(edges, seed=len(iteration_labels)),
                "representatives",
            )
        )
        edges = materialize(_contract_edges(edges, iteration_labels[-1]), "edges")

    labels = iteration_labels.pop()
    for previous_labels in reversed(iteration_labels):
        labels = _relabel(previous_labels, "component", labels)
    return labels
