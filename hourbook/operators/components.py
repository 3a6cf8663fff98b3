"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (SoCC 2014). The edge count never grows, path lengths roughly halve in each iteration,
and a node's neighbours are only ever aggregated, never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.sources.scratch import IterationCheckpointer


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the minimum node in its component.

    Roots themselves, including isolated nodes, are omitted.
    """
    pairs = edges.toDF("one", "other").filter("one != other")
    oriented_edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    checkpointer = IterationCheckpointer(oriented_edges, "components")
    checkpointer.advance(lambda state: state.distinct())
    while not _is_star_forest(checkpointer.state):
        checkpointer.advance(
            lambda state: _small_star(
                materialize_if_large(_large_star(state), "components")
            )
        )
    return checkpointer.state


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return lookup_join(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points_on)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("count(*) > 1 AND any(points_on) AS is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()
