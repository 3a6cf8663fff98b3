"""Traversal of parent-pointer hierarchies, such as reporting lines.

Chains may be of any length and may contain cycles. Pointer jumping doubles the distance covered in
each iteration, so the iteration count is logarithmic in the longest chain. The state holds at most
one row per node: the transitive closure is never built. Leaves, which are most nodes, are excluded
from the iterations.

`edges` has one row per `node`, with its `parent` or null. A parent need not have a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.sources.scratch import IterationCheckpointer, materialize
from hourbook.sources.tables import union_by_name


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Add each node's root (`top`) and `depth`; both are null if its chain enters a cycle."""
    edges = materialize_if_large(edges, "links")
    # `ahead` is the ancestor `steps` levels up; a root points to itself and is marked `ended`.
    initial_state = _aggregate_by_parent(edges, []).selectExpr(
        "node",
        "coalesce(parent, node) AS ahead",
        "bigint(parent IS NOT NULL) AS steps",
        "parent IS NULL AS ended",
    )
    checkpointer = IterationCheckpointer(initial_state, "chains")
    prev_unresolved_count = None
    while True:
        state = checkpointer.advance(
            lambda state: _with_ancestor_state(state).selectExpr(
                "node", "next.ahead", "steps + next.steps AS steps", "next.ended"
            )
        )
        # Each iteration resolves at least one node while any unresolved node can reach a root.
        unresolved_count = state.filter("NOT ended").count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count

    roots = state.filter("ended").selectExpr("node AS parent", "ahead", "steps")
    return lookup_join(edges, roots, ["parent"]).selectExpr(
        "node",
        "parent",
        "IF(parent IS NULL, node, ahead) AS top",
        "int(IF(parent IS NULL, 0, steps + 1)) AS depth",
    )


def sum_descendant_weights(edges: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum `weight_cols` over the descendants of each parent, which is returned as `node`.

    In a cycle, each member counts once as a descendant of every other member, but not of itself.
    """
    edges = materialize_if_large(edges, "links")
    child_totals = materialize(_aggregate_by_parent(edges, weight_cols), "chains")
    state = _propagate_weights(child_totals, weight_cols)
    tree_totals = state.filter("NOT reached").select("node", *weight_cols)

    # A cycle member's descendants are all nodes that lead into the cycle, except itself.
    cycles = _with_ancestor_state(state.filter("ahead IS NOT NULL")).selectExpr(
        "node", "reached", "next.lowest AS loop"
    )
    cycle_totals = (
        cycles.join(child_totals, "node")
        .groupBy("loop")
        .agg(*_sum_expressions(weight_cols))
    )
    cycle_members = lookup_join(cycles.filter("reached"), cycle_totals, ["loop"])
    own_weights = edges.select("node", F.struct(*weight_cols).alias("own"))
    cycle_member_totals = cycle_members.join(own_weights, "node").selectExpr(
        "node", *(f"{name} - own.{name} AS {name}" for name in weight_cols)
    )
    return tree_totals.unionByName(cycle_member_totals)


def _propagate_weights(
    child_totals: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Propagate weights to ancestors until every chain has reached a root or entered a cycle.

    After k iterations, a node holds the weights from fewer than 2**k levels below it, `ahead` is
    its ancestor 2**k levels up, and `lowest` is the minimum node ID on that path. `reached` marks
    nodes that received weights in the last iteration; at convergence, only cycle members do.
    """
    initial_state = child_totals.selectExpr(
        "node", "parent AS ahead", "node AS lowest", *weight_cols
    )
    checkpointer = IterationCheckpointer(initial_state, "chains")
    prev_reached_count = None
    while True:
        state = checkpointer.advance(
            lambda state: _propagate_weights_once(state, weight_cols)
        )
        reached_count, lowered_count = state.agg(
            F.count_if("reached"), F.count_if("lowered")
        ).first()
        if reached_count == 0 or (
            reached_count == prev_reached_count and lowered_count == 0
        ):
            return state
        prev_reached_count = reached_count


def _propagate_weights_once(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    advanced_state = _with_ancestor_state(state).selectExpr(
        "node",
        "next.ahead",
        "least(lowest, next.lowest) AS lowest",
        "next.lowest < lowest AS lowered",
        *weight_cols,
    )
    contributions = state.filter("ahead IS NOT NULL").selectExpr(
        "ahead AS node", *weight_cols
    )
    by_node = union_by_name([advanced_state, contributions]).groupBy("node")
    return by_node.agg(
        *(F.max(name).alias(name) for name in ("ahead", "lowest", "lowered")),
        F.expr("count(*) > 1 AS reached"),
        *_sum_expressions(weight_cols),
    )


def _aggregate_by_parent(edges: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Return one row per parent, with its own parent and the summed weights of its children."""
    children = edges.filter("parent IS NOT NULL").groupBy(edges["parent"].alias("node"))
    parents = children.agg(
        F.count("*").alias("_children"), *_sum_expressions(weight_cols)
    ).drop("_children")
    return parents.join(edges.select("node", "parent"), "node", "left")


def _with_ancestor_state(state: DataFrame) -> DataFrame:
    """Add `next`, a struct holding the state of the ancestor that `ahead` points to."""
    ancestor_states = state.select(
        state["node"].alias("ahead"), F.struct(*state.columns).alias("next")
    )
    return lookup_join(state, ancestor_states, ["ahead"])


def _sum_expressions(weight_cols: Sequence[str]) -> list:
    return [F.sum(name).alias(name) for name in weight_cols]
