"""Operators for graphs with at most one outgoing link per node: chains, cycles and trees."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.operators.keyed import lookup
from partlife.storage.scratch import discard, materialize, materialize_with_metric


def resolve_parent_chains(links: DataFrame) -> DataFrame:
    """Resolve each node to its topmost ancestor.

    `links` must be materialized and have at most one row per node. Returns (`node`, `top`, `hops`),
    where `top` is the first ancestor with no outgoing link and `hops` is the distance to it. Both
    are null if the chain leads into a cycle.

    Uses pointer jumping, so a chain of length n takes log n iterations. The last link of each
    chain, which for most chains is the only one, is excluded from the loop and joined afterwards.
    """
    inner_links = lookup(links, links.selectExpr("node AS parent"), ["parent"], "semi")
    state = materialize(
        inner_links.selectExpr("node", "parent AS last", "1L AS hops", "false AS ended")
    )
    # A chain has a node at every distance from its end, so once an iteration resolves no new
    # nodes, all remaining chains must lead into cycles.
    prev_resolved_count, resolved_count = -1, 0
    while resolved_count > prev_resolved_count:
        prev_state = state
        prev_resolved_count = resolved_count
        state, resolved_count = materialize_with_metric(
            _jump_pointers(state), F.count_if("ended")
        )
        discard(prev_state)

    to_last_link = lookup(links.select("node"), state, ["node"]).selectExpr(
        "node",
        "coalesce(last, node) AS last",
        "coalesce(hops, 0) AS hops",
        "NOT ended AS endless",
    )
    last_links = links.selectExpr("node AS last", "parent AS top")
    return lookup(to_last_link, last_links, ["last"]).selectExpr(
        "node", "IF(endless, NULL, top) AS top", "IF(endless, NULL, hops + 1) AS hops"
    )


def find_cycle_members(links: DataFrame) -> DataFrame:
    """Find the nodes that lie on cycles, given `links` with at most one row per node.

    Returns (`node`, `cycle`, `hops`), where `cycle` is the cycle's minimum node and `hops` is the
    distance to it. Each iteration doubles the jump distance and drops nodes whose chain has ended.
    Once that distance reaches the remaining node count, every pointer has traversed a full cycle.
    """
    initial_state = links.selectExpr(
        "node", "parent AS last", "struct(node AS cycle, 0L AS hops) AS least"
    )
    state, remaining = materialize_with_metric(initial_state, F.count("*"))
    jump_distance = 1
    while jump_distance < remaining:
        prev_state = state
        successors = state.toDF("last", "next_last", "further")
        next_state = lookup(state, successors, ["last"], "inner").selectExpr(
            "node",
            "next_last AS last",
            f"least(least, struct(further.cycle, further.hops + {jump_distance} AS hops)) AS least",
        )
        state, remaining = materialize_with_metric(next_state, F.count("*"))
        discard(prev_state)
        jump_distance *= 2
    cycle_nodes = state.selectExpr("last AS node").distinct()
    return state.join(cycle_nodes, "node", "semi").select("node", "least.*")


def aggregate_descendants(
    links: DataFrame, values: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute `aggregates` and maximum `depth` over the descendants of each non-leaf `node`.

    `links` must form a forest, and `values` must have a row for every node with a parent. Each
    aggregate must keep its input column's name and support re-aggregation, as sum and max do.
    Each iteration doubles the depth covered and keeps one row per node, which avoids building
    ancestor-descendant pairs.
    """

    def propagate_to_ancestors(
        df: DataFrame, ancestor_links: DataFrame, distance: int
    ) -> DataFrame:
        propagated = (
            df.join(ancestor_links, "node")
            .drop("node")
            .withColumnRenamed("parent", "node")
        )
        return propagated.withColumn("depth", F.col("depth") + distance)

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy("node").agg(F.max("depth").alias("depth"), *aggregates)
        )

    totals = aggregate_by_node(
        propagate_to_ancestors(values.withColumn("depth", F.lit(0)), links, 1)
    )
    ancestor_links, remaining = materialize_with_metric(
        links.join(totals, "node", "semi"), F.count("*")
    )
    jump_distance = 1
    while remaining:
        superseded = totals, ancestor_links
        totals = aggregate_by_node(
            totals.unionByName(
                propagate_to_ancestors(totals, ancestor_links, jump_distance)
            )
        )
        doubled_links = lookup(
            ancestor_links,
            ancestor_links.toDF("parent", "further"),
            ["parent"],
            "inner",
        )
        ancestor_links, remaining = materialize_with_metric(
            doubled_links.selectExpr("node", "further AS parent"), F.count("*")
        )
        discard(*superseded)
        jump_distance *= 2
    return totals


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each node's `last` pointer to its target's pointer and accumulate the hops."""
    successors = state.selectExpr(
        "node AS last", "last AS next_last", "hops AS next_hops", "ended AS next_ended"
    )
    return lookup(state, successors, ["last"]).selectExpr(
        "node",
        "coalesce(next_last, last) AS last",
        "hops + coalesce(next_hops, 0) AS hops",
        "coalesce(next_ended, true) AS ended",
    )
