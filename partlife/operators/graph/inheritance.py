"""Propagation of facts from parent nodes to their descendants."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlife.operators.keyed import lookup, union_all
from partlife.session import run_concurrently
from partlife.storage.scratch import discard, materialize, materialize_with_metric

# Shortcut lengths could double indefinitely on a cycle. This limit prevents int overflow in `hops`.
_MAX_DOUBLINGS = 24


def inherit(
    facts: DataFrame, links: DataFrame, shortcuts_per_node: int = 8
) -> DataFrame:
    """Return each node's own facts plus those of every node reachable from it through `links`.

    `facts` has `node`, `hops` and any columns that identify the fact. The result has one row per
    node and fact, with the minimum hop count. Each link adds its `hops` value, or 1 if that column
    is absent. If links have a validity period (`start_at`, `end_at`), facts must have one too, and
    an inherited fact is valid for the intersection of the two periods.

    Both inputs are read several times, so they should be materialized. Most nodes are leaves,
    which are excluded from the iteration and added with a single join at the end.
    """
    if "hops" not in links.columns:
        links = links.withColumn("hops", F.lit(1))
    inner_links = materialize(
        lookup(links, _get_parent_nodes(links), ["node"], "semi").distinct()
    )
    seed_facts = lookup(facts, _get_parent_nodes(inner_links), ["node"], "semi")
    parent_facts = facts.unionByName(
        propagate_min(seed_facts, inner_links, "hops", shortcuts_per_node)
    )
    all_facts = facts.unionByName(_propagate_to_children(parent_facts, links))
    return all_facts.groupBy(*facts.drop("hops").columns).agg(
        F.min("hops").alias("hops")
    )


def find_nodes_reaching(targets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `node` that is in `targets` or can reach one through materialized `links`."""
    zero_hop_links = links.selectExpr("node", "parent", "0 AS hops")
    return inherit(
        targets.selectExpr("node", "0 AS hops").distinct(), zero_hop_links
    ).select("node")


def find_reachable_nodes(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `node` that is in `starts` or reachable from one through materialized `links`."""
    return find_nodes_reaching(
        starts, links.selectExpr("parent AS node", "node AS parent")
    )


def propagate_min(
    facts: DataFrame, links: DataFrame, least: str, shortcuts_per_node: int = 8
) -> DataFrame:
    """Propagate facts until convergence, keeping the minimum of column `least` per node and fact.

    New or improved facts are propagated over all links, which alone guarantees an exact result.
    Each iteration also adds shortcuts twice as long as the previous ones, so depth n usually takes
    log n iterations. Shortcuts of each length are capped per node, since their number would
    explode in a dense graph.
    """
    facts = facts.withColumn("_is_new", F.lit(True))
    shortcuts = _limit_shortcuts_per_node(links, shortcuts_per_node)
    for _ in range(_MAX_DOUBLINGS):
        (facts, updated_count), shortcuts = run_concurrently(
            facts.sparkSession,
            partial(_relax_links, facts, links, least),
            partial(
                _limit_shortcuts_per_node,
                _propagate_to_children(shortcuts, shortcuts),
                shortcuts_per_node,
            ),
        )
        if not updated_count:
            break
        links = links.unionByName(shortcuts)
    while updated_count:
        facts, updated_count = _relax_links(facts, links, least)
    return facts.drop("_is_new")


def _get_parent_nodes(links: DataFrame) -> DataFrame:
    return links.selectExpr("parent AS node").distinct()


def _propagate_to_children(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the facts that nodes inherit from their direct parents. `facts` may also be links."""
    prefixed_links = links.toDF(*(f"link_{name}" for name in links.columns))
    joined = prefixed_links.join(facts, F.expr("link_parent = node"))
    column_exprs = {"node": "link_node", "hops": "hops + link_hops"}
    if "start_at" in links.columns:
        start = "greatest(start_at, link_start_at)"
        end = "least(end_at, link_end_at)"
        joined = joined.filter(f"({start} < {end}) IS NOT FALSE")
        column_exprs |= {"start_at": start, "end_at": end}
    return joined.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in facts.columns)
    )


def _relax_links(
    facts: DataFrame, links: DataFrame, least: str
) -> tuple[DataFrame, int]:
    """Run one relaxation step and return the replacement facts and the new or improved count."""
    existing_facts = facts.withColumn("_before", F.col(least))
    best_facts = (
        union_all(
            [existing_facts, _propagate_to_children(facts.filter("_is_new"), links)]
        )
        .groupBy(*facts.drop(least, "_is_new").columns)
        .agg(
            F.min(least).alias(least),
            F.expr(f"NOT min({least}) <=> min(_before) AS _is_new"),
        )
    )
    result = materialize_with_metric(best_facts, F.count_if("_is_new"))
    discard(facts)
    return result


def _limit_shortcuts_per_node(links: DataFrame, limit: int) -> DataFrame:
    """Keep at most `limit` distinct shortcuts per node.

    Shortcuts produced by the fewest paths rank first, since they tend to reach furthest.
    """
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy("count", *links.columns)
    )
    ranked = links.groupBy(*links.columns).count().withColumn("rank", rank)
    return materialize(ranked.filter(F.col("rank") <= limit).select(*links.columns))
