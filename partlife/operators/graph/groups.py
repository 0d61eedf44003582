"""Connected components and strongly connected components (SCCs)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.operators.graph.inheritance import propagate_min
from partlife.operators.keyed import lookup, union_all
from partlife.storage.scratch import materialize, materialize_with_metric


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return (`node`, `label`) for each node linked to another, with one label per component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash. The graph shrinks by a constant factor per iteration regardless
    of its shape, and high-degree nodes are only ever aggregated over.
    """
    label_mappings = []
    for seed in count():
        links, remaining = materialize_with_metric(
            links.filter("node != parent").distinct(), F.count("*")
        )
        if not remaining:
            break
        candidate_label = F.expr(
            f"IF(xxhash64({seed}, node) < xxhash64({seed}, parent), node, parent) AS choice"
        )
        mapping = (
            links.select(
                candidate_label, F.explode(F.array("node", "parent")).alias("node")
            )
            .groupBy("node")
            .agg(F.expr(f"min_by(choice, (xxhash64({seed}, choice), choice)) AS label"))
        )
        label_mappings.append(mapping)
        links = _with_labels(links, mapping).selectExpr(
            "label AS node", "parent_label AS parent"
        )

    labels = (
        label_mappings.pop()
        if label_mappings
        else links.selectExpr("node", "parent AS label")
    )
    for mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = lookup(mapping, final_labels, ["label"]).selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return labels


def find_cyclic_components(links: DataFrame) -> DataFrame:
    """Return (`node`, `label`) for each node in an SCC of two or more nodes, with one label per SCC.

    `links` should be materialized. Each iteration ranks the nodes randomly and propagates the
    minimum both forwards and backwards. Where the two minima are the same node, that node labels
    the SCC. Members of an SCC share both minima, so links whose endpoints differ are dropped, and
    the remaining graph is split further under the next ranking.
    """
    links = links.filter("node != parent")
    components = [links.selectExpr("node", "parent AS label").limit(0)]
    for seed in count():
        links, remaining = materialize_with_metric(
            _trim_dangling_links(links), F.count("*")
        )
        if not remaining:
            break
        labelled_links = _with_labels(links, _propagate_min_bidirectional(links, seed))
        same_label_links = materialize(labelled_links.filter("label = parent_label"))
        is_scc = F.expr("label.ahead = label.behind")
        components.append(
            same_label_links.filter(is_scc).selectExpr("node", "label.ahead AS label")
        )
        links = same_label_links.filter(~is_scc).select("node", "parent")
    return union_all(components).distinct()


def _with_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    parent_labels = labels.selectExpr("node AS parent", "label AS parent_label")
    return lookup(
        lookup(links, labels, ["node"], "inner"), parent_labels, ["parent"], "inner"
    )


def _trim_dangling_links(links: DataFrame) -> DataFrame:
    """Drop links that lack a predecessor or a successor, since they cannot lie on a cycle."""
    with_predecessor = lookup(
        links, links.selectExpr("parent AS node").distinct(), ["node"], "semi"
    )
    return lookup(
        with_predecessor,
        links.selectExpr("node AS parent").distinct(),
        ["parent"],
        "semi",
    )


def _propagate_min_bidirectional(links: DataFrame, seed: int) -> DataFrame:
    # Process both directions at once, as the disjoint union of the graph and its reverse.
    tagged_links = links.select(
        "*", F.explode(F.array(F.lit(True), F.lit(False))).alias("ahead")
    )
    combined_links = tagged_links.selectExpr(
        "struct(ahead, IF(ahead, node, parent) AS id) AS node",
        "struct(ahead, IF(ahead, parent, node) AS id) AS parent",
    )
    initial_ranks = tagged_links.select(
        "ahead", F.explode(F.array("node", "parent")).alias("id")
    ).distinct()
    initial_ranks = initial_ranks.selectExpr(
        "struct(ahead, id) AS node",
        f"struct(xxhash64({seed}, id) AS draw, id) AS first",
    )
    return (
        propagate_min(initial_ranks, combined_links, "first")
        .groupBy(F.col("node.id").alias("id"))
        .agg(
            F.expr("min(first.id) FILTER (WHERE node.ahead) AS ahead"),
            F.expr("min(first.id) FILTER (WHERE NOT node.ahead) AS behind"),
        )
        .selectExpr("id AS node", "struct(ahead, behind) AS label")
    )
