"""Change detection and impact analysis for detail documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.operators.graph.inheritance import (
    find_reachable_nodes,
    find_nodes_reaching,
)
from partlife.operators.keyed import first_per_key, sparse_lookup, union_all
from partlife.plans.histories import (
    TARGET_FIELDS,
    explode_history_entries,
    get_mounts,
    placements,
)
from partlife.storage.scratch import materialize


def find_changed_entries(
    before: DataFrame, after: DataFrame, *fields: str
) -> DataFrame:
    """Return (`id`, `component_id`) for history entries found in only one version of the documents.

    Entries are compared on those two columns and a SHA-256 hash of `place` and the given fields.
    """
    all_fields = dict.fromkeys(["id", "component_id", *fields])
    entries = union_all(
        explode_history_entries(df, *all_fields) for df in (before, after)
    )
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("place", *fields)), 256))
    counts = entries.groupBy("id", "component_id", content_hash).count()
    return counts.filter("count = 1 AND id IS NOT NULL").select("id", "component_id")


def get_first_entries(details: DataFrame, ids: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate installations for the given ids only. An id's first entry may be in any file."""
    entries = explode_history_entries(details, *dict.fromkeys(["id", *fields]))
    return first_per_key(_filter_by_ids(entries, ids), ["id"], "place")


def get_affected_placements(details: DataFrame, changes: DataFrame) -> DataFrame:
    """Return (`id`, `bike_id`) for every component whose bike may be affected by `changes`.

    `changes` is the output of `find_changed_entries`. The affected components are those that have
    or had one of its installation ids, plus everything mounted on them. The graph search covers
    only the nodes reachable from these. The detail store is read once.
    """
    entries = materialize(
        explode_history_entries(details, "id", *TARGET_FIELDS).filter("id IS NOT NULL")
    )
    carrier_mounts = get_mounts(entries).filter("on_carrier IS NOT NULL")
    edges = materialize(
        carrier_mounts.selectExpr("component_id AS node", "on_carrier AS parent")
    )
    seed_entries = union_all([changes, _filter_by_ids(entries, changes)])
    affected = materialize(
        find_nodes_reaching(
            seed_entries.selectExpr("component_id AS node").dropna(), edges
        )
    )

    reachable = materialize(find_reachable_nodes(affected, edges).toDF("component_id"))
    ids = materialize(
        sparse_lookup(entries, reachable, ["component_id"], "semi").select("id")
    )
    placements_df = placements(
        materialize(first_per_key(_filter_by_ids(entries, ids), ["id"], "place"))
    )
    component_bikes = placements_df.select(F.col("component_id").alias("id"), "bike_id")
    return affected.toDF("id").join(component_bikes, "id", "left")


def _filter_by_ids(entries: DataFrame, ids: DataFrame) -> DataFrame:
    return sparse_lookup(entries, ids.select("id").distinct(), ["id"], "semi")
