"""Reports on component hierarchies of any depth, such as a tire on a wheel on a bike."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.times import (
    MICROS_PER_DAY,
    parse_timestamp,
    micros_between,
    midnight,
    utc_date,
)
from partlife.operators.graph.chains import (
    find_cycle_members,
    resolve_parent_chains,
    aggregate_descendants,
)
from partlife.operators.graph.groups import (
    find_connected_components,
    find_cyclic_components,
)
from partlife.operators.graph.inheritance import (
    inherit,
    find_reachable_nodes,
    find_nodes_reaching,
)
from partlife.operators.intervals import contains, merge_periods
from partlife.operators.keyed import first_per_key, lookup, union_all
from partlife.plans.histories import (
    TARGET_FIELDS,
    TIME_FIELDS,
    is_open,
    get_mounts,
    get_installation_periods,
    deduplicate_installations,
)
from partlife.plans.lists import is_retired, get_listed_components
from partlife.plans.normalize import build_components
from partlife.reports.timelines import REPORTING_UNTIL
from partlife.session import run_concurrently
from partlife.sources.tables import read_snapshot, read_table
from partlife.storage.scratch import materialize

NEW_YEARS_DAYS = tuple(date(year, 1, 1) for year in range(2019, 2026))


def _get_all_mounts(details: DataFrame, *fields: str) -> DataFrame:
    return get_mounts(deduplicate_installations(details, *TARGET_FIELDS, *fields))


def _get_parent_edges(mounts: DataFrame, *columns: str) -> DataFrame:
    carrier_mounts = mounts.filter("on_carrier IS NOT NULL")
    return carrier_mounts.selectExpr(
        "component_id AS node", "on_carrier AS parent", *columns
    )


def find_mount_cycles(details: DataFrame) -> DataFrame:
    """Return components in mount cycles with their strongly connected group, ignoring dates."""
    mounts = materialize(
        _get_all_mounts(details).select("component_id", "on_carrier").distinct()
    )
    edges = _get_parent_edges(mounts)
    nodes_on_bikes = mounts.filter("on_carrier IS NULL").selectExpr(
        "component_id AS node"
    )
    cyclic_nodes, nodes_reaching_bikes = run_concurrently(
        details.sparkSession,
        lambda: find_cyclic_components(edges),
        lambda: find_nodes_reaching(nodes_on_bikes, edges),
    )
    self_loops = edges.filter("node = parent").selectExpr("node", "true AS self_loop")
    members = cyclic_nodes.join(self_loops, "node", "full")
    members = members.withColumn("label", F.coalesce("label", "node"))
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = members.join(
        nodes_reaching_bikes.withColumn("reaches_bike", F.lit(True)), "node", "left"
    )
    return lookup(members, groups, ["label"]).selectExpr(
        "node AS component_id",
        "group_id",
        "group_size",
        "self_loop IS NOT NULL AS self_loop",
        "reaches_bike IS NOT NULL AS reaches_bike",
    )


def resolve_open_mounts(details: DataFrame) -> DataFrame:
    """Resolve each component's latest open mount to a `bike`, a `loose` carrier or a `cycle`."""
    open_mounts = _get_all_mounts(details, *TIME_FIELDS).filter(is_open())
    latest_first = [parse_timestamp("added_at").desc_nulls_last(), F.desc("place")]
    latest_mounts = first_per_key(open_mounts, ["component_id"], *latest_first)
    latest_mounts = materialize(
        latest_mounts.select("component_id", "on_bike", "on_carrier")
    )

    bike_mounts = latest_mounts.filter("on_bike IS NOT NULL").selectExpr(
        "component_id AS top", "on_bike"
    )
    resolved = lookup(
        resolve_parent_chains(_get_parent_edges(latest_mounts)), bike_mounts, ["top"]
    )
    return resolved.unionByName(
        bike_mounts.selectExpr("*", "top AS node", "0L AS hops")
    ).selectExpr(
        "node AS component_id",
        "IF(top IS NULL, 'cycle', IF(on_bike IS NULL, 'loose', 'bike')) AS outcome",
        "on_bike AS bike_id",
        "top AS top_component_id",
        "int(hops + IF(on_bike IS NULL, 0, 1)) AS hops",
    )


def aggregate_assemblies(component_list: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate each carrier's distinct descendants over open mounts.

    Trees are aggregated bottom-up. Member-carrier pairs are built only along paths from a node
    that has multiple parents or is in a cycle, since those paths can converge and double count.
    """
    open_mounts = _get_all_mounts(details, "removed_at").filter(is_open())
    edges = materialize(
        _get_parent_edges(open_mounts).filter("node != parent").distinct()
    )
    listed = materialize(
        get_listed_components(component_list).select("id", "type", "status", "km")
    )
    members = edges.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("links")
    )
    members = materialize(
        members.join(listed.withColumnRenamed("id", "node"), "node", "left")
    )
    node_metrics = members.select(
        "node",
        F.lit(1).cast("bigint").alias("all_members"),
        is_retired().eqNullSafe(True).cast("bigint").alias("retired_members"),
        F.col("km").alias("max_member_km"),
    )
    agg_exprs = [
        F.sum("all_members").alias("all_members"),
        F.sum("retired_members").alias("retired_members"),
        F.max("max_member_km").alias("max_member_km"),
    ]

    non_tree_seeds = union_all(
        [members.filter("links > 1"), find_cycle_members(members.filter("links = 1"))]
    )
    non_tree_nodes = materialize(find_reachable_nodes(non_tree_seeds, edges))
    tree_totals = aggregate_descendants(
        materialize(edges.join(non_tree_nodes, "node", "anti")), node_metrics, agg_exprs
    )
    non_tree_edges = materialize(edges.join(non_tree_nodes, "node", "semi"))
    ancestor_pairs = inherit(
        non_tree_edges.selectExpr("node", "parent AS carrier", "1 AS hops"),
        non_tree_edges,
    )
    subtree_metrics = union_all(
        [node_metrics.withColumn("depth", F.lit(0)), tree_totals]
    )
    propagated_metrics = lookup(
        ancestor_pairs.filter("node != carrier"), subtree_metrics, ["node"], "inner"
    ).withColumns({"node": F.col("carrier"), "depth": F.col("depth") + F.col("hops")})
    direct_member_flags = edges.selectExpr("parent AS node", "true AS is_direct")
    return (
        union_all([tree_totals, propagated_metrics, direct_member_flags])
        .groupBy(F.col("node").alias("id"))
        .agg(
            F.count("is_direct").alias("direct_members"),
            F.max("depth").alias("levels"),
            *agg_exprs,
        )
        .join(listed, "id", "left")
        .selectExpr(
            "id AS carrier_id",
            "type AS carrier_type",
            "direct_members",
            "all_members",
            "levels",
            "retired_members",
            "max_member_km",
        )
    )


def _find_paths_to_bikes(mounts: DataFrame) -> DataFrame:
    """Return (`component_id`, `bike_id`, `start_at`, `end_at`, `hops`) for each path to a bike.

    A path is valid for the intersection of its mount periods. Different paths may overlap in time.
    """
    period_cols = ("start_at", "end_at")
    mounts = materialize(
        mounts.select("component_id", "on_bike", "on_carrier", *period_cols)
    )
    bike_mounts = mounts.filter("on_bike IS NOT NULL").selectExpr(
        "component_id AS node", "on_bike AS bike_id", *period_cols, "1 AS hops"
    )
    paths = inherit(bike_mounts, _get_parent_edges(mounts, *period_cols))
    return paths.withColumnRenamed("node", "component_id")


def get_bike_builds_as_of(details: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return each bike's components and their minimum `hops` at the start of the given UTC days."""
    as_of_times = F.filter(F.array(*map(midnight, days)), contains)
    return (
        _find_paths_to_bikes(
            get_mounts(get_installation_periods(details, *TARGET_FIELDS)).filter(
                F.size(as_of_times) > 0
            )
        )
        .withColumn("moment", F.explode(as_of_times))
        .groupBy(utc_date("moment").alias("as_of"), "bike_id", "component_id")
        .agg(F.min("hops").alias("hops"))
    )


def compute_bike_periods(details: DataFrame) -> DataFrame:
    """Return continuous periods per component and bike, from `on_at` to `off_at` (null if open)."""
    paths = _find_paths_to_bikes(
        get_mounts(get_installation_periods(details, *TARGET_FIELDS))
    )
    periods = merge_periods(paths, ["component_id", "bike_id"])
    return periods.withColumnsRenamed({"start_at": "on_at", "end_at": "off_at"})


def find_misattributed_components(
    components: DataFrame, periods: DataFrame, until: date
) -> DataFrame:
    """Return components that spent longer on another bike than their `bike_id` before `until`."""
    cutoff = midnight(until)
    durations = (
        periods.filter(F.col("on_at") < cutoff)
        .groupBy("component_id", "bike_id")
        .agg(F.sum(micros_between("on_at", F.least("off_at", cutoff))).alias("time"))
    )
    attributions = components.selectExpr(
        "id AS component_id", "bike_id AS credited_bike_id"
    ).dropna()
    return (
        lookup(durations, attributions, ["component_id"], "inner")
        .groupBy(*attributions.columns)
        .agg(
            F.expr("max(IF(bike_id = credited_bike_id, time, 0)) AS credited_time"),
            F.expr("min_by(bike_id, struct(-time, bike_id)) AS main_bike_id"),
            F.max("time").alias("main_time"),
        )
        .filter("main_time > credited_time")
        .select(
            *attributions.columns,
            (F.col("credited_time") / MICROS_PER_DAY).alias("credited_days"),
            "main_bike_id",
            (F.col("main_time") / MICROS_PER_DAY).alias("main_days"),
        )
    )


def group_bikes_by_shared_components(details: DataFrame) -> DataFrame:
    """Assign each bike to a group of bikes transitively connected by shared components."""
    mounts = _get_all_mounts(details).filter("on_bike IS NOT NULL")
    mounts = materialize(
        mounts.selectExpr("component_id", "on_bike AS node").distinct()
    )
    # Link each component's bikes to their minimum id to connect them without generating all pairs.
    min_bike_ids = (
        mounts.groupBy("component_id")
        .agg(F.min("node").alias("parent"), F.count("*").alias("bikes"))
        .filter("bikes > 1")
    )
    edges = lookup(mounts, min_bike_ids, ["component_id"]).select("node", "parent")
    bikes = materialize(
        edges.groupBy("node")
        .agg(
            F.count("parent").alias("shared_components"),
            F.expr("count_if(coalesce(parent, node) = node) AS counted_here"),
        )
        .join(find_connected_components(edges), "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    groups = bikes.groupBy("label").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_bikes"),
        F.sum("counted_here").alias("group_components"),
    )
    return lookup(bikes, groups, ["label"]).selectExpr(
        "node AS bike_id",
        "group_id",
        "group_bikes",
        "group_components",
        "shared_components",
    )


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of components whose mount records form cycles and need correcting."""
    return find_mount_cycles(read_table(spark, data_dir, "component_details"))


def current_bike_of_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each component's current location, based only on open installations."""
    return resolve_open_mounts(read_table(spark, data_dir, "component_details"))


def assembly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the components currently on each carrier (e.g. a wheel), directly or indirectly."""
    return aggregate_assemblies(
        read_table(spark, data_dir, "component_list"),
        read_table(spark, data_dir, "component_details"),
    )


def bike_builds_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the components on each bike as of each New Year's Day."""
    return get_bike_builds_as_of(
        read_table(spark, data_dir, "component_details"), NEW_YEARS_DAYS
    )


def component_bike_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods each component spent on each bike, directly or through carriers."""
    return compute_bike_periods(read_table(spark, data_dir, "component_details"))


def bike_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report components whose wear the lifetime table attributes to the wrong bike.

    The conversion attributes a component to the first bike in its history, regardless of dates.
    """
    snapshot = read_snapshot(spark, data_dir)
    components, periods = run_concurrently(
        spark,
        lambda: build_components(snapshot),
        lambda: compute_bike_periods(snapshot.details),
    )
    return find_misattributed_components(components, periods, REPORTING_UNTIL)


def component_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of bikes that have exchanged components and therefore share spare parts."""
    return group_bikes_by_shared_components(
        read_table(spark, data_dir, "component_details")
    )
