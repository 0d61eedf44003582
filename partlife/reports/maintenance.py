"""Maintenance planning reports: component wear, replacement forecasts and spare allocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.times import (
    MICROS_PER_DAY,
    days_between,
    parse_timestamp,
    utc_date,
)
from partlife.operators.keyed import lookup
from partlife.operators.ordered import (
    running_row_number,
    previous_row,
    with_running_aggregates,
)
from partlife.plans.lists import (
    is_installed,
    is_retired,
    is_spare,
    get_listed_components,
    filter_worn_out,
)
from partlife.plans.normalize import build_components
from partlife.service import METRES_PER_KM
from partlife.sources.backups import get_component_observations
from partlife.sources.tables import read_snapshot, read_table
from partlife.storage.scratch import materialize

# Minimum worn-out components of a type to use the account's mean lifetime over the global mean.
MIN_OWN_RETIREMENTS = 3
# Fraction of its expected lifetime at which a component is flagged as due soon.
DUE_SOON_WEAR = 0.8
# Components ridden less than this many kilometres per day are treated as idle.
MIN_KM_PER_DAY = 0.01


def materialize_inventory(component_list: DataFrame) -> DataFrame:
    """Materialize the listed components, which are read for both wear and lifetime baselines."""
    listed = get_listed_components(component_list)
    return materialize(
        listed.selectExpr("id AS component_id", "user_id", "type", "status", "km")
    )


def _average_lifetime_by_type(inventory: DataFrame) -> DataFrame:
    lifetimes = filter_worn_out(inventory).filter("type IS NOT NULL")
    return lifetimes.groupBy("type").agg(F.avg("km").alias("type_km"))


def assess_wear(inventory: DataFrame) -> DataFrame:
    """Compute each installed component's distance as a fraction of its expected lifetime."""
    account_means = (
        filter_worn_out(inventory)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "type")
        .agg(F.avg("km").alias("own_km"), F.count("*").alias("retirements"))
        .filter(F.col("retirements") >= MIN_OWN_RETIREMENTS)
    )
    installed = inventory.filter(is_installed()).dropna(subset=["type", "km"])
    # Round to six decimals so floating-point error cannot change the state at a threshold.
    wear = F.round("wear", 6)
    state = (
        F.when(wear >= 1, "overdue")
        .when(wear >= DUE_SOON_WEAR, "soon")
        .when(wear.isNull(), "unknown")
        .otherwise("ok")
    )
    return (
        lookup(
            lookup(installed, account_means, ["user_id", "type"]),
            _average_lifetime_by_type(inventory),
            ["type"],
        )
        .selectExpr(
            "component_id",
            "user_id",
            "type",
            "km",
            "coalesce(own_km, type_km) AS expected_km",
            "IF(own_km IS NOT NULL, 'account', IF(type_km IS NOT NULL, 'type', 'none')) AS basis",
            "km / coalesce(own_km, type_km) AS wear",
        )
        .withColumn("state", state)
    )


def allocate_spares(inventory: DataFrame) -> DataFrame:
    """Assign the least used spares to the most worn due components, per account and type."""
    keys = ["user_id", "type"]
    due = assess_wear(inventory).filter("state IN ('overdue', 'soon')")
    due = due.selectExpr(*keys, "component_id", "km", "true AS is_need")
    spares = inventory.filter(is_spare()).fillna({"km": 0})
    spares = spares.selectExpr(*keys, "component_id", "km", "false AS is_need")
    ranked = with_running_aggregates(
        due.unionByName(spares).dropna(subset=keys),
        [*keys, "is_need"],
        [F.expr("IF(is_need, -km, km)"), "component_id"],
        {"priority": running_row_number()},
    )
    ranked_spares = ranked.filter("NOT is_need").selectExpr(
        *keys, "priority", "component_id AS spare_id", "km AS spare_km"
    )
    return (
        ranked.filter("is_need")
        .join(ranked_spares, [*keys, "priority"], "left")
        .selectExpr(
            "component_id", *ranked_spares.columns, "spare_id IS NULL AS must_buy"
        )
    )


def forecast_wear(
    inventory: DataFrame, observations: DataFrame, min_observations: int = 3
) -> DataFrame:
    """Forecast `days_left` per installed component from a least-squares fit of km over time."""
    km = F.col("distance") / METRES_PER_KM
    day = F.unix_micros("taken_at") / MICROS_PER_DAY
    slope = F.regr_slope(km, day)
    trends = (
        observations.filter(is_installed() & F.isnotnull("distance"))
        .groupBy("component_id")
        .agg(
            F.when(slope >= MIN_KM_PER_DAY, slope).alias("pace"),
            F.count("*").alias("sightings"),
        )
        .filter(F.col("sightings") >= min_observations)
    )
    installed = inventory.filter(is_installed() & F.isnotnull("km")).join(
        trends, "component_id"
    )
    return lookup(installed, _average_lifetime_by_type(inventory), ["type"]).selectExpr(
        "component_id",
        "type",
        "km",
        "coalesce(pace, 0) AS km_per_day",
        "type_km AS expected_km",
        "(type_km - least(km, type_km)) / pace AS days_left",
    )


def compute_retirement_gaps(components: DataFrame, window_size: int = 3) -> DataFrame:
    """Return each dated retirement with the gap since the previous one for its bike and type."""
    keys = ["bike_id", "type"]
    ordered = with_running_aggregates(
        components.select(
            "id", *keys, parse_timestamp("retired_at").alias("retired_time")
        ).dropna(),
        keys,
        ["retired_time", "id"],
        {
            "sequence_no": running_row_number(),
            "before": previous_row("id", "retired_time"),
        },
    )
    # The rolling mean of consecutive gaps is their total span divided by the number of gaps.
    span_starts = ordered.selectExpr(
        *keys, "sequence_no AS from_no", "retired_time AS from_time"
    )
    spans = ordered.withColumn(
        "from_no", F.greatest(F.col("sequence_no") - window_size, F.lit(1))
    )
    span_days = days_between("from_time", "retired_time")
    return spans.join(span_starts, [*keys, "from_no"]).select(
        F.col("id").alias("component_id"),
        *keys,
        "sequence_no",
        "retired_time",
        F.col("before.id").alias("previous_id"),
        days_between("before.retired_time", "retired_time").alias("gap_days"),
        F.try_divide(span_days, F.expr("sequence_no - from_no")).alias("mean_gap_days"),
    )


def _build_basket_block_pairs(items: DataFrame, types_per_block: int) -> DataFrame:
    """Split each multi-type basket into blocks and pair them as `types_a` and `types_b`."""
    basket_sizes = items.groupBy("basket").count().filter("count > 1")
    basket_sizes = basket_sizes.select(
        "basket", F.ceil(F.col("count") / types_per_block).alias("blocks")
    )
    blocks = (
        lookup(items, basket_sizes, ["basket"], "inner")
        .groupBy("basket", "blocks", F.expr("pmod(xxhash64(type), blocks) AS block"))
        .agg(F.sort_array(F.collect_list("type")).alias("types"))
        .selectExpr("basket", "block", "explode(sequence(0, blocks - 1))", "types")
    )
    left_blocks = blocks.toDF("basket", "block_a", "block_b", "types_a")
    right_blocks = blocks.toDF("basket", "block_b", "block_a", "types_b")
    return left_blocks.join(right_blocks, ["basket", "block_a", "block_b"])


def compute_retirement_associations(
    components: DataFrame, min_baskets: int = 2, types_per_block: int = 256
) -> DataFrame:
    """Compute confidence and lift between types, with one basket per account and retirement day.

    Before pairing, components are reduced to distinct types, types below the minimum support are
    pruned, and identical baskets are aggregated. The number of exploded pairs therefore depends on
    the frequent types rather than on account size. Large baskets are distributed across tasks in
    blocks of about `types_per_block` types, which does not affect the result.
    """
    retired = components.filter(is_retired()).withColumn(
        "day", utc_date("retired_time")
    )
    items = retired.select("user_id", "day", "type").dropna().distinct()
    items = materialize(
        items.select(F.struct("user_id", "day").alias("basket"), "type")
    )
    total_baskets = items.agg(F.count_distinct("basket")).scalar()
    frequent_types = items.groupBy("type").count().filter(F.col("count") >= min_baskets)
    pair_counts = (
        _build_basket_block_pairs(
            lookup(items, frequent_types, ["type"], "semi"), types_per_block
        )
        .groupBy("types_a", "types_b")
        .count()
        .withColumn("type_a", F.explode("types_a"))
        .withColumn("type_b", F.expr("explode(array_remove(types_b, type_a))"))
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    for side in ("a", "b"):
        type_support = frequent_types.selectExpr(
            f"type AS type_{side}", f"count AS with_{side}"
        )
        pair_counts = lookup(pair_counts, type_support, [f"type_{side}"])
    return (
        pair_counts.withColumn("confidence", F.col("baskets") / F.col("with_a"))
        .withColumn("lift", F.col("confidence") / (F.col("with_b") / total_baskets))
        .drop("with_a", "with_b")
    )


def replacement_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report installed component wear against the account's (or else the global) mean by type."""
    return assess_wear(
        materialize_inventory(read_table(spark, data_dir, "component_list"))
    )


def spare_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spare assigned to each due component, or whether one must be bought."""
    return allocate_spares(
        materialize_inventory(read_table(spark, data_dir, "component_list"))
    )


def wear_out_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days until each installed component reaches its type's mean km at its usage rate."""
    inventory = materialize_inventory(read_table(spark, data_dir, "component_list"))
    return forecast_wear(
        inventory,
        get_component_observations(read_table(spark, data_dir, "list_backups")),
    )


def replacement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the elapsed time between retirements per bike and type, and its rolling mean."""
    return compute_retirement_gaps(build_components(read_snapshot(spark, data_dir)))


def replaced_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report types that owners often retire on the same day, as candidates for service kits."""
    return compute_retirement_associations(
        get_listed_components(read_table(spark, data_dir, "component_list"))
    )
