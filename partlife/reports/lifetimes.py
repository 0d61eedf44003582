"""Reports on component lifetimes, measured as distance at retirement.

`components` is the output of `get_listed_components`, and `lifetimes` is the subset returned by
`filter_worn_out`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlife.functions.documents import parse_object, string_at
from partlife.functions.names import normalize_label, normalize_product_name
from partlife.functions.times import MICROS_PER_DAY, micros_between, utc_date
from partlife.operators.keyed import with_column_once, lookup
from partlife.operators.ordered import (
    running_product,
    running_sum,
    with_running_aggregates,
)
from partlife.operators.quantiles import exact_quantiles
from partlife.plans.histories import get_first_install_times
from partlife.plans.lists import (
    is_retired,
    get_listed_components,
    deduplicate_bikes,
    filter_worn_out,
)
from partlife.plans.summary import retired_km_by_bike, summarize_snapshot
from partlife.service import METRES_PER_KM
from partlife.sources.tables import read_snapshot, read_table
from partlife.storage.scratch import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745


def compute_percentiles_by_type(
    lifetimes: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute the `retired` count and exact lifetime percentiles in km for each type."""
    quantiles = {f"p{percentile}_km": percentile / 100 for percentile in percentiles}
    return exact_quantiles(lifetimes, ["type"], "km", quantiles).withColumnRenamed(
        "n", "retired"
    )


def find_lifetime_outliers(
    lifetimes: DataFrame, min_retired: int = 20, max_score: float = 3.5
) -> DataFrame:
    """Find lifetimes that are unusually short (`early`) or `long` for their type.

    The score is a robust z-score of log distance. It uses the type's exact median and median
    absolute deviation (MAD), so the outliers themselves do not distort it.
    """
    lifetimes = lifetimes.filter("type IS NOT NULL")
    lifetimes = materialize(
        lifetimes.selectExpr("id AS component_id", "type", "km", "ln(km) AS log_km")
    )
    medians = exact_quantiles(lifetimes, ["type"], "log_km", {"centre": 0.5})
    medians = materialize(medians.filter(F.col("n") >= min_retired).drop("n"))
    residual = F.col("log_km") - F.col("centre")
    deviations = lookup(lifetimes, medians, ["type"], "inner").withColumn(
        "deviation", F.abs(residual)
    )
    mad_by_type = exact_quantiles(deviations, ["type"], "deviation", {"spread": 0.5})
    return (
        lookup(lifetimes, medians.join(mad_by_type, "type"), ["type"], "inner")
        .withColumn("score", F.try_divide(_NORMAL_MAD * residual, "spread"))
        .filter(F.abs("score") > max_score)
        .selectExpr(
            "component_id",
            "type",
            "km",
            "score",
            "IF(score < 0, 'early', 'long') AS kind",
        )
    )


def rank_products(
    lifetimes: DataFrame, top_n: int = 10, min_retired: int = 3
) -> DataFrame:
    """Return the `top_n` normalized product names per type, by median distance in whole km."""
    keys = ["type", "product"]
    lifetimes = lifetimes.withColumn("product", normalize_product_name("name")).dropna(
        subset=keys
    )
    lifetimes = materialize(lifetimes.select(*keys, "user_id", "distance"))
    account_counts = lifetimes.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("accounts")
    )
    # Spark applies a window group limit, so each task shuffles at most `top_n` products per type.
    rank_window = Window.partitionBy("type").orderBy(F.desc("median_km"), "product")
    return (
        exact_quantiles(lifetimes, keys, "distance", {"median": 0.5})
        .filter(F.col("n") >= min_retired)
        .withColumn("median_km", F.floor(F.col("median") / METRES_PER_KM))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(account_counts, keys)
        .selectExpr("type", "place", "product", "n AS retired", "accounts", "median_km")
    )


def aggregate_lifetimes_by_bike_model(
    summary: DataFrame, bike_list: DataFrame
) -> DataFrame:
    """Compute mean km at retirement per brand, model and type, and its ratio to the type's mean."""
    profiles = with_column_once(
        deduplicate_bikes(bike_list), "profile", parse_object("strava_bike")
    )
    models = profiles.select(
        F.col("id").alias("bike_id"),
        normalize_label(string_at("profile", "$.brand_name")).alias("brand"),
        normalize_label(string_at("profile", "$.model_name")).alias("model"),
    )
    by_model = materialize(
        lookup(retired_km_by_bike(summary), models, ["bike_id"])
        .groupBy("brand", "model", "type")
        .agg(
            F.sum("retired").alias("retired"),
            F.count("*").alias("bikes"),
            F.sum("km").alias("km"),
        )
    )
    by_type = by_model.groupBy("type").agg(F.expr("sum(km) / sum(retired) AS type_km"))
    return (
        lookup(by_model.filter("brand IS NOT NULL"), by_type, ["type"])
        .selectExpr(
            "*", "km / retired AS mean_km", "km / retired / type_km AS relative_life"
        )
        .drop("km", "type_km")
    )


def kaplan_meier(components: DataFrame, step_km: int = 100) -> DataFrame:
    """Estimate each type's survival probability at every distance step that has a retirement.

    Components that are not retired are right-censored at their current distance, so the curve is
    not biased towards early failures.
    """
    step_counts = (
        components.filter("type IS NOT NULL AND km > 0")
        .groupBy("type", F.ceil(F.col("km") / step_km).alias("step"))
        .agg(F.count("*").alias("leaving"), F.count_if(is_retired()).alias("failures"))
    )
    at_risk = with_running_aggregates(
        step_counts, ["type"], [F.desc("step")], {"at_risk": running_sum("leaving")}
    )
    survival_agg = {"survival": running_product(F.expr("1 - failures / at_risk"))}
    return (
        with_running_aggregates(
            at_risk.filter("failures > 0"), ["type"], ["step"], survival_agg
        )
        .withColumn("step_km", F.try_multiply("step", F.lit(step_km)))
        .select("type", "step_km", "at_risk", "failures", "survival")
    )


def count_retirements_by_cohort(
    components: DataFrame,
    details: DataFrame,
    horizon_days: Sequence[int] = (90, 365, 730),
) -> DataFrame:
    """Count retirements within each horizon, grouped by type and quarter of first installation."""
    lifetime_micros = F.when(
        is_retired(), micros_between("first_install", "retired_time")
    )
    return (
        components.join(get_first_install_times(details), "id")
        .groupBy("type", F.trunc(utc_date("first_install"), "quarter").alias("cohort"))
        .agg(
            F.count("*").alias("components"),
            *(
                F.count_if(lifetime_micros.between(0, days * MICROS_PER_DAY)).alias(
                    f"retired_{days}d"
                )
                for days in horizon_days
            ),
            F.count_if(
                is_retired() & (lifetime_micros.isNull() | (lifetime_micros < 0))
            ).alias("undated"),
            F.count_if(~is_retired()).alias("still_active"),
        )
    )


def _read_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_listed_components(read_table(spark, data_dir, "component_list"))


def lifetime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of distance at retirement for each type."""
    return compute_percentiles_by_type(
        filter_worn_out(_read_components(spark, data_dir))
    )


def lifetime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retired components that failed unusually early or have implausibly long distances."""
    return find_lifetime_outliers(filter_worn_out(_read_components(spark, data_dir)))


def longest_lasting_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products of each type by median distance at retirement."""
    return rank_products(filter_worn_out(_read_components(spark, data_dir)))


def bike_model_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean lifetime of each component type by bike brand and model."""
    snapshot = read_snapshot(spark, data_dir)
    return aggregate_lifetimes_by_bike_model(
        summarize_snapshot(snapshot), snapshot.bike_list
    )


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Kaplan-Meier survival curve of each component type, in steps of 100 km."""
    return kaplan_meier(_read_components(spark, data_dir))


def install_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soon components were retired, grouped by quarter of first installation."""
    details = read_table(spark, data_dir, "component_details")
    return count_retirements_by_cohort(_read_components(spark, data_dir), details)
