"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.names import normalize_product_name
from partlife.functions.times import parse_timestamp, utc_date, utc_month
from partlife.operators.keyed import with_column_once
from partlife.plans.histories import explode_history_entries
from partlife.plans.lists import get_listed_components, filter_worn_out
from partlife.sources.tables import read_table

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of size M has a max error of 3.5 / M of its row count: about 0.04% here.
_MAX_TRACKED_NAMES = 8192
# Names are hash-partitioned across this many sketches, which are merged in parallel.
_NUM_NAME_SKETCHES = 64


def sketch_quantiles(
    lifetimes: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate km percentiles of worn-out components by type and year (null for all years)."""
    quantiles = [p / 100 for p in percentiles]
    years = F.array(F.year(utc_date("retired_time")), F.lit(None))
    return (
        lifetimes.dropna(subset=["type", "retired_time"])
        .withColumn("retired_year", F.explode(years))
        .groupBy("type", "retired_year")
        .agg(
            F.count("*").alias("retired"),
            F.percentile_approx("km", quantiles, _QUANTILE_ACCURACY).alias("found"),
        )
        .withColumns({f"p{p}_km": F.get("found", i) for i, p in enumerate(percentiles)})
        .drop("found")
    )


def sketch_active_counts(details: DataFrame) -> DataFrame:
    """Count history entries and estimate distinct accounts and components per month.

    Trailing 12-month estimates merge the monthly sketches, so the histories are scanned once.
    """
    id_cols = {"accounts": "user_id", "components": "component_id"}
    entries = explode_history_entries(details, *id_cols.values(), "added_at")
    # Hash the ids because the HLL sketch ignores empty strings.
    hashes = {
        name: F.when(F.isnotnull(col), F.xxhash64(col)) for name, col in id_cols.items()
    }
    sketches = (
        F.hll_sketch_agg(hashes[name], _HLL_LG_CONFIG_K).alias(name) for name in id_cols
    )
    monthly_sketches = (
        with_column_once(entries, "own_month", utc_month(parse_timestamp("added_at")))
        .filter("own_month IS NOT NULL")
        .groupBy("own_month")
        .agg(F.count("*").alias("entries"), *sketches)
    )
    is_same_month = F.col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", F.expr("explode(sequence(0, 11))"))
        .groupBy(F.add_months("own_month", "months_later").alias("month"))
        .agg(
            F.max(F.when(is_same_month, F.col("entries"))).alias("entries"),
            *(
                F.max(F.when(is_same_month, F.hll_sketch_estimate(name))).alias(name)
                for name in id_cols
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_12m")
                for name in id_cols
            ),
        )
        .filter("entries IS NOT NULL")
    )


def sketch_frequent_names(
    components: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return normalized names estimated to make up at least `min_share` of rows with a name."""
    products = with_column_once(
        components, "product", normalize_product_name("name")
    ).filter("product IS NOT NULL")
    # At most 1 / min_share names can meet the threshold. Double that so no sketch omits any.
    top_k = int(2 / min_share)
    max_tracked = max(_MAX_TRACKED_NAMES, 6 * top_k)
    return (
        products.groupBy(F.pmod(F.hash("product"), F.lit(_NUM_NAME_SKETCHES)))
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k(product, {top_k}, {max_tracked}) AS top"),
        )
        .agg(
            F.sum("rows").alias("total_rows"),
            F.flatten(F.collect_list("top")).alias("top"),
        )
        .selectExpr("inline(top) AS (product, estimated_rows)", "total_rows")
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )


def approx_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of distance at retirement per type and year, without sorting."""
    return sketch_quantiles(
        filter_worn_out(
            get_listed_components(read_table(spark, data_dir, "component_list"))
        )
    )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts and components with an installation by month and trailing year."""
    return sketch_active_counts(read_table(spark, data_dir, "component_details"))


def frequent_component_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent component names across all accounts, with approximate counts."""
    return sketch_frequent_names(read_table(spark, data_dir, "component_list"))
