"""Per-component predictions of distance at retirement and first-year retirement risk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.documents import parse_payload
from partlife.functions.times import MICROS_PER_DAY, micros_between, midnight, utc_date
from partlife.functions.usage import extract_measures, riding_style_ratios
from partlife.models.additive import AMOUNT, PROBABILITY, fit_and_predict
from partlife.models.features import build_component_features, assign_split, log_bucket
from partlife.operators.keyed import with_column_once
from partlife.plans.histories import get_first_install_times
from partlife.plans.lists import is_retired, get_listed_components
from partlife.service import METRES_PER_KM
from partlife.sources.tables import read_table

# Components first installed on or after this date have less than a full year of observation.
OBSERVED_BEFORE = date(2024, 7, 1)


def predict_retirement_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each component's distance at retirement, training on retired components.

    The features are type, make, account and elevation gain per km. The distance covered so far is
    deliberately excluded.
    """
    components = get_listed_components(
        read_table(spark, data_dir, "component_list")
    ).filter("km > 0")
    features = build_component_features() | {
        "climb": log_bucket(
            riding_style_ratios(extract_measures("payload"))["climb_per_km"], 4
        ),
        "account": F.col("user_id"),
    }
    examples = with_column_once(components, "payload", parse_payload("usage")).select(
        F.col("id").alias("component_id"),
        assign_split("id", is_retired()).alias("split"),
        F.when(is_retired(), F.col("km")).alias("actual_km"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    label = F.expr("IF(split = 'train', actual_km, NULL)")
    return fit_and_predict(examples, label, list(features), AMOUNT).selectExpr(
        "component_id", "split", "actual_km", "prediction AS predicted_km"
    )


def first_year_retirement_risk(
    spark: SparkSession, data_dir: str, observed_before: date = OBSERVED_BEFORE
) -> DataFrame:
    """Predict the probability that a component is retired within a year of first installation.

    The features use only information available at that installation.
    """
    installed = get_listed_components(
        read_table(spark, data_dir, "component_list")
    ).join(
        get_first_install_times(read_table(spark, data_dir, "component_details")), "id"
    )
    features = build_component_features() | {
        "earlier_km": log_bucket(
            extract_measures("payload")["distance"] / METRES_PER_KM, 1
        ),
        "year": F.year(utc_date("first_install")),
        "account": F.col("user_id"),
    }
    is_observed = F.col("first_install") < midnight(observed_before)
    lifetime_micros = F.when(
        is_retired(), micros_between("first_install", "retired_time")
    )
    retired_within_year = F.coalesce(
        lifetime_micros <= 365 * MICROS_PER_DAY, F.lit(False)
    )
    examples = with_column_once(
        installed, "payload", parse_payload("initial_usage")
    ).select(
        F.col("id").alias("component_id"),
        assign_split("id", is_observed).alias("split"),
        F.when(is_observed, retired_within_year).alias("label"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    label = F.expr("IF(split = 'train', label, NULL)")
    return fit_and_predict(examples, label, list(features), PROBABILITY).selectExpr(
        "component_id", "split", "label", "prediction AS risk"
    )
