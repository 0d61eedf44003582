"""Weibull lifetime distributions per component type."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.operators.keyed import lookup
from partlife.plans.lists import is_retired, get_listed_components
from partlife.sources.tables import read_table
from partlife.storage.scratch import materialize, materialize_with_metric

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-10.
_CONVERGENCE_TOLERANCE = 1e-5


def fit_weibull(lifetimes: DataFrame, min_failures: int = 20) -> DataFrame:
    """Fit maximum-likelihood Weibull distributions to rows of `type`, positive `km` and `failed`.

    With x = ln km and spread = 1 / shape, the likelihood peaks where the mean of x weighted by
    exp(x / spread) exceeds the failures' unweighted mean by exactly the spread. Each pass over the
    data takes one Newton step for all types at once, falling back to bisection if the step leaves
    the bracket around the root. x is shifted by the type's maximum so the weights cannot overflow.
    """
    lifetimes = materialize(lifetimes.selectExpr("type", "ln(km) AS x", "failed"))
    failure_log_km = F.expr("IF(failed, x, NULL)")
    fits = (
        lifetimes.groupBy("type")
        .agg(
            F.count(failure_log_km).alias("failures"),
            F.count_if(~F.col("failed")).alias("censored"),
            F.max("x").alias("top"),
            (F.avg(failure_log_km) - F.max("x")).alias("failure_mean"),
            # Start from the method-of-moments estimate, which ignores censoring.
            (F.stddev_pop(failure_log_km) * math.sqrt(6) / math.pi).alias("spread"),
        )
        .filter(f"failures >= {min_failures} AND spread > 0 AND failure_mean < 0")
        .selectExpr("*", "0D AS low", "-failure_mean AS high")
    )
    unconverged = True
    while unconverged:
        fits, unconverged = materialize_with_metric(
            _newton_step(lifetimes, fits), F.count_if("unsettled")
        )
        fits = fits.drop("unsettled")

    scale = "exp(top + spread * ln(weight / failures))"
    return _weighted_moments(lifetimes, fits).selectExpr(
        "type",
        "failures",
        "censored",
        "1 / spread AS shape",
        f"{scale} AS scale_km",
        f"{scale} * power(-ln(0.9D), spread) AS b10_km",
    )


def _weighted_moments(lifetimes: DataFrame, fits: DataFrame) -> DataFrame:
    x = F.expr("x - top")
    weight = F.exp(x / F.col("spread"))
    return (
        lookup(lifetimes, fits, ["type"], "inner")
        .groupBy(*fits.columns)
        .agg(
            F.sum(weight).alias("weight"),
            (F.sum(weight * x) / F.sum(weight)).alias("mean"),
            (F.sum(weight * x * x) / F.sum(weight)).alias("mean_square"),
        )
    )


def _newton_step(lifetimes: DataFrame, fits: DataFrame) -> DataFrame:
    step = "(mean - failure_mean - spread) / (1 + (mean_square - mean * mean) / (spread * spread))"
    bracket = {
        "low": "IF(step > 0, spread, low)",
        "high": "IF(step < 0, least(spread, high), high)",
    }
    return (
        _weighted_moments(lifetimes, fits)
        .withColumn("step", F.expr(step))
        .withColumns({name: F.expr(bound) for name, bound in bracket.items()})
        .withColumn(
            "unsettled",
            F.expr(
                f"abs(step) > {_CONVERGENCE_TOLERANCE} * spread AND high - low > 1e-12 * high"
            ),
        )
        .withColumn(
            "spread",
            F.expr(
                "IF(NOT unsettled OR (spread + step > low AND spread + step < high),"
                " spread + step, (low + high) / 2)"
            ),
        )
        .select(*fits.columns, "unsettled")
    )


def weibull_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each type's Weibull shape, scale and `b10_km`, the distance by which 10% fail.

    Components that are not retired are treated as right-censored at their current distance.
    """
    components = get_listed_components(read_table(spark, data_dir, "component_list"))
    return fit_weibull(
        components.filter("type IS NOT NULL AND km > 0").withColumn(
            "failed", is_retired()
        )
    )
