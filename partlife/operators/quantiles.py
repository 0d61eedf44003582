"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.operators.keyed import lookup
from partlife.operators.ordered import running_sum, with_running_aggregates


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with its non-null count `n` and one column per quantile.

    Quantile p is the value at position p * (n - 1) of the sorted values, with linear
    interpolation. Spark's built-in `percentile` holds all of a group's values in one task's memory;
    this ranks them across tasks and then selects only the required positions.
    """
    value_counts = (
        rows.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    ranked = with_running_aggregates(
        value_counts, keys, [value_col], {"_through": running_sum("_copies")}
    )
    group_sizes = ranked.groupBy(*keys).agg(F.sum("_copies").alias("n"))

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, F.col(value_col)))

    def compute_quantile(probability: float) -> Column:
        position = (F.col("n") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    return (
        lookup(ranked, group_sizes, keys, "inner")
        .groupBy(*keys, "n")
        .agg(
            *(
                compute_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            )
        )
    )
