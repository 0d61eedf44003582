"""Operators on half-open periods [`start_at`, `end_at`). A null `end_at` means open-ended."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.operators.keyed import lookup
from partlife.operators.ordered import (
    preceding_max,
    running_sum,
    with_running_aggregates,
)

_OPEN_END_MICROS = 2**63 - 1


def _end_micros() -> Column:
    return F.coalesce(F.unix_micros("end_at"), F.lit(_OPEN_END_MICROS))


def contains(moment: Column) -> Column:
    """Return a predicate that checks whether the row's period contains the timestamp `moment`."""
    return (F.col("start_at") <= moment) & (F.unix_micros(moment) < _end_micros())


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent periods per key (gaps and islands)."""
    longest_per_start = periods.groupBy(*keys, "start_at").agg(
        F.max(_end_micros()).alias("_end")
    )
    follows_gap = F.coalesce(F.unix_micros("start_at") > F.col("_reached"), F.lit(True))
    numbered = with_running_aggregates(
        longest_per_start,
        keys,
        ["start_at"],
        {"_reached": preceding_max("_end")},
        {"_stretch": running_sum(follows_gap.cast("int"))},
    )
    merged_periods = numbered.groupBy(*keys, "_stretch").agg(
        F.min("start_at").alias("start_at"),
        F.timestamp_micros(F.nullif(F.max("_end"), F.lit(_OPEN_END_MICROS))).alias(
            "end_at"
        ),
    )
    return merged_periods.drop("_stretch")


def find_overlapping_pairs(
    periods: DataFrame, keys: Sequence[str], id_column: str, run_length: int = 10_000
) -> DataFrame:
    """Find all pairs of overlapping periods with the same key.

    Returns the keys plus the other columns of both periods, prefixed `earlier_` and `later_` by
    start time.

    With a key's periods numbered by start time, the later periods that overlap period i are exactly
    i + 1 through the number of starts before its end. One sweep-line pass over start and end events
    gives both bounds, so only overlapping pairs are generated. Matches are exploded in chunks of
    `run_length`, which bounds the row size without dropping any pairs.
    """

    def prefix_columns(prefix: str) -> list[str]:
        return [
            f"{name} AS {prefix}_{name}" for name in periods.columns if name not in keys
        ]

    endpoints = F.array(_end_micros(), F.unix_micros("start_at"))
    events = periods.select("*", F.posexplode(endpoints).alias("_is_start", "_at"))
    # End events sort first on timestamp ties, so adjacent periods are not paired.
    numbered_events = with_running_aggregates(
        events,
        keys,
        ["_at", "_is_start", id_column],
        {"_number": running_sum("_is_start")},
    )
    starts = numbered_events.filter("_is_start = 1")
    ends = numbered_events.filter("_is_start = 0").selectExpr(
        *keys, id_column, "_number AS _last"
    )
    overlaps = (
        lookup(starts, ends, [*keys, id_column], "inner")
        .filter("_last > _number")
        .withColumn(
            "_run", F.expr(f"explode(sequence(_number + 1, _last, {run_length}L))")
        )
        .selectExpr(
            *keys,
            *prefix_columns("earlier"),
            f"explode(sequence(_run, least(_run + {run_length} - 1, _last))) AS _number",
        )
    )
    later_periods = starts.selectExpr(*keys, "_number", *prefix_columns("later"))
    return lookup(overlaps, later_periods, [*keys, "_number"], "inner").drop("_number")
