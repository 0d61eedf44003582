"""Row numbers, running totals and lagged values for groups of any size.

A window puts all rows of a key into one task. This module range-partitions by key and sort order
instead, which splits a large key across consecutive partitions. Each partition is windowed
independently, and its final state is then carried into the next. Only a key that spans a partition
boundary needs a carry, so there is at most one per partition, regardless of row or key count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName
from partlife.operators.keyed import lookup
from partlife.storage.scratch import materialize_with_metric


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over ordered rows that can be computed across partitions.

    `local` computes it within a partition, `carry_out` turns the last row's local value into the
    partition's final state, `fold` aggregates the states of earlier partitions, and `finish` merges
    that result (null for a key's first partition) with a row's local value.
    """

    local: Callable[[WindowSpec], Column]
    fold: Callable[[Column], Column]
    finish: Callable[[Column, Column], Column]
    carry_out: Callable[[Column], Column] = lambda local: local


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _null_safe_add(carried: Column, local: Column) -> Column:
    return F.coalesce(carried + local, local, carried)


def running_row_number() -> RunningAggregate:
    """Compute the 1-based row number within each key."""
    return RunningAggregate(
        lambda window: F.row_number().over(window).cast("bigint"), F.sum, _null_safe_add
    )


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Compute the cumulative sum of `value`, including the current row."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        F.sum,
        _null_safe_add,
    )


def running_product(value: ColumnOrName) -> RunningAggregate:
    """Compute the cumulative product of `value`, including the current row."""
    return RunningAggregate(
        local=lambda window: F.product(value).over(_cumulative_window(window, 0)),
        fold=F.product,
        finish=lambda carried, local: F.coalesce(carried * local, local, carried),
    )


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Compute the maximum `value` over preceding rows; null for the first row."""
    return RunningAggregate(
        local=lambda window: F.max(value).over(_cumulative_window(window, -1)),
        fold=F.max,
        finish=F.greatest,
        carry_out=lambda local: F.greatest(local, value),
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Get the previous row as a struct of `columns`; null for the first row."""
    return RunningAggregate(
        local=lambda window: F.lag(F.struct(*columns)).over(window),
        fold=partial(F.last, ignorenulls=True),
        finish=lambda carried, local: F.coalesce(local, carried),
        carry_out=lambda _: F.struct(*columns),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *steps: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per key. `order` must be unique within each key.

    Each step maps new column names to aggregates and may reference the columns of earlier steps.
    With no keys, the whole table is treated as one group.
    """
    group_keys = ["_whole", *keys]
    rows = rows.repartitionByRange(*keys, *order).withColumns(
        {"_slice": F.spark_partition_id(), "_whole": F.lit(True)}
    )
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    needs_carry = True
    for step in steps:
        rows = rows.withColumns(
            {name: agg.local(local_window) for name, agg in step.items()}
        )
        if needs_carry:
            # Range boundaries come from a random sample, so materialize before reading twice.
            numbered = rows.withColumn("_row", F.row_number().over(local_window))
            rows, max_partition_id = materialize_with_metric(numbered, F.max("_slice"))
            needs_carry = bool(max_partition_id)
        if needs_carry:
            rows = _carry_across_slices(rows, group_keys, step)
    return rows.drop("_slice", "_whole", "_row")


def _carry_across_slices(
    rows: DataFrame, group_keys: Sequence[str], step: Mapping[str, RunningAggregate]
) -> DataFrame:
    key = F.struct(*group_keys)
    state = F.struct(
        *(agg.carry_out(F.col(name)).alias(name) for name, agg in step.items())
    )
    partitions = rows.groupBy("_slice").agg(
        F.array(F.min(key), F.max(key)).alias("_ends"),
        F.max_by(state, F.struct(*group_keys, "_row")).alias("_passed_on"),
    )
    # Two rows per partition: its first key (side 0) receives a carry, and its last key emits one.
    boundaries = partitions.select(
        "_slice", "_passed_on", F.posexplode("_ends").alias("_side", "_key")
    )
    preceding_window = _cumulative_window(
        Window.partitionBy("_key").orderBy("_slice", "_side"), -1
    )
    carry_out = F.when(F.col("_side") == 1, F.col("_passed_on"))
    carry_in = F.struct(
        *(
            agg.fold(carry_out[name]).over(preceding_window).alias(name)
            for name, agg in step.items()
        )
    )
    carries = boundaries.select(
        "_slice", "_side", "_key.*", carry_in.alias("_carried")
    ).filter("_side = 0")
    # One row per shuffle partition, so the broadcast does not grow with the data.
    joined = lookup(rows, F.broadcast(carries.drop("_side")), ["_slice", *group_keys])
    return joined.withColumns(
        {
            name: agg.finish(F.col("_carried")[name], F.col(name))
            for name, agg in step.items()
        }
    ).drop("_carried")
