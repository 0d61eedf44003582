"""Key-based deduplication, joins and diffs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName
from partlife.operators.sieve import (
    apply_bloom_filter,
    build_bloom_filter,
    build_duplicate_bloom_filter,
    stopped,
)
from partlife.storage.scratch import materialize, materialize_with_metric

_MOST_BROADCAST_BYTES = 2**22


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, that is evaluated only once per row.

    Catalyst inlines a plain projection into every filter that it pushes down. It cannot push a
    filter through the generator used here, so downstream filters and columns reuse the value.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark plans this as a group limit on both sides of the shuffle, so each task sends at most one
    row per key, regardless of the number of duplicates.
    """
    ranked = rows.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter("_rank = 1").drop("_rank")


def without_repeats(
    rows: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Deduplicate like `first_per_key`, using a Bloom filter to avoid shuffling unique rows.

    Use this when most keys are unique. `rows` is read three times, so it should be cheap to compute.
    """
    bloom_filter, word_count = materialize_with_metric(
        build_duplicate_bloom_filter(rows, keys), F.count("*")
    )
    if not word_count:
        return rows
    deduplicated = first_per_key(
        apply_bloom_filter(rows, bloom_filter, keys), keys, *order
    )
    return stopped(rows, bloom_filter, keys).unionByName(deduplicated)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table on shared key columns, using null-safe equality.

    Use this wherever a join key may be skewed. Adaptive execution can split a skewed join only if
    both sides are shuffled for it, and a table that was just grouped by the join key would not be.
    Null-safe equality hashes differently from the grouping, which keeps the join splittable.
    Spark still broadcasts `lookup_df` if it is small enough.

    Consecutive lookups on the same keys would share one shuffle; join their lookup tables first.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `lookup`, using a Bloom filter so that nearly all unmatched rows skip the shuffle.

    Use this when few rows match. `lookup_df` is read twice, as is `rows` in a left or anti join.
    """
    bloom_filter = build_bloom_filter(lookup_df, keys)
    joined = lookup(apply_bloom_filter(rows, bloom_filter, keys), lookup_df, keys, how)
    return (
        joined
        if how in ("inner", "semi")
        else union_all([joined, stopped(rows, bloom_filter, keys)])
    )


def flag_duplicates(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add `is_repeat`: whether an earlier row has the same non-null key. `order` must be unique.

    Duplicate keys are materialized first. They are usually few enough to broadcast, which avoids
    shuffling full rows.
    """
    duplicate_keys = materialize(
        rows.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.min(order).alias("_first"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    is_duplicate = (F.col(order) != F.col("_first")).eqNullSafe(True)
    flagged = lookup(rows, duplicate_keys, [key]).withColumn("is_repeat", is_duplicate)
    return flagged.drop("_first", "_copies")


def keep_last_per_key(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the last row. `order` must be unique.

    Optimized for large rows with few duplicates: only the key and order columns are shuffled. If
    the duplicate keys are too large to broadcast, their full rows are shuffled as well.
    """
    sort_key = F.struct(*order)
    duplicate_keys, size_bytes = materialize_with_metric(
        rows.groupBy(F.struct(*keys).alias("_key"))
        .agg(F.max(sort_key).alias("_last"), F.count("*").alias("_copies"))
        .filter("_copies > 1"),
        F.sum(F.octet_length(F.to_json(F.struct("_key", "_last")))),
    )
    if not size_bytes:
        return rows
    is_superseded = (F.struct(*keys) == F.col("_key")) & (sort_key < F.col("_last"))
    if size_bytes <= _MOST_BROADCAST_BYTES:
        return rows.join(F.broadcast(duplicate_keys), is_superseded, "anti")
    bloom_filter = build_bloom_filter(duplicate_keys.select("_key.*"), keys)
    deduplicated = apply_bloom_filter(rows, bloom_filter, keys).join(
        duplicate_keys, is_superseded, "anti"
    )
    return stopped(rows, bloom_filter, keys).unionByName(deduplicated)


def diff_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row-level changes between two versions of a table with one row per key.

    The result has the keys, the full rows as structs `before` and `after`, and `change`: insert,
    update or delete. Key and value comparisons are null-safe. Column order must match.
    """
    row = F.struct("*")
    key = F.struct(*keys).alias("_key")
    joined = before.select(key, row.alias("before")).join(
        after.select(key, row.alias("after")), "_key", "full"
    )
    change_type = F.when(F.isnull("before"), "insert").when(F.isnull("after"), "delete")
    return joined.filter("NOT before <=> after").select(
        "_key.*", change_type.otherwise("update").alias("change"), "before", "after"
    )
