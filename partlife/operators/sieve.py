"""Bloom filters for pre-filtering rows by key before a shuffle.

A filter is stored as rows of 64-bit words. Its size is bounded regardless of the number of keys, so
it can be broadcast when the keys cannot. It has no false negatives, and its false positive rate
grows as it fills: about 5% at five million keys. Null is treated like any other key value. Hashes
depend on the data type, so key types must match between the build and probe sides.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 2**19
# Offsets of the three bit indices within a key's hash. The lowest bits select the word.
_BIT_OFFSETS = (40, 46, 52)


def build_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys in `rows`."""
    return _words(rows, F.xxhash64(*keys))


def build_duplicate_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the duplicate keys in `rows`. Only key hashes are shuffled."""
    counts = rows.groupBy(F.xxhash64(*keys).alias("hash")).count()
    return _words(counts.filter("count > 1"), F.col("hash"))


def apply_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key matches the Bloom filter, including false positives."""
    return rows.join(F.broadcast(bloom_filter), _might_contain(keys), "semi")


def stopped(rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows rejected by the Bloom filter, the complement of `apply_bloom_filter`."""
    return rows.join(F.broadcast(bloom_filter), _might_contain(keys), "anti")


def flag_bloom_matches(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key matches the Bloom filter."""
    joined = rows.join(F.broadcast(bloom_filter), _might_contain(keys), "left")
    return joined.withColumn(name, F.isnotnull("_word")).drop(*bloom_filter.columns)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-filter `rows` with a Bloom filter built from `keys_df`. False positives may remain."""
    return apply_bloom_filter(rows, build_bloom_filter(keys_df, keys), keys)


def _words(rows: DataFrame, key_hash: Column) -> DataFrame:
    by_word = rows.groupBy(F.pmod(key_hash, F.lit(_WORDS)).alias("_word"))
    return by_word.agg(F.bit_or(_bits(key_hash)).alias("_bits"))


def _might_contain(keys: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*keys)
    missing_bits = _bits(key_hash).bitwiseAND(F.bitwise_not("_bits"))
    return (F.pmod(key_hash, F.lit(_WORDS)) == F.col("_word")) & (missing_bits == 0)


def _bits(key_hash: Column) -> Column:
    indices = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    masks = (F.call_function("shiftleft", F.expr("1L"), index) for index in indices)
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
