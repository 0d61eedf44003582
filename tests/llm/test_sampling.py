"""Test the bounded sampling used to select model training data."""

from pyspark.sql import functions as F

from partlife.llm.frames import bounded_sample, excerpt
from tests.comparing import get_physical_plan, rows_of


def test_stratified_sample_selects_lowest_hashes_and_preserves_small_strata(spark):
    df = spark.range(9000).selectExpr(
        "least(id, 6000) AS draw", "IF(id < 500, NULL, 1) AS row"
    )
    sampled_rows = rows_of(bounded_sample(df, F.xxhash64("draw"), 1000, "row"))
    hashed_df = df.distinct().select(F.shiftrightunsigned(F.xxhash64("draw"), 1), "*")
    large_stratum_rows = [row[1:] for row in rows_of(hashed_df.filter("row = 1"))]
    assert sampled_rows == [(n, None) for n in range(500)] + sorted(
        large_stratum_rows[:1000]
    )


def test_unstratified_sample_avoids_single_partition_ranking(spark):
    df = spark.range(3000)
    sampling_key = F.xxhash64("id")
    sample_df = bounded_sample(df, sampling_key, 700)
    assert "SinglePartition" not in get_physical_plan(sample_df)
    assert rows_of(sample_df) == rows_of(
        df.orderBy(F.shiftrightunsigned(sampling_key, 1)).limit(700)
    )


def test_excerpt_returns_full_text_when_length_is_none(spark):
    excerpts = (excerpt(F.lit("abcdef"), F.lit(1), length) for length in (2, 9, None))
    assert rows_of(spark.range(1).select(*excerpts)) == [("bc", "abcdef", "abcdef")]
