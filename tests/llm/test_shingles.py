"""Test how the shingle sets of a corpus are partitioned."""

from fractions import Fraction

from pyspark.sql import functions as F

from partlife.llm import shingles
from tests.llm.corpus import create_documents_df


def test_partition_count_scales_with_corpus_size_beyond_session_default(spark):
    documents_df = create_documents_df(
        spark, [f"a b c d e f g h {n}" for n in range(300)]
    )
    texts_df = documents_df.select(F.unhex(F.md5("text")).alias("digest"), "text")
    simulated_bytes = 12 * shingles._BLOCKS_PER_TASK * shingles._BLOCK_BYTES
    shingle_sets_df = shingles.build_ordered_shingle_sets(
        texts_df, simulated_bytes, 5, Fraction(3, 4)
    )
    rows = shingle_sets_df.select(
        "size", F.size("shared"), F.spark_partition_id()
    ).collect()
    assert [row[:2] for row in rows] == [(5, 4)] * 300
    assert len({row[2] for row in rows}) == 12
