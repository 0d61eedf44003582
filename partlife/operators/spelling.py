"""Frequency-based spelling correction without pairwise comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.operators.keyed import lookup

# Shorter variants would produce false matches between unrelated words.
_MIN_VARIANT_LENGTH = 3


def find_spelling_corrections(
    text_counts: DataFrame, min_ratio: float = 5.0
) -> DataFrame:
    """Return (`text`, `correction`) for likely typos, given each distinct `text` and its `uses`.

    A text is corrected to one that differs by a missing, extra, wrong or misplaced character and is
    at least `min_ratio` times as frequent. Candidates are found by symmetric deletion: removing at
    most one character from each text makes them equal. Only the most frequent text is kept per
    variant, so a variant shared by many texts needs an aggregation rather than a pairwise join.
    """
    variant_expr = "overlay(text, '', dropped, 1)"
    variants = (
        text_counts.selectExpr(
            "text", "uses", "explode(sequence(1, length(text) + 1)) AS dropped"
        )
        .filter(f"length({variant_expr}) >= {_MIN_VARIANT_LENGTH}")
        .selectExpr("text", "uses", f"xxhash64({variant_expr}) AS variant")
    )
    most_frequent = (
        variants.filter(F.col("uses") >= min_ratio)
        .groupBy("variant")
        .agg(F.max(F.struct("uses", "text")).alias("best"))
    )
    is_anagram = "sort_array(split(text, '')) = sort_array(split(best.text, ''))"
    return (
        lookup(variants, most_frequent, ["variant"], "inner")
        .filter(F.col("best.uses") >= min_ratio * F.col("uses"))
        .filter(f"levenshtein(text, best.text, 1) = 1 OR {is_anagram}")
        .groupBy("text")
        .agg(F.max("best")["text"].alias("correction"))
    )
