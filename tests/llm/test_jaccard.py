"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from partlife.llm import jaccard
from partlife.llm.queries import jaccard_classes
from partlife.llm.queries_sql import JACCARD_CLASSES_SQL
from partlife.llm.shingles import build_ordered_shingle_sets
from tests.comparing import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: list, threshold: float, width: int
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingles(text, width) for text in texts]
    return {
        (m, n): len(a & b) / len(a | b)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }


def brute_force_clusters(
    texts: list, threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    labels = list(range(len(texts)))
    for left_id, right_id in brute_force_similar_pairs(texts, threshold, width):
        low, high = sorted((labels[left_id], labels[right_id]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles(text, width)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def generate_near_duplicates(count: int) -> list[str]:
    """Generate texts by randomly editing earlier ones, to cover the full range of similarities."""
    rng = random.Random(count)
    texts = [
        generate_text(rng.choice([2, 6, 12, 30, 60]), seed).split()
        for seed in range(12)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randrange(2)] = rng.choice(texts)[: rng.randrange(4)]
        texts.append(words)
    return [rng.choice([" ", "\n", "  "]).join(words) for words in texts]


@pytest.mark.parametrize("threshold, width", [(0.75, 5), (0.9, 2)])
def test_clusters_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, threshold, width
):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 4)
    texts = generate_near_duplicates(600)
    clusters_df = jaccard.similarity_classes(
        create_documents_df(spark, texts), threshold, width
    )
    assert rows_of(clusters_df) == brute_force_clusters(texts, threshold, width)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicates(400)
    pairs_df, members_df = jaccard.similar_pairs(
        create_documents_df(spark, texts), threshold=0.6, width=3
    )
    canonical_ids = [texts.index(text) for text in texts]
    assert rows_of(members_df) == list(enumerate(canonical_ids))
    assert rows_of(pairs_df) == [
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(texts, 0.6, 3).items()
        if set(pair) <= set(canonical_ids)
    ]


def test_threshold_boundary_case_folding_and_short_texts(spark):
    texts = ["a b c d e f g", "A b c d e f g h", "b c d e f g h i j"]
    texts += ["Hi É", "hi  É", "hi é", "", ""]
    rows = rows_of(jaccard.similarity_classes(create_documents_df(spark, texts)))
    assert [row[1:] for row in rows] == [
        (3, 0),
        (4, 0),
        (5, 2),
        (1, 3),
        (1, 3),
        (1, 5),
        (0, 6),
        (0, 7),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = brute_force_clusters(list(EDGE_CASE_TEXTS))
    assert (
        rows_of(jaccard.similarity_classes(odd_documents)) == expected + expected[-1:]
    )
    assert rows_of(jaccard.drop_near_duplicates(odd_documents)) == rows_of(
        odd_documents.distinct()
    )
    assert jaccard.similarity_classes(no_documents).collect() == []


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(60, seed) for seed in range(4))
    expected = [(None, a), (1, b), (1, c), (3, d), (5, None), (6, ""), (7, "")]
    duplicates = [
        (None, a),
        (None, b),
        (2, f"{c} more"),
        (None, f"{d} more"),
        (3, d),
        (6, ""),
    ]
    documents_df = spark.createDataFrame(
        duplicates + expected, "doc_id long, text string"
    )
    deduplicated_df = jaccard.drop_near_duplicates(
        documents_df.withColumn("name", F.lit("clash"))
    )
    assert deduplicated_df.columns == ["doc_id", "text", "name"]
    assert Counter(rows_of(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_large_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    words = generate_text(100).split()
    original_verify = jaccard._verified
    pair_counts = []
    texts = [
        " ".join([*words[: n % 100], f"edit{n}", *words[n % 100 :]])
        for n in range(3000)
    ]

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    clusters_df = jaccard.similarity_classes(create_documents_df(spark, texts))
    assert rows_of(clusters_df.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 3 * len(texts)


@pytest.mark.parametrize("partners", [2, 4])
def test_multi_level_bucketing_matches_single_level_ordering(
    spark, settings, monkeypatch, partners
):
    settings({"spark.sql.shuffle.partitions": 7})
    texts_df = create_documents_df(spark, [*generate_near_duplicates(300), ""])
    texts_df = texts_df.selectExpr("unhex(md5(text)) AS digest", "text")

    def collect_shingle_sets() -> list[tuple]:
        return sorted(
            build_ordered_shingle_sets(texts_df, 0, 5, Fraction(3, 4)).collect()
        )

    expected = collect_shingle_sets()
    monkeypatch.setattr("partlife.llm.shingles._MOST_PARTNERS", partners)
    assert collect_shingle_sets() == expected and any(row.shared for row in expected)


def test_sample_matches_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(JACCARD_CLASSES_SQL).fetchall())
    assert rows_of(jaccard_classes(spark, sample_dir)) == expected
