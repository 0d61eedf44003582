"""Compare exact and approximate vector search with a brute-force baseline."""

import math
from functools import partial

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from partlife.llm import approximate_search, exact_search, vector_pages
from partlife.llm.queries import approximate_neighbours, exact_top_products
from partlife.llm.queries_sql import TOP_PRODUCTS_SQL
from partlife.llm.vector_pages import VectorIndex
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpus import read_sample_column

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def create_vectors_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def brute_force_knn(
    matrix: np.ndarray, query_stride: int, k: int, metric: str
) -> list[tuple]:
    results = []
    for query_id in range(0, len(matrix), query_stride):
        inner_products = matrix @ matrix[query_id]
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        scores = distances if metric == "euclidean" else inner_products
        ranked_ids = np.argsort(
            distances if metric == "euclidean" else -inner_products, kind="stable"
        )
        top_k_ids = ranked_ids[ranked_ids != query_id][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return results


@pytest.fixture(scope="module")
def odd_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0]),
        (2, [0.0, 0.0]),
        (3, [4.0, 4.0]),
        (3, [4.0, 4.0]),
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    conflicting_columns = {
        name: F.lit("clash") for name in ("page", "arrays", "rank", "score", "query_id")
    }
    return spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(conflicting_columns)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_exact_search_handles_multiple_pages_and_ties(spark, metric):
    matrix = np.random.default_rng(0).integers(-2, 3, (900, 5)).astype(float)
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, matrix)
    index = exact_search.build_index(vectors_df, bits=1, page_values=100)
    result_df = exact_search.search(
        index, vectors_df.filter("vec_id % 10 = 0"), 7, metric
    )
    assert rows_of(result_df) == brute_force_knn(matrix, 10, 7, metric)


def test_handles_queries_spanning_multiple_blocks_and_pages(spark, monkeypatch):
    monkeypatch.setattr(
        vector_pages, "paginate", partial(vector_pages.paginate, page_values=40)
    )
    matrix = np.random.default_rng(1).integers(-9, 10, (200, 4)).astype(float)
    vectors_df = create_vectors_df(spark, matrix)
    result_df = exact_search.search(exact_search.build_index(vectors_df), vectors_df, 3)
    assert rows_of(result_df) == brute_force_knn(matrix, 1, 3, "inner_product")


@pytest.mark.parametrize("largest", [127, 30_000, 10**9])
def test_inner_products_do_not_overflow_storage_dtype(spark, largest):
    matrix = np.random.default_rng(2).integers(-largest, largest, (60, 4))
    matrix[::2] %= 100
    rows = list(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    result_df = exact_search.search(exact_search.build_index(vectors_df), vectors_df, 3)
    assert rows_of(result_df) == brute_force_knn(matrix, 1, 3, "inner_product")


def test_preserves_double_precision_when_required(spark):
    vectors_df = create_vectors_df(spark, np.array([[1.0], [1 + 2**-40], [1 + 2**-41]]))
    index = approximate_search.build_index(vectors_df)
    result_df = approximate_search.search(index, vectors_df.filter("vec_id = 0"), 2)
    assert rows_of(result_df) == [(0, 1, 2, 2**-41), (0, 2, 1, 2**-40)]


def test_quantization_bounds_hold_for_all_inner_products_and_prune_most_vectors():
    matrix = np.random.default_rng(0).normal(size=(5000, 64))
    compute_bounds = exact_search.negated_product_bounds(
        exact_search.approximate(matrix, bits=6)
    )
    (lower, upper), exact_scores = compute_bounds(matrix[:20]), -matrix[:20] @ matrix.T
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    assert (lower <= np.sort(exact_scores)[:, [5]]).mean() < 0.02


def test_error_bounds_hold_with_high_probability_and_prune_most_vectors():
    matrix = np.random.default_rng(0).normal(size=(5000, 64))
    page = approximate_search.one_bit_codes(matrix, seed=0)
    lower, upper = approximate_search.distance_bounds(page, deviations=2.5)(matrix[:20])
    exact_distances = np.linalg.norm(matrix[:20, None] - matrix, axis=2)
    assert page["codes"].nbytes == 5000 * 16
    assert ((lower <= exact_distances) & (exact_distances <= upper)).mean() > 0.98
    assert (lower <= np.sort(exact_distances)[:, [10]]).mean() < 0.1


def test_top_inner_products_match_sql_on_sample_data(spark, large_sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(TOP_PRODUCTS_SQL).fetchall())
    assert rows_of(exact_top_products(spark, large_sample_dir)) == expected


def test_approximate_search_recall_on_sample_data(spark, large_sample_dir):
    embeddings = read_sample_column(large_sample_dir, "embedding", "embeddings")
    matrix = np.array([embeddings[vec_id] for vec_id in range(len(embeddings))])
    actual = approximate_neighbours(spark, large_sample_dir).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(matrix, 100, 10, "euclidean")
    }
    assert len(actual) == len(expected)
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.97 * len(
        expected
    )
    for row in actual:
        distance = math.dist(matrix[row.query_id], matrix[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)


def test_saved_index_breaks_duplicate_vector_ties_by_id(spark, tmp_path):
    vectors_df = create_vectors_df(spark, np.full((300, 3), 0.1))
    approximate_search.build_index(vectors_df, page_values=60).save(str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    result_df = approximate_search.search(index, vectors_df.filter("vec_id = 1"), 3)
    assert rows_of(result_df) == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]


def test_handles_edge_case_vectors(odd_vectors):
    queries_df = odd_vectors.filter("vec_id NOT IN (1, 2, 3)")
    exact_df = exact_search.search(exact_search.build_index(odd_vectors), queries_df, 9)
    assert rows_of(exact_df) == [(0, 1, 3, 4.0), (0, 2, 1, 1.0), (0, 3, 2, 0.0)]
    approximate_df = approximate_search.search(
        approximate_search.build_index(odd_vectors), queries_df, 9
    )
    assert rows_of(approximate_df) == [(0, 1, 1, 0.0), (0, 2, 3, 5.0)]


@pytest.mark.parametrize("method", [exact_search, approximate_search])
def test_handles_empty_tables(odd_vectors, method):
    empty_df = odd_vectors.limit(0)
    assert method.search(method.build_index(empty_df), odd_vectors, 3).collect() == []
    assert method.search(method.build_index(odd_vectors), empty_df, 3).collect() == []


def test_integer_inner_product_overflow_raises(spark):
    rows = [(0, [2**32]), (1, [2**31])]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    with pytest.raises(Exception, match="exceeds 62 bits"):
        exact_search.search(
            exact_search.build_index(vectors_df), vectors_df, k=1
        ).collect()


@pytest.mark.parametrize(
    ("method", "bounds_of", "most_read"),
    [
        (exact_search, exact_search.euclidean_bounds, 0.02),
        (
            approximate_search,
            partial(approximate_search.distance_bounds, deviations=2.5),
            0.05,
        ),
    ],
)
def test_scan_reads_only_codes_and_reranking_reads_few_vectors(
    spark, method, bounds_of, most_read
):
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.normal(size=(1000, 32)), 4, axis=0)
    matrix += rng.normal(0, 0.05, matrix.shape)
    vectors_df = create_vectors_df(spark, matrix)
    index = method.build_index(vectors_df, page_values=3200)
    queries_df = vectors_df.filter("vec_id % 400 = 0")
    vectors_read = spark.sparkContext.accumulator(0)

    scanned_df = vector_pages.scan_codes(index, queries_df, 3, bounds_of)
    assert "ReadSchema: struct<page:int,codes:binary>" in get_physical_plan(scanned_df)
    assert (
        index.page_count == 40
        and vector_pages.select_candidate_pages(scanned_df, 3).count() <= 10 * 5
    )

    def score_and_count_reads(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors_read.add(len(candidates))
        return vector_pages.euclidean_distances(candidates, query)

    result_df = vector_pages.nearest(
        index, queries_df, 3, bounds_of, score_and_count_reads
    )
    expected = brute_force_knn(matrix, 400, 3, "euclidean")
    assert [row[:3] for row in rows_of(result_df)] == [row[:3] for row in expected]
    assert 10 * 3 <= vectors_read.value < most_read * 10 * len(matrix)


def test_hot_page_is_searched_in_query_batches(spark, monkeypatch):
    matrix = np.random.default_rng(4).integers(1, 9, (300, 4)).astype(float)
    matrix[7], matrix[8] = 100, 0
    vectors_df = create_vectors_df(spark, matrix)
    monkeypatch.setattr(vector_pages, "PAGE_VALUES", 40)
    result_df = exact_search.search(exact_search.build_index(vectors_df), vectors_df, 1)
    assert rows_of(result_df) == brute_force_knn(matrix, 1, 1, "inner_product")


@pytest.mark.parametrize(
    ("method", "score"), [(exact_search, 3.0), (approximate_search, 2.0)]
)
def test_duplicate_ids_resolve_to_smallest_vector(spark, method, score):
    vectors_df = spark.createDataFrame(
        [(0, [1.0]), (1, [5.0]), (1, [3.0])], VECTORS_SCHEMA
    )
    result_df = method.search(method.build_index(vectors_df), vectors_df, 5)
    assert rows_of(result_df) == [(0, 1, 1, score), (1, 1, 0, score)]
