"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, 1998).

Each page quantizes every dimension into equal-frequency intervals and stores each vector's cell in
the resulting grid. The cell bounds the vector's distance to any query, so scanning the cells
prunes nearly all vectors without reading them.
"""

from functools import partial
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from partlife.llm.vector_pages import (
    PAGE_VALUES,
    Bounds,
    Page,
    VectorIndex,
    euclidean_distances,
    nearest,
    store_index,
    filter_valid_vectors,
)

# Bounds are widened by this fraction of their terms so that rounding never prunes a true match.
_ROUNDING_TOLERANCE = 1e-10


def build_index(
    vectors: DataFrame, bits: int = 6, page_values: int = PAGE_VALUES
) -> VectorIndex:
    """Build an index that quantizes each `embedding` to `bits` (1 to 8) per dimension.

    Rows with a null `vec_id`, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first. Other
    columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A dimension takes 1 to 8 bits")
    return store_index(
        filter_valid_vectors(vectors), partial(approximate, bits=bits), page_values
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    metric: Literal["inner_product", "euclidean"] = "inner_product",
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Matches are ranked by highest inner product or smallest distance. Ties go to the smaller id, and
    a query never matches its own id. Inner products of integer vectors are exact and raise an error
    if they exceed 62 bits. Queries use the input schema of `build_index`; invalid ones are skipped.
    """
    queries = filter_valid_vectors(queries)
    if metric == "euclidean":
        matches = nearest(index, queries, k, euclidean_bounds, euclidean_distances)
        return matches.withColumnRenamed("distance", "score")
    if metric != "inner_product":
        raise ValueError(f"Unknown metric {metric}")
    query_type = queries.schema["embedding"].dataType.elementType
    score_type = (
        "long"
        if index.is_integral and isinstance(query_type, IntegralType)
        else "double"
    )
    matches = nearest(
        index, queries, k, negated_product_bounds, _negative_inner_products, score_type
    )
    return matches.withColumn("score", F.try_subtract(F.lit(0), "distance")).drop(
        "distance"
    )


def approximate(vectors: np.ndarray, bits: int) -> Page:
    """Return each dimension's interval boundaries (`marks`) and each vector's cell as bit `planes`."""
    boundaries = np.quantile(
        vectors, np.linspace(0, 1, 2**bits + 1), axis=0, method="nearest"
    )
    cells = [
        np.searchsorted(edges[1:-1], values, "right")
        for edges, values in zip(boundaries.T, vectors.T)
    ]
    cells = np.stack(cells, axis=1).astype(np.uint8)
    planes = [np.packbits(cells >> bit & 1, axis=1) for bit in range(bits)]
    return {"marks": boundaries.astype(np.float64), "planes": np.stack(planes)}


def negated_product_bounds(page: Page) -> Bounds:
    centers, half_widths = _cell_bounding_boxes(page)

    def compute_bounds(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        estimate = -queries @ centers.T
        max_error = np.abs(queries) @ half_widths.T
        return estimate - max_error, estimate + max_error

    return compute_bounds


def euclidean_bounds(page: Page) -> Bounds:
    centers, half_widths = _cell_bounding_boxes(page)
    radii = np.linalg.norm(half_widths, axis=1)
    center_sq_norms = np.sum(centers**2, axis=1)

    def compute_bounds(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sq_norm_sums = np.sum(queries**2, axis=1)[:, None] + center_sq_norms
        sq_distances = sq_norm_sums - 2 * queries @ centers.T
        tolerance = sq_norm_sums * _ROUNDING_TOLERANCE
        sq_lower = np.maximum(sq_distances - tolerance, 0)
        sq_upper = sq_distances + tolerance
        return np.sqrt(sq_lower) - radii, np.sqrt(sq_upper) + radii

    return compute_bounds


def _cell_bounding_boxes(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return the center and per-dimension half-width of each vector's cell."""
    planes = np.unpackbits(page["planes"], axis=2, count=page["marks"].shape[1])
    cells = sum(plane << bit for bit, plane in enumerate(planes))
    low = np.take_along_axis(page["marks"][:-1], cells, axis=0)
    high = np.take_along_axis(page["marks"][1:], cells, axis=0)
    tolerance = (np.abs(low) + np.abs(high)) * _ROUNDING_TOLERANCE
    return (low + high) / 2, (high - low) / 2 + tolerance


def _negative_inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    products = np.sum(vectors * query, axis=1)
    if (
        products.dtype.kind == "i"
        and np.abs(vectors @ query.astype(float)).max(initial=0) > 2**62
    ):
        raise OverflowError("An inner product of integer vectors exceeds 62 bits")
    return -products
