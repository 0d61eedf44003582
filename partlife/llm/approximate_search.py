"""Approximate nearest neighbour search with one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector's residual from its page centroid is normalized, randomly rotated and quantized to sign
bits. With two scalars per vector, those bits give an unbiased estimate of its inner product with
any query, plus an error bound. The bound selects the vectors to rerank by exact distance, so there
is no candidate count to tune.
"""

from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame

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

_QUERY_BITS = 4
_MIN_CODE_BITS = 128
_ROUNDING_TOLERANCE = 1e-10


def build_index(
    vectors: DataFrame, seed: int = 0, page_values: int = PAGE_VALUES
) -> VectorIndex:
    """Index each `embedding` with one bit per dimension, rounded up to whole 64-bit words.

    Rows with a null `vec_id`, a null or zero vector, or a null or non-finite component are
    dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that
    sorts first. Other columns are ignored.
    """
    return store_index(
        _filter_nonzero_vectors(vectors), partial(one_bit_codes, seed=seed), page_values
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, deviations: float = 2.5
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact Euclidean distance. Ties go to the smaller id, and a query never matches
    its own id. A neighbour is missed only if an estimation error exceeds `deviations` standard
    deviations. Queries use the `build_index` input schema; invalid queries produce no rows.
    """
    bounds_factory = partial(distance_bounds, deviations=deviations)
    neighbours = nearest(
        index, _filter_nonzero_vectors(queries), k, bounds_factory, euclidean_distances
    )
    return neighbours.withColumnRenamed("distance", "score")


def one_bit_codes(vectors: np.ndarray, seed: int) -> Page:
    """Quantize vectors to packed `codes`, with residual `norms` and code-to-residual `cosines`."""
    centroid = vectors.mean(axis=0)
    directions, norms = _normalize_and_rotate(vectors - centroid, seed)
    cosines = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
    return {
        "seed": np.array(seed),
        "centre": centroid,
        "codes": _pack_bits(directions > 0),
        "norms": norms,
        "cosines": np.where(norms > 0, cosines, 1),
    }


def distance_bounds(page: Page, deviations: float) -> Bounds:
    code_words = np.ascontiguousarray(page["codes"].T)
    norms = page["norms"]
    cosines = page["cosines"]
    num_bits = 64 * len(code_words)
    sign_sums = 2.0 * np.bitwise_count(code_words).sum(axis=0) - num_bits
    code_variance = np.maximum(1 - cosines**2, 0) / (num_bits - 1)

    def compute_bounds(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        directions, query_norms = _normalize_and_rotate(
            queries - page["centre"], int(page["seed"])
        )
        mins = directions.min(axis=1, keepdims=True)
        step = np.ptp(directions, axis=1, keepdims=True) / (2**_QUERY_BITS - 1)
        levels = np.rint((directions - mins) / np.where(step, step, 1)).astype(np.uint8)
        signed_levels = 2.0 * _masked_level_sums(levels, code_words) - levels.sum(
            axis=1, keepdims=True
        )
        estimate = (step * signed_levels + mins * sign_sums) / (
            np.sqrt(num_bits) * cosines
        )
        error = deviations * np.sqrt(code_variance + step**2 / 12) / cosines

        sq_norm_sums = query_norms[:, None] ** 2 + norms**2
        scale = 2 * query_norms[:, None] * norms
        sq_dist = sq_norm_sums - scale * estimate
        margin = scale * error + sq_norm_sums * _ROUNDING_TOLERANCE
        return np.sqrt(np.maximum(sq_dist - margin, 0)), np.sqrt(
            np.maximum(sq_dist, 0) + margin
        )

    return compute_bounds


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors).filter("exists(embedding, x -> x != 0)")


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _masked_level_sums(levels: np.ndarray, code_words: np.ndarray) -> np.ndarray:
    """For each query and code, sum the query's quantization levels at the code's set bits."""
    sums = np.zeros((len(levels), code_words.shape[1]), np.int32)
    for bit_plane in reversed(range(_QUERY_BITS)):
        sums *= 2
        for query_word, code_word in zip(
            _pack_bits(levels >> bit_plane & 1).T, code_words
        ):
            sums += np.bitwise_count(query_word[:, None] & code_word)
    return sums


def _normalize_and_rotate(
    vectors: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    directions = vectors / np.where(norms, norms, 1)[:, None]
    return directions @ _random_rotation_matrix(vectors.shape[1], seed), norms


@lru_cache(maxsize=2)
def _random_rotation_matrix(dimension: int, seed: int) -> np.ndarray:
    """Return a uniformly random matrix with orthonormal rows that maps vectors into code space."""
    num_bits = max(_MIN_CODE_BITS, -(-dimension // 64) * 64)
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimension))
    )
    return np.ascontiguousarray((q * np.sign(np.diag(r))).T)
