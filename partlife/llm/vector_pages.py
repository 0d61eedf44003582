"""Vector storage in bounded-size pages, and the two-phase k-NN search shared by both search types.

A page stores its compact codes and its exact vectors in separate columns. The scan phase reads
only the codes: each task holds a block of up to 32 MB of queries and streams through one shard of
the pages. Merging the bounds from all shards gives each query an upper bound on its kth distance,
and the few candidate pages that may hold a vector within that bound.

The refine phase searches only those pages. Exact distances are computed in lower-bound order until
no remaining vector can enter the top k. Pages that no query needs are pruned from this phase.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from partlife.llm.arrays import list_offsets, to_list_array, lengths_to_offsets
from partlife.llm.frames import prepare_python_tasks
from partlife.operators.keyed import lookup
from partlife.storage.releases import Release
from partlife.storage.scratch import materialize

type Page = dict[str, np.ndarray]
type Bounds = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
type Distance = Callable[[np.ndarray, np.ndarray], np.ndarray]

PAGE_VALUES = 2**19
_MAX_PAGES_PER_TASK = 32
_MAX_PAGES_PER_BLOCK = 8
_PAGES_PER_FILE = 8
_BOUNDS_PER_BATCH = 2**18
_SCAN_RESULT_SCHEMA = (
    "query_id long, uppers array<double>, pages array<int>, lowers array<double>"
)


@dataclass(frozen=True)
class VectorIndex:
    """A paged vector index, temporary until saved. `pages` has `page`, `codes` and `vectors`."""

    pages: DataFrame
    page_count: int
    dimension: int
    is_integral: bool

    def save(self, root: str) -> None:
        """Save the index under `root`, replacing any existing one."""
        release = Release.draft(self.pages.sparkSession, root)
        release.write("pages", self.pages)
        release.notes = {
            name: value for name, value in vars(self).items() if name != "pages"
        }
        release.publish()

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self:
        release = Release.current(spark, root)
        return cls(release.read("pages"), **release.notes)


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` where both are non-null and every component is finite."""
    is_finite = F.expr("forall(embedding, x -> abs(double(x)) < double('Infinity'))")
    return rows.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite
    )


def store_index(
    vectors: DataFrame, encode: Callable[[np.ndarray], Page], page_values: int
) -> VectorIndex:
    """Materialize encoded pages to scratch storage, so codes can be read without the vectors."""
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    index = paginate(vectors, encode, page_values=page_values, least_pages=parallelism)
    return replace(index, pages=materialize(index.pages, _PAGES_PER_FILE))


def paginate(
    vectors: DataFrame,
    encode: Callable[[np.ndarray], Page],
    page_values: int = PAGE_VALUES,
    least_pages: int = 1,
    least_dimension: int = 1,
) -> VectorIndex:
    """Hash-partition vectors by id into pages, whose codes hold `ids` and the output of `encode`.

    Shorter vectors are zero-padded to the longest length. Duplicate ids keep only their minimum
    vector, so they cannot skew page sizes.
    """
    prepare_python_tasks(vectors.sparkSession)
    count, max_length = vectors.select(F.count("*"), F.max(F.size("embedding"))).first()
    dimension = max(max_length or 0, least_dimension)
    page_count = max(math.ceil(count * dimension / page_values), least_pages)
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )

    def build_page(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = _as_matrix(rows["embedding"], dimension)
        codes = _serialize_page({"ids": rows["vec_id"].to_numpy(), **encode(matrix)})
        exact_vectors = _serialize_page(_encode_exact_vectors(matrix))
        return pa.table(
            {"page": rows["page"][:1], "codes": [codes], "vectors": [exact_vectors]}
        )

    pages = (
        _deduplicate_vectors(vectors)
        .withColumn("page", F.pmod(F.xxhash64("vec_id"), F.lit(page_count)).cast("int"))
        .repartitionById(
            max(least_pages, math.ceil(page_count / _MAX_PAGES_PER_TASK)), "page"
        )
        .groupBy("page")
        .applyInArrow(build_page, "page int, codes binary, vectors binary")
    )
    return VectorIndex(pages, page_count, dimension, is_integral)


def nearest(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    make_bounds: Callable[[Page], Bounds],
    distance: Distance,
    distance_type: str = "double",
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `distance`.

    `make_bounds(codes)` returns a function that maps a query matrix to lower and upper bounds on
    the distances to the page's vectors. Ties go to the smaller id, and self-matches (rows with the
    query's own id) are excluded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    probes = materialize(
        select_candidate_pages(
            materialize(scan_codes(index, queries, k, make_bounds)), k
        )
    )
    dimension = index.dimension

    def search_group(query_table: pa.Table, page_table: pa.Table) -> pa.Table:
        page = _deserialize_page(page_table["codes"][0]) | _deserialize_page(
            page_table["vectors"][0]
        )
        query_block = {
            "ids": query_table["query_id"].to_numpy(),
            "ceilings": query_table["ceiling"].to_numpy(),
            "vectors": _as_matrix(query_table["embedding"], dimension),
        }
        return _search_page(query_block, page, k, make_bounds(page), distance)

    # All queries may probe the same page, so salt its queries into groups of about one page's size.
    salt_count = F.ceil(F.count("*") * dimension / PAGE_VALUES).alias("parties")
    salts_per_page = probes.groupBy("page").agg(salt_count)
    salted_queries = lookup(
        lookup(probes, salts_per_page, ["page"], "inner"),
        _deduplicate_vectors(queries).withColumnRenamed("vec_id", "query_id"),
        ["query_id"],
        "inner",
    ).withColumn("party", F.pmod(F.xxhash64("query_id"), "parties"))
    salt = _explode_range(F.col("parties")).alias("guests")
    salted_pages = index.pages.join(salts_per_page, "page").select(
        F.col("page").alias("host"), salt, "codes", "vectors"
    )
    neighbours = (
        salted_queries.groupBy("page", "party")
        .cogroup(salted_pages.groupBy("host", "guests"))
        .applyInArrow(
            search_group, f"query_id long, vec_id long, distance {distance_type}"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = neighbours.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.filter(F.col("rank") <= k)


def scan_codes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    make_bounds: Callable[[Page], Bounds],
) -> DataFrame:
    """Compute distance bounds from the codes only, with one row per `query_id` and index shard.

    `uppers` are the shard's `k` smallest upper bounds. `pages` are the pages these bounds do not
    prune, and `lowers` the minimum lower bound in each. Listing pages instead of vectors keeps the
    row small even when a query ties with a million duplicates.
    """
    query_index = paginate(
        queries, _encode_exact_vectors, least_dimension=index.dimension
    )
    if query_index.dimension > index.dimension and not index.pages.isEmpty():
        raise ValueError(
            f"A query has more than the index's {index.dimension} components"
        )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(query_index.page_count / _MAX_PAGES_PER_BLOCK)
    num_shards = max(
        math.ceil(index.page_count / _MAX_PAGES_PER_TASK),
        min(index.page_count, math.ceil(parallelism / num_blocks)),
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        query_block = None
        for side, side_rows in groupby(rows, lambda row: row[0].as_py()):
            pages = (
                (page_id.as_py(), _deserialize_page(codes))
                for _, page_id, codes in side_rows
            )
            if side == 0:
                query_block = _concat_pages([page for _, page in pages])
            elif query_block:
                yield _scan_shard(query_block, pages, k, make_bounds)

    page = F.col("page")
    query_side = query_index.pages.select(
        page % num_blocks, _explode_range(num_shards), F.lit(0), page, "codes"
    )
    index_side = index.pages.select(
        _explode_range(num_blocks), page % num_shards, F.lit(1), page, "codes"
    )
    return (
        query_side.union(index_side)
        .toDF("block", "share", "side", "page", "codes")
        .repartitionById(
            num_blocks * num_shards, F.col("block") * num_shards + F.col("share")
        )
        .sortWithinPartitions("side")
        .select("side", "page", "codes")
        .mapInArrow(scan_partition, _SCAN_RESULT_SCHEMA)
    )


def select_candidate_pages(scan_results: DataFrame, k: int) -> DataFrame:
    """Return each `page` to probe per `query_id`, with `ceiling` bounding its kth distance."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("upper"))
    thresholds = (
        scan_results.select("query_id", F.explode("uppers").alias("upper"))
        .withColumn("place", rank)
        .filter(F.col("place") == k)
        .select("query_id", F.col("upper").alias("ceiling"))
    )
    pages = scan_results.select("query_id", F.inline(F.arrays_zip("pages", "lowers")))
    candidates = pages.toDF("query_id", "page", "lower").join(thresholds, "query_id")
    return candidates.filter("lower <= ceiling").drop("lower")


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute distances to `query`, summing in component order so equal vectors tie exactly."""
    differences = vectors.astype(np.float64) - query
    return np.sqrt(np.cumsum(differences * differences, axis=1)[:, -1])


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _explode_range(count: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))


def _serialize_page(arrays: Page) -> bytes:
    content = io.BytesIO()
    np.savez(content, **arrays)
    return content.getvalue()


def _deserialize_page(content: pa.Scalar) -> Page:
    return dict(np.load(io.BytesIO(content.as_py())))


def _as_matrix(embeddings: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Build a zero-padded 64-bit matrix, so arithmetic with downcast vectors is also 64-bit."""
    lists = embeddings.combine_chunks()
    is_integral = pa.types.is_integer(lists.type.value_type)
    matrix = np.zeros((len(lists), dimension), np.int64 if is_integral else np.float64)
    matrix[np.arange(dimension) < np.diff(list_offsets(lists))[:, None]] = (
        lists.flatten()
    )
    return matrix


def _encode_exact_vectors(matrix: np.ndarray) -> Page:
    return {"vectors": _downcast_lossless(matrix)}


def _downcast_lossless(matrix: np.ndarray) -> np.ndarray:
    """Downcast to the smallest dtype of the same kind that represents every value exactly."""
    for dtype in (
        (np.int8, np.int16, np.int32) if matrix.dtype.kind == "i" else (np.float32,)
    ):
        with np.errstate(over="ignore"):
            downcast = matrix.astype(dtype)
        if np.array_equal(downcast, matrix):
            return downcast
    return matrix


def _concat_pages(pages: list[Page]) -> Page:
    return {
        name: np.concatenate([page[name] for page in pages])
        for name in ("ids", "vectors")
    }


def _iter_bound_batches(
    query_block: Page, ids: np.ndarray, bounds: Bounds
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield bounds per query batch. Self-matches get a NaN lower bound, failing any threshold."""
    batch_size = max(1, _BOUNDS_PER_BATCH // len(ids))
    for start in range(0, len(query_block["ids"]), batch_size):
        batch = slice(start, start + batch_size)
        lower, upper = bounds(query_block["vectors"][batch].astype(np.float64))
        # Treat a bound that overflowed to NaN as unbounded.
        lower = np.fmax(lower, -np.inf)
        upper = np.fmin(upper, np.inf)
        is_self_match = query_block["ids"][batch, None] == ids
        lower[is_self_match], upper[is_self_match] = np.nan, np.inf
        yield batch, lower, upper


def _scan_shard(
    query_block: Page,
    pages: Iterable[tuple[int, Page]],
    k: int,
    make_bounds: Callable[[Page], Bounds],
) -> pa.RecordBatch:
    num_queries = len(query_block["ids"])
    uppers = np.full((num_queries, k), np.inf)
    min_lowers = {}
    for page_id, codes in pages:
        min_lowers[page_id] = np.empty(num_queries)
        for batch, lower, upper in _iter_bound_batches(
            query_block, codes["ids"], make_bounds(codes)
        ):
            min_lowers[page_id][batch] = np.fmin.reduce(lower, axis=1)
            uppers[batch] = np.partition(
                np.hstack([uppers[batch], upper]), k - 1, axis=1
            )[:, :k]
    page_ids = np.fromiter(min_lowers, np.int32)
    lowers = np.stack([*min_lowers.values()], 1)
    is_candidate = lowers <= uppers.max(axis=1, keepdims=True)
    offsets = lengths_to_offsets(is_candidate.sum(axis=1))
    return pa.record_batch(
        {
            "query_id": query_block["ids"],
            "uppers": to_list_array(k * np.arange(num_queries + 1), uppers.ravel()),
            "pages": to_list_array(offsets, page_ids[np.nonzero(is_candidate)[1]]),
            "lowers": to_list_array(offsets, lowers[is_candidate]),
        }
    )


def _search_page(
    query_block: Page, page: Page, k: int, bounds: Bounds, distance: Distance
) -> pa.Table:
    neighbours = [
        _refine_candidates(page, query, lower, threshold, k, distance)
        for batch, lowers, _ in _iter_bound_batches(query_block, page["ids"], bounds)
        for query, lower, threshold in zip(
            query_block["vectors"][batch], lowers, query_block["ceilings"][batch]
        )
    ]
    ids, distances = zip(*neighbours)
    return pa.table(
        {
            "query_id": np.repeat(
                query_block["ids"], [len(vec_ids) for vec_ids in ids]
            ),
            "vec_id": np.concatenate(ids),
            "distance": np.concatenate(distances),
        }
    )


def _refine_candidates(
    page: Page,
    query: np.ndarray,
    lower: np.ndarray,
    threshold: float,
    k: int,
    distance: Distance,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact distances in lower-bound order, in doubling batches, until top `k` is final."""
    pending = np.flatnonzero(lower <= threshold)
    pending = pending[np.argsort(lower[pending], kind="stable")]
    batch_size = 2 * k
    ids = page["ids"][:0]
    distances = distance(page["vectors"][:0], query)
    while len(pending) and not (len(ids) == k and lower[pending[0]] > distances[-1]):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
        ids = np.concatenate([ids, page["ids"][batch]])
        distances = np.concatenate([distances, distance(page["vectors"][batch], query)])
        top_k = np.lexsort((ids, distances))[:k]
        ids, distances = ids[top_k], distances[top_k]
    return ids, distances
