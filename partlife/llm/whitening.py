"""PCA whitening of embeddings, so that their components are uncorrelated with unit variance.

Fitting never forms the covariance matrix, as that would square the condition number. Each task
reduces its centred rows to one triangular factor by blockwise QR, and the factors are merged in a
tree reduction (TSQR). The final factor has the same singular values and right singular vectors as
the centred data, and its size depends only on the dimension, so `bidiagonal` finishes the SVD on
the driver. No vectors are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.llm import bidiagonal
from partlife.llm.arrays import list_offsets, to_list_array
from partlife.llm.frames import make_arrow_udf, prepare_python_tasks

# Minimum rows per dimension in each task, so that its factor is small relative to its input.
_MIN_ROWS_PER_DIMENSION = 64
_MOST_MERGED_BYTES = 2**26


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `count` vectors. `sums` are exact for integer inputs.

    `directions` has one unit column per principal component, by descending variance. `spreads` are
    their population standard deviations, and `explained` their explained variance ratios.
    """

    count: int
    sums: list[int | float]
    directions: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


def fit_whitening(
    vectors: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top `components` principal components (default: all) on the valid `vectors`.

    A vector is invalid if it is null or has a null or non-finite entry. Short vectors are
    zero-padded, and duplicates are not removed. Zero-variance directions cannot be scaled and are
    dropped, so an empty table or identical vectors give no components. Components of equal
    variance get an arbitrary orthonormal basis. Each direction's largest-magnitude entry is
    positive.
    """
    count, sums, factor = _compute_centred_factor(vectors, column)
    scale = np.abs(factor).max(initial=0)
    if not scale:
        return WhiteningModel(
            count, sums, np.empty((len(sums), 0)), np.empty(0), np.empty(0)
        )
    bidiagonal_form = bidiagonal.bidiagonalise(factor / scale)
    values = bidiagonal.singular_values(bidiagonal_form)
    # Drop singular values within the rounding error of the factorisation and of the inputs.
    mean_norm = math.hypot(*sums) / math.sqrt(count) / scale
    tolerance = np.finfo(float).eps * (
        4 * max(len(sums), math.sqrt(count)) * values[0] + mean_norm
    )
    top_values = values[values > tolerance][:components]
    directions = bidiagonal.right_vectors(bidiagonal_form, top_values)
    directions *= np.sign(
        directions[np.abs(directions).argmax(0), np.arange(len(top_values))]
    )
    stddevs = top_values * (scale / math.sqrt(count))
    return WhiteningModel(
        count, sums, directions, stddevs, top_values**2 / np.sum(values**2)
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace `whitened`: the vector centred, projected and scaled to unit variance.

    The result is null for invalid vectors. Entries beyond the model's dimension are ignored.
    """
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(
        (model.mean, model.directions / model.spreads)
    )

    def project(lists: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        projected = (_as_matrix(lists, len(mean)) - mean) @ projection
        return to_list_array(
            np.arange(len(lists) + 1) * projected.shape[1], projected.ravel()
        )

    project_udf = make_arrow_udf(vectors.sparkSession, project, "array<double>")
    valid_vector = F.when(_is_valid_vector(column), F.col(column).cast("array<double>"))
    return vectors.withColumn(
        "whitened", F.when(_is_valid_vector(column), project_udf(valid_vector))
    )


def identity_error(vectors: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute deviation of the valid vectors' covariance from the identity."""
    count, _, factor = _compute_centred_factor(vectors, column)
    covariance = factor.T @ factor / max(count, 1)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _is_valid_vector(column: str) -> Column:
    # `array_contains` is null, not false, if an entry is null. Unlike `forall` it supports codegen.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(F.col(column).cast("array<double>"), value)
        for value in (math.nan, math.inf, -math.inf)
    )
    return ~(has_nan | has_pos_inf | has_neg_inf)


def _as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    lengths = np.diff(list_offsets(lists))
    matrix = np.zeros((len(lists), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _compute_centred_factor(
    vectors: DataFrame, column: str
) -> tuple[int, list, np.ndarray]:
    """Return the valid vector count, per-dimension sums, and the R factor of the centred rows."""
    # Prepend an intercept column of ones, whose sum is the row count. In the factor, it absorbs the
    # rounding error of the mean, which would otherwise appear as a spurious component.
    rows = vectors.filter(_is_valid_vector(column)).select(
        F.array_prepend(column, 1).alias("row")
    )
    totals = rows.select(F.posexplode("row")).groupBy("pos").sum("col").collect()
    count, *sums = [total for _, total in sorted(totals)] or [0]
    count, width = int(count), len(sums) + 1
    if not sums:
        return count, sums, np.empty((0, 0))
    mean = np.array([0, *(total / count for total in sums)], float)

    def reduce_qr(blocks: Iterable[np.ndarray]) -> bytes:
        factor = np.zeros((width, width))
        for block in blocks:
            factor = np.linalg.qr(np.vstack([block, factor]), mode="r")
        return factor.tobytes()

    def deserialize_factor(factor: bytes) -> np.ndarray:
        return np.frombuffer(factor).reshape(width, width)

    def reduce_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = reduce_qr(_as_matrix(batch["row"], width) - mean for batch in batches)
        yield pa.record_batch({"factor": [factor]})

    def reduce_factors(group: pa.Table) -> pa.Table:
        factor = reduce_qr(
            deserialize_factor(serialized.as_py()) for serialized in group["factor"]
        )
        return pa.table({"factor": [factor], "block": group["block"][:1]})

    prepare_python_tasks(vectors.sparkSession)
    num_blocks = max(count // (_MIN_ROWS_PER_DIMENSION * width), 1)
    factors = rows.coalesce(num_blocks).mapInArrow(reduce_rows, "factor binary")
    factors = factors.withColumn("block", F.spark_partition_id())
    fan_in = max(_MOST_MERGED_BYTES // (8 * width**2), 2)
    while num_blocks > 1:
        grouped = factors.withColumn("block", F.expr(f"block DIV {fan_in}")).groupBy(
            "block"
        )
        factors = grouped.applyInArrow(reduce_factors, "factor binary, block long")
        num_blocks = -(-num_blocks // fan_in)
    return count, sums, deserialize_factor(factors.collect()[0].factor)[1:, 1:]
