"""Singular values and right singular vectors of a small square matrix via bidiagonalisation.

The Gram matrix is never formed, since that would lose the small singular values. Values are
computed with dqds (Fernando and Parlett, 1994) and vectors with twisted factorisations (Dhillon
and Parlett, 2004). Both operate on the squared diagonal `q` and squared superdiagonal `e`, and
preserve nearly full relative accuracy even for the smallest singular value of a bidiagonal matrix.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = float(np.finfo(float).eps)
_NEGLIGIBLE = _EPSILON**2
_MIN_PIVOT = 1e-140
# Shifts are fractions of an upper bound on the smallest eigenvalue. A zero shift always succeeds.
_SHIFT_FRACTIONS = (0.999, 0.9, 0.5, 0.1, 0.0)
# Eigenvalues within this relative tolerance are treated as one repeated eigenvalue.
_TIE_TOLERANCE = 1e-11
_TIE_ITERATIONS = 3


class Bidiagonal(NamedTuple):
    """An upper bidiagonal matrix and the reflectors to back-transform its right singular vectors."""

    diagonal: np.ndarray
    above: np.ndarray
    reflections: tuple[np.ndarray, ...] = ()


def bidiagonalise(matrix: np.ndarray) -> Bidiagonal:
    """Reduce to upper bidiagonal form with alternating left and right Householder reflections."""
    work, reflections = np.array(matrix, float), []
    for step in range(len(work) - 1):
        submatrix = work[step:, step:]
        normal = _householder_vector(work[step:, step])
        submatrix -= np.outer(2 * normal, normal @ submatrix)
        submatrix = work[step:, step + 1 :]
        normal = _householder_vector(work[step, step + 1 :])
        submatrix -= np.outer(submatrix @ normal, 2 * normal)
        reflections.append(normal)
    return Bidiagonal(
        work.diagonal().copy(), work.diagonal(1).copy(), tuple(reflections)
    )


def singular_values(matrix: Bidiagonal) -> np.ndarray:
    """Return all singular values, largest first. Entries should be scaled to at most about 1."""
    eigenvalues = []
    blocks = [((matrix.diagonal**2).tolist(), (matrix.above**2).tolist(), 0.0, 0.0)]
    while blocks:
        q, e, total_shift, bound = blocks.pop()
        splits = [
            i + 1
            for i, off_diag in enumerate(e)
            if off_diag <= _NEGLIGIBLE * total_shift
        ]
        if len(q) == 1:
            eigenvalues.append(q[0] + total_shift)
        elif splits:
            spans = zip([0, *splits], [*splits, len(q)])
            blocks += [
                (q[start:end], e[start : end - 1], total_shift, 0.0)
                for start, end in spans
            ]
        else:
            for fraction in _SHIFT_FRACTIONS:
                if result := _dqds_sweep(q, e, fraction * bound):
                    blocks.append(
                        (*result[:2], total_shift + fraction * bound, result[2])
                    )
                    break
    return np.sqrt(sorted(eigenvalues, reverse=True))


def right_vectors(matrix: Bidiagonal, values: np.ndarray) -> np.ndarray:
    """Return right singular vectors as orthonormal columns for the largest singular `values`.

    `values` must be positive. Tied values get an arbitrary, deterministic basis of their subspace.
    """
    eigenvalues = values**2
    vectors = np.empty((len(matrix.diagonal), 0))
    splits = (
        np.flatnonzero(eigenvalues[1:] < eigenvalues[:-1] * (1 - _TIE_TOLERANCE)) + 1
    )
    for cluster in np.split(eigenvalues, splits) if len(values) else ():
        if len(cluster) == 1:
            twisted = _Twisted.of(matrix, cluster[0])
            new_vectors = twisted.solutions(
                np.abs(twisted.pivots).argmin(keepdims=True)
            )
        else:
            new_vectors = _tied_subspace_basis(matrix, cluster, vectors)
        vectors = np.hstack([vectors, _orthonormalize(new_vectors, vectors)])
    for normal in reversed(matrix.reflections):
        submatrix = vectors[-len(normal) :]
        submatrix -= np.outer(2 * normal, normal @ submatrix)
    return vectors


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector mapping `vector` to the first axis; zero for zero input."""
    if not vector.any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list, float] | None:
    """Run one dqds sweep, reducing all eigenvalues by `shift`.

    Return the new `q`, `e` and an upper bound on the smallest shifted eigenvalue, or None if the
    shift exceeds the smallest eigenvalue. Only the shift is ever subtracted, which avoids
    cancellation and keeps small values accurate.
    """
    new_q, new_e = [], []
    d = bound = q[0] - shift
    for off_diag, next_q in zip(e, q[1:]):
        if d < 0:
            return None
        pivot = d + off_diag
        new_q.append(pivot)
        new_e.append(next_q * (off_diag / pivot) if off_diag > _NEGLIGIBLE * d else 0.0)
        d = next_q * (d / pivot) - shift
        bound = min(bound, d)
    return ([*new_q, d], new_e, bound) if d >= 0 else None


class _Twisted(NamedTuple):
    """Twisted factorisation of B^T B - shift * I, eliminating from both ends to a twist index.

    `pivots` holds the pivot for each twist index. Its magnitude is smallest where the
    eigenvector's is largest.
    """

    upward: np.ndarray
    downward: np.ndarray
    pivots: np.ndarray

    @classmethod
    def of(cls, matrix: Bidiagonal, shift: float) -> "_Twisted":
        def eliminate(
            terms: list, factors: list, initial: float
        ) -> tuple[np.ndarray, np.ndarray]:
            pivots, aux = [], [initial]
            for term, factor in zip(terms, factors):
                pivots.append(term + aux[-1] or _EPSILON * term or _MIN_PIVOT)
                aux.append(factor * (aux[-1] / pivots[-1]) - shift)
            return np.array(pivots), np.array(aux)

        q = (matrix.diagonal**2).tolist()
        e = (matrix.above**2).tolist()
        top_pivots, top_aux = eliminate(q, e, -shift)
        bottom_pivots, bottom_aux = eliminate(e[::-1], q[-2::-1], q[-1] - shift)
        off_diag = matrix.diagonal[:-1] * matrix.above
        return cls(
            -off_diag / top_pivots,
            -off_diag / bottom_pivots[::-1],
            top_aux + bottom_aux[::-1] + shift,
        )

    def solutions(self, twist_indices: np.ndarray) -> np.ndarray:
        """Solve for one vector per twist index, equal to 1 there and satisfying all other rows."""
        upper = (np.arange(len(self.pivots))[:, None] == twist_indices).astype(float)
        lower = upper.copy()
        for row in reversed(range(twist_indices.max())):
            upper[row] += self.upward[row] * upper[row + 1]
        for row in range(twist_indices.min(), len(self.downward)):
            lower[row + 1] += self.downward[row] * lower[row]
        return np.where(lower != 0, lower, upper)


def _tied_subspace_basis(
    matrix: Bidiagonal, cluster: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Run inverse iteration with a shift just above the eigenvalue cluster.

    Each twist index yields one column of the inverse.
    """
    twisted = _Twisted.of(matrix, cluster[0] * (1 + _TIE_TOLERANCE / 2))
    inverse = twisted.solutions(np.arange(len(basis))) / twisted.pivots
    vectors = np.random.default_rng(0).standard_normal((len(basis), len(cluster)))
    for _ in range(_TIE_ITERATIONS):
        vectors = inverse @ _orthonormalize(vectors, basis)
    return vectors


def _orthonormalize(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vectors = np.linalg.qr(vectors - basis @ (basis.T @ vectors)).Q
    return vectors
