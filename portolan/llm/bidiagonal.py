"""Singular values and right singular vectors of a small square matrix via bidiagonalization.

The Gram matrix is never formed, since that would lose all singular values below 1e-8 of the
largest. Values are computed with the differential qd algorithm with shifts (dqds; Fernando and
Parlett, 1994), and vectors with twisted factorizations (Dhillon and Parlett, 2004).
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_EPSILON = float(np.finfo(float).eps)
_NEGLIGIBLE_TOLERANCE = (10 * _EPSILON) ** 2
# Candidate shifts, tried in order, as fractions of an upper bound on the smallest eigenvalue.
_SHIFT_FRACTIONS = (0.999, 0.75, 0.25, 0.03, 0.0)
# Relative gap below which eigenvalues form a cluster, and the relative shift offset used within one.
_CLUSTER_GAP, _CLUSTER_OFFSET = 1e-6, 1e-13
_CLUSTER_STEPS = 3


@dataclass(frozen=True)
class Bidiagonal:
    """The upper bidiagonal form B = U' M V of a matrix M, with the orthogonal ``basis`` V."""

    diagonal: np.ndarray
    above: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """Bidiagonalize a matrix with Householder reflections, one column and row at a time."""
        work = np.array(matrix, float)
        basis = np.eye(len(matrix))
        for k in range(len(work) - 1):
            _apply_householder(work[k:, k:].T, _householder_vector(work[k:, k]))
            reflector = _householder_vector(work[k, k + 1 :])
            _apply_householder(work[k:, k + 1 :], reflector)
            _apply_householder(basis[:, k + 1 :], reflector)
        return cls(np.diag(work).copy(), np.diag(work, 1).copy(), basis)

    def eigenvalues(self) -> np.ndarray:
        """Return the squared singular values in descending order, to high relative accuracy."""
        converged = []
        pending = [_QdArray((self.diagonal**2).tolist(), (self.above**2).tolist())]
        while pending:
            block = pending.pop()
            if len(block.q) > 1:
                pending += block.split() or [block.step()]
            else:
                converged += [block.shifted + value for value in block.q]
        return np.array(sorted(converged, reverse=True))

    def right_vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return the right singular vectors of M, as rows, for its leading positive `eigenvalues`.

        An isolated eigenvalue needs a single solve. A cluster determines only a subspace, so each
        additional vector is found by inverse iteration, orthogonalized against the previous ones.
        """
        vectors = np.zeros((len(eigenvalues), len(self.diagonal)))
        cluster_start = 0
        for i, value in enumerate(eigenvalues):
            if i == 0 or eigenvalues[i - 1] - value > _CLUSTER_GAP * value:
                cluster_start = i
                factors = _TwistedFactorization.of(self, value)
                vectors[i] = factors.solve(
                    np.eye(1, vectors.shape[1], factors.twist)[0]
                )
                continue
            factors = _TwistedFactorization.of(self, value * (1 + _CLUSTER_OFFSET))
            previous = vectors[cluster_start:i]
            vector = np.random.default_rng(i).normal(size=vectors.shape[1])
            for _ in range(_CLUSTER_STEPS):
                vector = _orthonormalize(
                    previous, _orthonormalize(previous, factors.solve(vector))
                )
            vectors[i] = vector
        return vectors @ self.basis.T


class _QdArray(NamedTuple):
    """Squared bidiagonal entries; add ``shifted`` to their eigenvalues to recover the originals."""

    q: list[float]
    e: list[float]
    shifted: float = 0.0
    # Upper bound on the smallest eigenvalue, or 0 if not yet known.
    bound: float = 0.0

    def split(self) -> list[Self]:
        """Split into two independent blocks at the last negligible off-diagonal entry, if any."""
        for i in reversed(range(len(self.e))):
            scale = self.shifted + (self.q[-1] if i == len(self.e) - 1 else 0)
            if self.e[i] <= _NEGLIGIBLE_TOLERANCE * scale:
                upper = _QdArray(self.q[: i + 1], self.e[:i], self.shifted)
                return [upper, _QdArray(self.q[i + 1 :], self.e[i + 1 :], self.shifted)]
        return []

    def step(self) -> Self:
        """Run one dqds step with the largest shift that preserves positivity; 0 always does."""
        return next(
            filter(
                None,
                (self._shift(fraction * self.bound) for fraction in _SHIFT_FRACTIONS),
            )
        )

    def _shift(self, shift: float) -> Self | None:
        q, e, pivot = [], [], self.q[0] - shift
        min_pivot = pivot
        for off_diagonal, next_q in zip(self.e, self.q[1:]):
            if pivot < 0:
                return None
            q.append(pivot + off_diagonal)
            e.append(next_q * (off_diagonal / q[-1]))
            pivot = next_q * (pivot / q[-1]) - shift
            min_pivot = min(min_pivot, pivot)
        return (
            None
            if pivot < 0
            else _QdArray([*q, pivot], e, self.shifted + shift, min_pivot)
        )


class _TwistedFactorization(NamedTuple):
    """The factorization B' B - shift * I = N D N', eliminated from both ends toward ``twist``."""

    downward: list[float]
    upward: list[float]
    pivots: np.ndarray
    twist: int

    @classmethod
    def of(cls, matrix: Bidiagonal, shift: float) -> Self:
        """Factorize with the twist at the smallest pivot, where the eigenvector is largest."""
        q, e = matrix.diagonal**2, matrix.above**2
        top_pivots, top_aux = _qd_sweep(q[:-1], e, -shift, shift)
        bottom_sweep = _qd_sweep(e[::-1], q[-2::-1], q[-1] - shift, shift)
        bottom_pivots, bottom_aux = (values[::-1] for values in bottom_sweep)
        gammas = top_aux + bottom_aux + shift
        twist = int(np.abs(gammas).argmin())
        pivots = [
            *top_pivots[:twist],
            gammas[twist] or _EPSILON * shift,
            *bottom_pivots[twist:],
        ]
        off_diagonal = matrix.diagonal[:-1] * matrix.above
        downward = (off_diagonal / top_pivots).tolist()
        upward = (off_diagonal / bottom_pivots).tolist()
        return cls(downward, upward, np.array(pivots) / shift, twist)

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system for ``rhs`` and normalize the solution to unit length."""
        steps = [(k + 1, k, self.downward[k]) for k in range(self.twist)]
        steps += [
            (k, k + 1, self.upward[k])
            for k in reversed(range(self.twist, len(rhs) - 1))
        ]
        values = rhs.tolist()
        for inner, outer, factor in steps:
            values[inner] -= factor * values[outer]
        values = (values / self.pivots).tolist()
        for inner, outer, factor in reversed(steps):
            values[outer] -= factor * values[inner]
        return values / np.linalg.norm(values)


def _qd_sweep(
    entries: np.ndarray, next_entries: np.ndarray, aux: float, shift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivots and auxiliary values (pivot minus entry) of a differential qd sweep."""
    pivots, aux_values = [], []
    for entry, next_entry in zip(entries.tolist(), next_entries.tolist()):
        if entry + aux == 0:
            aux -= 2 * _EPSILON * max(shift, entry)
        aux_values.append(aux)
        pivots.append(entry + aux)
        aux = next_entry * (aux / pivots[-1]) - shift
    return np.array(pivots), np.array([*aux_values, aux])


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit reflector that maps a vector onto the first axis, or zero for zero input."""
    normal = vector / (np.abs(vector).max() or 1)
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / (np.linalg.norm(normal) or 1)


def _apply_householder(rows: np.ndarray, reflector: np.ndarray) -> None:
    rows -= np.outer(rows @ reflector, 2 * reflector)


def _orthonormalize(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    residual = vector - (basis @ vector) @ basis
    return residual / np.linalg.norm(residual)
