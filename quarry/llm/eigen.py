"""The largest eigenvalues of a symmetric matrix and their vectors.

The matrix becomes tridiagonal by Householder reflections. Bisection on the
number of eigenvalues below a point, read off a Sturm sequence, encloses each
eigenvalue to the last bit; inverse iteration gives its vector.
"""

from __future__ import annotations

import numpy as np

CLOSE = 1e-3  # eigenvalues nearer than this share of the matrix's size have their vectors kept apart by force
TINY = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections that lead there."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            # From both sides: block - 2 v (v' block) - 2 (block v) v' + 4 v (v' block v) v'
            rest = a[k + 1:, k + 1:]
            image = rest @ mirror
            image -= (mirror @ image) * mirror
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
            a[k + 1:, k] -= 2 * (mirror @ a[k + 1:, k]) * mirror
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point."""
    least = TINY * max(np.abs(off).max(initial=0), TINY)
    below, pivot = np.zeros(len(points), int), np.ones(len(points))
    for d, e in zip(diagonal, np.concatenate(([0], off)), strict=True):
        pivot = d - points - e * e / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def largest_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each narrowed down until no number lies between its bounds."""
    reach = np.abs(np.concatenate(([0], off))) + np.abs(np.concatenate((off, [0])))
    low, high = (np.full(count, v) for v in ((diagonal - reach).min(), (diagonal + reach).max()))
    low, high = low - TINY * np.abs(low), high + TINY * np.abs(high)
    wanted = len(diagonal) - 1 - np.arange(count)  # so many eigenvalues are smaller
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` for tridiagonal ``T``, with row exchanges; no pivot is left zero."""
    n, least = len(diagonal), TINY * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), TINY)
    rows = [[0.0, 0.0, 0.0] for _ in range(n)]
    x = right.tolist()
    now = [diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0]
    for k in range(n - 1):
        following = [off[k], diagonal[k + 1] - shift, off[k + 1] if k + 2 < n else 0.0]
        if abs(following[0]) > abs(now[0]):
            now, following = following, now
            x[k], x[k + 1] = x[k + 1], x[k]
        now[0] = now[0] if abs(now[0]) > least else least
        factor = following[0] / now[0]
        rows[k] = now
        x[k + 1] -= factor * x[k]
        now = [following[1] - factor * now[1], following[2] - factor * now[2], 0.0]
    rows[-1] = [now[0] if abs(now[0]) > least else least, 0.0, 0.0]
    for k in range(n - 1, -1, -1):
        beyond = rows[k][1] * x[k + 1] if k + 1 < n else 0.0
        beyond += rows[k][2] * x[k + 2] if k + 2 < n else 0.0
        x[k] = (x[k] - beyond) / rows[k][0]
    return np.array(x)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Where eigenvalues are equal, any orthogonal vectors of their space are given.
    """
    size = float(np.abs(matrix).max(initial=0))
    count = min(count, len(matrix))
    if not size or not count:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, off, mirrors = tridiagonal(matrix / size)
    values, vectors = largest_values(diagonal, off, count), np.zeros((len(matrix), count))
    rng, first = np.random.default_rng(0), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLOSE:
            first = j
        vector = rng.normal(size=len(matrix))
        for _ in range(4):
            vector = solve_shifted(diagonal, off, value, vector / np.linalg.norm(vector))
            for _ in range(2):  # once more, as the first pass loses digits
                vector /= np.linalg.norm(vector)
                vector -= vectors[:, first:j] @ (vectors[:, first:j].T @ vector)
        vectors[:, j] = vector / np.linalg.norm(vector)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    return values * size, vectors
