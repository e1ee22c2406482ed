"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix is its sign: +1 on the eigenvectors above the shift and -1
on those below. Half of identity plus sign thus projects onto the upper ones, and restricting
the matrix to both subspaces leaves two smaller problems of the same kind.
"""

from __future__ import annotations

from itertools import count

import numpy as np

EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    ``low`` bounds the smallest singular value from below and sets the weights of each step; six
    steps take it from machine precision to one. Steps use a QR factorisation instead of an
    inverse, which keeps them stable for nearly singular matrices.
    """
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPSILON
    while 1 - low > 4 * EPSILON:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        x = b / c * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        x = (x + x.T) / 2
        low = min(low * (a + b * square) / (1 + c * square), 1.0)
    return x


def _halves(block: np.ndarray, middle: float, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the subspaces above and below a shift near the mean eigenvalue.

    A shift that meets an eigenvalue gives no clean projector; the next one is tried then.
    """
    size = len(block)
    start = np.random.default_rng(7).standard_normal((size, size))
    for turn in count():
        shift = middle + spread * ((turn * 0.618 + 0.5) % 1 - 0.5) * min(turn, 1)
        upper = (np.eye(size) + polar_factor(block - shift * np.eye(size))) / 2
        rank = round(float(np.trace(upper)))
        if 0 < rank < size and np.linalg.norm(upper @ upper - upper) < 1e-10 * size:
            basis = np.linalg.qr(upper @ start[:, :rank])[0]
            basis = np.linalg.qr(upper @ basis, mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Of equal eigenvalues any orthonormal vectors are returned. Only halves that still hold
    wanted vectors are split further.
    """
    flat = len(matrix) * EPSILON * np.linalg.norm(matrix)
    found, open_ = [], [np.eye(len(matrix))]
    while open_ and len(found) < wanted:
        basis = open_.pop()
        block = basis.T @ matrix @ basis
        block = (block + block.T) / 2
        middle = float(np.trace(block)) / len(block)
        spread = float(np.linalg.norm(block - middle * np.eye(len(block)))) / np.sqrt(len(block))
        if spread <= flat or len(block) == 1:
            found += list(basis.T)
        else:
            upper, lower = _halves(block, middle, spread)
            open_ += [basis @ lower, basis @ upper]
    vectors = np.array(found[:wanted]).T
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
