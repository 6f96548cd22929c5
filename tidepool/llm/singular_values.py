"""Singular values and right singular vectors of a small upper triangle.

Householder reflections turn the triangle into a bidiagonal matrix B. The
differential quotient-difference algorithm with shifts finds the eigenvalues of
B^T B, the squared singular values, without ever subtracting nearly equal
numbers, so small ones are accurate too. Each vector comes from a twisted
factorisation: one from the top and one from the bottom, joined at the row where
the remainder is least.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal``, ``above`` (the diagonal above it) and ``turn`` with ``matrix = U @ B @ turn.T`` for some orthogonal U."""
    work, n = matrix.astype(np.float64), len(matrix)
    turn = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit normal of the mirror that takes ``x`` to the first axis; zero if it lies there."""
        normal = x.copy()
        normal[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(normal)
        return normal / length if length else normal

    for k in range(n):
        left = mirror(work[k:, k])
        work[k:, k:] -= 2 * np.outer(left, left @ work[k:, k:])
        if k + 1 < n:
            right = mirror(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ right, right)
            turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ right, right)
    return np.diag(work).copy(), np.diag(work, 1).copy(), turn


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One quotient-difference step; the least remainder is negative if ``shift`` exceeds the least eigenvalue."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if not new_q[i] > 0:
            return q, e, -1.0 if shift else 0.0
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return new_q, new_e, least


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The eigenvalues of B^T B in falling order, by dqds with deflation."""
    found: list[float] = []
    blocks = [(diagonal**2, above**2, 0.0)]
    nothing = _EPS**3 * max(blocks[0][0].max(), blocks[0][1].max(initial=0.0))
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            # an entry too small to change any eigenvalue splits the block
            cut = np.flatnonzero(e <= np.maximum(nothing, _EPS**2 * (moved + np.minimum(q[:-1], q[1:]))))
            if len(cut):
                at = int(cut[-1]) + 1
                blocks.append((q[:at], e[: at - 1], moved))
                q, e = q[at:], e[at:]
                continue
            if q[0] < q[-1]:  # small values are found at the end
                q, e = q[::-1].copy(), e[::-1].copy()
            # the least eigenvalue of the last two rows is a little too large; smaller shifts follow
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
            shift = max(0.0, (a * c - b) / ((a + c) / 2 + np.sqrt(((a - c) / 2) ** 2 + b)))
            for part in (1 - 4 * _EPS, 1 - 1e-8, 0.99, 0.75, 0.25, 0.0):
                new_q, new_e, least = _step(q, e, shift * part)
                if least >= 0:
                    break
            q, e, moved = new_q, new_e, moved + shift * part
            if q[0] == 0:  # a zero on the diagonal: its eigenvalue is zero
                e = e.copy()
                e[0] = 0.0
        found.append(float(q[0]) + moved)
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both factorisations of B^T B - value: the multipliers from the top and from the bottom, and the remainders."""
    n, d = len(diagonal), diagonal**2
    tiny = _EPS**2 * max(value, np.finfo(np.float64).tiny)
    ratio = above / diagonal[:-1]
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, d[-1] - value)
    for i in range(n - 1):
        pivot = s[i] + d[i]
        down[i] = d[i] * ratio[i] / (pivot if pivot else tiny)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * ratio[i] ** 2 + p[i + 1]
        part = d[i] / (pivot if pivot else tiny)
        up[i] = ratio[i] * part
        p[i] = p[i + 1] * part - value
    return down, up, np.abs(s + p + value)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of B^T B, one a column, for its largest eigenvalues ``values``.

    Vectors of nearly equal eigenvalues are made orthogonal. If little is left
    of one, the factorisation joined at another row gives the next.
    """
    n, size = len(diagonal), max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0)) or 1.0
    # a zero would split the matrix; this changes no large eigenvalue
    d = np.where(np.abs(diagonal) < _EPS * size, _EPS * size, diagonal)
    out = np.zeros((n, 0))
    for value in values:
        down, up, remainder = _twisted(d, above, float(value))
        best, left = None, 0.0
        for r in np.argsort(remainder, kind="stable"):
            z = np.zeros(n)
            z[r] = 1.0
            for i in range(r - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(r, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out @ (out.T @ z)
            length = np.linalg.norm(z)
            if length > left:
                best, left = z / length, length
            if left > 0.1:
                break
        best -= out @ (out.T @ best)
        out = np.column_stack([out, best / np.linalg.norm(best)])
    return out


def principal(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``triangle`` in falling order, and the first ``count`` right singular vectors as columns."""
    diagonal, above, turn = bidiagonal(triangle)
    values = squared_singular_values(diagonal, above)
    return values, turn @ right_vectors(diagonal, above, values[:count])
