"""Largest singular values and right singular vectors of a small square matrix.

The matrix is brought to upper bidiagonal form by Householder reflections.
The quotient-difference algorithm in its differential form with shifts
(dqds) gives all singular values to high relative accuracy, also tiny ones.
A twisted factorisation, run from both ends to the row where they fit best,
then gives each vector without solving a full system.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps
_CLOSE = 1e-6  # values nearer than this share of their size need care to get different vectors


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, v) with matrix = u @ bidiagonal @ v.T for some orthogonal u."""
    a, size = matrix.astype(np.float64).copy(), len(matrix)
    v = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection turns x into a multiple of the first axis; zero if x is zero."""
        norm = np.linalg.norm(x)
        if norm == 0:
            return np.zeros_like(x)
        w = x / norm
        w[0] += 1.0 if w[0] >= 0 else -1.0
        return w / np.linalg.norm(w)

    for k in range(size):
        w = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < size - 2:
            w = mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), v


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """All squared singular values, in falling order, of the bidiagonal matrix with squared entries q and e (no q is zero)."""
    q, e, moved, out = list(map(float, q)), list(map(float, e)), 0.0, []
    shift = 0.0
    while q:
        n = len(q)
        if n == 1:
            out.append(q[0] + moved)
            break
        if e[-1] <= _EPS * _EPS * (q[-1] + moved) or e[-1] <= _EPS * _EPS * q[-1]:
            out.append(q.pop() + moved)
            e.pop()
            shift = 0.0
            continue
        while True:
            d, least, new_q, new_e = q[0] - shift, q[0] - shift, [], []
            for i in range(n - 1):
                top = d + e[i]
                new_q.append(top)
                new_e.append(e[i] * q[i + 1] / top if e[i] else 0.0)
                d = (d * (q[i + 1] / top) if e[i] else q[i + 1]) - shift
                least = min(least, d)
            new_q.append(d)
            if least >= 0 or shift == 0.0:
                break
            # The shift went beyond the smallest value: take less of it, and at last none.
            shift = shift / 4 if shift > _EPS * (moved + q[-1]) else 0.0
        q, e, moved = new_q, new_e, moved + shift
        # The last pivot bounds the smallest value from above, its coupling to the rest says by how much.
        shift = max(0.0, min(least, q[-1]) - np.sqrt(e[-1] * q[-1]) if e[-1] < q[-1] else 0.0)
    return np.sort(np.array(out))[::-1]


def _twisted(q: np.ndarray, e: np.ndarray, value: float) -> tuple[np.ndarray, float]:
    """(unit vector, correction of the value) for a squared singular value."""
    n = len(q)
    tiny = _EPS * _EPS * float(q.max())
    down, up = np.empty(n), np.empty(n)  # remainders of the factorisations from the top and from the bottom
    lower, upper = np.empty(n - 1), np.empty(n - 1)
    root = np.sqrt(q[:-1] * e)  # the off-diagonal of the squared matrix
    down[0] = -value
    for i in range(n - 1):
        pivot = down[i] + q[i]
        pivot = pivot if abs(pivot) > tiny else tiny
        lower[i] = root[i] / pivot
        down[i + 1] = e[i] * down[i] / pivot - value
    up[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = e[i] + up[i + 1]
        pivot = pivot if abs(pivot) > tiny else tiny
        upper[i] = root[i] / pivot
        up[i] = q[i] * up[i + 1] / pivot - value
    fit = down + up + value
    at = int(np.argmin(np.abs(fit)))
    z = np.zeros(n)
    z[at] = 1.0
    for i in range(at - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(at, n - 1):
        z[i + 1] = -upper[i] * z[i]
    square = float(z @ z)
    return z / np.sqrt(square), float(fit[at]) / square


def _vector(q: np.ndarray, e: np.ndarray, value: float) -> np.ndarray:
    """The unit vector of a squared singular value, which is corrected on the way."""
    z = np.ones(1)
    for _ in range(3 if len(q) > 1 else 0):
        z, correction = _twisted(q, e, value)
        value += correction
    return z


def _apart(z: np.ndarray, near: list[np.ndarray], q: np.ndarray, e: np.ndarray, value: float) -> np.ndarray:
    """A vector for a value so close to others that its factorisation may give one of theirs: inverse iteration at right angles to them."""
    others = np.array(near)
    root = np.sqrt(q[:-1] * e)
    squared = np.diag(q + np.concatenate([[0.0], e])) + np.diag(root, 1) + np.diag(root, -1)
    moved = squared - (value * (1 + 8 * _EPS)) * np.eye(len(q))
    left = z - others.T @ (others @ z)
    if left @ left < 0.25:
        left = np.random.default_rng(len(near)).normal(size=len(q))
    for _ in range(4):
        for _ in range(2):
            left = left - others.T @ (others @ left)
        left = np.linalg.solve(moved, left / np.linalg.norm(left))
    for _ in range(2):
        left = left - others.T @ (others @ left)
        left = left / np.linalg.norm(left)
    return left


def leading_directions(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(squared singular values in falling order, their right singular vectors as columns), the ``wanted`` largest that are not zero.

    Equal values get orthogonal vectors.
    """
    scale = float(np.abs(matrix).max(initial=0))
    if not scale:
        return np.empty(0), np.empty((len(matrix), 0))
    diagonal, above, v = bidiagonalised(matrix / scale)
    # With positive entries instead, the vectors differ in the signs of some coordinates only.
    turned = np.cumprod([1.0, *np.where(diagonal[:-1] * above < 0, -1.0, 1.0)])
    zero = _EPS * np.sqrt((diagonal**2).sum() + (above**2).sum())
    # A zero on the diagonal would stop the factorisations; an entry this small changes no value that counts.
    q, e = np.maximum(np.abs(diagonal), zero * _EPS) ** 2, above**2
    cuts = [0, *(np.flatnonzero(np.abs(above) <= zero) + 1), len(q)]
    found = [(value, begin, end) for begin, end in zip(cuts[:-1], cuts[1:], strict=True) for value in squared_values(q[begin:end], e[begin : end - 1])]
    found = sorted((f for f in found if f[0] > (zero * len(q)) ** 2), reverse=True)[:wanted]
    vectors: list[np.ndarray] = []
    for i, (value, begin, end) in enumerate(found):
        part = q[begin:end], e[begin : end - 1]
        near = [vectors[j][begin:end] for j in range(i) if found[j][1] == begin and found[j][0] - value < _CLOSE * value]
        z = np.zeros(len(q))
        z[begin:end] = _vector(*part, value)
        if near:
            z[begin:end] = _apart(z[begin:end], near, *part, value)
        vectors.append(z)
    return np.array([f[0] for f in found]) * scale**2, v @ (np.array(vectors).reshape(-1, len(q)).T * turned[:, None])
