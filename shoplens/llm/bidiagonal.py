"""Singular values and directions of a small triangular matrix, by the bidiagonal qd method.

Householder reflections bring the matrix to bidiagonal form; differential quotient-difference
steps with shifts (dqds) find its singular values, small ones as accurately as large ones;
a twisted factorisation at each value gives its direction.  All matrices here are
dimension by dimension, however many rows the data have.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)
TINY = float(np.finfo(float).tiny)
CLUSTER = 1e-3                    # values closer than this share of the largest get directions made orthogonal


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """Unit vector whose reflection takes ``x`` to a multiple of the first axis; None if it is there."""
    if not np.any(x[1:]):
        return None
    v = x / np.abs(x).max()
    v[0] += math.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right basis V of ``r = U B V'``; the left basis is not kept."""
    a, n = r.astype(float), r.shape[1]
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        if v is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = _reflector(a[k, k + 1:]) if k + 2 < n else None
        if v is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One step towards the factors of ``B'B - shift``, and its least remainder; None if the shift is too large."""
    new_q, new_e = [], []
    d = least = q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else (new_q + [d], new_e, least)


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix without zeros above its diagonal, largest first."""
    found: list[float] = []
    pending = [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while pending:
        q, e, moved = pending.pop()
        shift = 0.0
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS ** 2 * (moved + q[i]) + TINY), None)
            if cut is not None:                       # the matrix falls into two, which are solved apart
                pending.append((q[:cut + 1], e[:cut], moved))
                q, e, shift = q[cut + 1:], e[cut + 1:], 0.0
                continue
            step = _dqds(q, e, shift)
            if step is None:                          # a smaller shift will do; none at all always does
                shift = shift / 2 if shift > EPS * moved and shift > TINY else 0.0
                continue
            moved += shift
            q, e, least = step
            # The least remainder bounds the least value from above, closely once the end has settled.
            shift = max(0.0, least - math.sqrt(e[-1]) * math.sqrt(q[-1])) if e[-1] < q[-1] else 0.0
        found.extend(moved + x for x in q)
    return np.sort(np.array(found))[::-1]


def twisted_direction(diagonal: np.ndarray, upper: np.ndarray, value: float, start: np.ndarray | None = None) -> np.ndarray:
    """Unit vector z with ``B'B z = value z``, from a twisted factorisation of ``B'B - value``.

    The matrix is factored from the top and from the bottom; the two meet at the row where
    the remainder is least, and z follows from there both ways.  With ``start`` the factors
    solve one step of inverse iteration from that vector instead.
    """
    n = len(diagonal)
    main = diagonal ** 2
    main[1:] += upper ** 2
    off = diagonal[:-1] * upper
    floor = EPS * max(float(main.max()), TINY) * EPS
    down, up = np.empty(n), np.empty(n)
    down[0], up[-1] = main[0] - value, main[-1] - value
    for i in range(1, n):
        before = down[i - 1] if abs(down[i - 1]) > floor else floor
        down[i] = main[i] - value - off[i - 1] ** 2 / before
    for i in range(n - 2, -1, -1):
        after = up[i + 1] if abs(up[i + 1]) > floor else floor
        up[i] = main[i] - value - off[i] ** 2 / after
    down[np.abs(down) <= floor] = floor
    up[np.abs(up) <= floor] = floor
    rest = down + up - (main - value)
    k = int(np.argmin(np.abs(rest)))
    z = np.zeros(n)
    if start is None:
        z[k] = 1.0
        load = np.zeros(n)
    else:
        load = start.copy()
        for i in range(k):
            load[i + 1] -= off[i] / down[i] * load[i]
        for i in range(n - 1, k, -1):
            load[i - 1] -= off[i - 1] / up[i] * load[i]
        z[k] = load[k] / (rest[k] if abs(rest[k]) > floor else floor)
    for i in range(k - 1, -1, -1):
        z[i] = (load[i] - off[i] * z[i + 1]) / down[i]
    for i in range(k + 1, n):
        z[i] = (load[i] - off[i - 1] * z[i - 1]) / up[i]
    return z / np.linalg.norm(z)


def _block_directions(diagonal: np.ndarray, upper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values and directions (columns) of one unreduced bidiagonal block."""
    values = squared_values(diagonal, upper)
    found = np.zeros((len(diagonal), len(values)))
    for j, value in enumerate(values):
        z = twisted_direction(diagonal, upper, value)
        close = [i for i in range(j) if values[i] - value <= CLUSTER * values[0]]
        if close:                                     # directions of near equal values may come out alike
            peers = found[:, close]
            for attempt in range(4):
                rest = z - peers @ (peers.T @ z)
                if np.linalg.norm(rest) < 0.1:        # start anew from an axis that the peers leave free
                    free = np.argsort(np.sum(peers ** 2, axis=1), kind="stable")[attempt % len(z)]
                    rest = np.eye(len(z))[free]
                    rest -= peers @ (peers.T @ rest)
                z = twisted_direction(diagonal, upper, value, rest / np.linalg.norm(rest))
            z -= peers @ (peers.T @ z)
            z -= peers @ (peers.T @ z)
            z /= np.linalg.norm(z)
        found[:, j] = z
    return values, found


def right_singular(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``r``, largest first, and its right singular vectors as columns."""
    scale = float(np.abs(r).max()) if r.size else 0.0
    if not scale:
        return np.zeros(r.shape[1]), np.eye(r.shape[1])
    diagonal, upper, right = bidiagonalise(r / scale)
    apart = np.flatnonzero(np.abs(upper) <= EPS * np.finfo(float).resolution * np.abs(diagonal).max())
    values, directions = [], []
    for begin, end in zip([0, *(apart + 1)], [*(apart + 1), len(diagonal)], strict=True):
        found, z = _block_directions(diagonal[begin:end], upper[begin:end - 1])
        values.append(found)
        directions.append(right[:, begin:end] @ z)
    order = np.argsort(-np.concatenate(values), kind="stable")
    return np.concatenate(values)[order] * scale ** 2, np.concatenate(directions, axis=1)[:, order]
