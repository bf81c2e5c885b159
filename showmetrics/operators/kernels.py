"""Small NumPy helpers run inside grouped pandas tasks: k-means and the knee.

Spark groups the points by show; each helper sees one show's points, whose
number is bounded by the show's series (spikes) or its 5,000 kept episodes
(titles).  Points are dense rows or sparse rows (TF-IDF); sparse rows are kept
in compressed form, so memory grows with the non-zero weights and k times the
vocabulary, never with points times vocabulary.
"""

from __future__ import annotations

import math

import numpy as np

SEED = 42


class Points:
    """Dense (n x d) or sparse (compressed rows) points with the few operations k-means needs."""

    def __init__(self, dense=None, indptr=None, indices=None, data=None, dim=None):
        self.dense = dense
        self.indptr, self.indices, self.data = indptr, indices, data
        if dense is not None:
            self.n, self.dim = dense.shape
            self.norms = (dense * dense).sum(1)
        else:
            self.n, self.dim = len(indptr) - 1, dim
            self.row_of = np.repeat(np.arange(self.n), np.diff(indptr))
            self.norms = np.bincount(self.row_of, weights=data * data, minlength=self.n)

    @classmethod
    def sparse(cls, rows: list[tuple[list[int], list[float]]], dim: int) -> "Points":
        lengths = [len(i) for i, _ in rows]
        indptr = np.concatenate([[0], np.cumsum(lengths)]).astype(int)
        indices = np.array([j for i, _ in rows for j in i], dtype=int)
        data = np.array([w for _, ws in rows for w in ws], dtype=float)
        return cls(indptr=indptr, indices=indices, data=data, dim=max(dim, 1))

    def rows(self, idx) -> np.ndarray:
        idx = np.atleast_1d(idx)
        if self.dense is not None:
            return self.dense[idx]
        out = np.zeros((len(idx), self.dim))
        for r, i in enumerate(idx):
            a, b = self.indptr[i], self.indptr[i + 1]
            out[r, self.indices[a:b]] = self.data[a:b]
        return out

    def dots(self, C: np.ndarray) -> np.ndarray:
        if self.dense is not None:
            return self.dense @ C.T
        out = np.empty((self.n, len(C)))
        for i, c in enumerate(C):
            out[:, i] = np.bincount(self.row_of, self.data * c[self.indices], self.n)
        return out

    def sq_dist(self, C: np.ndarray) -> np.ndarray:
        d = self.norms[:, None] - 2 * self.dots(C) + (C * C).sum(1)[None, :]
        return np.maximum(d, 0.0)

    def means(self, labels: np.ndarray, k: int, previous: np.ndarray) -> np.ndarray:
        counts = np.bincount(labels, minlength=k).astype(float)
        if self.dense is not None:
            sums = np.zeros((k, self.dim))
            np.add.at(sums, labels, self.dense)
        else:
            cell = labels[self.row_of] * self.dim + self.indices
            sums = np.bincount(cell, self.data, k * self.dim).reshape(k, self.dim)
        out = previous.copy()
        filled = counts > 0
        out[filled] = sums[filled] / counts[filled, None]
        return out


def _kmeans_pp(P: Points, k: int, rng: np.random.Generator) -> np.ndarray:
    """Greedy k-means++ seeding (several candidates per step, best kept)."""
    n = P.n
    trials = 2 + int(math.log(k)) if k > 1 else 1
    centers = [P.rows(rng.integers(n))[0]]
    closest = P.sq_dist(np.array(centers))[:, 0]
    for _ in range(1, k):
        total = closest.sum()
        if total <= 0:
            candidates = rng.integers(n, size=trials)
        else:
            candidates = np.minimum(np.searchsorted(np.cumsum(closest), rng.random(trials) * total), n - 1)
        cand_rows = P.rows(candidates)
        dist = P.sq_dist(cand_rows)
        pots = np.minimum(closest[:, None], dist).sum(0)
        best = int(np.argmin(pots))
        centers.append(cand_rows[best])
        closest = np.minimum(closest, dist[:, best])
    return np.array(centers)


def kmeans(X, k: int, seed: int = SEED, max_iter: int = 300) -> tuple[np.ndarray, float]:
    """Lloyd's k-means from seeded k-means++; labels numbered by first member.

    ``X`` is a dense array or a ``Points``.  Returns (labels, inertia).  Points
    are expected in a stable order (callers sort them), so the result never
    depends on input order.
    """
    P = X if isinstance(X, Points) else Points(dense=np.asarray(X, float))
    n = P.n
    k = max(1, min(k, n))
    rng = np.random.default_rng(seed)
    C = _kmeans_pp(P, k, rng)
    labels = np.full(n, -1)
    d = P.sq_dist(C)
    for _ in range(max_iter):
        new = d.argmin(1)
        if np.array_equal(new, labels):
            break
        labels = new
        C = P.means(labels, k, C)
        empty = np.bincount(labels, minlength=k) == 0
        if empty.any():
            far = int(d.min(1).argmax())
            C[np.flatnonzero(empty)] = P.rows(far)[0]
        d = P.sq_dist(C)
    labels = d.argmin(1)
    inertia = float(d[np.arange(n), labels].sum())
    _, first, at = np.unique(labels, return_index=True, return_inverse=True)
    return first.argsort().argsort()[at], inertia


def knee(ks: list[int], inertia: list[float], max_k: int) -> int:
    """Knee of a convex decreasing curve (Kneedle, sensitivity 1).

    One point gives 1; a curve without a knee gives min(2, max_k).
    """
    if len(ks) <= 1:
        return 1
    x = np.asarray(ks, float)
    y = np.asarray(inertia, float)
    fallback = min(2, max_k)
    if x.max() == x.min() or y.max() == y.min():
        return fallback
    xn = (x - x.min()) / (x.max() - x.min())
    yn = (y - y.min()) / (y.max() - y.min())
    yn = yn.max() - yn
    diff = yn - xn
    n = len(diff)

    def is_max(i: int) -> bool:
        return diff[i] >= diff[max(i - 1, 0)] and diff[i] >= diff[min(i + 1, n - 1)]

    def is_min(i: int) -> bool:
        return diff[i] <= diff[max(i - 1, 0)] and diff[i] <= diff[min(i + 1, n - 1)]

    maxima = [i for i in range(n) if is_max(i)]
    if not maxima:
        return fallback
    step = float(np.abs(np.diff(xn)).mean())
    threshold = 0.0
    threshold_index = maxima[0]
    for i in range(n):
        if i < maxima[0]:
            continue
        if xn[i] == 1.0:
            break
        if i in maxima:
            threshold = diff[i] - step
            threshold_index = i
        if is_min(i):
            threshold = 0.0
        if diff[i + 1] < threshold:
            return int(x[threshold_index])
    return fallback
