"""Ridge fits of one show from sums over its rows, read once and batch by batch.

A grouped task reads a show's rows as a stream of Arrow batches and keeps only
what ridge needs of each fold: counts and sums of x, y, x x', x y and y y.  So
the rows are never shuffled for the fits nor held together, and every model of
the cross-validation comes from small stacks of matrices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALPHA_GRID = tuple(10 ** (-3 + 6 * j / 19) for j in range(20))
FEW_ROWS = 4  # shows with fewer rows are scored by their mean absolute error


class Sums(NamedTuple):
    """Sums over rows.  Leading axes, if any, number the folds."""

    n: np.ndarray
    sx: np.ndarray
    sy: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    syy: np.ndarray

    def total(self) -> Sums:
        return Sums(*(v.sum(0) for v in self))

    def others(self) -> Sums:
        """For every fold, the sums over all other folds."""
        return Sums(*(v.sum(0) - v for v in self))

    def part(self, chosen: np.ndarray, scale: np.ndarray) -> Sums:
        """The sums for some of the features, each divided by its scale."""
        s = scale[chosen]
        xx = self.sxx[..., chosen, :][..., chosen] / np.outer(s, s)
        return Sums(self.n, self.sx[..., chosen] / s, self.sy, xx, self.sxy[..., chosen] / s, self.syy)

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Means of x and y, and the sums of x x' and x y about them."""
        n = np.asarray(self.n, float)[..., None]
        mx, my = self.sx / n, self.sy / self.n
        xx = self.sxx - n[..., None] * mx[..., :, None] * mx[..., None, :]
        return mx, my, xx, self.sxy - n * mx * np.asarray(my)[..., None]


class Rows(NamedTuple):
    """The rows themselves, kept of shows with few of them."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[Rows]:
    """The rows (``x``, ``y``, ``fold`` if any) of each batch that has some."""
    for batch in batches:
        if batch.num_rows:
            y = batch.column("y").to_numpy(zero_copy_only=False).astype(float)
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(y), -1)
            folded = "fold" in batch.schema.names
            yield Rows(x, y, batch.column("fold").to_numpy(zero_copy_only=False) if folded else np.zeros(len(y), int))


def read(batches: Iterable[pa.RecordBatch]) -> tuple[Sums, Rows | None]:
    """Sums per fold of a show's rows, and the rows if they are few."""
    return add_up(rows_of(batches))


def add_up(parts: Iterable[Rows]) -> tuple[Sums, Rows | None]:
    """Sums per fold over all parts of a show's rows, and the rows if they are few."""
    found: dict[int, list] = {}
    few: list[Rows] = []
    seen = 0
    for x, y, fold in parts:
        for k in np.unique(fold):
            a, b = x[fold == k], y[fold == k]
            sums = (float(len(b)), a.sum(0), b.sum(), a.T @ a, a.T @ b, b @ b)
            found[k] = [u + v for u, v in zip(found[k], sums)] if k in found else list(sums)
        seen += len(y)
        few = [*few, Rows(x, y, fold)] if seen < FEW_ROWS else []
    sums = Sums(*(np.stack(v) for v in zip(*(found[k] for k in sorted(found)))))
    return sums, Rows(*map(np.concatenate, zip(*few))) if few else None


def solve(sums: Sums, alpha: float | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ridge weights and unpenalised intercepts of every stacked system."""
    mx, my, xx, xy = sums.centred()
    penalty = np.asarray(alpha)[..., None, None] * np.eye(xx.shape[-1])
    w = np.linalg.solve(xx + penalty, np.broadcast_to(xy, (xx + penalty).shape[:-1])[..., None])[..., 0]
    return w, my - (mx * w).sum(-1)


def scores(w: np.ndarray, b: np.ndarray, folds: Sums, rows: Rows | None) -> np.ndarray:
    """Every fold's score under its own model: R2, or the negative mean absolute error of few rows."""
    if rows is not None:
        of = [rows.fold == k for k in np.unique(rows.fold)]
        return -np.stack(
            [np.abs(rows.y[at] - b[..., k, None] - w[..., k, :] @ rows.x[at].T).mean(-1) for k, at in enumerate(of)], axis=-1
        )
    wx = (w * folds.sx).sum(-1)
    squares = folds.n * b * b + 2 * b * wx + np.einsum("...i,...ij,...j->...", w, folds.sxx, w)
    error = np.maximum(folds.syy - 2 * (b * folds.sy + (w * folds.sxy).sum(-1)) + squares, 0)
    spread = np.maximum(folds.syy - folds.sy**2 / folds.n, 0)
    least = 1e-12 * np.maximum(folds.syy, 1)
    return np.where(spread > least, 1 - error / np.where(spread > least, spread, 1), error <= least)


def best_penalty(folds: Sums, rows: Rows | None, grid: tuple[float, ...] = ALPHA_GRID) -> tuple[float, float]:
    """The penalty with the highest mean score over the folds (the smallest of equals), and that score."""
    w, b = solve(folds.others(), np.array(grid)[:, None])
    mean = scores(w, b, folds, rows).mean(-1)
    return grid[int(mean.argmax())], float(mean.max())


def eliminate(sums: Sums, alpha: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Take the feature of least weight out of every stacked ridge fit, until one is left.

    Yields the weights, the intercepts and which features are in, from all features
    to one.  Only the first fit is solved.  Taking feature p out of a solution w with
    inverse V leaves w - V[:, p] w[p] / V[p, p], and V changes alike (a sweep).  The
    systems are scaled to a unit diagonal first, which keeps the sweeps exact enough
    when features differ by orders of magnitude.
    """
    mx, my, xx, xy = sums.centred()
    xx = xx + alpha * np.eye(xx.shape[-1])
    unit = 1 / np.sqrt(np.diagonal(xx, axis1=-2, axis2=-1))
    inverse = np.linalg.inv(xx * unit[:, :, None] * unit[:, None, :])
    w = np.einsum("kij,kj->ki", inverse, xy * unit)
    inside, fits = np.ones(w.shape, bool), np.arange(len(w))
    for left in range(w.shape[1], 0, -1):
        weights = np.where(inside, w * unit, 0)
        yield weights, my - (mx * weights).sum(1), inside.copy()
        if left > 1:
            out = np.where(inside, np.abs(weights), np.inf).argmin(1)
            column = inverse[fits, :, out]
            pivot = column[fits, out]
            w = w - column * (w[fits, out] / pivot)[:, None]
            inverse = inverse - column[:, :, None] * column[:, None, :] / pivot[:, None, None]
            inside[fits, out] = False


def fit_show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One show: the fit on its rows (``x``, ``y``) with the penalty ``alpha`` that they carry."""
    first = next(batches)
    sums, _ = read(chain([first], batches))
    w, b = solve(sums.total(), first.column("alpha")[0].as_py())
    show = first.column("podcast_id").slice(0, 1)
    yield pa.RecordBatch.from_arrays(
        [show, pa.array([w.tolist()]), pa.array([float(b)]), pa.array([int(sums.n.sum())])], ["podcast_id", "w", "b", "n_fit"]
    )


def fit_models(rows: DataFrame, alpha: str | float) -> DataFrame:
    """One model per show: ``w``, ``b`` and ``n_fit``; ``alpha`` is a penalty or the column that holds each show's."""
    penalty = F.col(alpha) if isinstance(alpha, str) else F.lit(float(alpha))
    rows = rows.select("podcast_id", "x", "y", penalty.alias("alpha"))
    return rows.groupBy("podcast_id").applyInArrow(fit_show, "podcast_id string, w array<double>, b double, n_fit long")


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Rows with ``pred`` = b + x.w from their show's model."""
    joined = rows.join(models.select("podcast_id", "w", "b"), "podcast_id")
    dot = F.aggregate(F.zip_with("x", "w", lambda a, c: a * c), F.lit(0.0), lambda acc, v: acc + v)
    return joined.withColumn("pred", F.col("b") + dot)


def tune_show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One show: the best penalty for its rows with folds, and the fit on all of them."""
    first = next(batches)
    sums, rows = read(chain([first], batches))
    alpha, score = best_penalty(sums, rows)
    w, b = solve(sums.total(), alpha)
    yield pa.RecordBatch.from_pydict(
        {
            "podcast_id": first.column("podcast_id").slice(0, 1),
            "best_alpha": [alpha],
            "best_score": [score],
            "n_folds": pa.array([len(sums.n)], pa.int32()),
            "w": [w.tolist()],
            "b": [float(b)],
        }
    )


def tune_alpha(rows: DataFrame) -> DataFrame:
    """Cross-validated penalty per show (rows with ``fold``), and ``w`` and ``b`` of the fit on all its rows."""
    return (
        rows.select("podcast_id", "x", "y", "fold")
        .groupBy("podcast_id")
        .applyInArrow(tune_show, "podcast_id string, best_alpha double, best_score double, n_folds int, w array<double>, b double")
    )
