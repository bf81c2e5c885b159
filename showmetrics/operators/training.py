"""Per-show download models: design matrix, pruning, feature selection, fit, score.

The order of work follows the regression workflow: candidate predictors, leak
removal, an extra shift of rolling columns, removal of constant columns and of
rows with gaps, collinearity pruning, cross-validated recursive feature
elimination (ridge, penalty 1, unscaled), scaling, penalty tuning, residual
outlier removal, a chronological split, the final fit and the hold-out score.
Selection, scaling, tuning and outlier removal all see the test rows, so the
hold-out R2 is optimistic; the model is not refitted on the newest rows.

Each show is trained in one grouped task.  Its rows stay in memory only while they
are few; a long series is read again from a temporary file for every step.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from showmetrics.operators import ridge
from showmetrics.operators import windows as Wn

CANDIDATES = [
    "episodes_released", "rolling_mean", "rolling_std", "is_anomalous",
    "day_of_week", "month", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos",
    "lag_1", "lag_7", "lag_14", "rolling_min_7", "rolling_max_7", "rolling_median_7", "expanding_mean",
    "is_weekend", "fourier_sin_1", "fourier_cos_1", "fourier_sin_2", "fourier_cos_2",
    "released_lag_1", "released_lag_2", "released_lag_3", "released_lag_7", "released_rolling_7",
    "e_x_lag_1", "e_x_lag_2", "e_x_lag_3", "e_x_lag_7", "e_x_rolling_7", "e_x_weekend", "e_x_dow_sin", "e_x_dow_cos",
]
D = len(CANDIDATES)
COLLINEAR_LIMIT = 0.95
SELECTION_ALPHA = 1.0


def candidates(target: str = "downloads") -> list[str]:
    """Names of the candidate predictors; the downloads take the place of a target that is one of them."""
    return ["downloads" if c == target else c for c in CANDIDATES]


def candidate_columns(daily: DataFrame, y: str = "downloads", consistent: bool = False) -> DataFrame:
    """All candidate predictors per series row; rolling columns get one more shift.

    By default the rolling minimum, maximum and median end up two rows back
    (t-8..t-2) while forecasts use t-7..t-1; ``consistent`` uses t-7..t-1 in
    training too.
    """
    df = Wn.target_lags(daily, y)
    df = Wn.rolling_order_stats(df, y, shift=0 if consistent else 1)
    df = Wn.expanding_mean(df, y)
    df = Wn.calendar_features(df)
    df = Wn.release_lags(df)
    df = Wn.release_interactions(df)
    return df.withColumns({c: F.lag(c, 1).over(Wn.in_order()) for c in ("rolling_mean", "rolling_std")})


def design_matrix(daily: DataFrame, y: str = "downloads", consistent: bool = False) -> DataFrame:
    """Design rows of every show with at least one varying predictor and 3 complete rows.

    Columns: podcast_id, row_pos, drow (1-based position among design rows),
    x (all candidates, inactive ones 0), y, active (mask), n.
    """
    # The target is set aside first: its own column may be among those shifted.
    df = candidate_columns(daily.withColumn("y", F.col(y)), "y", consistent)
    df = df.select("podcast_id", "row_pos", "y", *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(candidates(y))])
    show = Window.partitionBy("podcast_id")
    x = [F.col(f"x{i}") for i in range(D)]
    active = [F.coalesce(F.max(v).over(show) > F.min(v).over(show), F.lit(False)) for v in x]
    df = df.withColumn("active", F.array(*active))
    on = [F.col("active")[i] for i in range(D)]
    complete = reduce(Column.__and__, [~a | v.isNotNull() for a, v in zip(on, x)])
    rows = df.filter(complete & F.col("y").isNotNull() & F.array_contains("active", True))
    rows = rows.withColumn("n", F.count(F.lit(1)).over(show)).withColumn(
        "drow", F.row_number().over(show.orderBy("row_pos"))
    )
    values = F.array(*[F.when(a, v).otherwise(0.0) for a, v in zip(on, x)])
    return rows.filter(F.col("n") >= 3).select("podcast_id", "row_pos", "drow", values.alias("x"), "y", "active", "n")


def design_long(design: DataFrame) -> DataFrame:
    """Design rows flattened to (podcast_id, row_pos, feature, value) for active features."""
    names = F.array(*[F.lit(c) for c in CANDIDATES])
    return design.select(
        "podcast_id", "row_pos", F.posexplode(F.arrays_zip("x", "active")).alias("i", "z")
    ).filter(F.col("z.active")).select(
        "podcast_id", "row_pos", F.element_at(names, F.col("i") + 1).alias("feature"), F.col("z.x").alias("value")
    )


def centred(design: DataFrame, materialize: Callable = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """(rows with x and y centred per show, per-show means).  Ridge with an intercept is unchanged by this."""
    means = materialize(
        design.groupBy("podcast_id").agg(F.array(*[F.avg(F.col("x")[i]) for i in range(D)]).alias("mx"), F.avg("y").alias("my"))
    )
    rows = design.join(means, "podcast_id").withColumn("x", F.zip_with("x", "mx", lambda a, m: a - m))
    return rows.withColumn("y", F.col("y") - F.col("my")), means


def with_folds(rows: DataFrame) -> DataFrame:
    """Contiguous folds over design rows: 2 below 4 rows, else min(5, n div 2)."""
    k = F.when(F.col("n") < 4, F.lit(2)).otherwise(F.least(F.lit(5), F.floor(F.col("n") / 2)))
    q = F.floor(F.col("n") / F.col("n_folds"))
    r = F.col("n") % F.col("n_folds")
    i = F.col("drow") - 1
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor(F.try_divide(i - big, q)))
    return rows.withColumn("n_folds", k.cast("int")).withColumn("fold", F.coalesce(fold, F.lit(0)).cast("int"))


def uncorrelated(total: ridge.Sums) -> np.ndarray:
    """Which features correlate with no earlier one beyond the limit."""
    _, _, xx, _ = total.centred()
    size = np.sqrt(np.maximum(np.diag(xx), 0))
    with np.errstate(divide="ignore", invalid="ignore"):
        close = np.abs(xx) / np.outer(size, size) > COLLINEAR_LIMIT
    return ~np.triu(close & (np.outer(size, size) > 0), 1).any(0)


def select(sums: ridge.Sums, rows: ridge.Rows | None) -> np.ndarray:
    """Ranks of features by cross-validated elimination: 1 for the chosen ones, then 2 for the last to go.

    The number of features is the one with the best mean score over the folds (the
    smallest of equals); which ones they are is decided on all rows.
    """
    k, m = sums.sx.shape
    fits = ridge.Sums(*(np.concatenate([some, [every]]) for some, every in zip(sums.others(), sums.total())))
    mean, steps = np.zeros(m), np.zeros(m, int)
    for step, (w, b, inside) in enumerate(ridge.eliminate(fits, SELECTION_ALPHA)):
        mean[m - 1 - step] = ridge.scores(w[:k], b[:k], sums, rows).mean()
        steps += inside[k]
    return np.maximum(1, m + 1 - steps - int(mean.argmax()))


def usual(residual: np.ndarray) -> np.ndarray:
    """Which rows lie within 3 sample deviations; all of them if there is no deviation or fewer than 3 would stay."""
    spread = residual.std(ddof=1)
    inside = np.abs(residual - residual.mean()) <= 3 * spread
    return inside if spread > 0 and inside.sum() >= 3 else np.ones(len(residual), bool)


def held_out(kept: np.ndarray) -> np.ndarray:
    """The last fifth of the kept rows, at least 2 of them, but never all."""
    n = int(kept.sum())
    return kept & (np.cumsum(kept) > n - min(max(2, int(n * 0.2 + 0.5)), n - 1))


IN_MEMORY = 32 << 20  # bytes of a show's rows


def tune_show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One show: its rows with folds in; selection, scales, penalty, the fits and what they say of each row out."""
    first = next(batches)
    active = np.array(first.column("active")[0].as_py())
    with tempfile.SpooledTemporaryFile(IN_MEMORY) as file:
        positions, n, sx, sy = [], 0, 0.0, 0.0
        columns = ["x", "y", "fold"]
        with pa.ipc.new_stream(file, first.select(columns).schema) as kept_rows:
            for batch in chain([first], batches):
                positions.append(batch.column("row_pos"))
                kept_rows.write_batch(batch.select(columns))
                for x, y, _ in ridge.rows_of([batch]):
                    n, sx, sy = n + len(y), sx + x.sum(0), sy + y.sum()
        mx, my = sx / n, sy / n

        def again() -> Iterator[ridge.Rows]:
            """The rows about their means; ridge with an intercept is unchanged by this."""
            file.seek(0)
            for x, y, fold in ridge.rows_of(pa.ipc.open_stream(file)):
                yield ridge.Rows(x - mx, y - my, fold)

        sums, rows = ridge.add_up(again())
        total = sums.total()
        kept = np.flatnonzero(active & uncorrelated(total))
        one = np.ones(D)
        ranking = np.zeros(D, int)
        ranking[kept] = select(sums.part(kept, one), rows and rows._replace(x=rows.x[:, kept]))

        chosen = np.flatnonzero(ranking == 1)
        spread = np.sqrt(np.maximum(np.diag(total.centred()[2]) / total.n, 0))
        scale = one.copy()
        scale[chosen] = np.where(spread > 0, spread, 1)[chosen]
        alpha, score = ridge.best_penalty(
            sums.part(chosen, scale), rows and rows._replace(x=rows.x[:, chosen] / scale[chosen])
        )

        def fit(some: ridge.Sums) -> tuple[np.ndarray, float, np.ndarray]:
            """Weights and intercept of the fit on some of the rows, and its predictions for all of them."""
            w, b = ridge.solve(some.part(chosen, scale), alpha)
            weights = np.zeros(D)
            weights[chosen] = w
            return weights, float(b), np.concatenate([b + x[:, chosen] / scale[chosen] @ w for x, _, _ in again()])

        y = np.concatenate([part.y for part in again()])
        w_all, b_all, guess = fit(total)
        residual = y - guess
        inside = usual(residual)
        test = held_out(inside)
        train = inside & ~test
        ends = np.cumsum([len(part.y) for part in again()])[:-1]
        learned = (ridge.Rows(x[at], v[at], np.zeros(at.sum(), int)) for (x, v, _), at in zip(again(), np.split(train, ends)))
        w, b, guess = fit(ridge.add_up(learned)[0].total())

    found = {
        "podcast_id": first.column("podcast_id")[0].as_py(),
        "active": active.tolist(),
        "selected": (ranking == 1).tolist(),
        "ranking": ranking.tolist(),
        "scale": scale.tolist(),
        "best_alpha": alpha,
        "cv_score": score,
        "w_all": w_all.tolist(),
        "b_all": b_all,
        "n_folds": len(sums.n),
        "mx": mx.tolist(),
        "my": my,
        "w": w.tolist(),
        "b": b,
        "n_fit": int(train.sum()),
    }
    each = [pa.chunked_array(positions).combine_chunks(), *map(pa.array, (y, residual, inside, test, guess))]
    each = pa.StructArray.from_arrays(each, fields=list(ROW))
    one_show = pa.RecordBatch.from_pylist([found], pa.schema(list(TUNED)[:-1]))
    yield pa.RecordBatch.from_arrays([*one_show.columns, pa.ListArray.from_arrays([0, n], each)], schema=TUNED)


ROW = pa.struct(
    {
        "row_pos": pa.int32(),
        "y": pa.float64(),
        "residual": pa.float64(),
        "kept": pa.bool_(),
        "test": pa.bool_(),
        "pred_c": pa.float64(),
    }
)
TUNED = pa.schema(
    {
        "podcast_id": pa.string(),
        "active": pa.list_(pa.bool_()),
        "selected": pa.list_(pa.bool_()),
        "ranking": pa.list_(pa.int32()),
        "scale": pa.list_(pa.float64()),
        "best_alpha": pa.float64(),
        "cv_score": pa.float64(),
        "w_all": pa.list_(pa.float64()),
        "b_all": pa.float64(),
        "n_folds": pa.int32(),
        "mx": pa.list_(pa.float64()),
        "my": pa.float64(),
        "w": pa.list_(pa.float64()),
        "b": pa.float64(),
        "n_fit": pa.int64(),
        "rows": pa.list_(ROW),
    }
)


def _in_order(rows: DataFrame) -> DataFrame:
    """Each show's rows in series order, so that equal rows give equal sums and ties fall alike."""
    return rows.repartition("podcast_id").sortWithinPartitions("podcast_id", "row_pos")


def select_and_tune(rows: DataFrame) -> DataFrame:
    """One row per show: its selection, scales, penalty and fits, with residuals and predictions in ``rows``.

    ``rows`` are design rows with folds.  They come to a show's task in the order and
    the partitions in which their windows left them.
    """
    active = F.when(F.col("drow") == 1, F.col("active")).alias("active")
    rows = _in_order(rows).select("podcast_id", "row_pos", "x", "y", "fold", active)
    return rows.groupBy("podcast_id").applyInArrow(tune_show, from_arrow_schema(TUNED))


def fit_and_score(rows: DataFrame, tuned: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(models, hold-out rows, residual flags) after outlier removal and the chronological split.

    ``tuned``, what ``select_and_tune`` made of ``rows``, saves doing that again.
    """
    tuned = select_and_tune(rows) if tuned is None else tuned
    each = tuned.select("podcast_id", F.inline("rows"))
    holdout = each.filter("test").select("podcast_id", "row_pos", "y", "pred_c")
    return tuned.drop("rows", "mx", "my"), holdout, each.select("podcast_id", "row_pos", "residual", "kept")


def _pick(arr: str) -> F.Column:
    """Elements of ``arr`` at the selected positions, in candidate order."""
    pairs = F.arrays_zip(F.col(arr).alias("v"), F.col("selected").alias("sel"))
    return F.transform(F.filter(pairs, lambda z: z["sel"]), lambda z: z["v"])


def model_rows(models: DataFrame, means: DataFrame, scores: DataFrame, run_at, target: str = "downloads") -> DataFrame:
    """One model row per show in plain arrays (features, means, scales, coefficients)."""
    m = models.join(means, "podcast_id").join(scores, "podcast_id", "left").withColumn(
        "names", F.array(*[F.lit(c) for c in candidates(target)])
    )
    return m.select(
        "podcast_id",
        F.lit(target).alias("target"),
        _pick("names").alias("features"),
        _pick("mx").alias("means"),
        _pick("scale").alias("scales"),
        _pick("w").alias("coefficients"),
        (F.col("b") + F.col("my")).alias("intercept"),
        "best_alpha",
        F.col("r2").alias("score"),
        F.col("n_fit").cast("int").alias("n_train"),
        F.col("n_test").cast("int").alias("n_test"),
        F.lit(run_at).cast("timestamp").alias("run_at"),
    )
