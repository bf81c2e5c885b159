"""Download models against plain least squares on the rows, refitted for every step."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from showmetrics.operators import training as T
from showmetrics.operators import windows as W
from showmetrics.operators.ridge import ALPHA_GRID


def fit(X, y, alpha):
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ yc)
    return w, y.mean() - X.mean(0) @ w


def score(y, guess, few):
    if few:
        return -np.abs(y - guess).mean()
    total = ((y - y.mean()) ** 2).sum()
    error = ((y - guess) ** 2).sum()
    return 1 - error / total if total > 1e-9 else float(error < 1e-9)


def cross_validated(X, y, alpha):
    few = len(y) < 4
    parts = np.array_split(np.arange(len(y)), 2 if few else min(5, len(y) // 2))
    found = []
    for part in parts:
        rest = np.setdiff1d(np.arange(len(y)), part)
        w, b = fit(X[rest], y[rest], alpha)
        found.append(score(y[part], b + X[part] @ w, few))
    return found


def refitted_elimination(X, y, features):
    """(chosen features, features in the order they went) by fitting anew without each dropped one."""
    few = len(y) < 4
    parts = np.array_split(np.arange(len(y)), 2 if few else min(5, len(y) // 2))
    by_count = {}
    for part in parts:
        rest, left = np.setdiff1d(np.arange(len(y)), part), list(features)
        while left:
            w, b = fit(X[rest][:, left], y[rest], 1.0)
            by_count.setdefault(len(left), []).append(score(y[part], b + X[part][:, left] @ w, few))
            left.pop(int(np.abs(w).argmin()))
    best = max(sorted(by_count), key=lambda c: np.mean(by_count[c]))
    left, gone = list(features), []
    while len(left) > best:
        gone.append(left.pop(int(np.abs(fit(X[:, left], y, 1.0)[0]).argmin())))
    return left, gone


@pytest.fixture(scope="module")
def trained(spark):
    """Design rows of shows of 3 to 300 rows, and all that training makes of them."""
    rng = np.random.default_rng(7)
    rows = []
    for show, n in (("long", 300), ("mid", 40), ("nine", 9), ("three", 3)):
        X = rng.normal(size=(n, T.D)) * 10.0 ** rng.integers(-1, 5, T.D)
        X[:, 4] = 3 * X[:, 1] + rng.normal(size=n) * 0.01 * X[:, 1].std()  # nearly the same as an earlier one
        active = np.ones(T.D, bool)
        active[[2, 20]] = False
        if n < 10:
            active[6:] = False
        X[:, ~active] = 0
        y = 500 + 40 * X[:, 0] / X[:, 0].std() + 25 * X[:, 3] / X[:, 3].std() + rng.normal(size=n)
        if n > 100:
            y[[50, 120]] += 4000  # outliers
        rows += [(show, i + 1, i + 1, X[i].tolist(), float(y[i]), active.tolist(), n) for i in range(n)]
    design = spark.createDataFrame(
        rows, "podcast_id string, row_pos int, drow int, x array<double>, y double, active array<boolean>, n long"
    )
    centred, means = T.centred(design)
    folded = T.with_folds(centred).cache()
    tuned = T.select_and_tune(folded).cache()
    models, holdout, flags = T.fit_and_score(folded, tuned)
    by_show = {}
    for show, _, _, x, y, active, _ in rows:
        by_show.setdefault(show, ([], [], active))
        by_show[show][0].append(x)
        by_show[show][1].append(y)
    return (
        {s: (np.array(X), np.array(y), np.array(a)) for s, (X, y, a) in by_show.items()},
        {r["podcast_id"]: r for r in tuned.collect()},
        {r["podcast_id"]: r for r in models.collect()},
        {(r["podcast_id"], r["row_pos"]): r for r in holdout.collect()},
        {(r["podcast_id"], r["row_pos"]): r for r in flags.collect()},
    )


def test_pruning_and_selection_equal_refitting(trained):
    shows, tuned, *_ = trained
    for show, (X, y, active) in shows.items():
        kept = [
            j for j in np.flatnonzero(active)
            if all(abs(np.corrcoef(X[:, i], X[:, j])[0, 1]) <= 0.95 for i in np.flatnonzero(active) if i < j)
        ]
        assert 4 not in kept
        chosen, gone = refitted_elimination(X, y, kept)
        ranks = dict.fromkeys(chosen, 1) | {j: rank for rank, j in enumerate(reversed(gone), 2)}
        assert tuned[show]["ranking"] == [ranks.get(j, 0) for j in range(T.D)], show
        assert np.flatnonzero(tuned[show]["selected"]).tolist() == sorted(chosen)


def test_penalty_outliers_fit_and_hold_out(trained):
    shows, tuned, models, holdout, flags = trained
    for show, (X, y, _) in shows.items():
        chosen = np.flatnonzero(tuned[show]["selected"])
        scale = X[:, chosen].std(0)
        S = X[:, chosen] / scale
        means = [np.mean(cross_validated(S, y, a)) for a in ALPHA_GRID]
        assert tuned[show]["cv_score"] == pytest.approx(max(means), rel=1e-6)
        alpha = tuned[show]["best_alpha"]
        assert means[ALPHA_GRID.index(alpha)] == pytest.approx(max(means), rel=1e-6)

        w, b = fit(S, y, alpha)
        left = y - b - S @ w
        inside = np.abs(left - left.mean()) <= 3 * left.std(ddof=1)
        assert [flags[show, i + 1]["kept"] for i in range(len(y))] == inside.tolist()
        assert [flags[show, i + 1]["residual"] for i in range(len(y))] == pytest.approx(left, abs=1e-5)

        rows = np.flatnonzero(inside)
        tests = min(max(2, int(len(rows) * 0.2 + 0.5)), len(rows) - 1)
        train, test = rows[:-tests], rows[-tests:]
        w, b = fit(S[train], y[train], alpha)
        assert np.array(models[show]["w"])[chosen] == pytest.approx(w, rel=1e-5, abs=1e-6)
        assert models[show]["n_fit"] == len(train)
        assert {i for s, i in holdout if s == show} == set((test + 1).tolist())
        guess = [holdout[show, i + 1]["pred_c"] + y.mean() for i in test]
        assert guess == pytest.approx(b + S[test] @ w, abs=1e-5)
    assert not flags["long", 51]["kept"] and not flags["long", 121]["kept"]


def test_design_rows_hold_only_the_past(spark):
    """Predictors equal plain slices of the series up to the row before."""
    n = 40
    start = dt.date(2024, 1, 1)
    y = [float(100 + (i * 37) % 91) for i in range(n)]
    e = [int(i % 5 == 0) for i in range(n)]
    series = spark.createDataFrame(
        [("s", i + 1, start + dt.timedelta(i), dt.datetime(2024, 1, 1) + dt.timedelta(i), y[i], e[i]) for i in range(n)],
        "podcast_id string, row_pos int, day date, date timestamp, downloads double, episodes_released int",
    )
    daily = W.seasonality(W.detect_spikes(series))
    at = {name: i for i, name in enumerate(T.CANDIDATES)}
    rows = {r["row_pos"]: r for r in T.design_matrix(daily).collect()}
    assert min(rows) == 15 and max(rows) == n
    for pos, r in rows.items():
        i, x = pos - 1, r["x"]
        assert r["y"] == y[i] and r["drow"] == pos - 14 and r["n"] == n - 14
        assert [x[at[f"lag_{k}"]] for k in (1, 7, 14)] == [y[i - k] for k in (1, 7, 14)]
        before = y[i - 8 : i - 1]
        assert [x[at[f"rolling_{f}_7"]] for f in ("min", "max", "median")] == [min(before), max(before), float(np.median(before))]
        assert x[at["rolling_mean"]] == pytest.approx(np.mean(y[i - 7 : i]))
        assert x[at["rolling_std"]] == pytest.approx(np.std(y[i - 7 : i], ddof=1))
        assert x[at["expanding_mean"]] == pytest.approx(np.mean(y[:i]))
        assert x[at["released_rolling_7"]] == sum(e[i - 7 : i])
        assert x[at["e_x_lag_1"]] == e[i] * e[i - 1]


def test_design_rows_come_from_one_pass_over_the_series(spark, capsys):
    daily = spark.range(30).selectExpr(
        "'a' podcast_id", "cast(id + 1 as int) row_pos", "date_add(date'2024-01-01', cast(id as int)) day",
        "cast(id * id % 17 as double) downloads", "cast(id % 3 as int) episodes_released",
    )
    daily = W.seasonality(W.detect_spikes(daily))
    T.design_matrix(daily).explain()
    assert capsys.readouterr().out.count("Range (") == 1


def test_predictors_share_their_passes_over_a_show(spark, capsys):
    daily = spark.range(30).selectExpr(
        "'a' podcast_id", "cast(id + 1 as int) row_pos", "date_add(date'2024-01-01', cast(id as int)) day",
        "cast(id * id % 17 as double) downloads", "cast(id % 3 as int) episodes_released",
    )
    daily = W.seasonality(W.detect_spikes(daily))
    T.design_matrix(daily).explain()
    assert capsys.readouterr().out.count("Window [") <= 7


def test_long_series_are_read_again_from_a_file(monkeypatch):
    rng = np.random.default_rng(3)
    n = 90
    X = rng.normal(size=(n, T.D))
    shows = pa.table(
        {
            "podcast_id": ["a"] * n, "row_pos": pa.array(range(1, n + 1), pa.int32()), "x": X.tolist(),
            "y": 5 * X[:, 2] + rng.normal(size=n), "fold": pa.array(np.arange(n) // 18, pa.int32()), "active": [[True] * T.D] * n,
        }
    )
    in_memory = next(T.tune_show(iter(shows.to_batches()))).to_pylist()[0]
    monkeypatch.setattr(T, "IN_MEMORY", 1000)
    from_file = next(T.tune_show(iter(shows.to_batches(max_chunksize=7)))).to_pylist()[0]
    assert from_file["ranking"] == in_memory["ranking"] and from_file["selected"][2]
    assert from_file["w"] == pytest.approx(in_memory["w"])
    assert [r["row_pos"] for r in from_file["rows"]] == list(range(1, n + 1))
    assert [r["pred_c"] for r in from_file["rows"]] == pytest.approx([r["pred_c"] for r in in_memory["rows"]])
