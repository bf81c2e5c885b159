import numpy as np

from showmetrics.operators import impact as I
from showmetrics.operators import kernels, ridge


def brute_ridge(X, y, alpha):
    Xc = X - X.mean(0)
    yc = y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ yc)
    return w, y.mean() - X.mean(0) @ w


def test_ridge_from_stats_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(40, 3))
    y = 2 + X @ np.array([1.5, -2.0, 0.5]) + rng.normal(scale=0.1, size=40)
    rows = spark.createDataFrame([("s", [float(v) for v in X[i]], float(y[i])) for i in range(40)], "podcast_id string, x array<double>, y double")
    model = ridge.fit_models(rows, 0.7).collect()[0]
    w, b = brute_ridge(X, y, 0.7)
    assert np.allclose(model["w"], w, atol=1e-9) and abs(model["b"] - b) < 1e-9


def test_r2_from_stats_matches_rows():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(25, 2))
    y = X @ np.array([1.0, 3.0]) + rng.normal(size=25)
    w, b = np.array([0.8, 2.5]), 0.3
    direct = 1 - ((y - b - X @ w) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    stats = ridge.Sums(25.0, X.sum(0), y.sum(), X.T @ X, X.T @ y, float(y @ y))
    assert abs(direct - ridge.scores(w, b, stats, None)) < 1e-9


def test_release_impact_recovers_planted_lags(spark):
    rng = np.random.default_rng(11)
    n = 400
    e = (rng.random(n) < 0.2).astype(int)
    def lag(k):
        return np.concatenate([np.zeros(k, int), e[:-k]]) if k else e

    y = 100 + 80 * lag(0) + 40 * lag(1) + 10 * lag(2) + rng.normal(scale=1.0, size=n)
    import datetime as dt

    attached = spark.createDataFrame(
        [("s", i + 1, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(y[i]), int(e[i])) for i in range(n)],
        "podcast_id string, row_pos int, day date, downloads double, episodes_released int",
    )
    rows = I.design_rows(attached)
    impact = {r["day_offset"]: r for r in I.release_impact(rows, I.tune_alpha(rows)).collect()}
    sd = e.std()
    assert abs(impact[0]["coefficient"] / sd - 80) < 5
    assert abs(impact[1]["coefficient"] / sd - 40) < 5
    assert abs(impact[2]["coefficient"] / sd - 10) < 5
    assert impact[0]["r2"] > 0.9


def test_knee_rules_and_kmeans_planted_clusters():
    assert kernels.knee([1], [5.0], 10) == 1
    assert kernels.knee([1, 2, 3, 4, 5], [100, 20, 15, 12, 10], 5) == 2
    rng = np.random.default_rng(0)
    X = np.concatenate([rng.normal(0, 0.1, (20, 2)), rng.normal(5, 0.1, (20, 2)), rng.normal((0, 5), 0.1, (20, 2))])
    labels, inertia = kernels.kmeans(X, 3)
    assert len(set(labels[:20])) == 1 and len(set(labels[20:40])) == 1 and len(set(labels[40:])) == 1
    assert len(set(labels)) == 3 and labels[0] == 0
    d = ((X[:, None, :] - np.array([X[labels == k].mean(0) for k in range(3)])[None]) ** 2).sum(-1)
    assert (d.argmin(1) == labels).all()


def test_sparse_points_match_dense():
    rng = np.random.default_rng(1)
    X = np.abs(rng.normal(size=(60, 30))) * (rng.random((60, 30)) < 0.2)
    rows = [(list(np.flatnonzero(r)), list(r[np.flatnonzero(r)])) for r in X]
    P = kernels.Points.sparse(rows, 30)
    for k in (1, 3, 5):
        dense_labels, dense_inertia = kernels.kmeans(X, k)
        sparse_labels, sparse_inertia = kernels.kmeans(P, k)
        assert (dense_labels == sparse_labels).all() and abs(dense_inertia - sparse_inertia) < 1e-9


def test_kmeans_measures_distances_once_per_set_of_centres(monkeypatch):
    rng = np.random.default_rng(2)
    P = kernels.Points(dense=rng.normal(size=(50, 3)))
    measured = []
    distances = kernels.Points.sq_dist
    monkeypatch.setattr(kernels.Points, "sq_dist", lambda self, C: measured.append(C.tobytes()) or distances(self, C))
    kernels.kmeans(P, 4)
    whole = [c for c in measured if len(c) == 4 * 3 * 8]
    assert len(whole) == len(set(whole)) > 1


def test_impact_equals_refitting_on_rows(spark):
    """Scales, penalty, outliers, split, coefficients and summary of odd shows, from plain arrays."""
    import datetime as dt

    rng = np.random.default_rng(23)
    shows = {"long": 211, "ten": 10, "three": 3, "two": 2, "quiet": 30}
    series, rows = {}, []
    for show, n in shows.items():
        e = np.zeros(n, int) if show == "quiet" else np.where(np.arange(n) % 4 == 1, 1 + np.arange(n) % 3, 0)
        y = 50 + 9 * e + rng.normal(size=n)
        if n > 100:
            y[77] += 900
        series[show] = e, y
        rows += [(show, i + 1, dt.date(2024, 1, 1) + dt.timedelta(i), float(y[i]), int(e[i])) for i in range(n)]
    attached = spark.createDataFrame(rows, "podcast_id string, row_pos int, day date, downloads double, episodes_released int")
    scales = {(r["podcast_id"], r["feature"]): r for r in I.standardize_features(I.Wn.release_lag_matrix(attached)).collect()}
    design = I.design_rows(attached).cache()
    tuned = I.tune_alpha(design).cache()
    alphas = {r["podcast_id"]: r for r in tuned.collect()}
    impact = I.release_impact(design, tuned).cache()
    found = {}
    for r in impact.collect():
        found.setdefault(r["podcast_id"], {})[r["day_offset"]] = r
    assert set(alphas) == set(found) == {"long", "ten", "three"}

    for show, (e, y) in series.items():
        n = len(y)
        X = np.stack([np.concatenate([np.zeros(k), e])[:n] for k in range(8)], axis=1)
        for k in range(8):
            r = scales[show, f"released_today_{k}"]
            assert np.allclose([r["mean"], r["scale"]], [X[:, k].mean(), X[:, k].std() or 1]) and r["constant"] == (X[:, k].std() == 0)
        if show not in found:
            continue
        lags = np.flatnonzero(X.std(0))
        S = (X[:, lags] - X[:, lags].mean(0)) / X[:, lags].std(0)

        def mean_score(alpha):
            of = []
            for part in np.array_split(np.arange(n), 2 if n < 4 else min(5, n // 2)):
                rest = np.setdiff1d(np.arange(n), part)
                w, b = brute_ridge(S[rest], y[rest], alpha)
                left = y[part] - b - S[part] @ w
                of.append(-np.abs(left).mean() if n < 4 else 1 - (left**2).sum() / ((y[part] - y[part].mean()) ** 2).sum())
            return np.mean(of)

        every = [mean_score(a) for a in ridge.ALPHA_GRID]
        alpha = ridge.ALPHA_GRID[int(np.argmax(every))]
        assert alphas[show]["best_alpha"] == alpha and abs(alphas[show]["best_score"] - max(every)) < 1e-6

        w, b = brute_ridge(S, y, alpha)
        left = y - b - S @ w
        inside = np.flatnonzero(np.abs(left - left.mean()) <= 3 * left.std(ddof=1))
        assert (77 in inside) == (n <= 100 and n > 77)
        train, test = np.split(inside, [int(len(inside) * 0.8)])
        w, b = brute_ridge(S[train], y[train], alpha)
        assert sorted(found[show]) == lags.tolist()
        assert np.allclose([found[show][k]["coefficient"] for k in lags], w, atol=1e-6)
        r2 = found[show][lags[0]]["r2"]
        if len(test) < 2:
            assert r2 is None
        else:
            assert abs(r2 - (1 - ((y[test] - b - S[test] @ w) ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum())) < 1e-6

    for r in I.summarize_impact(impact, attached).collect():
        values = [v["coefficient"] for _, v in sorted(found.get(r["podcast_id"], {}).items())]
        assert r["impacts"] == values and r["days_of_impact"] == len(values)
        assert abs(r["mean_impact"] - (np.mean(values) if values else 0)) < 1e-9
