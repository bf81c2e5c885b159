"""Analyses of the sample tables against plain calculations over their inputs."""

import json
import math
import os
import re
from collections import Counter, defaultdict
from importlib import resources

import pytest

from showmetrics.plans import catalog, clusters, episodes, ingest, logs, series
from showmetrics.plans.context import Pipeline
from showmetrics.sources import store


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


def by_show(rows, order="row_pos"):
    shows = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[order]):
        shows[r["podcast_id"]].append(r)
    return shows


def test_release_features(spark, sample):
    per_day = {(r["podcast_id"], r["day"]): r["episodes_released"] for r in episodes.episodes_per_day(spark, sample).collect()}
    listed = Counter((r["podcast_id"], r["day"]) for r in episodes.resolve_episodes(spark, sample).collect())
    assert per_day == listed
    attached = by_show(episodes.attach_episodes(spark, sample).collect())
    lags = {(r["podcast_id"], r["row_pos"]): r for r in episodes.release_lags(spark, sample).collect()}
    products = {(r["podcast_id"], r["row_pos"]): r for r in episodes.release_interactions(spark, sample).collect()}
    assert len(lags) == len(products) == sum(map(len, attached.values())) > 0
    for show, rows in attached.items():
        e = [r["episodes_released"] for r in rows]
        assert e == [per_day.get((show, r["day"]), 0) for r in rows]
        for i, r in enumerate(rows):
            lag, product = lags[(show, r["row_pos"])], products[(show, r["row_pos"])]
            for k in (1, 2, 3, 7):
                want = None if k > max(1, len(e) - 2) else e[i - k] if i >= k else 0
                assert lag[f"released_lag_{k}"] == want
                assert product[f"e_x_lag_{k}"] == (None if want is None else e[i] * want)
            assert lag["released_rolling_7"] == sum(e[max(0, i - 7) : i])
            assert product["e_x_weekend"] == e[i] * (r["day"].weekday() >= 5)
            assert product["e_x_dow_sin"] == pytest.approx(e[i] * math.sin(2 * math.pi * r["day"].weekday() / 7), abs=1e-12)


def test_title_weights(spark, sample):
    stop = set(resources.files("showmetrics.resources").joinpath("english_stop_words.txt").read_text().split())
    titles = defaultdict(set)
    for r in episodes.resolve_episodes(spark, sample).collect():
        if r["title"] is not None:
            titles[r["podcast_id"]].add(r["title"])
    want = {}
    for show, texts in titles.items():
        counts = {t: Counter(w for w in re.findall(r"\w\w+", t.lower()) if w not in stop) for t in texts}
        df = Counter(w for c in counts.values() for w in c)
        for t, c in counts.items():
            raw = {w: n * (math.log((1 + len(texts)) / (1 + df[w])) + 1) for w, n in c.items()}
            norm = math.sqrt(sum(v * v for v in raw.values()))
            want |= {(show, t, w): v / norm for w, v in raw.items()}
    got = {(r["podcast_id"], r["title"], r["term"]): r["weight"] for r in episodes.title_tfidf(spark, sample).collect()}
    assert got == pytest.approx(want, rel=1e-9) and got


def test_spike_clusters_reach_their_rows_and_profiles(spark, sample):
    labels = {(r["podcast_id"], r["row_pos"]): r["spike_cluster"] for r in clusters.cluster_spikes(spark, sample).collect()}
    rows = clusters.attach_spike_clusters(spark, sample).collect()
    spikes = {(r["podcast_id"], r["row_pos"]) for r in series.detect_spikes(spark, sample).collect() if r["is_spike"]}
    assert labels.keys() == spikes
    for r in rows:
        label = labels.get((r["podcast_id"], r["row_pos"]))
        hot = [i for i in range(10) if r[f"spike_cluster_{i}"]]
        assert hot == ([] if label is None else [label])
    sizes = {(r["podcast_id"], r["spike_cluster"]): r["cluster_size"] for r in clusters.profile_spike_clusters(spark, sample).collect()}
    assert sizes == Counter((show, label) for (show, _), label in labels.items())


def test_titles_and_spikes_use_the_k_at_the_knee(spark, sample):
    knees = {(r["points"], r["podcast_id"]): r["k"] for r in clusters.elbow_k(spark, sample).collect()}
    titles = {(r["podcast_id"], r["title"]): r["cluster"] for r in clusters.cluster_titles(spark, sample).collect()}
    labels = {(r["points"], r["podcast_id"], r["point"]): r["label"] for r in clusters.kmeans_sweep(spark, sample).collect()
              if r["k"] == knees[(r["points"], r["podcast_id"])]}
    spikes = {("spikes", r["podcast_id"], f"{r['row_pos']:010d}"): r["spike_cluster"] for r in clusters.cluster_spikes(spark, sample).collect()}
    assert labels == spikes | {("titles", *key): cluster for key, cluster in titles.items()}
    for r in clusters.attach_title_clusters(spark, sample).collect():
        assert [t["title"] for t in r["clustered_episode_titles"]] == r["episode_titles"]
        assert all(t["cluster"] == titles.get((r["podcast_id"], t["title"]), -1) for t in r["clustered_episode_titles"])


def test_log_reports(spark, sample):
    durations = defaultdict(list)
    for r in logs.parse_metric_logs(spark, sample).collect():
        if r["kind"] == "request" and r["duration_ms"] is not None:
            durations[(r["route"], r["method"])].append(r["duration_ms"])
    report = logs.route_latency_percentiles(spark, sample).collect()
    assert {(r["route"], r["method"]): r["n_requests"] for r in report} == {k: len(v) for k, v in durations.items()}
    for r in report:
        values = sorted(durations[(r["route"], r["method"])])
        for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            first, last = values.index(r[name]) + 1, len(values) - values[::-1].index(r[name])
            exact, slack = math.ceil(q * len(values)), 0.01 * len(values)
            assert first - slack <= exact <= last + slack


def test_reports_are_kept_once_per_show_and_go_with_it(spark, sample):
    ingest.latest_runs(spark, sample)
    rows = ingest.latest_runs(spark, sample).collect()
    assert len({r["podcast_id"] for r in rows}) == len(rows) > 1 and len({r["run_at"] for r in rows}) == 1
    p = Pipeline.of(spark, sample)
    gone = spark.createDataFrame([(rows[0]["podcast_id"],)], "podcast_id string")
    catalog.purge_shows(p, gone)
    location = store.table_location(p.spark, p.namespace, ingest.RESULT_TABLE)
    left = store.read_run(spark, location, store.latest_run_id(spark, location)).collect()
    assert {r["podcast_id"] for r in left} == {r["podcast_id"] for r in rows[1:]}
