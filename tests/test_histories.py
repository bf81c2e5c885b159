"""Jobs that judge or retrain models on part of the history, on copies of the sample tables with changed rows."""

import math
import os
import uuid

import pytest

from showmetrics.plans import  refresh
from showmetrics.session import store_root

TABLES = ("exports", "export_lines", "feed_fetches", "episode_snapshots", "review_requests")


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


def changed_copy(spark, sample, also=(), **changes):
    """A new folder with the sample's tables, some of them replaced."""
    folder = f"{store_root(spark)}/changed-{uuid.uuid4().hex}"
    for name in (*TABLES, *also):
        table = changes.get(name)
        table = spark.read.parquet(f"{sample}/{name}.parquet") if table is None else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_key(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_refresh_does_not_depend_on_what_was_new(spark, sample):
    uploads = spark.read.parquet(f"{sample}/exports.parquet")
    times = sorted(r["uploaded_at"] for r in uploads.select("uploaded_at").collect())
    rest = ("podcast_id", "export_id", "n_rows", "slope", "n_missing", "mean_impact")
    runs = []
    for since in (times[len(times) // 2], times[-1]):
        rows = refresh.refresh_shows(spark, sample, since).collect()
        runs.append(sorted(tuple(r[c] for c in rest) for r in rows))
        uploaded = {r["export_id"]: r["uploaded_at"] for r in uploads.collect()}
        assert all(r["refreshed"] == (uploaded[r["export_id"]] > since) for r in rows)
    assert len(runs[0]) == len(runs[1]) > 0
    for a, b in zip(*runs):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-9)
