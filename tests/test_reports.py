"""Latency history and episode performance against plain calculations."""

import datetime as dt
import math
import os
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from showmetrics.plans import episodes, latency, logs
from showmetrics.session import store_root


def test_latency_history_at_once_and_in_pieces(spark, data_dir):
    sample = os.path.join(data_dir, "sf0.001")
    log = spark.read.parquet(f"{sample}/app_logs.parquet")
    seen = defaultdict(list)
    for r in logs.parse_metric_logs(spark, sample).collect():
        if r["kind"] == "request" and r["duration_ms"] is not None:
            seen[(r["route"], r["method"])].append((r["ts"].date(), r["duration_ms"]))
    expected = {}
    for pair, requests in seen.items():
        for day in {day for day, _ in requests}:
            expected[(*pair, day)] = sorted(ms for at, ms in requests if day - dt.timedelta(days=6) <= at <= day)

    def check(found):
        assert {(r["route"], r["method"], r["day"]): r["n_requests"] for r in found} == {k: len(v) for k, v in expected.items()}
        for r in found:
            values = expected[(r["route"], r["method"], r["day"])]
            for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
                ranks = [i for i, value in enumerate(values, 1) if value == r[name]]
                slack = max(1, 0.01 * len(values))
                assert ranks and ranks[0] - slack <= math.ceil(q * len(values)) <= ranks[-1] + slack

    check(latency.route_latency_history(spark, sample).collect())
    folder = f"{store_root(spark)}/pieces-{uuid.uuid4().hex}"
    middle = log.agg(F.expr("percentile_approx(ingested_at, 0.5)")).first()[0]
    log.filter(F.col("ingested_at") <= middle).write.parquet(f"{folder}/app_logs.parquet")
    latency.route_latency_history(spark, folder).count()
    # the second piece delivers some lines of the first one again
    log.filter(F.col("ingested_at") > middle - dt.timedelta(days=1)).write.mode("append").parquet(f"{folder}/app_logs.parquet")
    check(latency.route_latency_history(spark, folder).collect())


def test_percentiles_of_many_requests(spark):
    """Sketches of many hours, merged, stay within one percent of the exact ranks."""
    exact = spark.range(300_000).select("id", (F.hash("id") % 100_000 + 100_000).alias("v"))
    start = "[metric] request route=/ method=GET status=200 duration_ms="
    rows = exact.select(
        F.timestamp_seconds(F.lit(1_772_323_200) + F.col("id") % 500_000).alias("ts"),
        F.concat(F.lit(start), "v", F.lit(" request_id="), "id").alias("message"),
    )
    last = latency.latency_report(latency.hourly_summaries(rows)).orderBy(F.desc("n_requests")).first()
    for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
        share = exact.agg(F.avg((F.col("v") <= last[name]).cast("int"))).first()[0]
        assert abs(share - q) < 0.01
