"""Incidents over trailing windows, batch and streamed, against a replay minute by minute."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from showmetrics.operators.incidents import alert_incidents
from showmetrics.sources import logs as L
from showmetrics.streaming import incidents as SN
from showmetrics.streaming.alerts import LOG_SCHEMA


def replay(metrics):
    """Incidents found by asking every alert at every minute."""
    lines = {}
    for m in metrics:
        key = {"request": ("error_rate", ""), "retry.attempt_failed": ("retry_spike", m["operation"]), "retry.exhausted": ("retry_exhausted", "")}
        alert = key.get(m["kind"])
        if alert and alert[1] is not None:
            minute = math.ceil(m["ts"].replace(tzinfo=dt.timezone.utc).timestamp() / 60)
            lines.setdefault(alert, []).append((minute, (m["status"] or 0) >= 500))
    found = []
    for (alert, operation), events in lines.items():
        reach = 5 if alert == "error_rate" else 10
        total, errors = Counter(m for m, _ in events), Counter(m for m, bad in events if bad)
        run = None
        for t in range(min(total), max(total) + reach + 1):
            n = sum(total[m] for m in range(t - reach + 1, t + 1))
            value = float(n)
            if alert == "error_rate":
                value = sum(errors[m] for m in range(t - reach + 1, t + 1)) / n if n else 0.0
            if value > {"error_rate": 0.05, "retry_spike": 9.5, "retry_exhausted": 0}[alert]:
                run = (run[0] if run else t, t, max(value, run[2] if run else value))
            elif run:
                found.append((alert, operation, run[0], run[1], pytest.approx(run[2])))
                run = None
    return sorted(found, key=lambda r: r[:3])


def found(df):
    minute = lambda ts: int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) // 60
    return sorted(((r[0], r[1], minute(r[2]), minute(r[3]), r[4]) for r in df.collect()), key=lambda r: r[:3])


def test_batch_equals_the_replay(spark, data_dir):
    metrics = L.parse_metric_logs(spark.read.parquet(f"{data_dir}/sf0.01/app_logs.parquet"))
    expected = replay(metrics.collect())
    assert {r[0] for r in expected} == {"error_rate", "retry_spike", "retry_exhausted"}
    assert found(alert_incidents(metrics)) == expected


START = dt.datetime(2026, 3, 1, 12)


def log(minutes, text):
    """A log line made up for the test, as if it arrived a moment after its event."""
    at = START + dt.timedelta(minutes=minutes)
    return at, at + dt.timedelta(seconds=1), f"[metric] {text}"


def burst(first, count, operation="publish"):
    return [log(first + i / 10, f"retry.attempt_failed operation={operation} attempt={i}") for i in range(count)]


def test_a_burst_across_a_border_of_fixed_windows(spark):
    # six failures before 12:10 and five after it: no fixed 10-minute window holds ten
    metrics = L.parse_metric_logs(spark.createDataFrame(burst(9.35, 11), LOG_SCHEMA))
    assert [(r[0], r[1], r[4]) for r in found(alert_incidents(metrics))] == [("retry_spike", "publish", 11.0)]


def test_stream_reports_once_and_keeps_little(spark, tmp_path):
    """Twelve days with a burst each; the stream stops halfway, and one day is delivered twice."""
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    days, sizes = [], []
    for day in range(12):
        lines = [log(day * 1440 + i * 7, f"request route=/ method=GET status={500 if i % 40 == 0 else 200} request_id={day}-{i}") for i in range(200)]
        lines += burst(day * 1440 + 1435, 60) + [log(day * 1440 - 300, f"retry.exhausted operation=late attempts={day}")]
        days.append(lines)
    whole = spark.createDataFrame([line for lines in days for line in lines], LOG_SCHEMA)
    expected = replay(L.parse_metric_logs(whole).collect())
    deliveries = [*days[:6], days[5], *days[6:]]
    for part in (deliveries[:7], deliveries[7:]):
        for lines in part:
            spark.createDataFrame(lines, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        SN.start_incident_reports(spark, landing, sink, checkpoint, files_per_batch=1).awaitTermination()
    for batch in range(len(deliveries)):
        sizes.append(spark.read.parquet(f"{sink}/minutes/batch_id={batch}").count())
    reported = found(SN.reported_incidents(spark, sink))
    assert len(reported) == len(set(reported)) > 0.8 * len(expected)
    assert found(SN.incidents_at_end(spark, sink)) == expected
    assert max(sizes[5:]) <= 1.2 * max(sizes[:5])
    assert SN.incidents_at_end(spark, str(tmp_path / "nothing")).count() == 0
