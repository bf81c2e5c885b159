"""Batch jobs over application logs: parsing, alerts and latency percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.operators import alerts as A
from showmetrics.plans.context import Pipeline
from showmetrics.sources import logs as L


def parse_metric_logs(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_metric_logs(Pipeline.of(spark, root).table("app_logs"))


def error_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.error_rate_alerts(parse_metric_logs(spark, root))


def retry_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.retry_spike_alerts(parse_metric_logs(spark, root))


def retry_exhaustions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Exhausted retries in the 10 minutes up to ``as_of`` (default: the latest log time)."""
    logs = Pipeline.of(spark, root).table("app_logs")
    if as_of is None:
        as_of = logs.agg(F.max("ts").alias("m")).first()["m"]
    lines = L.parse_metric_lines(logs.select("ts", "message").dropDuplicates(["ts", "message"]))
    return A.retry_exhaustions(lines, as_of)


def route_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return A.route_latency_percentiles(parse_metric_logs(spark, root))


# DuckDB SQL over the app_logs table stating the same results (used as a test).
_METRIC_LINES_SQL = """
WITH lines AS (
    SELECT DISTINCT ts, message FROM app_logs WHERE starts_with(message, '[metric] ')
), firsts AS (
    SELECT timezone('UTC', ts) AS ts, substr(regexp_extract(message, '^([^\\r\\n]*)', 1), 10) AS rest FROM lines
)
SELECT ts,
       regexp_extract(rest, '^([^ ]*)', 1) AS kind,
       CASE WHEN regexp_matches(rest, '(^| )status=[0-9]+( |$)')
            THEN CAST(regexp_extract(rest, '(^| )status=([0-9]+)', 2) AS BIGINT) END AS status,
       CASE WHEN regexp_matches(rest, '(^| )operation=') THEN regexp_extract(rest, '(^| )operation=([^ ]*)', 2) END AS operation
FROM firsts
"""

ERROR_RATE_ALERTS_SQL = f"""
WITH m AS ({_METRIC_LINES_SQL}),
w AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
           count(*) AS total,
           count(*) FILTER (WHERE status >= 500) AS errors
    FROM m WHERE kind = 'request' GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, total, errors,
       errors::DOUBLE / total AS error_rate
FROM w WHERE errors::DOUBLE / total > 0.05
"""

RETRY_SPIKE_ALERTS_SQL = f"""
WITH m AS ({_METRIC_LINES_SQL})
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end,
       operation, count(*) AS retries
FROM m WHERE kind = 'retry.attempt_failed' AND operation IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""
