"""Alert queries over parsed metric logs (batch); the streaming jobs share them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_WINDOW = "5 minutes"
ERROR_RATE_LIMIT = 0.05
RETRY_WINDOW = "10 minutes"
RETRY_LIMIT = 10


def error_rate_windows(metrics: DataFrame, window: str = ERROR_WINDOW, with_max_ts: bool = False) -> DataFrame:
    """Per window of ts: requests and server errors (status >= 500).

    ``with_max_ts`` adds the latest event time of each window (streams use it
    to know which windows are closed).
    """
    reqs = metrics.filter(F.col("kind") == "request")
    extra = [F.max("ts").alias("max_ts")] if with_max_ts else []
    return (
        reqs.groupBy(F.window("ts", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") >= 500).alias("errors"), *extra)
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "total",
            "errors",
            (F.col("errors") / F.col("total")).alias("error_rate"),
            *(["max_ts"] if with_max_ts else []),
        )
    )


def error_rate_alerts(metrics: DataFrame, window: str = ERROR_WINDOW, limit: float = ERROR_RATE_LIMIT) -> DataFrame:
    return error_rate_windows(metrics, window).filter(F.col("error_rate") > limit)


def retry_windows(metrics: DataFrame, window: str = RETRY_WINDOW, with_max_ts: bool = False) -> DataFrame:
    failed = metrics.filter((F.col("kind") == "retry.attempt_failed") & F.col("operation").isNotNull())
    extra = [F.max("ts").alias("max_ts")] if with_max_ts else []
    return failed.groupBy(F.window("ts", window).alias("w"), "operation").agg(
        F.count(F.lit(1)).alias("retries"), *extra
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "operation",
        "retries",
        *(["max_ts"] if with_max_ts else []),
    )


def retry_spike_alerts(metrics: DataFrame, window: str = RETRY_WINDOW, limit: int = RETRY_LIMIT) -> DataFrame:
    return retry_windows(metrics, window).filter(F.col("retries") >= limit)


def retry_exhaustions(metrics_with_message: DataFrame, as_of, window_minutes: int = 10) -> DataFrame:
    """Exhausted retries with as_of - window < ts <= as_of."""
    lo = F.lit(as_of) - F.make_dt_interval(mins=F.lit(window_minutes))
    return metrics_with_message.filter(
        (F.col("kind") == "retry.exhausted") & (F.col("ts") > lo) & (F.col("ts") <= F.lit(as_of))
    ).select("ts", "operation", "attempts", "message")


def route_latency_percentiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact request counts and approximate p50/p95/p99 durations per route and method.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), so a hot route never needs its durations in one place.
    """
    reqs = metrics.filter((F.col("kind") == "request") & F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return reqs.groupBy("route", "method").agg(F.count(F.lit(1)).alias("n_requests"), q.alias("q")).select(
        "route",
        "method",
        "n_requests",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p95_ms"),
        F.col("q")[2].alias("p99_ms"),
    )
