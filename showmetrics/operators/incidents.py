"""Alerts over trailing windows, joined to incidents.

Fixed windows miss a burst that crosses their border.  Here every full minute is
judged by the minutes up to it: log lines are counted once, per minute, and a window's
count is the sum of its minutes.  An incident is an unbroken run of minutes at which
the same alert fires for the same operation.

Minute t holds the lines with t - 1 minute < ts <= t.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showmetrics.operators.alerts import ERROR_RATE_LIMIT, RETRY_LIMIT

#: Minutes that each alert looks back on, the minute itself included.
REACH = {"error_rate": 5, "retry_spike": 10, "retry_exhausted": 10}
LONGEST = max(REACH.values())
KEYS = ("alert", "operation")
COUNTS = "alert string, operation string, minute bigint, lines bigint, errors bigint"
INCIDENTS = "alert string, operation string, first_minute timestamp, last_minute timestamp, peak double"
RUNS = "alert string, operation string, first bigint, last bigint, peak double"


def minute_of(ts: Column) -> Column:
    """Number of the minute (since 1970) that a time counts to."""
    return F.ceil(F.unix_micros(ts) / 60_000_000)


def alert_lines(metrics: DataFrame) -> DataFrame:
    """The metric lines that some alert counts, with ``alert`` and ``operation`` ('' where it makes no difference)."""
    kind = F.col("kind")
    alert = (
        F.when(kind == "request", "error_rate")
        .when((kind == "retry.attempt_failed") & F.col("operation").isNotNull(), "retry_spike")
        .when(kind == "retry.exhausted", "retry_exhausted")
    )
    operation = F.when(kind == "retry.attempt_failed", F.col("operation")).otherwise("")
    return metrics.withColumns({"alert": alert, "operation": operation}).filter(F.col("alert").isNotNull())


def minute_counts(lines: DataFrame) -> DataFrame:
    """Lines and server errors per alert, operation and minute."""
    return lines.groupBy(*KEYS, minute_of(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") >= 500).alias("errors")
    )


def firing_minutes(counts: DataFrame) -> DataFrame:
    """Every minute at which an alert fires, with its ``value`` (share of errors or number of lines)."""
    reach = F.create_map(*[F.lit(x) for pair in REACH.items() for x in pair])[F.col("alert")]
    value = F.when(F.col("alert") == "error_rate", F.col("errors") / F.col("lines")).otherwise(F.col("lines").cast("double"))
    limit = (
        F.when(F.col("alert") == "error_rate", F.col("value") > ERROR_RATE_LIMIT)
        .when(F.col("alert") == "retry_spike", F.col("value") >= RETRY_LIMIT)
        .otherwise(F.col("value") > 0)
    )
    seen = F.explode(F.sequence(F.col("minute"), F.col("minute") + reach - 1))
    return (
        counts.select(*KEYS, seen.alias("minute"), "lines", "errors")
        .groupBy(*KEYS, "minute")
        .agg(F.sum("lines").alias("lines"), F.sum("errors").alias("errors"))
        .select(*KEYS, "minute", value.alias("value"))
        .filter(limit)
    )


def join_runs(runs: DataFrame) -> DataFrame:
    """Merge runs of minutes (``first``, ``last``, ``peak``) that follow each other without a gap."""
    order = Window.partitionBy(*KEYS).orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(order) + 1, F.lit(True))
    return (
        runs.withColumn("starts", starts.cast("int"))
        .withColumn("number", F.sum("starts").over(order))
        .groupBy(*KEYS, "number")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("peak").alias("peak"))
        .drop("number")
    )


def as_incidents(runs: DataFrame) -> DataFrame:
    first, last = (F.timestamp_seconds(F.col(name) * 60).alias(f"{name}_minute") for name in ("first", "last"))
    return runs.select(*KEYS, first, last, "peak")


def single_minutes(firing: DataFrame) -> DataFrame:
    return firing.select(*KEYS, F.col("minute").alias("first"), F.col("minute").alias("last"), F.col("value").alias("peak"))


def alert_incidents(metrics: DataFrame) -> DataFrame:
    """All incidents of a complete log: ``alert``, ``operation``, ``first_minute``, ``last_minute`` and ``peak``."""
    return as_incidents(join_runs(single_minutes(firing_minutes(minute_counts(alert_lines(metrics))))))
