"""Application metric log lines parsed into typed columns.

Lines look like ``[metric] <kind> name=value name=value ...``.  Only the first
line of a message is read; other lines (tracebacks) and other prefixes are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = "[metric] "


def _token(line: Column, name: str) -> Column:
    pattern = f"(?:^| ){name}=([^ ]*)"
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))


def parse_metric_lines(logs: DataFrame) -> DataFrame:
    """Typed columns for every ``[metric] `` line; other columns are kept."""
    first = F.regexp_extract(F.col("message"), r"^([^\r\n]*)", 1)
    rest = F.substring(first, len(PREFIX) + 1, 1 << 30)
    kind = F.regexp_extract(rest, r"^([^ ]*)", 1)
    status = _token(rest, "status")
    attempts = F.coalesce(_token(rest, "attempts"), _token(rest, "attempt"))
    return (
        logs.filter(F.col("message").startswith(PREFIX))
        .withColumn("kind", kind)
        .withColumn("route", _token(rest, "route"))
        .withColumn("method", _token(rest, "method"))
        .withColumn("status", F.when(status.rlike(r"^[0-9]+$"), status.try_cast("int")))
        .withColumn("duration_ms", _token(rest, "duration_ms").try_cast("double"))
        .withColumn("request_id", _token(rest, "request_id"))
        .withColumn("operation", _token(rest, "operation"))
        .withColumn("attempts", F.when(attempts.rlike(r"^[+-]?[0-9]+$"), attempts.try_cast("int")))
    )


METRIC_COLUMNS = ("ts", "kind", "route", "method", "status", "duration_ms", "request_id", "operation", "attempts")


def parse_metric_logs(logs: DataFrame) -> DataFrame:
    """One row per distinct (ts, message) metric line; repeated deliveries count once."""
    distinct = logs.select("ts", "message").dropDuplicates(["ts", "message"])
    return parse_metric_lines(distinct).select(*METRIC_COLUMNS)
