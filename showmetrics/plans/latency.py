"""Latency history: compact hourly summaries per route, from which any period is reported.

A summary is a mergeable sketch of an hour's request durations.  New log files change
only the hours that their lines fall in; those are summarised again from all lines of
the hour, so a line delivered again in a later file still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.plans.context import Pipeline
from showmetrics.plans.stored import files_of, newest_run, write_with_files
from showmetrics.sources import logs as L
from showmetrics.sources import store

HOURS = "hourly_latency"
ACCURACY = 2000  # sketch size; ranks are off by about 0.2 %
DAYS = 7


def hourly_summaries(logs: DataFrame) -> DataFrame:
    """Number and sketch of the request durations per route, method and hour."""
    requests = L.parse_metric_logs(logs).filter("kind = 'request' and duration_ms is not null")
    return requests.groupBy("route", "method", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("duration_ms", F.lit(ACCURACY)).alias("sketch")
    )


def stored_summaries(p: Pipeline) -> DataFrame:
    """The hourly summaries of the whole log; only hours that new files touch are read again."""
    logs, files = p.table("app_logs"), files_of(p, ("app_logs",))
    run, read = newest_run(p, HOURS)
    if run is None or not read or not read <= files:
        return write_with_files(p, HOURS, hourly_summaries(logs), store.new_run_id(), files)
    known = store.read_run(p.spark, store.table_location(p.spark, p.namespace, HOURS), run)
    fresh = [path for path, *_ in files - read]
    if not fresh:
        return known
    hour = F.date_trunc("hour", "ts").alias("hour")
    touched = p.materialize(p.spark.read.schema(logs.schema).parquet(*fresh).select(hour).distinct())
    first, last = touched.agg(F.min("hour"), F.max("hour") + F.expr("INTERVAL 1 HOUR")).first()
    again = logs.filter((F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(last)))
    again = again.withColumn("hour", hour).join(touched, "hour", "left_semi").drop("hour")
    rows = known.join(touched, "hour", "left_anti").select(known.columns).unionByName(hourly_summaries(again))
    return write_with_files(p, HOURS, rows, store.new_run_id(), files)


def latency_report(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """Percentiles per route, method and day over the ``days`` up to it, where the day has a request."""
    own = F.to_date("hour")
    covered = F.explode(F.sequence(own, F.date_add(own, days - 1))).alias("day")
    quantile = lambda q: F.kll_sketch_get_quantile_double("merged", F.lit(q))
    return (
        summaries.select("route", "method", own.alias("own"), covered, "n", "sketch")
        .groupBy("route", "method", "day")
        .agg(F.sum("n").alias("n_requests"), F.kll_merge_agg_double("sketch").alias("merged"), F.max(F.col("own") == F.col("day")).alias("seen"))
        .filter("seen")
        .select("route", "method", "day", "n_requests", *[quantile(q / 100).alias(f"p{q}_ms") for q in (50, 95, 99)])
    )


def route_latency_history(spark: SparkSession, root: str) -> DataFrame:
    """Each day's latency percentiles per route over the week up to it, from stored summaries."""
    return latency_report(stored_summaries(Pipeline.of(spark, root)))
