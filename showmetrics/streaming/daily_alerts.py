"""Error-rate alerts dated by the daily delivery of log lines that closed their window.

Lines are taken in by the UTC date of their arrival.  After a date's lines the
watermark is the newest event time seen minus 7 hours; a 5-minute window closes
with the first date whose watermark has reached its end, and emits its alert then,
once.  Requests that arrive after their window has closed are ignored.

A date is complete when a line of a later date arrives, so the outcome does not
depend on how files are dealt to micro-batches.  Each micro-batch reads what the one
before it left open (requests of open windows and the watermark) and writes its
alerts and what it leaves open under its own batch id.  A repeated batch replaces its
own output; work per batch does not grow with the age of the stream.  A line of a date
that is complete already counts to the date being read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showmetrics.operators import alerts as A
from showmetrics.sources import logs as L
from showmetrics.sources.store import path_exists
from showmetrics.streaming.alerts import FILES_PER_BATCH, LOG_SCHEMA, WATERMARK_HOURS
from showmetrics.streaming.batches import start

ALERTS = (
    "trigger_day date, window_start timestamp, window_end timestamp, total bigint, errors bigint, error_rate double"
)
OPEN = "ts timestamp, message string, kind string, status int, window_end timestamp, arrived date"
DAYS = "arrived date, newest bigint, complete boolean"
BEHIND = WATERMARK_HOURS * 3_600_000_000


def _closing_day(window_end: Column, days: list[tuple[_dt.date, int]]) -> Column:
    """The first of ``days`` whose watermark has reached ``window_end``, else null."""
    if not days:
        return F.lit(None).cast("date")
    table = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(newest - BEHIND).alias("mark")) for day, newest in days])
    reached = F.filter(table, lambda d: d["mark"] >= F.unix_micros(window_end))
    return F.try_element_at(reached, F.lit(1))["day"]


def close_windows(requests: DataFrame, days: list[tuple[_dt.date, int]], at_end: bool = False) -> tuple[DataFrame, DataFrame]:
    """(alerts of the windows that ``days`` close, requests of the windows still open).

    ``days`` are complete arrival dates, oldest first, each with the newest event time
    (in microseconds) read until then.  ``at_end`` also closes the remaining windows,
    with no date.
    """
    closing = _closing_day(F.col("window_end"), days)
    delivered = F.min(F.struct("arrived", "kind", "status", "window_end")).alias("v")
    first = requests.groupBy("ts", "message").agg(delivered).select("ts", "message", "v.*")
    closed = F.lit(at_end) | closing.isNotNull()
    in_time = closing.isNull() | (F.col("arrived") <= closing)
    alerts = A.error_rate_alerts(first.filter(closed & in_time)).withColumn("trigger_day", closing)
    return alerts.select("trigger_day", "window_start", "window_end", "total", "errors", "error_rate"), first.filter(~closed)


def _left_by(spark: SparkSession, sink: str, batch_id: int) -> tuple[DataFrame, list]:
    """What a micro-batch left: requests of open windows, and its last complete and its unfinished date."""
    if batch_id < 0:
        return spark.createDataFrame([], OPEN), []
    days = spark.read.schema(DAYS).parquet(f"{sink}/days/batch_id={batch_id}")
    return spark.read.schema(OPEN).parquet(f"{sink}/open/batch_id={batch_id}"), days.orderBy("arrived").collect()


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting, known = _left_by(spark, sink, batch_id - 1)
        arrived = F.to_date("ingested_at")
        if known:
            arrived = F.greatest(arrived, F.lit(known[-1]["arrived"]))
        lines = batch.withColumn("arrived", arrived).withColumn("window_end", F.window("ts", A.ERROR_WINDOW)["end"])

        newest = {row["arrived"]: row["newest"] for row in known if not row["complete"]}
        for row in lines.groupBy("arrived").agg(F.max(F.unix_micros("ts")).alias("newest")).collect():
            newest[row["arrived"]] = max(row["newest"], newest.get(row["arrived"], row["newest"]))
        closed = [row for row in known if row["complete"]]
        highest = [row["newest"] for row in closed]
        days = []
        for day in sorted(newest):
            highest.append(max([newest[day], *highest[-1:]]))
            days.append((day, highest[-1]))

        requests = L.parse_metric_lines(lines).filter(F.col("kind") == "request")
        for row in closed:
            requests = requests.filter(F.unix_micros("window_end") > row["newest"] - BEHIND)
        alerts, left = close_windows(waiting.unionByName(requests.select(*waiting.columns)), days[:-1])
        alerts.write.mode("overwrite").parquet(f"{sink}/alerts/batch_id={batch_id}")
        left.select(*waiting.columns).write.mode("overwrite").parquet(f"{sink}/open/batch_id={batch_id}")
        complete = [(*day, True) for day in days[:-1]] or [tuple(row) for row in closed]
        unfinished = [(*day, False) for day in days[-1:]]
        spark.createDataFrame(complete[-1:] + unfinished, DAYS).coalesce(1).write.mode("overwrite").parquet(
            f"{sink}/days/batch_id={batch_id}"
        )

    return write


def start_daily_error_rate_alerts(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Follow the log files that land in ``landing`` in order of arrival, and store alerts below ``sink``."""
    raw = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = raw.writeStream.foreachBatch(_batch_writer(sink)).option("checkpointLocation", checkpoint)
    return start(spark, writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute"))


def emitted_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Every alert emitted so far with the arrival date that closed its window."""
    if not path_exists(spark, f"{sink}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{sink}/alerts").drop("batch_id")


def alerts_at_end(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts once the input has ended: the last date is complete, and open windows close without a date."""
    if not path_exists(spark, f"{sink}/days"):
        return spark.createDataFrame([], ALERTS)
    last = spark.read.schema(f"{DAYS}, batch_id bigint").parquet(f"{sink}/days").agg(F.max("batch_id")).first()[0]
    waiting, days = _left_by(spark, sink, last)
    alerts, _ = close_windows(waiting, [(row["arrived"], row["newest"]) for row in days], at_end=True)
    return emitted_alerts(spark, sink).unionByName(alerts)
