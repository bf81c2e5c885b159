"""Incidents of all log alerts, reported once each while log files keep landing.

Spark's state holds the lines of the last 7 hours (to recognise repeated deliveries)
and their counts per minute.  A micro-batch receives the minutes that changed.  It
judges the minutes that no accepted line can change any more, reports the incidents
that ended before them, and leaves to the next batch what can still matter: the
minutes a window reaches back to, and incidents that go on.  So its work depends on
the lines of 7 hours, not on the age of the stream.

Everything a batch writes carries its id: a batch repeated after a stop replaces its
own output and starts from what the batch before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showmetrics.operators import incidents as I
from showmetrics.sources import logs as L
from showmetrics.streaming.alerts import FILES_PER_BATCH, LOG_SCHEMA, WATERMARK, WATERMARK_HOURS
from showmetrics.streaming.batches import last_batch, read_all, read_batch, start, write_batch

MARK = "newest bigint, judged bigint"
BEHIND = WATERMARK_HOURS * 60 + 1  # minutes


def minute_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Counts of the minutes that new lines changed."""
    raw = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    # a line on the full minute belongs to the minute that ends there, so windows see it a moment earlier
    early = raw.withColumn("at", F.col("ts") - F.expr("INTERVAL '0.000001' SECOND")).withWatermark("at", WATERMARK)
    lines = I.alert_lines(L.parse_metric_lines(early)).dropDuplicatesWithinWatermark(["ts", "message"])
    counts = lines.groupBy(*I.KEYS, F.window("at", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") >= 500).alias("errors")
    )
    return counts.select(*I.KEYS, (F.unix_seconds("w.end") / 60).cast("bigint").alias("minute"), "lines", "errors")


def judge(counts: DataFrame, runs: DataFrame, after: int, until: int) -> tuple[DataFrame, DataFrame]:
    """(incidents that ended before ``until``, runs that reach it), given the runs that reached ``after``."""
    firing = I.firing_minutes(counts).filter(F.col("minute").between(after + 1, until))
    joined = I.join_runs(runs.unionByName(I.single_minutes(firing)))
    return I.as_incidents(joined.filter(F.col("last") < until)), joined.filter(F.col("last") == until)


def _left_by(spark: SparkSession, sink: str, batch_id: int) -> tuple[DataFrame, DataFrame, int, int]:
    """Counts, runs, newest minute and last judged minute that a micro-batch left."""
    tables = (("minutes", I.COUNTS), ("runs", I.RUNS), ("mark", MARK))
    counts, runs, mark = (read_batch(spark, sink, name, schema, batch_id) for name, schema in tables)
    return counts, runs, *(mark.first() or (0, 0))


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting, runs, newest, judged = _left_by(spark, sink, batch_id - 1)
        changed = batch.select(*waiting.columns).persist()
        newest = max(newest, changed.agg(F.max("minute")).first()[0] or 0)
        until = max(judged, newest - BEHIND)
        counts = waiting.join(changed, [*I.KEYS, "minute"], "left_anti").unionByName(changed)
        ended, going_on = judge(counts, runs, judged, until)
        write_batch(ended, sink, "incidents", batch_id)
        write_batch(going_on, sink, "runs", batch_id)
        write_batch(counts.filter(F.col("minute") > until + 1 - I.LONGEST), sink, "minutes", batch_id)
        write_batch(spark.createDataFrame([(newest, until)], MARK).coalesce(1), sink, "mark", batch_id)
        changed.unpersist()

    return write


def start_incident_reports(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Follow the log files that land in ``landing`` and store incidents below ``sink``."""
    writer = minute_stream(spark, landing, files_per_batch).writeStream.outputMode("update")
    writer = writer.foreachBatch(_batch_writer(sink)).option("checkpointLocation", checkpoint)
    return start(spark, writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute"))


def reported_incidents(spark: SparkSession, sink: str) -> DataFrame:
    """Every incident reported so far."""
    return read_all(spark, sink, "incidents", I.INCIDENTS)


def incidents_at_end(spark: SparkSession, sink: str) -> DataFrame:
    """All incidents once the input has ended, those of the last hours included."""
    counts, runs, newest, judged = _left_by(spark, sink, last_batch(spark, sink, "mark", MARK))
    rest, _ = judge(counts, runs, judged, newest + I.LONGEST + 1)
    return reported_incidents(spark, sink).unionByName(rest)
