"""Continuous alerts from a landing folder of application-log files.

Each job reads new log files as they land, tolerates lines up to the
watermark late, counts a repeated delivery (same ts and message) once, and
keeps its progress and state in a checkpoint folder, so a stopped job resumes
where it left off.

Each micro-batch takes the windows that the batch before it left open, updates them,
emits, once, the alerts of those that no line can change any more, and leaves the
others to the next batch.  So its work doesn't grow with the age of the stream.
When the input ends, ``flush_alerts`` emits the alerts of windows still open.
The alert table is everything emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from showmetrics.operators import alerts as A
from showmetrics.sources import logs as L
from showmetrics.streaming.batches import last_batch, read_all, read_batch, start, write_batch

WATERMARK_HOURS = 7
WATERMARK = f"{WATERMARK_HOURS} hours"
LOG_SCHEMA = StructType(
    [StructField("ts", TimestampType()), StructField("ingested_at", TimestampType()), StructField("message", StringType())]
)


FILES_PER_BATCH = 1000
MARK = "newest bigint"  # greatest event time read, in microseconds


def log_stream(
    spark: SparkSession,
    landing: str,
    kind: str,
    files_per_batch: int = FILES_PER_BATCH,
    clock: str = "ts",
    patience: str = WATERMARK,
) -> DataFrame:
    """New metric lines of a kind, from the files under ``landing``, oldest first and each line once.

    Lines whose ``clock`` lies more than ``patience`` behind the newest are dropped.
    Only lines of the kind are remembered to recognise repeated deliveries.
    """
    raw = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    lines = raw.withWatermark(clock, patience).filter(F.col("message").startswith(L.PREFIX + kind))
    return lines.dropDuplicatesWithinWatermark(["ts", "message"])


class AlertRule:
    """How a windowed aggregate becomes alerts: its key columns and its limit test."""

    def __init__(self, keys: list[str], crosses, columns: list[str], ddl: str):
        self.keys = keys
        self.crosses = crosses
        self.columns = columns
        self.ddl = ddl
        self.open_ddl = f"{ddl}, max_ts timestamp"


ERROR_RATE_RULE = AlertRule(
    ["window_start"],
    lambda: F.col("error_rate") > A.ERROR_RATE_LIMIT,
    ["window_start", "window_end", "total", "errors", "error_rate"],
    "window_start timestamp, window_end timestamp, total bigint, errors bigint, error_rate double",
)
RETRY_SPIKE_RULE = AlertRule(
    ["window_start", "operation"],
    lambda: F.col("retries") >= A.RETRY_LIMIT,
    ["window_start", "window_end", "operation", "retries"],
    "window_start timestamp, window_end timestamp, operation string, retries bigint",
)


def _batch_writer(spark: SparkSession, sink: str, rule: AlertRule):
    def write(batch: DataFrame, batch_id: int) -> None:
        waiting = read_batch(spark, sink, "open", rule.open_ddl, batch_id - 1)
        mark = read_batch(spark, sink, "mark", MARK, batch_id - 1).first()
        changed = batch.select(*waiting.columns).persist()
        seen = [*(mark or ()), changed.agg(F.max(F.unix_micros("max_ts"))).first()[0]]
        newest = max((at for at in seen if at is not None), default=None)
        windows = waiting.join(changed, rule.keys, "left_anti").unionByName(changed)
        edge = F.timestamp_micros(F.lit(newest).cast("bigint")) - F.make_dt_interval(hours=F.lit(WATERMARK_HOURS))
        closed = F.coalesce(F.col("window_end") <= edge, F.lit(False))
        write_batch(windows.filter(closed & rule.crosses()).select(*rule.columns), sink, "alerts", batch_id)
        write_batch(windows.filter(~closed), sink, "open", batch_id)
        write_batch(spark.createDataFrame([(newest,)], MARK).coalesce(1), sink, "mark", batch_id)
        changed.unpersist()

    return write


def _run(spark: SparkSession, aggregated: DataFrame, sink: str, checkpoint: str, rule: AlertRule, available_now: bool):
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_batch_writer(spark, sink, rule)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start(spark, writer)


def start_error_rate_alerts(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
):
    metrics = L.parse_metric_lines(log_stream(spark, landing, "request", files_per_batch))
    return _run(spark, A.error_rate_windows(metrics, with_max_ts=True), sink, checkpoint, ERROR_RATE_RULE, available_now)


def start_retry_spike_alerts(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
):
    metrics = L.parse_metric_lines(log_stream(spark, landing, "retry.attempt_failed", files_per_batch))
    return _run(spark, A.retry_windows(metrics, with_max_ts=True), sink, checkpoint, RETRY_SPIKE_RULE, available_now)


def flush_alerts(spark: SparkSession, sink: str, rule: AlertRule) -> None:
    """At the end of the input: emit the alerts of windows still open.

    The flush folder is rewritten on every call, holding the open windows'
    alerts that no micro-batch has emitted.
    """
    left = read_batch(spark, sink, "open", rule.open_ddl, last_batch(spark, sink, "mark", MARK))
    left.filter(rule.crosses()).select(*rule.columns).write.mode("overwrite").parquet(f"{sink}/flush")


def _alert_table(spark: SparkSession, sink: str, rule: AlertRule) -> DataFrame:
    emitted = read_all(spark, sink, "alerts", rule.ddl)
    # batches after a flush emit its windows once they close
    flushed = read_all(spark, sink, "flush", rule.ddl).join(emitted.select(*rule.keys), rule.keys, "left_anti")
    return emitted.unionByName(flushed)


def start_retry_exhaustions(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
):
    """Every exhausted-retry line once, appended as it arrives, however old it is.

    Repeated deliveries are recognised by their arrival times, which follow each other closely.
    """
    lines = log_stream(spark, landing, "retry.exhausted", files_per_batch, clock="ingested_at", patience=WATERMARK)
    metrics = L.parse_metric_lines(lines).filter(F.col("kind") == "retry.exhausted")
    out = metrics.select("ts", "operation", "attempts", "message")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start(spark, writer)


def error_rate_alert_table(spark: SparkSession, sink: str) -> DataFrame:
    """Every emitted error-rate alert (per-batch emissions and the final flush)."""
    return _alert_table(spark, sink, ERROR_RATE_RULE)


def retry_spike_alert_table(spark: SparkSession, sink: str) -> DataFrame:
    """Every emitted retry-spike alert (per-batch emissions and the final flush)."""
    return _alert_table(spark, sink, RETRY_SPIKE_RULE)


def exhaustion_alert_table(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("ts", "operation", "attempts", "message")
