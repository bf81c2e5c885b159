"""Continuous export ingestion: exports land as whole files and replace series.

Each micro-batch validates the exports that arrived, picks per show the newest
accepted one and replaces that show's stored series when the arrival is newer
than what is stored (by upload time, then export id), so an export that
arrives after a newer accepted one never replaces it.  The stored table gets
one snapshot per micro-batch, written under the batch id, so re-running a
batch after a stop rewrites the same snapshot instead of applying it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from showmetrics.operators import series as S
from showmetrics.sources import exports as X
from showmetrics.sources import store
from showmetrics.streaming.alerts import FILES_PER_BATCH

EXPORT_SCHEMA = StructType(
    [
        StructField("export_id", LongType()),
        StructField("podcast_id", StringType()),
        StructField("file_name", StringType()),
        StructField("uploaded_at", TimestampType()),
        StructField("mode", StringType()),
    ]
)
SERIES_COLUMNS = ("podcast_id", "export_id", "row_pos", "ts", "day", "downloads", "line_no", "uploaded_at")
SERIES = "podcast_id string, export_id bigint, row_pos int, ts timestamp, day date, downloads double, line_no int"


def batch_series(exports: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(series of each show's newest accepted export in the batch, status rows, cached clean rows)."""
    headers = X.canonicalize_headers(lines)
    # Cached for the micro-batch: validation, resampling and the series all read it.
    clean = S.clean_series(X.parse_exports(exports, lines).drop("extras")).persist()
    status = S.validate_exports(exports, headers, S.series_cadence(clean), S.span_days(clean))
    chosen = S.newest_accepted(status, exports)
    irregular = chosen.filter(F.col("status") == "resampled").select("export_id")
    days = S.daily_means(clean.join(irregular, "export_id", "left_semi"))
    rows = S.series_rows(chosen, clean, S.interpolate_daily(days)).join(
        exports.select("export_id", "uploaded_at"), "export_id"
    )
    return rows, status, clean


def _run(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _snapshot(spark: SparkSession, location: str, before: str | None = None) -> DataFrame | None:
    """The newest complete snapshot of the stored series, if there is one."""
    run = store.latest_run_id(spark, location, before)
    return None if run is None else store.read_run(spark, location, run)


def _apply_batch(spark: SparkSession, line_source: str, location: str, status_sink: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        exports = batch.select(*EXPORT_SCHEMA.fieldNames()).persist()
        lines = X.lines_of(spark.read.parquet(line_source), exports)
        fresh, status, clean = batch_series(exports, lines)
        fresh = fresh.select(*SERIES_COLUMNS).persist()
        status.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(status_sink)
        previous = _snapshot(spark, location, before=_run(batch_id))
        if previous is None:
            merged = fresh
        else:
            stored_at = previous.groupBy("podcast_id").agg(F.max(F.struct("uploaded_at", "export_id")).alias("s"))
            fresh_at = fresh.groupBy("podcast_id").agg(F.max(F.struct("uploaded_at", "export_id")).alias("f"))
            wins = fresh_at.join(stored_at, "podcast_id", "left").filter(
                F.col("s").isNull() | (F.col("f") > F.col("s"))
            ).select("podcast_id")
            merged = previous.join(wins, "podcast_id", "left_anti").unionByName(fresh.join(wins, "podcast_id", "left_semi"))
        merged.write.mode("overwrite").parquet(store.run_path(location, _run(batch_id)))
        for cached in (fresh, clean, exports):
            cached.unpersist()

    return apply


def start_export_ingest(
    spark: SparkSession,
    export_landing: str,
    line_source: str,
    location: str,
    status_sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
):
    """Start the ingest stream over export files landing in ``export_landing``.

    ``line_source`` is the table of export lines (each export's lines are
    present before its exports row lands).
    """
    stream = spark.readStream.schema(EXPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(export_landing)
    writer = stream.writeStream.foreachBatch(_apply_batch(spark, line_source, location, status_sink)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_series(spark: SparkSession, location: str) -> DataFrame:
    """The newest snapshot of the stored series written by the stream."""
    snapshot = _snapshot(spark, location)
    return spark.createDataFrame([], SERIES) if snapshot is None else snapshot.select(*SERIES_COLUMNS[:-1])
