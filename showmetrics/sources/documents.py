"""Show documents: JSON records with London wall-clock dates, and stored documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showmetrics.functions.dates import LONDON


def daily_json_records(series: DataFrame) -> DataFrame:
    """Each series row as a JSON record {Date, timezone, Downloads}.

    Date is the London wall-clock time without an offset; timezone is BST
    when London is one hour ahead of UTC at that instant, else GMT.
    """
    local = F.from_utc_timestamp("ts", LONDON)
    offset_seconds = F.unix_seconds(local) - F.unix_seconds(F.col("ts"))
    out = (
        series.withColumn("date_text", F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"))
        .withColumn("timezone", F.when(offset_seconds == 3600, F.lit("BST")).otherwise(F.lit("GMT")))
        .withColumn(
            "record",
            F.to_json(
                F.struct(
                    F.col("date_text").alias("Date"), F.col("timezone").alias("timezone"), F.col("downloads").alias("Downloads")
                )
            ),
        )
    )
    return out.select("podcast_id", "row_pos", "date_text", "timezone", "downloads", "record")


def write_daily_json(records: DataFrame, path: str) -> None:
    """Write one folder of JSON documents, one file group per show, records in row order."""
    (
        records.repartition("podcast_id")
        .sortWithinPartitions("podcast_id", "row_pos")
        .select("podcast_id", "record")
        .write.partitionBy("podcast_id")
        .text(path)
    )


UUID_NAME = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
DOCUMENT_SCHEMA = (
    "podcast_id string, title string, rss_url string, csv_url string, "
    "data array<struct<Date: string, timezone: string, Downloads: double>>"
)


def read_show_documents(
    spark, current: str, legacy: str | None = None, materialize: Callable[[DataFrame], DataFrame] = lambda df: df
) -> tuple[DataFrame, DataFrame]:
    """(shows, series) from stored show documents.

    Only files named ``<uuid>.json`` count; a document that cannot be parsed
    is skipped, and a missing folder holds no documents.  When a show has a
    document in both places, the current one wins.  Series rows carry the London wall-clock date text and the zone label
    as stored.  ``materialize`` keeps the parsed documents, so that both results read the files once.
    """
    from pyspark.sql import functions as G

    def read(path: str, priority: int) -> DataFrame:
        raw = spark.read.text(path, wholetext=True).withColumn("file", G.col("_metadata.file_path"))
        name = G.regexp_extract("file", rf"/({UUID_NAME})\.json$", 1)
        docs = raw.filter(name != "").withColumn("file_id", name)
        parsed = docs.withColumn(
            "doc", G.from_json("value", DOCUMENT_SCHEMA + ", unreadable string", {"columnNameOfCorruptRecord": "unreadable"})
        )
        return parsed.filter(G.col("doc").isNotNull() & G.col("doc.unreadable").isNull()).select(
            G.coalesce(G.col("doc.podcast_id"), G.col("file_id")).alias("podcast_id"),
            G.lit(priority).alias("priority"),
            "doc",
        )

    from showmetrics.sources.store import path_exists

    parts = [read(path, prio) for path, prio in ((current, 0), (legacy, 1)) if path and path_exists(spark, path)]
    if not parts:
        raise FileNotFoundError(f"no show documents under {current}")
    docs = parts[0]
    for extra in parts[1:]:
        docs = docs.unionByName(extra)
    best = materialize(
        docs.groupBy("podcast_id").agg(G.min_by("doc", "priority").alias("doc"), G.min("priority").alias("priority"))
    )
    shows = best.select(
        "podcast_id",
        G.col("doc.title").alias("title"),
        G.col("doc.rss_url").alias("rss_url"),
        G.col("doc.csv_url").alias("csv_url"),
        G.when(G.col("priority") == 0, G.lit("current")).otherwise(G.lit("legacy")).alias("location"),
    )
    series = best.select("podcast_id", G.posexplode("doc.data").alias("pos", "r")).select(
        "podcast_id",
        (G.col("pos") + 1).cast("int").alias("row_pos"),
        G.col("r.Date").alias("date_text"),
        G.col("r.timezone").alias("timezone"),
        G.col("r.Downloads").alias("downloads"),
    )
    return shows, series
