"""Exact deduplication of documents with a keyed stream state on disk.

Every document's text is reduced to its SHA-256 digest.  A Structured Streaming
query keeps one entry per digest in a RocksDB state store: the identifier of
the document to keep, the locator of its content (file and row) and the number
of copies.  Entries never expire.  Documents whose digest was seen more than
once are then compared byte by byte, so a digest collision never merges two
different texts.  All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.sources.shared import shared_folder, written

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BYTES_PER_BATCH = 64 << 30


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def stored(docs: DataFrame) -> DataFrame:
    """``docs``, or its copy on the shared storage if its rows don't come straight from files."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        return written(docs, "documents")


def locator() -> Column:
    """The file and row that hold a document."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def registry(spark: SparkSession, arrivals: DataFrame) -> DataFrame:
    """Run the arrivals (digest, id, at) through the keyed state and read the state back.

    Returns one row per digest: ``keep`` (id and locator of the copy with the
    largest id) and ``group_size``.
    """
    landed, state = shared_folder(spark, "arrivals"), shared_folder(spark, "digests")
    arrivals.write.parquet(landed)
    session = spark.newSession()  # the stream's settings stay out of the caller's session
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # small partitions stay small
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    stream = session.readStream.schema(arrivals.schema).option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(landed)
    (
        stream.groupBy("digest")
        .agg(F.max(F.struct("id", "at")).alias("keep"), F.count("*").alias("group_size"))
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", state)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return (
        spark.read.format("statestore")
        .load(state)
        .select("key.digest", F.col("value.max").alias("keep"), F.col("value.count").alias("group_size"))
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents with identical texts; the one with the largest id stays.

    Returns one row per input row: ``id``, ``at`` (locator of the row),
    ``keep_id``, ``group_size``, ``kept`` and ``digest``.  A null text counts as
    empty.  Null ids sort below all others; where the largest id occurs on
    several equal rows, the one with the largest locator stays, so each group
    keeps exactly one row.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    located = stored(docs).select(
        F.col(id_col).alias("id"), locator().alias("at"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    arrivals = written(located.select("id", "at", digest(F.col("text")).alias("digest")), "arrivals")
    found = written(arrivals.join(registry(spark, arrivals), "digest"), "exact-groups")

    hits = found.filter("group_size > 1").select("at", "digest").join(located.select("at", "text"), "at")
    mixed = written(
        hits.groupBy("digest").agg((F.min("text") != F.max("text")).alias("differ")).filter("differ").select("digest"),
        "collisions",
    )
    if not mixed.isEmpty():
        texts = found.select("id", "at", "digest").join(mixed, "digest").join(located.select("at", "text"), "at")
        groups = texts.groupBy("digest", "text").agg(
            F.max(F.struct("id", "at")).alias("keep"), F.count("*").alias("group_size")
        )
        regrouped = texts.join(groups, ["digest", "text"]).select(found.columns)
        found = found.join(mixed, "digest", "left_anti").select(found.columns).union(regrouped)
    return found.select(
        "id",
        "at",
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("at") == F.col("keep.at")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, all columns unchanged."""
    docs = stored(docs)
    dropped = exact_duplicates(docs, id_col, text_col).filter(~F.col("kept")).select("at")
    located = docs.select(F.struct("*").alias("doc"), locator().alias("at"))
    return located.join(dropped, "at", "left_anti").select("doc.*")
