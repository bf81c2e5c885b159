"""Prepare a document table for training: filter, deduplicate and pack it.

Each stage takes what the one before it kept.  All but the last return the columns
of the documents; the last returns every document's place in training sequences.

    spark-submit --py-files showmetrics.zip corpus_pipeline.py /data/tables /data/packed
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.llm.exact_dedup import drop_exact_duplicates, locator, stored
from showmetrics.llm.language import UNKNOWN, identify_languages, train
from showmetrics.llm.packing import pack
from showmetrics.llm.queries import CONTEXT, vocabulary
from showmetrics.llm.simhash import near_duplicates
from showmetrics.llm.substrings import remove_repeats
from showmetrics.sources.shared import written
from showmetrics.tables import load


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a language; those without text or letters go.

    Every row is judged by its own text.  Where no document has a known language to
    learn from, all texts with a letter stay.
    """
    model = train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    docs = stored(docs)
    rows = docs.select(F.struct("*").alias("doc"), locator().alias("at"))
    found = identify_languages(docs.select(locator().alias("at"), "text"), model, "at")
    dropped = found.filter(F.col("lang_pred") == UNKNOWN).select(F.col("id").alias("at"))
    return rows.join(dropped, "at", "left_anti").select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every text."""
    return drop_exact_duplicates(docs)


def with_keys(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, with its ``text`` and ``key``, a number that only one row has, in the order of the ids.

    The key is the id itself unless ids are missing or shared.  Rows without an id come last.
    """
    rows = docs.select(F.struct("*").alias("doc"), "text", F.col("doc_id").alias("key"))
    unclear = rows.groupBy("key").count().filter("key is null or count > 1")
    if unclear.isEmpty():
        return rows
    ordered = rows.sort(F.col("key").asc_nulls_last(), F.xxhash64("text"))
    return written(ordered.withColumn("key", F.monotonically_increasing_id()), "keys")


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    keyed = with_keys(docs)
    groups = near_duplicates(keyed, "key", shingle=3, bits=3)
    dropped = groups.filter(F.col("id") != F.col("component_id")).select(F.col("id").alias("key"))
    return keyed.join(dropped, "key", "left_anti").select("doc.*")


def distinct_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages that an earlier document has; documents with nothing left go.

    Texts without such a passage stay as they are, the others become their remaining
    words, joined by single blanks.
    """
    keyed = with_keys(docs)
    changed = remove_repeats(keyed, "key").filter("n_removed > 0").select(F.col("id").alias("key"), "kept")
    text = F.coalesce("kept", "text")
    left = keyed.join(changed, "key", "left").filter("kept is null or kept != ''")
    doc = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length(text).cast("long"))
    return left.select(doc.alias("doc")).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack(docs, vocabulary("byte_bpe_50k.json"), CONTEXT).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_fingerprints),
    ("repeated passages", distinct_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each one's result is written before the next."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
