"""Corpus jobs over the tables below a root folder, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.llm.embeddings import near_vectors
from showmetrics.llm.encoding import decode, encode
from showmetrics.llm.exact_dedup import exact_duplicates
from showmetrics.llm import lexical_search, quality, toxicity
from showmetrics.llm.infilling import infill, restored
from showmetrics.llm.language import identify_languages, train
from showmetrics.llm.packing import pack
from showmetrics.llm.simhash import near_duplicates
from showmetrics.llm.substrings import remove_repeats
from showmetrics.llm.token_counts import count_tokens
from showmetrics.llm.warc import archive
from showmetrics.tables import load

CONTEXT = 1024  # tokens in a training sequence


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


EXACT_DOCUMENT_GROUPS_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(coalesce(text, '')) as text_sha256
from documents
window same as (partition by coalesce(text, ''))
"""


def exact_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    groups = exact_duplicates(load(spark, root, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def near_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose SimHash fingerprints are linked by steps of at most three bits."""
    return near_duplicates(load(spark, root, "documents"), shingle=3, bits=3).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = load(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, train(docs.filter(~held_out))).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    docs = load(spark, root, "documents")
    return pack(docs, vocabulary("byte_bpe_50k.json"), CONTEXT).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, both as digests."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return decode(encode(load(spark, root, "documents"), ranks), ranks).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    counts = count_tokens(load(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from labels of two thirds of them; the rest is held out."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = load(spark, root, "labels").select("doc_id", "quality")
    field = quality.train(docs.filter(~held_out), labels.filter(~held_out))
    return quality.score_quality(docs, field).select(
        F.col("id").alias("doc_id"),
        (F.crc32(F.col("id").cast("string")) % 3 == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the same label linked by a cosine of at least 0.98; the first of each group stays."""
    found = near_vectors(load(spark, root, "embeddings"), least=0.98)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC archives and read back through the merged index.

    The table has no capture times, so the order of the pages stands in for them.
    """
    pages = load(spark, root, "pages").select(
        F.col("page_id").alias("id"), "url", F.col("html").alias("payload"), F.timestamp_seconds("page_id").alias("at")
    )
    columns = ["payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "part", "place"]
    return archive(pages).select(F.col("id").alias("page_id"), *columns)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return remove_repeats(load(spark, root, "documents"), window=50).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    found = lexical_search.search(load(spark, root, "benchmark"), load(spark, root, "documents"), top=20)
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of them; the rest is held out."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = load(spark, root, "labels").select("doc_id", "toxic")
    words = toxicity.train(docs.filter(~held_out), labels.filter(~held_out))
    return toxicity.score_toxicity(docs, words).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the new and the restored text."""
    found = infill(load(spark, root, "documents"), seed=1, plain=10, spm=20)
    return found.select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
