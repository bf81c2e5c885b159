"""Byte-level BPE encoding and decoding, with long documents split over many tasks.

A long text is cut into chunks that overlap.  Each chunk is pre-tokenised on its
own, starting at an arbitrary place, so its first boundaries may be wrong.  But
the split pattern never looks back: from the first boundary on which a chunk and
the one before it agree, both go on alike.  The texts between such agreed places
are then encoded side by side, exactly as if the document had been encoded in
one go.

Decoding looks up each id's bytes and joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showmetrics.llm.bpe import PATTERN, encoding, token_ids
from showmetrics.llm.chunks import CHUNK, OVERLAP, chunked, long_texts, text_key
from showmetrics.llm.words import blocks


def _encoded(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Replace the column ``text`` by the ids of its tokens."""
    names = [name for name in rows.columns if name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            ids = [token_ids(vocabulary, x.decode("utf-8", "replace")).astype("i4") for x in texts]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in names), pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            )

    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    return rows.mapInArrow(run, ", ".join([*(f"{n} {kinds[n]}" for n in names), "ids array<int>"]))


def agreed_cuts(chunks: DataFrame, chunk: int) -> DataFrame:
    """The part of each chunk (``key``, ``start``) between the boundaries it shares with its neighbours.

    ``begin`` and ``stop`` are positions in the chunk; a null ``stop`` means its end.
    Neighbours without a common boundary are an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(PATTERN)
        for batch in batches:
            head, tail = [], []
            for text in batch.column("text").to_pylist():
                # the last pre-tokens may go on beyond the chunk
                found = [m.start() for m in split.finditer(text)][:-2]
                head.append([at for at in found if at < OVERLAP])
                tail.append([at - chunk for at in found if at >= chunk])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("start"), pa.array(head, pa.list_(pa.int32())), pa.array(tail, pa.list_(pa.int32()))],
                ["key", "start", "head", "tail"],
            )

    text = Window.partitionBy("key").orderBy("start")  # the chunks of one text
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(text)))
    missing = F.raise_error(F.concat(F.lit("no common boundary at character "), F.col("start"), F.lit(" of text "), F.col("key")))
    return (
        chunks.select("key", "start", "text")
        .mapInArrow(run, "key string, start long, head array<int>, tail array<int>")
        .withColumn("shared", shared)
        .withColumn("begin", F.when(F.col("start") == 0, 0).otherwise(F.coalesce("shared", missing)))
        .select("key", "start", "begin", (F.lead("begin").over(text) + chunk).alias("stop"))
    )


def encode(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """The token ids of every text: ``id`` and ``ids``, one row per input row.

    Strings that look like special tokens are ordinary text.  A null text counts as
    empty and has no ids.  Rows with equal or null ids are encoded one by one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    short = _encoded(rows.filter(F.length("text") <= chunk), vocabulary)
    chunks = chunked(long_texts(rows, chunk), chunk)
    pieces = chunks.join(agreed_cuts(chunks, chunk), ["key", "start"]).select(
        "key", "start", F.expr("substring(text, begin + 1, coalesce(stop, length(text)) - begin)").alias("text")
    )
    whole = (
        _encoded(pieces, vocabulary)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("pieces"))
        .select("key", F.flatten("pieces.ids").alias("ids"))
    )
    long = rows.filter(F.length("text") > chunk).select("id", text_key().alias("key"))
    return short.union(long.join(whole, "key").select("id", "ids"))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``bytes``, the joined bytes of the tokens in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [tokens.decode_bytes(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, "bytes"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, bytes binary")
