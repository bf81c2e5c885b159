"""Long texts as overlapping chunks that tasks can work on side by side."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.words import blocks
from showmetrics.sources.shared import written

CHUNK = 1 << 16  # characters; texts up to this length stay whole
OVERLAP = 1024
#: A pre-token never joins blanks after a letter, so none is longer than such a run.
LONG_RUN = regex.compile(r"\S{256}|\s{256}")


def long_texts(docs: DataFrame, chunk: int) -> DataFrame:
    """The distinct texts longer than ``chunk``, as ``key`` (a digest of the text) and ``text``."""
    return docs.filter(F.length("text") > chunk).select(text_key().alias("key"), "text").dropDuplicates(["key"])


def text_key() -> Column:
    return F.sha2("text", 256)


def chunked(texts: DataFrame, chunk: int) -> DataFrame:
    """Cut every text (``key``, ``text``) into chunks: ``key``, ``start``, ``text`` and ``last``.

    A chunk holds ``chunk`` characters and the ``OVERLAP`` that follow.  The last one
    is longer than an overlap, since a shorter rest belongs to the chunk before it.
    Texts with a run of letters or blanks that could hide a boundary from a whole
    overlap are one chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, some in blocks(batches):
            for key, text in zip(part.column("key"), some):
                whole = text.decode("utf-8", "replace")
                step = len(whole) if LONG_RUN.search(whole) else chunk
                starts = range(0, max(1, len(whole) - OVERLAP), step)
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": [key.as_py()] * len(starts),
                        "start": starts,
                        "text": [whole[s : s + step + OVERLAP] for s in starts],
                        "last": [s + step + OVERLAP >= len(whole) for s in starts],
                    }
                )

    return written(texts.mapInArrow(run, "key string, start long, text string, last boolean"), "chunks").repartition(
        "key", "start"
    )
