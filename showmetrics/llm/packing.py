"""Packing tokenised documents into fixed-length training sequences.

The sum-of-squares rule (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006) watches how many open sequences have each amount of free space.
A piece goes where the sum of the squared counts becomes smallest, so no kind of
gap piles up and pieces keep finding gaps that they fill exactly.

Pieces are dealt to shards of a bounded size that are packed side by side.  Each
shard takes its longest pieces first, which leaves the short ones to close the
last gaps.  In the end, the sequences that are still open are emptied, and their
pieces go where each leaves the least space.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.bpe import token_ids
from showmetrics.llm.words import blocks
from showmetrics.sources.shared import written

SHARD = 100_000  # pieces packed by one task
PIECE = "piece int, start long, length long, ids_crc32 long"


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``total`` tokens; only the first may be short."""
    first = total % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))]


def pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and cut it into pieces that fit a sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            rows, found = [], []
            for row, text in enumerate(texts):
                ids = np.append(token_ids(vocabulary, text.decode("utf-8", "replace"), special=True), end_id).astype("<u4")
                for number, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append(row)
                    found.append((number, start, length, zlib.crc32(ids[start : start + length].tobytes())))
            number, start, length, crc = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(rows)), pa.array(number, pa.int32()), *map(pa.array, (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {PIECE}")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order; returns each one's sequence number and offset."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free space
    counts = np.zeros(capacity + 1, np.int64)
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        # change of the sum when a gap g shrinks to g - length; full sequences don't count
        change = 2 * (counts[: capacity + 1 - length] - counts[length:]) + 2
        change[0] = 1 - 2 * counts[length]
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        fresh = 2 * counts[capacity - length] + 1 if length < capacity else 0
        if change[left] <= fresh:
            number = open_at[left + length].pop()
            counts[left + length] -= 1
        else:
            number, left = opened, capacity - length
            opened += 1
        sequence[i], offset[i] = number, capacity - left - length
        if left:
            open_at[left].append(number)
            counts[left] += 1
    return sequence, offset


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each piece, in the given order, into the smallest gap that holds it."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    counts[capacity] = 1  # there is always an empty sequence
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        gap = length + int((counts[length:] > 0).argmax())
        if gap < capacity:
            number = open_at[gap].pop()
            counts[gap] -= 1
        else:
            number = opened
            opened += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > length:
            open_at[gap - length].append(number)
            counts[gap - length] += 1
    return sequence, offset


def pack_longest_first(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces sorted from long to short by the sum-of-squares rule, then refill what stayed open."""
    sequence, offset = sum_of_squares(lengths, capacity)
    filled = np.bincount(sequence, weights=lengths)
    again = np.flatnonzero(filled[sequence] < capacity)
    number, offset[again] = best_fit(lengths[again], capacity)
    sequence[again] = number + len(filled)
    return sequence, offset


def pack(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null
    text counts as empty and takes one token, its end.  Rows with equal or null
    ids are packed one by one.  An empty table gives an empty result.
    """
    found = written(pieces(docs, vocabulary, capacity, end_id, id_col, text_col), "pieces")
    shards = max(1, round(found.count() / SHARD))

    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        sequence, offset = pack_longest_first(shard["length"].to_numpy(), capacity)
        shard["sequence_id"] = (shard.pop("shard").to_numpy(np.int64) << 32) + sequence
        shard["offset"] = offset
        return shard

    kind = found.schema["id"].dataType.simpleString()
    return (
        found.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInPandas(run, f"id {kind}, {PIECE}, sequence_id long, offset long")
    )
