"""Ranked lexical search that reads the documents instead of an index.

All terms of the query items form one Aho-Corasick automaton.  Each term carries a
blank on both sides, so it is found only as a whole word, and one pass over a text
counts every term at once.  The automaton's outputs map to the items that hold the
term.  A first scan gathers corpus statistics, a second one scores every document
and keeps each task's best documents of each item.

Scores are whole numbers, so they don't depend on the order of summation:
BM25 (Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.25.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showmetrics.llm.words import blocks

ITEM_BYTES = 1 << 20  # text of the items that share an automaton
SEGMENT = 4 << 20  # bytes of text searched at once
CELLS = 1 << 22  # scores held at once
LAST = (1 << 63) - 1

#: Letters, digits and all bytes beyond ASCII belong to terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass
class Queries:
    """The terms of some items: term t occurs ``times[i]`` times in ``item[i]``, for i from ``first[t]`` to ``first[t + 1]``."""

    ids: pa.Array
    terms: list[bytes]
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray


def read_queries(ids: pa.Array, texts: list[str | None]) -> Queries:
    held: dict[bytes, list[tuple[int, int]]] = {}
    for item, text in enumerate(texts):
        for term, times in Counter((text or "").encode().translate(TERM_BYTES).split()).items():
            held.setdefault(term, []).append((item, times))
    pairs = np.array([pair for found in held.values() for pair in found], np.int64).reshape(-1, 2)
    return Queries(ids, list(held), np.cumsum([0, *map(len, held.values())]), pairs[:, 0], pairs[:, 1])


def automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """An automaton over bytes, each written as the character of the same number."""
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", number)
    found.make_automaton()
    return found


def count_terms(texts: list[bytes], search: ahocorasick.Automaton, terms: int) -> tuple[np.ndarray, ...]:
    """Occurrences (text, term, times) of the automaton's terms, and the number of all terms of each text."""
    flat = (b" " + b" ".join(texts) + b" ").translate(TERM_BYTES)
    edges = np.cumsum([len(text) + 1 for text in texts])
    total = np.zeros(len(texts), np.int64)
    keys, times, at = [], [], 0
    while at < len(flat) - 1:
        to = flat.find(b" ", min(at + SEGMENT, len(flat) - 1))  # the blank between two segments belongs to both
        part = flat[at : to + 1]
        blank = np.frombuffer(part, np.uint8) == 32
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + at
        total += np.bincount(np.searchsorted(edges, starts, "right"), minlength=len(texts))[: len(texts)]
        found = np.fromiter(chain.from_iterable(search.iter(part.decode("latin-1"))), np.int64).reshape(-1, 2)
        key, count = np.unique(np.searchsorted(edges, found[:, 0] + at) * terms + found[:, 1], return_counts=True)
        keys.append(key)
        times.append(count)
        at = to
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    return key // terms, key % terms, np.bincount(place, np.concatenate(times), len(key)).astype(np.int64), total


def corpus_statistics(docs: DataFrame, queries: Queries) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term, documents with any term, and all terms of the corpus."""
    size = len(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = automaton(queries.terms)
        counts = np.zeros(size + 2, np.int64)
        for _, texts in blocks(batches):
            _, term, _, total = count_terms(texts, search, size)
            counts[:size] += np.bincount(term, minlength=size)
            counts[size:] += [np.count_nonzero(total), total.sum()]
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts[place])], ["place", "count"])

    counts = np.zeros(size + 2, np.int64)
    for row in docs.select("text").mapInArrow(run, "place long, count long").groupBy("place").agg(F.sum("count")).collect():
        counts[row[0]] = row[1]
    return counts[:size], int(counts[size]), int(counts[size + 1])


def term_weights(holders: np.ndarray, texts: int) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(df) + 1))) for df in holders], np.int64)


def scores(found: tuple[np.ndarray, ...], queries: Queries, weights: np.ndarray, texts: int, length: int) -> np.ndarray:
    """Score of every text (row) for every item (column)."""
    text, term, times, total = found
    norm = 75 + 25 * total * texts // length
    part = weights[term] * (10**9 * times // (1000 * times + 12 * norm[text]))
    uses = np.diff(queries.first)[term]
    hit = np.repeat(np.arange(len(term)), uses)
    use = np.arange(len(hit)) + np.repeat(queries.first[term] - np.cumsum(uses) + uses, uses)
    out = np.zeros((len(total), len(queries.ids)), np.int64)
    np.add.at(out, (text[hit], queries.item[use]), part[hit] * queries.times[use])
    return out


def _best(rows: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` rows (item, score, document) of each item, highest score and smallest document first."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[place < top]


def _rank_block(queries: Queries, docs: DataFrame, top: int, item_type: str) -> DataFrame:
    """The best documents for some items."""
    size, items = len(queries.terms), len(queries.ids)
    holders, texts, length = corpus_statistics(docs, queries)
    weights = term_weights(holders, texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = automaton(queries.terms)
        best = np.empty((0, 3), np.int64)
        least = np.ones(items, np.int64)  # scores below don't reach an item's best documents
        step = max(1, CELLS // items)
        for part, block in blocks(batches):
            ids = part.column("id").to_numpy()
            for at in range(0, len(block), step):
                found = scores(count_terms(block[at : at + step], search, size), queries, weights, texts, max(length, 1))
                text, item = np.nonzero(found >= least)
                best = _best(np.vstack([best, np.column_stack([item, found[text, item], ids[at + text]])]), top)
                full = np.flatnonzero(np.bincount(best[:, 0], minlength=items) == top)
                least[full] = best[np.searchsorted(best[:, 0], full, "right") - 1, 1]
        yield pa.RecordBatch.from_arrays(
            [queries.ids.take(pa.array(best[:, 0])), *(pa.array(best[:, i]) for i in range(3))], ["item_id", "item", "score", "id"]
        )

    found = docs.mapInArrow(run, f"item_id {item_type}, item long, score long, id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search(
    items: DataFrame,
    docs: DataFrame,
    top: int = 20,
    item_col: str = "item_id",
    item_text_col: str = "text",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents of every item with a score above 0: ``item_id``, ``rank``, ``id`` and ``score``.

    Of equal scores the smaller id comes first; ids are whole numbers, and documents
    without one come last.  Items that share an id are ranked one by one, and so are
    documents.  Null texts have no terms; items without a match have no rows.

    Items are taken in blocks of about ``ITEM_BYTES`` of text, each with its own
    automaton and its own two scans of the documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.col(text_col).alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / ITEM_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(count, 1)))
    ranked = []
    for number in range(count):
        table = items.filter(block == number).toArrow()
        queries = read_queries(table.column("item_id").combine_chunks(), table.column("text").to_pylist())
        if queries.terms:
            ranked.append(_rank_block(queries, docs, top, kind))
    if not ranked:
        return spark.createDataFrame([], f"item_id {kind}, rank int, id long, score long")
    found = reduce(DataFrame.union, ranked)
    return found.select("item_id", "rank", F.nullif("id", F.lit(LAST)).alias("id"), "score")
