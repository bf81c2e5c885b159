"""Removal of passages that already occurred in an earlier document.

A window is ``window`` consecutive words.  A word goes if it lies in a window
that also occurs in a document with a smaller id.

Suffix automata recognise every substring of a reference text.  Each state
remembers the first document in which its substrings occur.  Streaming another
text through an automaton gives the longest match that ends at every word, and
the state of its last ``window`` words tells the first document that has them.

One automaton of a whole corpus would fit nowhere, so the reference is cut into
shards, and texts only visit the shards that can match.  Every window is assigned
to an anchor: the run of ``ANCHOR`` words in it with the smallest hash.  Equal
windows have equal anchors, wherever they occur.  So a shard holds the
surroundings of one anchor from all documents, and an anchor that only one
document has needs no shard.  Equal surroundings count once, with their first
document.

An anchor with very many surroundings would make a shard too large.  Its windows
are told apart by a hash of all their words as well, which again brings equal
windows together and leaves small shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.words import Words, blocks, split_words, xxh64
from showmetrics.sources.shared import written

WINDOW = 50
ANCHOR = 8  # words
CROWD = 1000  # surroundings of an anchor from which on its windows are told apart by hash
MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """All substrings of some word sequences, with the first document of each.

    Sequences must be added in ascending order of their documents.
    """

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first = [0]

    def _state(self, length: int, first: int, following: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.first.append(first)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, target: int, word: bytes) -> int:
        """Give the shorter substrings of ``target`` a state of their own."""
        copy = self._state(self.length[state] + 1, self.first[target], dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes], document: int) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                fits = self.length[target] == self.length[last] + 1
                last = target if fits else self._split(last, target, word)
                continue
            new = self._state(self.length[last] + 1, document, {}, 0)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last >= 0:
                target = self.next[last][word]
                fits = self.length[target] == self.length[last] + 1
                self.link[new] = target if fits else self._split(last, target, word)
            last = new

    def first_documents(self, words: list[bytes], window: int) -> list[int | None]:
        """The first document that has each window of ``words``; None if there is none."""
        state, matched, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            while state and self.length[self.link[state]] >= window:  # shorter matches may be older
                state = self.link[state]
                matched = self.length[state]
            found.append(self.first[state] if matched >= window else None)
        return found[window - 1 :]


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, from the words' hashes."""
    run = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        run = (run * MIX) ^ hashes[i : i + len(run)]
        run ^= run >> np.uint64(29)
    return run


def _surroundings(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Windows grouped by their anchor: text number, anchor hash, first and last window start.

    Word positions count from the start of all texts.
    """
    anchors = _rolling(xxh64(words.data, words.start, words.end), ANCHOR)
    width = window - ANCHOR + 1
    starts = len(words.start) - window + 1
    if starts <= 0:
        return (np.empty(0, np.int64), np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 2)
    # sliding minimum: runs of doubling width, then two of them cover the window
    least, span = anchors.copy(), 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:starts], least[width - span : width - span + starts])
    text = np.searchsorted(words.first, np.arange(starts), "right") - 1
    inside = np.arange(starts) + window <= words.first[text + 1]
    fresh = np.ones(starts, bool)
    fresh[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(fresh & inside)
    bounds = np.flatnonzero(np.concatenate([fresh | ~inside, [True]]))
    end = bounds[np.searchsorted(bounds, begin, "right")] - 1
    return text[begin], least[begin], begin, end


def _span_hashes(words: Words, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words ``begin`` to ``end`` (exclusive) for every pair of positions."""
    hashes = xxh64(words.data, words.start, words.end, seed=7)
    power = np.cumprod(np.full(len(hashes) + 1, MIX | np.uint64(1)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1])])
    # scale to the latest start, so that equal words give equal sums wherever they stand
    inverse = np.uint64(pow(int(MIX) | 1, -1, 1 << 64))
    back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(hashes), inverse)]))
    found = (total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64) * MIX
    return found ^ (found >> np.uint64(31))


def _anchored(docs: DataFrame, window: int) -> DataFrame:
    """Every document's windows by anchor: ``anchor``, ``same`` (hash of the surroundings) and their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            words = split_words(texts)
            text, anchor, begin, end = _surroundings(words, window)
            same = _span_hashes(words, begin, end + window)
            shift = words.first[text]
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(rows),
                    part.column("row").take(rows),
                    pa.array(anchor.astype(np.int64)),
                    pa.array(same.astype(np.int64)),
                    pa.array((begin - shift).astype(np.int32)),
                    pa.array((end - shift).astype(np.int32)),
                ],
                ["id", "row", "anchor", "same", "begin", "end"],
            )

    return docs.mapInArrow(run, "id long, row long, anchor long, same long, begin int, end int")


def _passages(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """The words at ``places``; those of a crowded anchor as hashes of their windows instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            words = split_words(texts)
            rows = []
            for text, (document, some) in enumerate(zip(part.column("id").to_pylist(), part.column("places").to_pylist())):
                for place in some:
                    begin, end = (int(words.first[text]) + place[side] for side in ("begin", "end"))
                    if place["crowded"]:
                        start = np.arange(begin, end + 1)
                        hashes = (words, start, start + window)
                        rows.append((document, place["anchor"], place["same"], None, hashes))
                    else:
                        run = words.data[words.start[begin] : words.end[end + window - 1]].tobytes()
                        rows.append((document, place["anchor"], place["same"], run, None))
            crowded = [row[4] for row in rows if row[4] is not None]
            if crowded:
                found = _span_hashes(words, *(np.concatenate([c[i] for c in crowded]) for i in (1, 2))).astype(np.int64)
                parts = iter(np.split(found, np.cumsum([len(c[1]) for c in crowded])[:-1]))
            columns = zip(*[(*row[:4], next(parts) if row[4] is not None else None) for row in rows])
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), kind) for c, kind in zip(columns, kinds)], ["id", "anchor", "same", "words", "windows"]
                )

    grouped = places.groupBy("id", "row").agg(F.collect_list(F.struct("anchor", "same", "begin", "end", "crowded")).alias("places"))
    return docs.join(grouped, ["id", "row"]).mapInArrow(
        run, "id long, anchor long, same long, words binary, windows array<long>"
    )


def _runs(firsts: list[int | None]) -> list[dict]:
    """Runs of windows with the same first document."""
    found: list[dict] = []
    for at, first in enumerate(firsts):
        if found and found[-1]["first"] == first:
            found[-1]["to"] = at
        else:
            found.append({"from": at, "to": at, "first": first})
    return found


def _matched(passages: DataFrame, window: int) -> DataFrame:
    """Build each anchor's automaton and stream its passages through it."""
    kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("first", pa.int64())]))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
        anchor, some = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.select(["anchor", "same", "id", "words"]).columns)):
                if row[0] != anchor and some:
                    yield anchor, some
                    some = []
                anchor = row[0]
                some.append((row[1], row[2], row[3].split(b" ")))
        if some:
            yield anchor, some

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, sames, found = [], [], []
        for anchor, some in shards(batches):
            automaton = SuffixAutomaton()
            for _, document, words in some:
                automaton.add(words, document)
            for same, _, words in some:
                anchors.append(anchor)
                sames.append(same)
                found.append(_runs(automaton.first_documents(words, window)))
            if len(found) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(sames), pa.array(found, kind)], ["anchor", "same", "runs"])
                anchors, sames, found = [], [], []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(sames), pa.array(found, kind)], ["anchor", "same", "runs"])

    return (
        passages.filter("words is not null")
        .select("anchor", "same", "id", "words")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id", "same")
        .mapInArrow(run, "anchor long, same long, runs array<struct<from:int,to:int,first:long>>")
    )


def _told_apart(passages: DataFrame) -> DataFrame:
    """First documents of the windows of crowded anchors, by the hash of all their words."""
    windows = passages.filter("windows is not null").select("anchor", "same", "id", F.posexplode("windows").alias("at", "hash"))
    first = windows.groupBy("anchor", "hash").agg(F.min("id").alias("first"))
    run = F.struct(F.col("at").alias("from"), F.col("at").alias("to"), "first")
    return windows.join(first, ["anchor", "hash"]).groupBy("anchor", "same").agg(F.collect_list(run).alias("runs"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove words that lie in a window which a document with a smaller id has as well.

    Returns one row per input row: ``id``, ``n_words``, ``n_removed`` and ``kept``, the
    words that are left, joined by single blanks.  Windows are judged on the texts
    as they came in.  A null text has no words.  Rows with a null id lose nothing and
    nothing is removed for their sake; rows with equal ids don't count as earlier
    than each other.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("text"))
    known = rows.filter("id is not null")
    places = written(_anchored(known, window), "anchors")
    shared = places.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("anchor")
    repeated = written(places.join(shared, "anchor"), "shared-anchors")
    distinct = repeated.groupBy("anchor", "same").agg(F.min(F.struct("id", "row", "begin", "end")).alias("at"))
    distinct = written(distinct.select("anchor", "same", "at.*"), "surroundings")
    crowds = distinct.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded"))
    marked = distinct.join(crowds, "anchor", "left").fillna(False, "crowded")
    passages = written(_passages(known, marked, window), "passages")
    runs = written(_matched(passages, window).union(_told_apart(passages)), "first-documents")
    spans = (
        repeated.join(runs, ["anchor", "same"])
        .select("id", "row", "begin", F.explode("runs").alias("run"))
        .filter("run.first < id")
        .groupBy("id", "row")
        .agg(F.collect_list(F.struct((F.col("begin") + F.col("run.from")).alias("from"), (F.col("begin") + F.col("run.to") + window).alias("to"))).alias("spans"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            words = split_words(texts)
            counts, removed, kept = np.diff(words.first), [], []
            for text, spans in enumerate(part.column("spans").to_pylist()):
                first, last = int(words.first[text]), int(words.first[text + 1])
                gone = np.zeros(last - first + 1, np.int64)
                for span in spans or []:
                    gone[span["from"]] += 1
                    gone[span["to"]] -= 1
                stays = np.cumsum(gone[:-1]) == 0
                removed.append(int(len(stays) - stays.sum()))
                some = words.data[words.start[first] : words.end[last - 1]] if last > first else words.data[:0]
                if removed[-1]:
                    # each word goes with the blank after it
                    sizes = words.end[first:last] - words.start[first:last] + 1
                    some = np.append(some, np.uint8(32))[np.repeat(stays, sizes)][:-1]
                kept.append(some.tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"],
            )

    return rows.join(spans, ["id", "row"], "left").mapInArrow(run, "id long, n_words long, n_removed long, kept string")
