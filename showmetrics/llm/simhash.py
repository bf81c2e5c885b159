"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

Two 64-bit fingerprints that differ in at most ``bits`` places differ in at most
``bits // 2`` places in one of their halves.  So each half gets its own tree.  An
inner node splits fingerprints by the Hamming distance of their half to the
node's vantage point.  By the triangle inequality, a search with radius r around
a point at distance d needs the near side only if d - r is within the node's
limit, and the far side only if d + r is beyond it.

The top of each tree comes from a bounded sample and is sent to all tasks; its
leaves are the shards.  Every fingerprint lives in one shard per tree and also
visits the shards whose boundary it overlaps.  Each shard goes on splitting with
a tree of its own and compares what is left exactly.  The sample only shapes the
shards: every linked pair is found whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.words import blocks, split_words, xxh64
from showmetrics.operators.components import connected_components
from showmetrics.sources.shared import written

SAMPLE = 32_768  # fingerprints that shape the top of the trees
SHARD = 16_384  # fingerprints that a shard should hold
LEAF = 256  # fingerprints compared directly
EACH_BYTE = np.uint64(0x0101010101010101)
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))


def simhash(texts: list[bytes], shingle: int) -> np.ndarray:
    """Fingerprint of every text from its lower-cased word shingles.

    A bit is set if more than half of the shingles' XXH64 values have it.  Texts
    with fewer words are one shingle; texts without words have fingerprint 0.
    """
    words = split_words(texts, lower=True)
    count = np.diff(words.first)
    shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    begin = words.first[owner] + place
    last = np.minimum(begin + shingle, words.first[owner + 1]) - 1
    hashes = xxh64(words.data, words.start[begin], words.end[last])

    totals = np.zeros((len(texts), 64), np.int64)
    if len(owner):
        # eight one-byte counters share a word, so a group may add up 255 hashes at most
        groups = np.flatnonzero(place % 255 == 0)
        first_group = np.flatnonzero(place[groups] == 0)
        for bit in range(8):
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & EACH_BYTE, groups)
            counters = sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
            totals[shingles > 0, bit::8] = np.add.reduceat(counters, first_group)
    bits = totals * 2 > shingles[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` (a signed 64-bit integer) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            prints = pa.array(simhash(texts, shingle).astype(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("id"), prints], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long")


def _distance(prints: np.ndarray, point: np.uint64, half: np.uint64) -> np.ndarray:
    return np.bitwise_count((prints ^ point) & half)


def _vantage(prints: np.ndarray, half: np.uint64) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that splits ``prints`` best; None if nothing splits them."""
    best = None
    for point in prints[:: max(1, len(prints) // 4)][:4]:
        distance = _distance(prints, point, half)
        limit = int(np.partition(distance, len(distance) // 2)[len(distance) // 2])
        for at in (limit, limit - 1):
            uneven = abs(2 * int((distance <= at).sum()) - len(prints))
            if uneven < len(prints) and (best is None or uneven < best[0]):
                best = (uneven, point, at)
    return best and best[1:]


def build_tree(prints: np.ndarray, half: np.uint64, leaves: int) -> list[tuple]:
    """Split a sample into about ``leaves`` shards; nodes are (point, limit, near, far) or (shard,)."""
    nodes: list[tuple] = [()]
    todo = [(0, prints, leaves)]
    shards = 0
    while todo:
        at, some, share = todo.pop()
        split = _vantage(some, half) if share > 1 and len(some) > 1 else None
        if split is None:
            nodes[at] = (shards,)
            shards += 1
            continue
        near = _distance(some, split[0], half) <= split[1]
        nodes[at] = (*split, len(nodes), len(nodes) + 1)
        todo += [(len(nodes), some[near], share // 2), (len(nodes) + 1, some[~near], share - share // 2)]
        nodes += [(), ()]
    return nodes


def route(prints: np.ndarray, tree: list[tuple], half: np.uint64, radius: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Yield (shard, positions in ``prints``, home) for the shards where they live or whose boundary they overlap.

    Of two linked fingerprints parted by a node, the one on the far side visits
    the near side; so a fingerprint on the near side of its own path stays there.
    """
    todo = [(0, np.arange(len(prints)), True)]
    while todo:
        at, some, home = todo.pop()
        if not len(some):
            continue
        if len(tree[at]) == 1:
            yield tree[at][0], some, home
            continue
        point, limit, near, far = tree[at]
        distance = _distance(prints[some], point, half).astype(np.int64)
        if home:
            todo += [(near, some[distance <= limit], True), (far, some[distance > limit], True)]
            todo.append((near, some[(distance > limit) & (distance <= limit + radius)], False))
        else:
            todo += [(near, some[distance <= limit + radius], False), (far, some[distance > limit - radius], False)]


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the links a-b."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (further := label[label] != label).any():
            label[further] = label[label[further]]
        if (label[a] == label[b]).all():
            return label


def linked(prints: np.ndarray, home: np.ndarray, half: np.uint64, bits: int) -> np.ndarray:
    """Components of a shard: the position of the first fingerprint that each one reaches.

    ``home`` marks those that live here; only pairs with one of them are compared.
    """
    radius = bits // 2
    links = [np.empty((2, 0), np.int64)]
    todo = [(np.flatnonzero(home), np.arange(len(prints)))]
    while todo:
        own, asking = todo.pop()
        if not len(own) or not len(asking):
            continue
        split = _vantage(prints[own], half) if len(own) > LEAF else None
        if split is not None:
            near = _distance(prints[own], split[0], half) <= split[1]
            distance = _distance(prints[asking], split[0], half).astype(np.int64)
            todo.append((own[near], asking[distance <= split[1] + radius]))
            todo.append((own[~near], asking[distance > split[1] - radius]))
            continue
        for first in range(0, len(own), LEAF):
            some = own[first : first + LEAF]
            for second in range(0, len(asking), 16 * LEAF):
                others = asking[second : second + 16 * LEAF]
                pairs = np.bitwise_count(prints[some][:, None] ^ prints[others]) <= bits
                i, j = np.nonzero(pairs & (some[:, None] != others))
                if len(i):
                    group = roots(len(some) + len(others), i, len(some) + j)
                    nodes = np.concatenate([some, others])
                    moved = np.flatnonzero(group != np.arange(len(group)))
                    links.append(np.stack([nodes[moved], nodes[group[moved]]]))
    a, b = np.concatenate(links, axis=1)
    return roots(len(prints), a, b)


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints (``id``, ``fingerprint``) at most ``bits`` apart."""
    spark = prints.sparkSession
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).select("fingerprint")
    points = sample.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    leaves = min(max(1, prints.count() // SHARD), SAMPLE // 16)
    trees = spark.sparkContext.broadcast([build_tree(points, half, leaves) for half in HALVES])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own = batch.column("id"), batch.column("fingerprint")
            values = own.to_numpy(zero_copy_only=False).view(np.uint64)
            for tree, half in enumerate(HALVES):
                for shard, some, home in route(values, trees.value[tree], half, bits // 2):
                    n = len(some)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, tree, np.int32)), pa.array(np.full(n, shard, np.int32)), ids.take(some), own.take(some), pa.array(np.full(n, home))],
                        ["tree", "shard", "id", "fingerprint", "home"],
                    )

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["fingerprint", "home"], ignore_index=True)
        values = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        group = linked(values, shard["home"].to_numpy(bool), HALVES[shard["tree"].iat[0]], bits)
        moved = np.flatnonzero(group != np.arange(len(group)))
        ids = shard["id"].to_numpy()
        return pd.DataFrame({"a": ids[moved], "b": ids[group[moved]]})

    return (
        prints.select("id", "fingerprint")
        .mapInArrow(spread, "tree int, shard int, id long, fingerprint long, home boolean")
        .groupBy("tree", "shard")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``bits`` differing bits.

    Returns one row per input row: ``id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable.  A null text counts as empty;
    texts without words have fingerprint 0 and link like any other.  Rows with a
    null id get a fingerprint and the group of their fingerprint, but lend it no
    id.  An empty table gives an empty result.
    """
    prints = written(with_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    links = near_links(distinct.filter("id is not null"), bits)
    groups = distinct.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
