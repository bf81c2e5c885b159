"""Toxic documents, learned from confirmed examples and unlabelled text.

Text without a label is no proof of being harmless.  So the classifier takes it as a
mixture: a known share of it (the class prior) is toxic like the confirmed examples,
the rest is not.  The risk of calling harmless text toxic is what remains of the
unlabelled risk after the toxic share is taken out; it can't be negative, and where
training would push it below zero it steps back (Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator", 2017).

Features are words and beginnings of words, since insults are inflected and compounded.
Only those that confirmed examples use more than other text can raise a score, so a
text without any keeps a low one, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.words import blocks, split_words, xxh64
from showmetrics.sources.shared import written

SAMPLE = 6000  # confirmed examples, and as many unlabelled texts, that training sees at most
FEATURES = 2048
BUCKETS = 1 << 21  # the upper half is for features that a text holds more than once
BEGINNINGS = range(3, 9)  # bytes
LIFT = 3  # how many times more often toxic texts must hold a feature
STEPS = 500
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair (text, bucket) of a word or beginning of a word that the text holds.

    Beginnings of several different words have a second bucket.
    """
    found = split_words([text.translate(LETTERS) for text in texts], lower=True)
    size = found.end - found.start
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    whole = xxh64(found.data, found.start, found.end)
    # each distinct word of a text counts once
    _, once = np.unique(whole + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
    start, size, text = found.start[once], size[once], text[once]
    rows, buckets = [text], [whole[once]]
    begun = np.zeros(len(once), np.uint64)
    for at in range(BEGINNINGS.stop - 1):
        longer = size > at
        start, size, text = start[longer], size[longer], text[longer]
        begun = (begun[longer] + found.data[start + at] + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
        begun ^= begun >> np.uint64(29)
        if at + 1 in BEGINNINGS:
            rows.append(text)
            buckets.append(begun)
    half = BUCKETS // 2
    pairs = np.sort(np.concatenate(rows) * BUCKETS + (np.concatenate(buckets) % np.uint64(half)).astype(np.int64))
    new = np.diff(pairs, prepend=-1) != 0
    again = pairs[1:][~new[1:] & new[:-1]] + half
    return np.divmod(np.concatenate([pairs[new], again]), BUCKETS)


@dataclass
class ToxicWords:
    """Buckets of telling features, their weights, and the score of a text without any."""

    buckets: np.ndarray
    weights: np.ndarray
    base: float

    def held(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each pair (text, feature) of which the text holds the feature, once."""
        number = np.full(BUCKETS, -1, np.int32)
        number[self.buckets] = np.arange(len(self.buckets))
        text, bucket = text_features(texts)
        feature = number[bucket]
        return text[feature >= 0], feature[feature >= 0]

    def score(self, texts: list[bytes]) -> np.ndarray:
        text, feature = self.held(texts)
        return 1 / (1 + np.exp(-np.bincount(text, self.weights[feature], len(texts)) - self.base))


def fit_risk(toxic: np.ndarray, mixed: np.ndarray, prior: float, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and base that minimise the non-negative risk over 0/1 feature rows."""
    rows = [np.hstack([part, np.ones((len(part), 1))]).astype("f4") for part in (toxic, mixed)]
    value = np.zeros(rows[0].shape[1])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        on_toxic, on_mixed = (np.clip(part @ value.astype("f4"), -30, 30) for part in rows)
        called = [1 / (1 + np.exp(-margin)) for margin in (on_toxic, on_mixed)]
        harmless = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_toxic).mean()
        slope = rows[1].T @ called[1] / len(mixed) - prior * (rows[0].T @ called[0]) / len(toxic)
        if harmless < 0:
            slope = -slope
        else:
            slope = slope - prior * (rows[0].T @ (1 - called[0])) / len(toxic)
        slope = slope + 1e-5 * value * (np.arange(len(value)) < len(value) - 1)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        value[:-1] = np.maximum(value[:-1], 0)  # no word makes up for an insult
    return value[:-1], float(value[-1])


def telling(toxic: np.ndarray, mixed: np.ndarray, n_toxic: int, n_mixed: int) -> np.ndarray:
    """Buckets that toxic texts hold much more often than mixed ones, the clearest first."""
    share, other = toxic / n_toxic, mixed / n_mixed
    spread = np.sqrt((share * (1 - share) + 1 / n_toxic) / n_toxic + (other * (1 - other) + 1 / n_mixed) / n_mixed)
    surprise = (share - other) / spread
    surprise[share < LIFT * other] = 0
    found = np.argsort(-surprise, kind="stable")[:FEATURES]
    return found[surprise[found] > 2]


def train(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = SAMPLE,
) -> ToxicWords:
    """Learn from texts labelled 1 and from unlabelled ``docs``, at most ``sample`` of each.

    ``prior`` is the share of toxic texts among all; by default the share among the
    labels.  Samples are the first ids by hash; only which features their texts hold
    reaches the driver.  Without a confirmed example all texts score the prior.
    """
    ids = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    if prior is None:
        prior = ids.agg(F.avg("label")).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 0.999)
    order = [F.xxhash64("id"), "id"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = ids.filter("label = 1").select("id").distinct().orderBy(*order).limit(sample)
    some = texts.select("id").dropna().orderBy(*order).limit(sample)
    chosen = known.withColumn("toxic", F.lit(True)).union(some.withColumn("toxic", F.lit(False)))
    examples = written(texts.join(F.broadcast(chosen), "id").select("toxic", "text"), "examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * BUCKETS + 2, np.int64)
        for part, block in blocks(batches):
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)
            text, bucket = text_features(block)
            np.add.at(counts, bucket + BUCKETS * toxic[text], 1)
            counts[-2:] += [np.count_nonzero(~toxic), np.count_nonzero(toxic)]
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts[place])], ["place", "count"])

    counts = np.zeros(2 * BUCKETS + 2, np.int64)
    table = examples.mapInArrow(count, "place long, count long").groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    counts[table.column("place").to_numpy()] = table.column("count").to_numpy()
    base = float(np.log(prior / (1 - prior)))
    if not counts[-1] or not counts[-2]:
        return ToxicWords(np.empty(0, np.int64), np.empty(0), base)
    words = ToxicWords(telling(counts[BUCKETS:-2], counts[:BUCKETS], counts[-1], counts[-2]), np.empty(0), base)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in blocks(batches):
            text, feature = words.held(block)
            order = np.argsort(text, kind="stable")
            held = np.split(feature[order].astype("i4"), np.searchsorted(text[order], np.arange(1, len(block))))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(held, pa.list_(pa.int32()))], ["toxic", "held"])

    rows = examples.mapInArrow(describe, "toxic boolean, held array<int>").toPandas()
    present = np.zeros((len(rows), len(words.buckets)), bool)
    for row, held in enumerate(rows["held"]):
        present[row, held] = True
    toxic = rows["toxic"].to_numpy(bool)
    words.weights, words.base = fit_risk(present[toxic], present[~toxic], prior)
    return words


def score_toxicity(docs: DataFrame, words: ToxicWords, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is more likely toxic) of every text, one row per input row.

    A null text counts as empty and scores like any text without telling words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(words.score(texts))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
