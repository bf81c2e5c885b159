"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  Its features describe the line itself and
the lines before and after it: shares of letters, capitals, digits and symbols,
word lengths and repetition.  Neighbouring labels influence each other through
learned transition weights.  The forward-backward algorithm gives each line the
probability of being good, and a document's score is the average over its lines,
weighted by their lengths.

Only documents carry labels, so a document's lines take over its label for
training.  Training uses a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.words import SPACE, blocks, split_words, xxh64

SAMPLE = 4000  # labelled documents that training sees at most
STEPS = 400
KINDS = np.zeros((256, 6), bool)
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = True  # letters, UTF-8 bytes included
KINDS[65:91, 1] = True  # capitals
KINDS[48:58, 2] = True  # digits
KINDS[[ord(c) for c in ".,;:'\"-()?"], 3] = True  # punctuation of plain prose
KINDS[SPACE, 4] = True
KINDS[:, 5] = ~KINDS[:, [0, 2, 3, 4]].any(1)  # other symbols


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes and the number of lines of each text."""
    parts = [line for text in texts for line in text.split(b"\n")]
    lines = np.array([text.count(b"\n") + 1 for text in texts])
    flat = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    lengths = np.array([len(line) for line in parts])
    starts = np.cumsum(lengths + 1) - lengths - 1

    kind = KINDS[flat]
    share = np.add.reduceat(kind, starts, axis=0, dtype=np.int64).astype(float)
    share[:, 4] -= 1  # the line break
    symbol_run = kind[:, 5] & np.concatenate([[False], kind[:-1, 5]])
    runs = np.add.reduceat(symbol_run, starts, dtype=np.int64)
    found = split_words(parts)
    words = np.diff(found.first)
    hashes = xxh64(found.data, found.start, found.end)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    again[found.first[:-1][words > 0]] = False  # a line's first word repeats none
    repeats = np.diff(np.concatenate([[0], np.cumsum(again)])[found.first])
    size = np.maximum(lengths, 1)
    same = np.concatenate([[False], (lengths[1:] == lengths[:-1]) & (share[1:] == share[:-1]).all(1)])
    own = np.column_stack(
        [
            np.ones(len(starts)),
            share / size[:, None],
            np.minimum(words / size * 5, 3),
            np.minimum(runs / np.maximum(words, 1), 3),
            np.minimum(share[:, 5] / np.maximum(words, 1), 3),
            repeats / np.maximum(words, 1),
            np.log1p(lengths) / 5,
            same & (lengths > 0),
        ]
    )
    first = np.repeat(np.cumsum(lines) - lines, lines)
    place = np.arange(len(own))
    before = np.where((place > first)[:, None], own[np.maximum(place - 1, 0), 1:], 0)
    last = first + np.repeat(lines, lines) - 1
    after = np.where((place < last)[:, None], own[np.minimum(place + 1, len(own) - 1), 1:], 0)
    return np.hstack([own, before, after]), lengths, lines


@dataclass
class LineField:
    """Weights of the field: line features x label, and label x next label."""

    weights: np.ndarray
    transitions: np.ndarray


def forward_backward(scores: np.ndarray, lines: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every line, and expected transitions of each text.

    Texts advance together, one line at a time; the longest ones go on alone.
    """
    first = np.cumsum(lines) - lines
    order = np.argsort(-lines, kind="stable")
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[first[lines > 0]] = scores[first[lines > 0]]
    steps = int(lines.max(initial=0))
    active = [first[order[: int(np.searchsorted(-lines[order], -step))]] for step in range(steps)]
    for step in range(1, steps):
        at = active[step] + step
        ahead[at] = scores[at] + np.logaddexp.reduce(ahead[at - 1][:, :, None] + transitions, axis=1)
    for step in range(steps - 1, 0, -1):
        at = active[step] + step
        behind[at - 1] = np.logaddexp.reduce(transitions + (scores[at] + behind[at])[:, None, :], axis=2)
    total = np.logaddexp.reduce(ahead + behind, axis=1)
    labels = np.exp(ahead + behind - total[:, None])
    inner = np.delete(np.arange(len(scores)), first)
    joint = ahead[inner - 1][:, :, None] + transitions + (scores[inner] + behind[inner])[:, None, :]
    pairs = np.exp(joint - total[inner][:, None, None]).sum(0)
    return labels, pairs


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = SAMPLE,
) -> LineField:
    """Fit the field to labelled documents (1 good, 0 bad), ``sample`` of them at most.

    The sample is the first labels by a hash of their ids, few enough to be sent to
    all tasks.  Null labels teach nothing; without any label every score is 0.5.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample)
    )
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            features, _, lines = line_features(texts)
            own = [some.ravel().astype("f4") for some in np.split(features, np.cumsum(lines)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(lines, pa.int64()), pa.array(own, pa.list_(pa.float32()))],
                ["label", "lines", "features"],
            )

    # only the features of the sample reach the driver, not its texts
    rows = labelled.mapInArrow(describe, "label int, lines long, features array<float>").toPandas()
    width = line_features([b""])[0].shape[1]
    field = LineField(np.zeros((width, 2)), np.zeros((2, 2)))
    if not len(rows):
        return field
    features = np.concatenate(rows["features"].to_numpy()).reshape(-1, width).astype(float)
    lines = rows["lines"].to_numpy()
    label = np.repeat(rows["label"].to_numpy(int), lines)
    # a document's lines share its weight, and both labels weigh the same in total
    weight = np.repeat(1 / lines, lines) / np.maximum(np.bincount(label, np.repeat(1 / lines, lines), 2), 1e-9)[label]
    truth = np.eye(2)[label]
    inner = np.delete(np.arange(len(label)), np.cumsum(lines) - lines)
    stay = np.zeros((2, 2))
    np.add.at(stay, (label[inner - 1], label[inner]), 1)
    moments = [[np.zeros_like(field.weights), np.zeros_like(field.weights)], [np.zeros((2, 2)), np.zeros((2, 2))]]
    for step in range(1, STEPS + 1):
        found, pairs = forward_backward(features @ field.weights, lines, field.transitions)
        slopes = [
            features.T @ ((found - truth) * weight[:, None]) + 1e-4 * field.weights,
            (pairs - stay) / max(1, len(inner)) + 1e-1 * field.transitions,
        ]
        for value, slope, (mean, square) in zip((field.weights, field.transitions), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return field


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every text, one row per input row.

    A null text counts as empty: one empty line.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            features, lengths, lines = line_features(texts)
            good = forward_backward(features @ field.weights, lines, field.transitions)[0][:, 1]
            first = np.cumsum(lines) - lines
            size = lengths + 1e-3  # lines without text still count when there is nothing else
            score = np.add.reduceat(good * size, first) / np.add.reduceat(size, first)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.clip(score, 0, 1))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
