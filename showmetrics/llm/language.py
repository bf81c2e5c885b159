"""Language identification by prediction by partial matching (PPM) over bytes.

Training counts, for every language, which byte follows each context of up to
two bytes.  The counts are then frozen.  A byte's probability comes from the
longest context the language knows; a context that never saw the byte charges
its escape probability and hands over to the next shorter one, down to a uniform
guess (escape method C).  A text's code length under a language is the sum of
its bytes' costs in bits, and the language with the shortest code wins.

Because the statistics are frozen, every (context, byte) cost is worked out once
and kept in a table, so scoring a text is one table look-up per byte.  Letters
that are rare in the training texts share one symbol, which bounds the table at
(``SYMBOLS`` + 1) ^ 3 costs for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.words import blocks

SYMBOLS = 127
UNKNOWN = "und"


class LanguageModel:
    """Frozen code lengths: ``bits[language, context, symbol]`` over the symbols of ``alphabet``."""

    def __init__(self, languages: list[str], alphabet: np.ndarray, bits: np.ndarray):
        self.languages, self.alphabet, self.bits = languages, alphabet, bits

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text (texts x languages)."""
        places, owner = trigrams(texts, self.alphabet)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        total = np.zeros((len(texts), len(self.languages)))
        if len(places):
            for number in range(len(self.languages)):
                total[owner[first], number] = np.add.reduceat(self.bits[number].take(places), first)
        return total


def trigrams(texts: list[bytes], alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte, its table position (two bytes of context and itself) and its text's number.

    A text starts with two line breaks as context.
    """
    flat = np.frombuffer(b"".join(b"\n\n" + text for text in texts), np.uint8)
    symbol = alphabet[flat].astype(np.int32)
    size = int(alphabet.max()) + 1
    places = (symbol[:-2] * size + symbol[1:-1]) * size + symbol[2:]
    lengths = np.array([len(text) for text in texts])
    starts = np.cumsum(lengths + 2) - lengths - 2
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[owner]
    return places[inside], owner


def frozen_bits(counts: np.ndarray) -> np.ndarray:
    """Cost in bits of every symbol after every two-symbol context, from counts[a, b, symbol]."""
    size = counts.shape[-1]
    odds = np.full(size, 1 / size)
    for level in (counts.sum((0, 1)), counts.sum(0), counts):
        seen = level.sum(-1, keepdims=True)
        kinds = (level > 0).sum(-1, keepdims=True)
        known = seen + kinds
        lower = np.broadcast_to(odds, level.shape)
        escape = np.where(seen > 0, kinds / np.maximum(known, 1), 1.0)
        # what is left after an escape goes to the symbols this context never saw
        unseen = np.where(level > 0, 0, lower)
        unseen = unseen / np.maximum(unseen.sum(-1, keepdims=True), 1e-12)
        odds = np.where(level > 0, level / np.maximum(known, 1), escape * unseen)
    return -np.log2(np.maximum(odds, 1e-12)).astype(np.float32)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every text with a language; the counts are added up across the cluster."""
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )

    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for _, texts in blocks(batches):
            total += np.bincount(np.frombuffer(b"".join(texts), np.uint8), minlength=256)
        yield pa.RecordBatch.from_pydict({"byte": np.arange(256, dtype=np.int32), "n": total})

    total = known.mapInArrow(count_bytes, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).toPandas()
    common = total[total["n"] > 0].sort_values(["n", "byte"], ascending=[False, True])["byte"].to_numpy()[:SYMBOLS]
    alphabet = np.zeros(256, np.uint8)
    alphabet[np.sort(common)] = np.arange(1, len(common) + 1)
    size = int(alphabet.max()) + 1

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part, texts in blocks(batches):
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in set(langs):
                places, _ = trigrams([texts[i] for i in np.flatnonzero(langs == lang)], alphabet)
                total = totals.setdefault(lang, np.zeros(size**3, np.int64))
                total += np.bincount(places, minlength=size**3)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "place": at.astype(np.int32), "n": total[at]})

    # one row per language, context and symbol: at most (SYMBOLS + 1)^3 for each language
    rows = (
        known.mapInArrow(count_trigrams, "lang string, place int, n long")
        .groupBy("lang", "place")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    bits = np.zeros((len(languages), size**3), np.float32)
    for number, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        counts = np.zeros(size**3)
        counts[own["place"].to_numpy()] = own["n"].to_numpy()
        bits[number] = frozen_bits(counts.reshape(size, size, size)).ravel()
    return LanguageModel(languages, alphabet, bits)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every text: ``id``, ``lang_pred`` and ``score``.

    ``score`` weighs the best language against the others by their code lengths
    per byte; it is 1 / (number of languages) when nothing tells them apart.  A
    text that is null or has no letter is ``und`` with score 0, as is every text
    if the model knows no language.  An empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = np.array([*known.languages, UNKNOWN], object)
        for part, texts in blocks(batches):
            best = np.full(len(texts), len(known.languages))
            score = np.zeros(len(texts))
            lettered = np.flatnonzero(part.column("lettered").to_numpy(zero_copy_only=False))
            if known.languages and len(lettered):
                some = [texts[i] for i in lettered]
                bits = known.code_lengths(some)
                best[lettered] = bits.argmin(1)
                # a text's bytes are not independent; long texts count as 64 bytes of evidence
                worse = (bits - bits.min(1, keepdims=True)) / np.maximum(1, np.array([len(x) for x in some]) / 64)[:, None]
                score[lettered] = 1 / np.exp2(-worse).sum(1)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"]
            )

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double")
