"""Token counts of texts from a deterministic transducer compiled from the tokenizer.

The machine reads a text from one pre-token boundary to the next.  Each of its
transitions reads one pre-token and carries the number of tokens that it emits;
transitions are compiled from the vocabulary when first needed and then reused,
so nearly all of a corpus is counted by look-ups.

A long text is cut into chunks.  What a chunk does depends only on where the
pre-token that is open at its start ends.  So every chunk is turned into a map
from each such place to the place where the next chunk takes over and the tokens
emitted meanwhile.  Maps compose associatively; a parallel prefix scan over a
text's maps gives the state and the token count at every chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.bpe import PATTERN, encoding, pretoken_ids
from showmetrics.llm.chunks import CHUNK, OVERLAP, chunked, long_texts, text_key
from showmetrics.llm.words import blocks

TRANSITIONS = 500_000  # compiled transitions kept in a task; others are compiled again


class Transducer:
    """Counts tokens along the transitions of a compiled vocabulary."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        special = sorted(encoding(vocabulary).special_tokens_set, key=len, reverse=True)
        self.mark = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(PATTERN)
        self.emits: dict[str, int] = dict.fromkeys(special, 1)

    def emitted(self, read: str) -> int:
        """Tokens emitted by the transition that reads ``read``."""
        found = self.emits.get(read)
        if found is None:
            found = len(pretoken_ids(self.vocabulary, read))
            if len(self.emits) < TRANSITIONS and len(read) <= OVERLAP:
                self.emits[read] = found
        return found

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        parts = self.mark.split(text) if self.mark else [text]
        emits, total = self.emits, len(parts) - 1
        for part in parts:
            for read in self.split.findall(part):
                total += emits.get(read) or self.emitted(read)
        return total

    def state_map(self, text: str, size: int, first: bool, last: bool) -> tuple[np.ndarray, np.ndarray]:
        """For each entry state (a position below ``OVERLAP``): exit state and tokens emitted.

        The chunk is ``text[:size]``; what follows is read ahead only.  A text's first
        chunk is entered at its start alone.
        """
        marks = [m.span() for m in self.mark.finditer(text)] if self.mark else []
        after: dict[int, tuple[int, int]] = {}
        for entry in range(1 if first else min(OVERLAP, size)):
            path, at = [], entry
            while at < size and at not in after:
                begin, end = next((m for m in marks if m[1] > at), (len(text), len(text)))
                if begin > at:  # a special token ends the text before it
                    end = self.split.match(text, at, begin).end()
                path.append((at, self.emitted(text[at:end]) if begin > at else 1))
                at = end
            state, total = after.get(at, (0 if last else at - size, 0))
            for place, emitted in reversed(path):
                total += emitted
                after[place] = (state, total)
        found = [after.get(entry, (0, 0)) for entry in range(OVERLAP)]
        return np.array([s for s, _ in found]), np.array([n for _, n in found])


def prefix_scan(state: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose chunk maps (chunks x entry states) so that row i does the work of chunks 0 to i."""
    width = 1
    while width < len(state):
        middle = state[:-width]
        rows = np.arange(width, len(state))[:, None]
        count[width:], state[width:] = count[:-width] + count[rows, middle], state[rows, middle]
        width *= 2
    return state, count


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """Bytes and tokens of every text: ``id``, ``n_bytes`` and ``n_tokens``, one row per input row.

    Special tokens that occur in a text count as one token each.  A null text counts
    as empty.  Rows with equal or null ids are counted one by one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Transducer(vocabulary)
        for part, texts in blocks(batches):
            counts = [machine.count(text.decode("utf-8", "replace")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(x) for x in texts], pa.int64()), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Transducer(vocabulary)
        for part, texts in blocks(batches):
            for row, text in enumerate(texts):
                whole, last = text.decode("utf-8", "replace"), part.column("last")[row].as_py()
                first = part.column("start")[row].as_py() == 0
                state, count = machine.state_map(whole, len(whole) if last else chunk, first, last)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").slice(row, 1), part.column("start").slice(row, 1), pa.array([state]), pa.array([count])],
                    ["key", "start", "state", "count"],
                )

    def compose(maps: pd.DataFrame) -> pd.DataFrame:
        maps = maps.sort_values("start")
        _, count = prefix_scan(np.stack(maps["state"]), np.stack(maps["count"]))
        return pd.DataFrame({"key": maps["key"].iloc[:1], "n_tokens": count[-1, 0]})

    kind = rows.schema["id"].dataType.simpleString()
    short = rows.filter(F.length("text") <= chunk).mapInArrow(count_short, f"id {kind}, n_bytes long, n_tokens long")
    counts = (
        chunked(long_texts(rows, chunk), chunk)
        .mapInArrow(map_chunks, "key string, start long, state array<long>, count array<long>")
        .groupBy("key")
        .applyInPandas(compose, "key string, n_tokens long")
    )
    long = rows.filter(F.length("text") > chunk).select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), text_key().alias("key")
    )
    return short.union(long.join(counts, "key").select("id", "n_bytes", "n_tokens"))
