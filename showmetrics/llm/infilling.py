"""Fill-in-the-middle training texts: documents cut in three and put in another order.

A model that reads prefix and suffix before the middle learns to fill gaps
(Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022).
One match of ``(unit)*`` covers a whole text and remembers where every repetition
ended, so the number of units and both cuts are read from the same list.

All choices follow from a hash of the document's id: a rerun, on any machine, gives
the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.words import blocks

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
CODE_POINT = "(?s:.)"


def rearrange(text: str, draws: tuple[int, ...], units: regex.Pattern, plain: int, spm: int) -> tuple:
    """(units, form, code points of prefix and middle, new text) of one text.

    ``draws`` are four whole numbers: two for the cuts, one for staying plain and
    one for the order of the parts.
    """
    ends = [0, *units.fullmatch(text).ends(1)]
    count = len(ends) - 1
    if not text or any(mark in text for mark in MARKS) or draws[2] % 100 >= 100 - plain:
        return count, "plain", None, None, text
    first, second = (ends[cut] for cut in sorted(draw % (count + 1) for draw in draws[:2]))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    if draws[3] % 100 < spm:
        return count, "spm", first, second - first, suffix + prefix + middle
    return count, "psm", first, second - first, prefix + suffix + middle


def infill(
    docs: DataFrame,
    seed: int = 1,
    plain: int = 10,
    spm: int = 20,
    unit: str = CODE_POINT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rearrange every text: ``id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text``.

    ``plain`` percent of the texts stay as they are (``plain``); of the others, ``spm``
    percent start with the suffix (``spm``), the rest with the prefix (``psm``).  Empty
    texts and texts that hold one of the marks also stay.  Cuts fall between units, by
    default code points; ``n`` counts them.  A ``unit`` that doesn't cover a whole text
    is an error.  A null text counts as empty, and rows with equal or null ids are cut
    one by one.  A task keeps about 50 bytes for each unit of the text it is cutting.
    """
    units = f"({unit})*"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(units)
        for part, texts in blocks(batches):
            found = []
            for key, text in zip(part.column("id").to_pylist(), texts):
                digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
                draws = tuple(np.frombuffer(digest, ">u4", 4).tolist())
                found.append(rearrange(text.decode("utf-8", "replace"), draws, pattern, plain, spm))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "text"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def restored(form: str = "form", text: str = "text") -> Column:
    """The original text, from a rearranged one and its form."""

    def part(mark: str) -> Column:
        found = F.substring_index(text, mark, -1)
        for other in MARKS:
            found = F.substring_index(found, other, 1)
        return found

    return F.when(F.col(form) == "plain", F.col(text)).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
