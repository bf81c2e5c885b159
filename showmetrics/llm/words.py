"""Words of many texts at once, as NumPy arrays over one byte buffer.

A word is a run of bytes other than the space and the control characters 9 to
13; letters of any script stay whole because UTF-8 never uses those bytes
inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
TO_BLANK = bytes(32 if space else byte for byte, space in enumerate(SPACE))
BLOCK_BYTES = 4 << 20

PRIMES = [
    np.uint64(p)
    for p in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
]


@dataclass
class Words:
    """The words of some texts, joined by single blanks in ``data``.

    Word i is ``data[start[i]:end[i]]``; text t has words ``first[t]`` to
    ``first[t + 1]``.  ``data`` ends with eight spare bytes.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into slices of about ``BLOCK_BYTES`` of text, at least one row each.

    Yields each slice with its texts as UTF-8 bytes; null texts are empty.
    """
    for batch in batches:
        column = batch.column(text)
        sizes = np.cumsum([len(x) for x in _utf8(column)])
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right")))
            part = batch.slice(at, to - at)
            yield part, _utf8(part.column(text))
            at = to


def _utf8(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first."""
    flat = b"\n".join(texts) + b"\n"
    if lower:
        flat = flat.lower()  # bytes.lower() changes ASCII letters only
    raw = np.frombuffer(flat.translate(TO_BLANK), np.uint8)
    blank = raw == 32
    before = np.empty_like(blank)
    before[0] = True
    before[1:] = blank[:-1]
    starts = np.flatnonzero(before & ~blank)
    data = raw[~(blank & before)]
    end = np.flatnonzero(data == 32)
    start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
    offsets = np.cumsum([0, *(len(x) + 1 for x in texts)])
    return Words(np.concatenate([data, np.zeros(8, np.uint8)]), start, end, np.searchsorted(starts, offsets))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of ``data[start:end]`` for every span; ``data`` needs eight spare bytes at its end."""
    p1, p2, p3, p4, p5 = PRIMES
    length = (end - start).astype(np.int64)
    out = np.empty(len(start), np.uint64)
    for i in np.flatnonzero(length >= 32):
        out[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]].tobytes(), seed)
    short = np.flatnonzero(length < 32)
    at, left = start[short].astype(np.int64), length[short]
    h = np.uint64(seed) + p5 + left.astype(np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    for _ in range(3):
        i = np.flatnonzero(left >= 8)
        h[i] = _turn(h[i] ^ (_turn(eight[at[i]] * p2, 31) * p1), 27) * p1 + p4
        at[i] += 8
        left[i] -= 8
    i = np.flatnonzero(left >= 4)
    h[i] = _turn(h[i] ^ ((eight[at[i]] & np.uint64(0xFFFFFFFF)) * p1), 23) * p2 + p3
    at[i] += 4
    left[i] -= 4
    for _ in range(3):
        i = np.flatnonzero(left > 0)
        h[i] = _turn(h[i] ^ (data[at[i]].astype(np.uint64) * p5), 11) * p1
        at[i] += 1
        left[i] -= 1
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    out[short] = h ^ (h >> np.uint64(32))
    return out
