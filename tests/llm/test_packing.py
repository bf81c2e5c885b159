import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from showmetrics.llm.packing import cut, pack, sum_of_squares

# Texts made up for the test.
TEXTS = ["", None, "one short line", "a longer line <|endoftext|> with its mark ", "many words " * 3000, "ß é\n\n x" * 77]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_cut_leaves_only_the_first_piece_short():
    assert cut(5, 8) == [(0, 5)]
    assert cut(16, 8) == [(0, 8), (8, 8)]
    assert cut(19, 8) == [(0, 3), (3, 8), (11, 8)]


def test_rule_picks_the_smallest_sum_of_squares():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 13, 400)
    sequence, offset = sum_of_squares(lengths, 12)
    free, filled = {}, {}
    for length, number, at in zip(lengths.tolist(), sequence.tolist(), offset.tolist()):
        options = {}
        for gap in {g for g in free.values() if g >= length} | {12}:
            rest = [g for g in free.values() if g]
            if gap != 12:
                rest.remove(gap)
            rest += [gap - length] if gap > length else []
            options[gap] = sum(rest.count(g) ** 2 for g in set(rest))
        gap = free.get(number, 12)
        assert options[gap] == min(options.values())
        assert at == filled.get(number, 0) == 12 - gap
        free[number], filled[number] = gap - length, at + length


def test_pieces_and_places(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], 0)], "doc_id long, text string, piece int")
    rows = [r.asDict() for r in pack(docs, vocabulary).collect()]
    tokens = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["id"] == i)
        expected = [(n, s, k, zlib.crc32(ids[s : s + k].tobytes())) for n, (s, k) in enumerate(cut(len(ids), 1024))]
        assert own == sorted(expected * (2 if i == 2 else 1))
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024
    assert len(ends) == -(-sum(r["length"] for r in rows) // 1024)


def test_empty_table(spark, vocabulary):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
