import random
import re

import pytest

from showmetrics.llm import substrings
from showmetrics.llm.substrings import SuffixAutomaton, remove_repeats


def _plain(rows, window):
    """(id, words, removed, kept) by comparing all windows."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[at : at + window])
            first[key] = min(first.get(key, i), i)
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        yield i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)


def _rows():
    """Texts made up for the test, sharing passages of many lengths."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 4))) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passages = [text(n) for n in (11, 12, 13, 20, 45, 80)]
    rows = []
    for i in range(90):
        parts = [rng.choice(passages) if rng.random() < 0.4 else text(rng.randint(1, 30)) for _ in range(rng.randint(1, 6))]
        rows.append((i * 2, rng.choice([" ", "\n", "  "]).join(parts)))
    rows += [(500, rows[7][1]), (501, rows[7][1]), (1, rows[7][1]), (None, rows[7][1]), (600, None), (601, ""), (602, " \t")]
    rows += [(603, "x " * 3000), (604, "x " * 2000 + "y"), (500, rows[8][1]), (501, rows[7][1])]
    return rows


@pytest.mark.parametrize("crowd", [1000, 2])
def test_removal_equals_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, anchor int")
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    found = [(r["id"], r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(docs, window=12).collect()]
    assert sorted(found, key=key) == sorted(_plain(rows, 12), key=key)


def test_automaton_knows_the_first_document():
    rng = random.Random(1)
    for _ in range(200):
        texts = [rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 12)) for _ in range(4)]
        automaton = SuffixAutomaton()
        for document, text in enumerate(texts[:3]):
            automaton.add(text, document)
        for size in (1, 2, 3, 5):
            expected = []
            for at in range(len(texts[3]) - size + 1):
                part = texts[3][at : at + size]
                has = [d for d, t in enumerate(texts[:3]) if any(t[i : i + size] == part for i in range(len(t) - size + 1))]
                expected.append(min(has, default=None))
            assert automaton.first_documents(texts[3], size) == expected


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
