import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from showmetrics.llm import lexical_search as L
from showmetrics.llm import queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def ranking(items, docs, top):
    """Every document scored for every item with plain dictionaries."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    texts = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, count in counts:
            score = 0
            for term in _terms(text):
                if count[term]:
                    m = 75 + 25 * sum(count.values()) * texts // length
                    w = math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[term] + 1)))
                    score += w * (10**9 * count[term] // (1000 * count[term] + 12 * m))
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


@pytest.fixture
def rows():
    docs = [(i, "the Fox" + " jumps" * (i % 4) + " über-den Zaun, the fox" * (i % 3)) for i in range(40)]
    docs += [(100, None), (101, ""), (102, " .,; "), (None, "a rare wORD"), (7, "same id rare"), (103, "rare " * 90_000), (104, "x" * 70_000)]
    items = [(1, "THE fox, the fox jumps"), (2, "rare word"), (3, None), (4, "..."), (5, "nowhere"), (None, "Zaun ÜBER über"), (1, "x" * 70_000)]
    return items, docs


@pytest.mark.parametrize("small", [False, True])
def test_equals_scoring_every_pair(spark, rows, monkeypatch, small):
    if small:  # several automata, and texts searched in many segments
        monkeypatch.setattr(L, "ITEM_BYTES", 30_000)
    items, docs = rows
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit("x"), "item": F.lit(1)})
    found = L.search(spark.createDataFrame(items, "item_id int, text string"), table.repartition(3), top=5)
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranking(items, docs, 5)


def test_segments_count_every_term_once(monkeypatch):
    texts = [b"one two  two", b"", b"three-one", b"two " * 50, b"\xc3\xa9t\xc3\xa9 One"]
    search = L.automaton([b"one", b"two", b"\xc3\xa9t\xc3\xa9"])
    whole = [x.tolist() for x in L.count_terms(texts, search, 3)]
    monkeypatch.setattr(L, "SEGMENT", 7)
    assert [x.tolist() for x in L.count_terms(texts, search, 3)] == whole
    assert whole == [[0, 0, 2, 3, 4, 4], [0, 1, 0, 1, 0, 2], [1, 2, 1, 50, 1, 1], [3, 0, 2, 50, 2]]


def test_empty_tables(spark, rows):
    items = spark.createDataFrame(rows[0], "item_id int, text string")
    docs = spark.createDataFrame(rows[1], "doc_id long, text string")
    assert L.search(items, docs.limit(0)).count() == 0
    assert L.search(items.limit(0), docs).columns == ["item_id", "rank", "id", "score"]


def test_query_equals_scoring_every_pair(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    items, docs = (
        [tuple(r) for r in spark.read.parquet(f"{root}/{table}.parquet").select(key, "text").collect()]
        for table, key in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    found = queries.documents_for_items(spark, root)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranking(items, docs, 20)
