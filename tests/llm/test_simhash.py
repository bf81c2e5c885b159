import random
import re

import numpy as np
import xxhash

from showmetrics.llm.simhash import near_duplicates, simhash
from showmetrics.llm.words import split_words, xxh64


def _plain_simhash(text, shingle):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    some = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in some]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéßXYZ") for _ in range(rng.randint(1, 14))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(120)]
    for text in texts[:30]:
        copy = text.split(" ")
        copy[len(copy) // 2] = "other"
        texts.append("\t".join(copy).upper())
    return [*texts, None, "", " \n\t", "One", "one", "two words", "w" * 100_000, "a b c " * 20_000, texts[3]]


def test_hash_spans_equal_the_library():
    words = split_words([b"a " + bytes(range(33, 33 + n)) for n in range(1, 60)])
    for start, end in ((words.start, words.end), (words.start[::2], words.end[1::2])):
        expected = [xxhash.xxh64_intdigest(words.data[a:b].tobytes(), 42) for a, b in zip(start, end)]
        assert xxh64(words.data, start, end).tolist() == expected


def test_fingerprints_equal_plain_version():
    texts = _texts()
    found = simhash([(t or "").encode() for t in texts], 3)
    assert found.tolist() == [_plain_simhash(t, 3) for t in texts]


def test_groups_equal_all_pairs(spark, monkeypatch):
    from showmetrics.llm import simhash as module

    monkeypatch.setattr(module, "SHARD", 8)  # several shards and inner nodes even here
    monkeypatch.setattr(module, "LEAF", 4)
    rows = [(i * 3, text, i) for i, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    for bits in (3, 9):
        prints = np.array([_plain_simhash(t, 3) for _, t, _ in rows], np.uint64)
        near = np.bitwise_count(prints[:, None] ^ prints) <= bits
        group = np.arange(len(rows))
        for _ in rows:
            group = np.array([group[line].min() for line in near])
        found = {r["id"]: r for r in near_duplicates(docs, bits=bits).collect()}
        assert {i: r["component_id"] for i, r in found.items()} == {i * 3: int(g) * 3 for i, g in enumerate(group)}
        assert all(int(found[i * 3]["fingerprint"], 16) == int(p) for i, p in enumerate(prints))


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "same text here"), (4, "same text here"), (4, "same text here")], "doc_id long, text string")
    assert [r["component_id"] for r in near_duplicates(docs).collect()] == [4, 4, 4]
    assert near_duplicates(docs.limit(0)).count() == 0
