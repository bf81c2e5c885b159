import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from showmetrics.llm.language import identify_languages, train

# Texts made up for the test.
TRAINING = [
    (1, "the cat and the dog sat on the mat", "en"),
    (2, "this is the other thing that they said", "en"),
    (3, "der hund und die katze sind in dem haus", "de"),
    (4, "das ist schön und sie gehen nach hause", "de"),
    (5, "no language", None),
    (6, None, "en"),
]


def _plain_bits(texts, data):
    """Code length of ``data`` with frozen counts of up to two bytes of context."""
    counts = [defaultdict(Counter) for _ in range(3)]
    symbols = {b for _, text, lang in TRAINING if text and lang for b in text.encode()}
    code = lambda b: b if b in symbols else 256
    for text in texts:
        stream = [code(b) for b in b"\n\n" + text.encode()]
        for i in range(2, len(stream)):
            for order in range(3):
                counts[order][tuple(stream[i - order : i])][stream[i]] += 1

    every = [*symbols, 256]

    def odds(order, context):
        if order < 0:
            return dict.fromkeys(every, 1 / len(every))
        lower = odds(order - 1, context[1:])
        seen = counts[order][tuple(context)]
        if not seen:
            return lower
        total = sum(seen.values()) + len(seen)
        rest = sum(p for s, p in lower.items() if s not in seen)
        return {s: seen[s] / total if s in seen else len(seen) / total * lower[s] / rest for s in every}

    stream = [code(b) for b in b"\n\n" + data]
    return sum(-math.log2(odds(2, stream[i - 2 : i])[stream[i]]) for i in range(2, len(stream)))


def test_code_lengths_equal_plain_version(spark):
    model = train(spark.createDataFrame(TRAINING, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = ["the hund", "schön\x00 ß", "z", "the cat and the"]
    found = model.code_lengths([t.encode() for t in texts])
    for number, lang in enumerate(model.languages):
        own = [text for _, text, of in TRAINING if of == lang and text]
        assert np.allclose(found[:, number], [_plain_bits(own, t.encode()) for t in texts], rtol=1e-4)


def test_odd_texts(spark):
    docs = spark.createDataFrame(TRAINING, "doc_id long, text string, lang string")
    model = train(docs)
    rows = [(1, None), (2, ""), (3, "12 %%"), (4, "the " * 50_000), (4, "und die"), (None, "é")]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    found = identify_languages(odd, model).collect()
    assert [r["lang_pred"] for r in found[:5]] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert identify_languages(odd.limit(0), model).count() == 0
    assert identify_languages(odd, train(docs.limit(0))).filter("lang_pred = 'und'").count() == 6


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.filter(held_out), train(docs.filter(~held_out)))
    right = found.join(docs, found["id"] == docs["doc_id"]).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
