import itertools

import numpy as np
from pyspark.sql import functions as F

from showmetrics.llm.quality import forward_backward, line_features, score_quality, train


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(4)
    lines = np.array([3, 1, 4])
    scores, transitions = rng.normal(size=(8, 2)), rng.normal(size=(2, 2))
    labels, pairs = forward_backward(scores, lines, transitions)
    expected, steps, at = np.zeros((8, 2)), np.zeros((2, 2)), 0
    for count in lines:
        weights = {}
        for path in itertools.product((0, 1), repeat=int(count)):
            total = sum(scores[at + i, y] for i, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:]))
            weights[path] = np.exp(total)
        for path, weight in weights.items():
            share = weight / sum(weights.values())
            for i, y in enumerate(path):
                expected[at + i, y] += share
            for a, b in zip(path, path[1:]):
                steps[a, b] += share
        at += count
    assert np.allclose(labels, expected) and np.allclose(pairs, steps)


def test_features_see_neighbours_only_within_a_text():
    features, lengths, lines = line_features([b"one two\nALL CAPS!!\n", b"", b"x x x x"])
    assert lines.tolist() == [3, 1, 1] and lengths.tolist() == [7, 10, 0, 0, 7]
    own = features.shape[1] // 3 + 1
    assert np.allclose(features[1, own : own + own - 1], features[0, 1:own])
    assert not features[3, own:].any() and not features[4, own:].any()


def test_held_out_accuracy_and_odd_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    field = train(docs.filter(~held_out), labels.filter(~held_out))
    found = score_quality(docs.filter(held_out), field).join(labels, F.col("id") == F.col("doc_id"))
    assert found.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95

    rows = [(1, None), (2, ""), (3, "\n\n"), (3, "word " * 90_000), (None, "line\n" * 3000)]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    scores = [r["score"] for r in score_quality(odd, field).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert score_quality(odd.limit(0), field).count() == 0
    assert score_quality(odd, train(docs, labels.limit(0))).filter("abs(score - 0.5) < 1e-9").count() == 5
