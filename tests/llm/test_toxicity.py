import numpy as np
from pyspark.sql import functions as F

from showmetrics.llm import queries
from showmetrics.llm.toxicity import fit_risk, score_toxicity, text_features, train


def test_risk_finds_telling_features_among_mixed_text():
    rng = np.random.default_rng(3)
    mixed_toxic = rng.random(4000) < 0.2

    def rows(toxic):
        insult = rng.random((len(toxic), 2)) < np.where(toxic, 0.95, 0.01)[:, None]
        return np.hstack([insult, rng.random((len(toxic), 6)) < 0.5])

    weights, base = fit_risk(rows(np.ones(500, bool)), rows(mixed_toxic), prior=0.2)
    test = np.arange(2000) < 400
    called = rows(test) @ weights + base > 0
    assert (called == test).mean() > 0.97


def test_features_of_words_and_beginnings():
    text, bucket = text_features([b"Insulting insults!", b"", b"insulted", b"in"])
    held = [set(bucket[text == i]) for i in range(4)]
    assert len(held[0] & held[2]) == 4  # ins, insu, insul, insult
    assert not held[1] and len(held[3]) == 1


def test_odd_texts_and_missing_labels(spark):
    # insults and prose made up for the test
    rows = [(i, f"you awful blockhead{i % 7} number {i}" if i % 5 == 0 else f"a calm text about gardens {i}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"), F.lit(0).alias("label"))
    words = train(docs, labels.filter("doc_id < 300"))
    odd = [(1, None), (2, ""), (2, "calm " * 90_000), (None, "You awful, awful blockheads!"), (3, "\n. 12")]
    table = spark.createDataFrame(odd, "doc_id long, text string")
    scores = [r["score"] for r in score_toxicity(table, words).collect()]
    assert scores[0] == scores[1] == scores[2] == scores[4] < 0.5 < scores[3] <= 1
    assert score_toxicity(docs.limit(0), words).count() == 0
    assert score_toxicity(table, train(docs, labels.filter("toxic = 0"))).filter("score > 0.01").count() == 0
    assert score_toxicity(table, train(docs.limit(0), labels)).count() == 5


def test_query_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = queries.document_toxicity(spark, root)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    known = found.filter("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = known.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert dict(right)[0] > 0.97 and dict(right)[1] > 0.9
