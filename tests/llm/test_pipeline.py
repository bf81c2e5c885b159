import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, distinct_fingerprints, distinct_passages, known_language
from showmetrics.sources.shared import written

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs():
    """Documents made up for the test: copies, near copies, a shared passage and texts without letters."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(70)
    rows = [(i, f"{text(90)}\n{text(40)}") for i in range(20)]
    rows += [(20, rows[3][1]), (21, rows[4][1].upper()), (22, "12 + 3"), (23, None), (24, "")]
    rows += [(25, f"{text(80)} {passage} {text(80)}"), (26, f"{text(90)} {passage} {text(90)}"), (27, f"{text(3)}")]
    return [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in rows]


def test_stages_keep_the_right_documents(spark):
    docs = spark.createDataFrame(_docs(), COLUMNS)
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    kept = {}
    for name, stage in STAGES:
        docs = written(stage(spark, docs, ""), "stage")
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        if name != "packing":
            assert [f.dataType for f in docs.schema] == [f.dataType for f in spark.createDataFrame([], COLUMNS).schema]
    assert before.keys() - kept["language"].keys() == {22, 23, 24}
    assert kept["language"].keys() - kept["exact copies"].keys() == {3}
    assert kept["exact copies"].keys() - kept["near copies"].keys() == {21}
    last = kept["repeated passages"]
    assert last.keys() == kept["near copies"].keys() == kept["packing"].keys()
    assert {i for i, r in last.items() if r["text"] != before[i]} == {26}
    assert len(last[26]["text"].split()) == 180 and last[26]["n_chars"] == len(last[26]["text"])


def test_language_stage_judges_every_row(spark):
    # made up for the test: documents without an id, and an id that two documents share
    rows = [(None, "the cat and the dog"), (None, "12 + 3"), (1, "this is the other thing"), (1, "%%"), (2, None)]
    for lang in ("en", None):
        docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in rows], COLUMNS)
        kept = known_language(spark, docs, "")
        assert kept.columns == docs.columns
        assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {rows[0], rows[2]}


def test_documents_that_share_an_id_are_judged_apart(spark):
    # made up for the test: one id for several texts, and texts without an id
    rng = random.Random(8)
    clean = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(120)) for _ in range(5)]
    part = " ".join(clean[0].split()[:60])

    def kept(stage, rows):
        docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], COLUMNS)
        return sorted((r["doc_id"] or 0, r["text"]) for r in stage(spark, docs, "").collect())

    rows = [(1, clean[0]), (2, clean[1]), (2, clean[2]), (None, clean[3]), (None, clean[4])]
    same = sorted((i or 0, t) for i, t in rows)
    near = [(2, clean[0].upper()), (None, clean[1].upper()), (None, clean[3].upper())]
    found = kept(distinct_fingerprints, rows + near)
    assert [(i, t.lower()) for i, t in found] == [(i, t) for i, t in same]
    assert kept(distinct_passages, [*rows, (2, part), (None, f"{part} end")]) == sorted([*same, (0, "end")])


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in STAGES:
        assert stage(spark, docs, "").count() == 0


def test_other_columns_pass_unchanged(spark):
    names = ["key", "kept", "doc", "at", "id", "digest", "count", "lang_pred", "keep_id", "hash"]
    docs = spark.createDataFrame(_docs(), COLUMNS)
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, ""), "stage")
        assert docs.columns == [*"doc_id text lang source n_chars".split(), *names]
    rows = docs.collect()
    assert len(rows) == 23 and all(row[name] == f"{name}{row['doc_id']}" for row in rows for name in names)
    assert STAGES[-1][1](spark, docs, "").count() == 23
