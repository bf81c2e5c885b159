from pyspark.sql import functions as F

from showmetrics.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, at string, digest int"
ROWS = [
    (1, "a b", "x", 1),
    (2, "a b", "x", 2),
    (3, "a  b", None, 3),
    (4, None, None, None),
    (5, "", "y", 5),
    (None, "a b", "z", 6),
    (7, "long " * 50_000, None, 7),
    (8, "long " * 50_000, None, 8),
    (9, "twice", None, 9),
    (9, "twice", None, 9),
]
KEEP = {1: (2, 3), 2: (2, 3), 3: (3, 1), 4: (5, 2), 5: (5, 2), None: (2, 3), 7: (8, 2), 8: (8, 2), 9: (9, 2)}


def test_groups_and_kept_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    assert all((r["keep_id"], r["group_size"]) == KEEP[r["id"]] for r in rows)
    assert sorted(r["id"] for r in rows if r["kept"]) == [2, 3, 5, 8, 9]
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 5, 8, 9]


def test_colliding_digests_do_not_merge_texts(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    rows = exact_duplicates(docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 0)).collect()
    assert len(rows) == len(ROWS)
    assert all((r["keep_id"], r["group_size"]) == KEEP[r["id"]] for r in rows)
    assert sum(r["kept"] for r in rows) == 5


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
