import hashlib

from pyspark.sql import functions as F

from showmetrics.llm import queries
from showmetrics.llm.infilling import infill, restored


def _expected(key, text):
    """The same rules, code point by code point."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return key, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return key, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return key, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_slicing_and_restores(spark):
    texts = ["one line\nand more", "", None, "é日本𝄞x", "a <P> b", "<S", "M>", "a", "<P", "\r\n ", "long " * 60_000]
    rows = [(i, texts[i % len(texts)]) for i in range(200)] + [(None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n": F.lit("x"), "form": F.lit(1)})
    found = infill(docs).withColumn("restored", restored()).collect()
    assert sorted((tuple(r)[:6] for r in found), key=lambda r: str(r)) == sorted((_expected(*r) for r in rows), key=lambda r: str(r))
    assert sorted(r["restored"] for r in found) == sorted(text or "" for _, text in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert infill(docs.limit(0)).count() == 0


def test_cuts_between_words(spark):
    docs = spark.createDataFrame([(i, "four words to cut") for i in range(50)], "doc_id long, text string")
    found = infill(docs, plain=0, unit=r"\S+\s*").collect()
    assert {r["n"] for r in found} == {4}
    assert {r["prefix_chars"] for r in found} <= {0, 5, 11, 14, 17}


def test_query_restores_every_document(spark, data_dir):
    found = queries.infilled_documents(spark, f"{data_dir}/sf0.001")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    same = found.join(docs, "doc_id").filter(F.col("restored_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256))
    assert same.count() == docs.count() == found.count()
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
