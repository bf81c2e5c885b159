import datetime
import hashlib
import random

from showmetrics.llm.warc import archive, merge_runs, url_key

# Pages made up for the test.
SAME = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
PAGES = [
    (5, "http://www.Example.com/b?q=1", SAME),
    (3, "http://example.com/a", SAME),
    (9, None, SAME),
    (1, "http://a.example.com/", "short"),
    (2, "not a url \n at all", "short"),
    (4, "http://[broken", None),
    (6, "http://example.com/a", ""),
    (7, "http://example.com/a", "x" * 300_000),
]


def test_loser_tree_merges_any_runs():
    rng = random.Random(2)
    for count in (0, 1, 2, 3, 7, 16, 21):
        runs = [sorted((rng.randrange(50), i) for i in range(rng.randrange(12))) for _ in range(count)]
        assert list(merge_runs(runs)) == sorted(entry for run in runs for entry in run)


def test_archives_read_back_in_global_order(spark, monkeypatch):
    at = datetime.datetime(2024, 1, 2, 3, 4, 5)
    rows = [(i, url, text, at + datetime.timedelta(days=i), i) for i, url, text in PAGES]
    captures = spark.createDataFrame(rows, "id long, url string, payload string, at timestamp, size int").repartition(3)
    found = archive(captures).orderBy("part", "place").collect()
    assert [r["id"] for r in found if r["url_key"] == "com,example)/a"] == [3, 6, 7]
    assert [r["url_key"] for r in found] == sorted(r["url_key"] for r in found)
    by_id = {r["id"]: r for r in found}
    for i, _, text in PAGES:
        data = (text or "").encode()
        revisit = text == SAME and i != 3
        expected = ("revisit" if revisit else "response", 3 if revisit else None, len(data), hashlib.sha256(data).hexdigest())
        r = by_id[i]
        assert (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) == expected
        assert r["at"] == at + datetime.timedelta(days=i)


def test_keys_and_empty_table(spark):
    assert url_key("https://www.Example.co.uk:80/Path?B=2") == "uk,co,example)/path?b=2"
    empty = spark.createDataFrame([], "id long, url string, payload string, at timestamp")
    assert archive(empty).count() == 0
