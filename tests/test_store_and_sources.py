"""Stored runs, feeds with unusual prologs, unreadable documents and long chains of shows."""

import datetime
import json
import uuid

import pytest

from showmetrics.session import PARTITION_SIZE, prepare
from showmetrics.operators import catalog
from showmetrics.sources import documents, feeds, store
from showmetrics.streaming import alerts


@pytest.mark.parametrize("layout", [(), ("show",)])
def test_runs_without_rows_and_unfinished_runs(spark, tmp_path, layout):
    location = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "show string, n int")
    read = lambda: sorted((r["show"], r["n"]) for r in store.read_latest(spark, location, rows.schema).collect())
    assert read() == []
    store.write_run(rows.filter("n > 5"), location, "1", layout)
    assert read() == []
    store.write_run(rows, location, "2", layout)
    assert read() == [("a", 1), ("b", 2)]
    (tmp_path / "table" / "run_id=3").mkdir()  # a run that was never committed
    assert read() == [("a", 1), ("b", 2)]
    store.write_run(rows.filter("n > 5"), location, "4", layout)
    assert read() == []


FEED = "<rss version='2.0'><channel><item><title>One</title><pubDate>Mon, 06 Jan 2025 10:00:00 GMT</pubDate></item></channel></rss>"
PROLOGS = [
    "",
    "﻿<?xml version='1.0'?>\n",
    "<?xml version='1.0'?>\n<?xml-stylesheet type='text/xsl' href='a.xsl'?>\n",
    " <!-- a > b --> <!DOCTYPE rss [<!ENTITY x 'y'>]>\n<!-- c -->",
]


def test_feeds_are_recognised_by_their_root_element(spark):
    at = datetime.datetime(2025, 1, 7)
    bodies = [prolog + FEED for prolog in PROLOGS] + ["<!DOCTYPE html><html>" + FEED + "</html>"]
    rows = [(i, "show", at, 200, body) for i, body in enumerate(bodies)]
    fetches = spark.createDataFrame(rows, "fetch_id long, podcast_id string, fetched_at timestamp, http_status int, body string")
    found = feeds.episodes_from_feeds(fetches).collect()
    assert sorted((r["fetch_id"], r["title"]) for r in found) == [(i, "One") for i in range(len(PROLOGS))]


def test_unreadable_document_hides_no_legacy_one(spark, tmp_path):
    name = f"{uuid.uuid4()}.json"
    for folder, text in (("current", '{"title": "bro'), ("legacy", json.dumps({"title": "good", "data": []}))):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / name).write_text(text)
    shows, _ = documents.read_show_documents(spark, str(tmp_path / "current"), str(tmp_path / "legacy"))
    assert [(r["title"], r["location"]) for r in shows.collect()] == [("good", "legacy")]


def test_chain_of_linked_shows_is_one_component(spark):
    rows = [(f"i:{i:04d}", f"k{i // 2}", f"u{(i + 1) // 2}") for i in range(200)]
    entities = spark.createDataFrame(rows, "node string, title_key string, url_key string")
    assert {r["label"] for r in catalog.components(entities).collect()} == {"i:0000"}


def test_late_exhaustion_lines_are_emitted_once(spark, tmp_path):
    now = datetime.datetime(2026, 12, 5, 12)
    line = "[metric] retry.exhausted operation={} attempts=3"
    rows = [
        (now, now, line.format("a")),
        (now - datetime.timedelta(hours=9), now + datetime.timedelta(minutes=1), line.format("b")),
        (now, now + datetime.timedelta(minutes=2), line.format("a")),
    ]
    for i, row in enumerate(rows):
        logs = spark.createDataFrame([row], alerts.LOG_SCHEMA)
        logs.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        paths = [str(tmp_path / name) for name in ("landing", "sink", "checkpoint")]
        alerts.start_retry_exhaustions(spark, *paths).awaitTermination()
    found = alerts.exhaustion_alert_table(spark, str(tmp_path / "sink")).collect()
    assert sorted(r["operation"] for r in found) == ["a", "b"]


def test_documents_are_read_once_for_shows_and_series(spark, tmp_path):
    name = "00000000-0000-4000-8000-00000000000a"
    (tmp_path / f"{name}.json").write_text('{"title": "A", "data": [{"Date": "2024-01-01T00:00:00", "timezone": "GMT", "Downloads": 5}]}')
    kept = []

    def materialize(df):
        kept.append(spark.createDataFrame(df.collect(), df.schema))
        return kept[-1]

    shows, series = documents.read_show_documents(spark, str(tmp_path), materialize=materialize)
    (tmp_path / f"{name}.json").unlink()
    assert len(kept) == 1
    assert [(r["podcast_id"], r["title"]) for r in shows.collect()] == [(name, "A")]
    assert [(r["podcast_id"], r["downloads"]) for r in series.collect()] == [(name, 5.0)]


def test_partitions_are_small_unless_a_size_was_chosen(spark):
    session = spark.newSession()
    prepare(session)
    assert session.conf.get(PARTITION_SIZE) == "16m"
    session.conf.set(PARTITION_SIZE, "48m")
    prepare(session)
    assert session.conf.get(PARTITION_SIZE) == "48m"
