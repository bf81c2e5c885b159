import datetime as dt

from showmetrics.operators import episodes as E
from showmetrics.operators import reviews as R
from showmetrics.sources import feeds

RSS = (
    '<?xml version="1.0"?><rss version="2.0"><channel><title>Show</title>'
    "<item><title><![CDATA[ Late night ]]></title><pubDate>Sat, 20 Jun 2026 23:30:00 GMT</pubDate></item>"
    "<item><pubDate>Sat, 20 Jun 2026 10:00:00 +0000</pubDate></item>"
    "<item><title>A &amp; B</title><pubDate>sometime soon</pubDate></item>"
    "<item><title>Zone-less</title><pubDate>2026-01-05T10:00:00</pubDate></item>"
    "</channel></rss>"
)
ATOM = (
    '<?xml version="1.0" encoding="utf-8"?><feed><title>F</title>'
    "<entry><title>Offset</title><published>Mon, 05 Jan 2026 23:30:00 -0500</published></entry></feed>"
)


def fetches_df(spark, docs):
    rows = [(i + 1, "show", dt.datetime(2026, 7, 1), status, body) for i, (status, body) in enumerate(docs)]
    return spark.createDataFrame(rows, "fetch_id bigint, podcast_id string, fetched_at timestamp, http_status int, body string")


def test_feed_items_titles_dates_and_london_day(spark):
    f = fetches_df(spark, [(200, RSS), (200, ATOM), (500, None), (200, "<html>error</html>")])
    rows = {(r["fetch_id"], r["feed_pos"]): r for r in feeds.episodes_from_feeds(f).collect()}
    assert set(rows) == {(1, 0), (1, 3), (2, 0)}
    assert rows[(1, 0)]["title"] == "Late night" and rows[(1, 0)]["day"] == dt.date(2026, 6, 21)
    assert rows[(1, 3)]["published"] == dt.datetime(2026, 1, 5, 10, 0)
    assert rows[(2, 0)]["published"] == dt.datetime(2026, 1, 6, 4, 30)
    skipped = {r["fetch_id"]: (r["n_items"], r["n_skipped"]) for r in feeds.skipped_items(f).collect()}
    assert skipped == {1: (4, 2), 2: (1, 0)}


def test_snapshot_cleaning_dedup_and_limit(spark):
    eps = [
        (dt.datetime(2026, 1, 3, 12), "C"),
        (dt.datetime(2026, 1, 2, 12), "B"),
        (dt.datetime(2026, 1, 2, 12), "B"),
        (None, "undated"),
        (dt.datetime(2026, 1, 1, 12), "  "),
        (dt.datetime(2026, 1, 1, 12), "A"),
    ]
    snaps = spark.createDataFrame(
        [("s", dt.datetime(2026, 1, 4), eps)],
        "podcast_id string, fetched_at timestamp, episodes array<struct<published: timestamp, title: string>>",
    )
    out = sorted((r["day"].day, r["title"], r["feed_pos"]) for r in E.snapshot_episodes(snaps, keep=2).collect())
    assert out == [(2, "B", 1), (3, "C", 0)]


def test_reviews_accept_twice_reject_and_all(spark):
    flags = spark.createDataFrame(
        [
            ("s", 1, dt.date(2026, 1, 1), 0, True, 1),
            ("s", 2, dt.date(2026, 1, 2), 0, True, 1),
            ("s", 3, dt.date(2026, 1, 3), 1, False, 1),
            ("s", 4, dt.date(2026, 1, 4), 0, True, 1),
        ],
        "podcast_id string, row_pos int, day date, episodes_released int, potential_missing_episode boolean, deduced_episodes_released int",
    )
    t = dt.datetime(2026, 2, 1)
    # Request bodies below are made up for the test.
    reqs = spark.createDataFrame(
        [
            (1, "s", t, '{"updates": [{"date": "2026-01-01", "accepted": true}, {"date": "2026-01-01", "accepted": true}]}'),
            (2, "s", t + dt.timedelta(hours=1), '{"updates": [{"date": "2026-01-02", "accepted": false}]}'),
            (3, "s", t + dt.timedelta(hours=2), '{"updates": [{"date": "2026-01-03", "accepted": "yes"}]}'),
            (4, "s", t + dt.timedelta(hours=3), "not json"),
            (5, "s", t + dt.timedelta(hours=4), '{"updates": "ALL"}'),
            (6, "s", t + dt.timedelta(hours=5), '{"updates": [{"date": "2026-01-04", "accepted": false}]}'),
        ],
        "request_id bigint, podcast_id string, received_at timestamp, body string",
    )
    out = {r["row_pos"]: r for r in R.apply_reviews(flags, reqs).collect()}
    assert (out[1]["episodes_released"], out[1]["accepted"], out[1]["potential_missing_episode"]) == (2, True, False)
    assert (out[2]["episodes_released"], out[2]["accepted"], out[2]["potential_missing_episode"]) == (1, True, False)
    assert (out[3]["episodes_released"], out[3]["accepted"]) == (1, None)
    assert (out[4]["episodes_released"], out[4]["accepted"], out[4]["potential_missing_episode"]) == (1, False, False)
    status = {r["request_id"]: r["code"] for r in R.review_status(reqs).collect()}
    assert status == {1: "applied", 2: "applied", 3: "rejected", 4: "rejected", 5: "applied", 6: "applied"}
