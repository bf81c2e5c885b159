import datetime as dt
import tempfile

from showmetrics.operators import alerts as A
from showmetrics.operators import catalog as C
from showmetrics.sources import logs as L
from showmetrics.sources import social


def _materialize(df):
    return df.checkpoint(eager=True)


def podcasts_df(spark, rows):
    return spark.createDataFrame(
        [(p, t, u, dt.datetime(2025, 1, 1)) for p, t, u in rows], "podcast_id string, title string, rss_url string, created_at timestamp"
    )


def requests_df(spark, rows):
    base = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i + 1, base + dt.timedelta(minutes=i), m, p, t, u) for i, (m, p, t, u) in enumerate(rows)],
        "request_id bigint, received_at timestamp, method string, podcast_id string, title string, rss_url string",
    )


def test_register_and_apply_catalog(spark):
    pods = podcasts_df(spark, [("a", "Show  A", "http://a"), ("b", "Show B", "http://b"), ("c", None, "http://c")])
    reqs = requests_df(
        spark,
        [
            ("POST", None, " show a ", "http://new1"),
            ("POST", None, "Fresh", "http://fresh"),
            ("POST", None, "FRESH", "http://fresh2"),
            ("POST", None, "", "http://x"),
            ("POST", "b", "Other", "http://other"),
            ("PATCH", "a", "SHOW A", None),
            ("PUT", "a", "Show B", "http://a2"),
            ("DELETE", "b", None, None),
            ("PUT", "a", "Show B", "http://a2"),
            ("post", None, "Lower", "http://lower"),
        ],
    )
    reg = {r["request_id"]: r["outcome"] for r in C.register_shows(pods, reqs).collect()}
    assert reg == {1: "title_taken", 2: "created", 3: "title_taken", 4: "missing_fields", 5: "id_taken"}
    C_dir = tempfile.mkdtemp()
    spark.sparkContext.setCheckpointDir(C_dir)
    out = C.replay_requests(pods, reqs, "apply", _materialize)
    status = {r["request_id"]: r["outcome"] for r in out.filter("kind = 'status'").collect()}
    assert status[6] == "updated" and status[7] == "title_taken" and status[8] == "deleted" and status[9] == "updated"
    assert status[10] == "ignored"
    shows = {r["podcast_id"]: r for r in out.filter("kind = 'show'").collect()}
    assert "b" not in shows and shows["a"]["title"] == "Show B" and shows["a"]["rss_url"] == "http://a2"
    created = [r for r in shows.values() if r["created"]]
    assert sorted(r["title"] for r in created) == ["Fresh"]


def test_social_flattening(spark):
    # Payloads below are made up for the test.
    payloads = spark.createDataFrame(
        [
            (1, "acc", "facebook_reels", dt.datetime(2026, 1, 1),
             '{"data": [{"id": "r1", "views": 5, "updated_time": "t", "video_insights": {"data": ['
             '{"name": "a", "values": [{"value": 1}]}, {"name": "b", "values": [{"value": {"x": 1, "y": 2.5}}]},'
             '{"name": "a", "values": [{"value": 3}]}, {"name": "c", "values": []}]}}, {"id": "r2", "views": 1, "updated_time": "u"}]}'),
            (2, "acc", "tiktok_videos", dt.datetime(2026, 1, 1),
             '{"data": {"videos": [{"id": 501, "create_time": 1767000000, "title": "Questions from listeners", "view_count": 4310, '
             '"like_count": 257, "comment_count": 38}, {"id": 502, "create_time": 1767086400, "title": "Bonus", "video_description": "short", '
             '"view_count": 62, "like_count": 0, "comment_count": 3, "share_count": 4}]}}'),
            (3, "acc", "tiktok_user", dt.datetime(2026, 1, 1), '{"data": {"user": {"open_id": "u1", "display_name": ""}}}'),
            (4, "acc", "tiktok_user", dt.datetime(2026, 1, 1), '{"data": {"user": {"display_name": "no id"}}}'),
            (5, "acc", "facebook_pages", dt.datetime(2026, 1, 1), '{"data": [{"id": "p1", "name": "Page"}]}'),
        ],
        "payload_id bigint, account_id string, endpoint string, fetched_at timestamp, body string",
    )
    reels = {r["pos"]: r for r in social.flatten_reels(payloads).collect()}
    assert reels[0]["insights"] == {"a": "3", "b": '{"x":1,"y":2.5}', "c": "{}"}
    assert reels[1]["insights"] == {} and reels[1]["description"] == ""
    videos = {r["id"]: r for r in social.flatten_videos(payloads).collect()}
    assert videos["501"]["share_count"] is None and videos["501"]["description"] == ""
    assert videos["502"]["share_count"] == 4 and videos["502"]["description"] == "short"
    assert [r["id"] for r in social.flatten_videos(payloads, max_count=1).collect()] == ["501"]
    accounts = sorted((r["platform"], r["id"], r["name"]) for r in social.flatten_accounts(payloads).collect())
    assert accounts == [("facebook", "p1", "Page"), ("tiktok", "u1", "TikTok Account")]


def test_log_parsing_and_alert_thresholds(spark):
    base = dt.datetime(2026, 12, 1, 10, 0)
    msgs = [(base + dt.timedelta(seconds=i), f"[metric] request route=/x method=GET status={500 if i == 0 else 200} duration_ms={i}.5 request_id=r{i}") for i in range(20)]
    msgs += [(base + dt.timedelta(minutes=5, seconds=i), f"[metric] request route=/x method=GET status={503 if i < 2 else 200} duration_ms=1 request_id=q{i}") for i in range(20)]
    msgs += [(base + dt.timedelta(minutes=5), "[metric] request.exception route=/x method=GET request_id=z")]
    msgs += [(base + dt.timedelta(minutes=20, seconds=i), f"[metric] retry.attempt_failed operation=op attempt={i % 3 + 1} max_attempts=3 error=boom") for i in range(10)]
    msgs += [(base + dt.timedelta(minutes=31, seconds=i), f"[metric] retry.attempt_failed operation=op2 attempt=1 max_attempts=3") for i in range(9)]
    msgs += [(base, "[METRIC] request status=500"), (base, "free text"), (msgs[0][0], msgs[0][1])]
    logs = spark.createDataFrame([(t, t, m) for t, m in msgs], "ts timestamp, ingested_at timestamp, message string")
    metrics = L.parse_metric_logs(logs)
    assert metrics.count() == 20 + 20 + 1 + 10 + 9
    alerts = A.error_rate_alerts(metrics).collect()
    assert [(r["window_start"], r["total"], r["errors"]) for r in alerts] == [(base + dt.timedelta(minutes=5), 20, 2)]
    spikes = A.retry_spike_alerts(metrics).collect()
    assert [(r["operation"], r["retries"]) for r in spikes] == [("op", 10)]
    parsed = {r["request_id"]: r for r in metrics.filter("kind = 'request'").collect()}
    assert parsed["r3"]["duration_ms"] == 3.5 and parsed["r3"]["status"] == 200
