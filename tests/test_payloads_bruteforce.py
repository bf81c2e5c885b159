"""Payload flattening and log parsing against plain-Python versions over the sample tables."""

import json
import os

import pandas as pd
import pytest

from showmetrics.plans import logs, social


def _compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_social_payloads(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    payloads = pd.read_parquet(os.path.join(folder, "social_payloads.parquet"))
    reels, videos, accounts = [], [], []
    for p in payloads.itertuples(index=False):
        body = json.loads(p.body)
        if p.endpoint == "facebook_reels":
            for pos, r in enumerate(body.get("data") or []):
                insights = {}
                for i in (r.get("video_insights") or {}).get("data") or []:
                    vals = i.get("values") or []
                    insights[i["name"]] = _compact(vals[0].get("value")) if vals else "{}"
                reels.append((p.payload_id, pos, str(r["id"]), r.get("views"), r.get("updated_time"), r.get("description", ""), tuple(sorted(insights.items()))))
        elif p.endpoint == "tiktok_videos":
            for pos, v in enumerate(((body.get("data") or {}).get("videos") or [])[:20]):
                videos.append((p.payload_id, pos, str(v["id"]), v.get("create_time"), v.get("title"), v.get("video_description", ""),
                               v.get("view_count"), v.get("like_count"), v.get("comment_count"), v.get("share_count")))
        elif p.endpoint == "facebook_pages":
            for pos, a in enumerate(body.get("data") or []):
                accounts.append((p.payload_id, pos, "facebook", a.get("id"), a.get("name")))
        elif p.endpoint == "tiktok_user":
            u = (body.get("data") or {}).get("user") or {}
            if u.get("open_id"):
                accounts.append((p.payload_id, 0, "tiktok", u["open_id"], u.get("display_name") or "TikTok Account"))
    got_reels = sorted(
        (r["payload_id"], r["pos"], r["id"], r["views"], r["updated_time"], r["description"], tuple(sorted(r["insights"].items())))
        for r in social.flatten_reels(spark, folder).collect()
    )
    assert got_reels == sorted(reels)
    assert sorted(tuple(r) for r in social.flatten_videos(spark, folder).collect()) == sorted(videos)
    assert sorted(tuple(r) for r in social.flatten_accounts(spark, folder).collect()) == sorted(accounts)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_metric_log_parsing(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    raw = pd.read_parquet(os.path.join(folder, "app_logs.parquet")).drop_duplicates(["ts", "message"])
    want = []
    for r in raw.itertuples(index=False):
        if not r.message.startswith("[metric] "):
            continue
        first = r.message.split("\n")[0].split("\r")[0][len("[metric] "):]
        parts = first.split(" ")
        tokens = {}
        for t in parts:
            if "=" in t:
                k, v = t.split("=", 1)
                tokens.setdefault(k, v)
        status = tokens.get("status")
        att = tokens.get("attempts", tokens.get("attempt"))
        dur = tokens.get("duration_ms")
        want.append((
            r.ts.tz_convert(None).to_pydatetime() if r.ts.tzinfo else r.ts.to_pydatetime(),
            parts[0], tokens.get("route"), tokens.get("method"),
            int(status) if status is not None and status.isdigit() else None,
            float(dur) if dur not in (None, "") else None,
            tokens.get("request_id"), tokens.get("operation"),
            int(att) if att is not None and att.lstrip("+-").isdigit() else None,
        ))
    got = [tuple(r) for r in logs.parse_metric_logs(spark, folder).collect()]

    def key(t):
        return tuple("" if x is None else str(x) for x in t)

    assert sorted(got, key=key) == sorted(want, key=key)
