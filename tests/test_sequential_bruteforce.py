"""Order-dependent jobs against plain sequential replays over the sample tables."""

import json
import os

import pandas as pd
import pytest

from showmetrics.plans import catalog, episodes


def _load(folder, table):
    return pd.read_parquet(os.path.join(folder, table + ".parquet"))


def _valid_updates(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    updates = doc.get("updates")
    if updates == "ALL":
        return "ALL"
    if not isinstance(updates, list) or not updates:
        return None
    for u in updates:
        if not isinstance(u, dict) or not isinstance(u.get("date"), str) or u.get("date") == "" or not isinstance(u.get("accepted"), bool):
            return None
    return updates


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_reviews_equal_sequential_replay(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    flags = episodes.flag_missing_episodes(spark, folder).toPandas()
    rows = {r.podcast_id: [] for r in flags.itertuples(index=False)}
    for r in flags.sort_values(["podcast_id", "row_pos"]).itertuples(index=False):
        rows[r.podcast_id].append(
            {"row_pos": r.row_pos, "date": r.day.strftime("%Y-%m-%d"), "e": int(r.episodes_released), "flag": bool(r.potential_missing_episode), "accepted": None}
        )
    reqs = _load(folder, "review_requests").sort_values(["received_at", "request_id"])
    for q in reqs.itertuples(index=False):
        updates = _valid_updates(q.body)
        if updates is None or q.podcast_id not in rows:
            continue
        show = rows[q.podcast_id]
        if updates == "ALL":
            updates = [{"date": r["date"], "accepted": True} for r in show if r["flag"]]
        for u in updates:
            for r in show:
                if r["date"] == u["date"]:
                    r["accepted"] = u["accepted"]
                    if u["accepted"]:
                        r["e"] += 1
                        r["flag"] = False
    got = {(r["podcast_id"], r["row_pos"]): (r["accepted"], r["episodes_released"], r["potential_missing_episode"]) for r in episodes.apply_reviews(spark, folder).collect()}
    want = {(pid, r["row_pos"]): (r["accepted"], r["e"], r["flag"]) for pid, show in rows.items() for r in show}
    assert got == want


def _key(v):
    return " ".join(v.strip().lower().split()) if isinstance(v, str) else None


def _filled(v):
    return isinstance(v, str) and v.strip() != ""


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_catalog_equals_global_replay(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    pods = _load(folder, "podcasts")
    shows = {r.podcast_id: {"title": r.title, "rss_url": r.rss_url, "created": False, "n": 0} for r in pods.itertuples(index=False)}

    def taken(field, key, me):
        return key is not None and any(_key(s[field]) == key and pid != me for pid, s in shows.items())

    import hashlib

    reqs = _load(folder, "catalog_requests").sort_values(["received_at", "request_id"])
    for q in reqs.itertuples(index=False):
        if q.method == "POST":
            if not (_filled(q.title) and _filled(q.rss_url)):
                continue
            pid = q.podcast_id or hashlib.sha256(_key(q.rss_url).encode()).hexdigest()
            if pid in shows or taken("title", _key(q.title), None) or taken("rss_url", _key(q.rss_url), None):
                continue
            shows[pid] = {"title": q.title.strip(), "rss_url": q.rss_url.strip(), "created": True, "n": 0}
        elif q.method in ("PUT", "PATCH"):
            if q.podcast_id not in shows:
                continue
            if q.method == "PUT":
                new = {"title": q.title.strip(), "rss_url": q.rss_url.strip()} if _filled(q.title) and _filled(q.rss_url) else {}
            else:
                new = {f: getattr(q, f).strip() for f in ("title", "rss_url") if _filled(getattr(q, f))}
            if not new or ("title" in new and taken("title", _key(new["title"]), q.podcast_id)) or (
                "rss_url" in new and taken("rss_url", _key(new["rss_url"]), q.podcast_id)
            ):
                continue
            shows[q.podcast_id].update(new)
        elif q.method == "DELETE":
            shows.pop(q.podcast_id, None)
    got = {r["podcast_id"]: (r["title"], r["rss_url"], r["created"]) for r in catalog.apply_catalog_requests(spark, folder).collect()}
    assert got == {pid: (s["title"], s["rss_url"], s["created"]) for pid, s in shows.items()}
