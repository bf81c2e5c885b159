"""The episode chain against a plain-Python version over the sample tables.

Feeds are parsed with the standard library's XML parser and date functions, the
source choice and cleaning are done row by row, and the results must equal the
Spark jobs' results.
"""

import datetime as dt
import email.utils
import os
import re
import xml.etree.ElementTree as ET
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from showmetrics.plans import episodes

LONDON = ZoneInfo("Europe/London")
UTC = dt.timezone.utc


def feed_date(text):
    if text is None:
        return None
    s = text.strip()
    m = re.fullmatch(r"(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{2}):(\d{2})(?::(\d{2}))?\s+([+-]\d{4}|GMT|UTC|UT|Z)", s)
    if m:
        try:
            return email.utils.parsedate_to_datetime(s.replace(" UTC", " +0000").replace(" Z", " +0000")).astimezone(UTC)
        except (TypeError, ValueError):
            return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2})?)(\.\d{1,9})?)?\s*(Z|[+-]\d{2}:?\d{2})?", s)
    if m:
        try:
            base = dt.datetime.fromisoformat(m.group(1) + "T" + (m.group(2) or "00:00:00") + (m.group(3) or "")[:7])
        except ValueError:
            return None
        z = m.group(4)
        if z in (None, "Z"):
            return base.replace(tzinfo=UTC)
        sign = 1 if z[0] == "+" else -1
        hh, mm = int(z[1:3]), int(z[-2:])
        return (base - sign * dt.timedelta(hours=hh, minutes=mm)).replace(tzinfo=UTC)
    return None


def feed_rows(fetches):
    rows = []
    for f in fetches.itertuples(index=False):
        if f.http_status != 200 or f.body is None:
            continue
        try:
            root = ET.fromstring(f.body.encode("utf-8"))
        except ET.ParseError:
            continue
        tag = root.tag.split("}")[-1]
        if tag == "rss":
            items = [(i.find("title"), i.find("pubDate")) for ch in root.findall("channel") for i in ch.findall("item")]
        elif tag == "feed":
            items = [(e.find("title"), e.find("published")) for e in root.findall("entry")]
        else:
            continue
        for pos, (t, d) in enumerate(items):
            if t is None:
                continue
            published = feed_date(d.text if d is not None else None)
            if published is None:
                continue
            rows.append((f.fetch_id, f.podcast_id, pos, (t.text or "").strip(), published.replace(tzinfo=None),
                         published.astimezone(LONDON).date()))
    return pd.DataFrame(rows, columns=["fetch_id", "podcast_id", "feed_pos", "title", "published", "day"])


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_feed_rows_match(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    fetches = pd.read_parquet(os.path.join(folder, "feed_fetches.parquet"))
    want = sorted(map(tuple, feed_rows(fetches).itertuples(index=False)))
    got = sorted(
        (r["fetch_id"], r["podcast_id"], r["feed_pos"], r["title"], r["published"], r["day"])
        for r in episodes.episodes_from_feeds(spark, folder).collect()
    )
    assert got == want


def clean(entries, keep=5000):
    e = entries[entries["published"].notna() & entries["title"].notna()]
    e = e[e["title"].str.strip() != ""]
    e = e.groupby(["podcast_id", "day", "title"], as_index=False)["feed_pos"].min()
    e = e.sort_values(["podcast_id", "day", "feed_pos"], ascending=[True, False, True])
    return e.groupby("podcast_id").head(keep)
