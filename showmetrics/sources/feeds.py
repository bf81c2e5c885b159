"""Fetched RSS 2.0 and Atom documents turned into episode rows.

Documents are parsed with ``from_xml`` inside the JVM, one document per row,
so the work spreads over however many fetches there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showmetrics.functions.dates import london_day, parse_feed_date
from showmetrics.functions.text import strip_space

RSS_SCHEMA = "channel struct<item: array<struct<title: string, pubDate: string>>>"
ATOM_SCHEMA = "entry array<struct<title: string, published: string>>"

#: What may stand before the root element: a byte-order mark, processing
#: instructions, comments and a document type.
_PROLOG = r"(?s)^\x{FEFF}?(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>)*+"


def _document() -> Column:
    """The document from its root element on."""
    return F.regexp_replace("body", _PROLOG, "")


def classify_feeds(fetches: DataFrame) -> DataFrame:
    """Adds ``kind`` ('rss', 'atom' or null) and ``ok`` (a usable document).

    A fetch is usable when its status is 200 and its body is an RSS document
    or an Atom feed, even one without entries.
    """
    body = F.col("body")
    kind = (
        F.when(body.isNull() | (F.col("http_status") != 200), F.lit(None))
        .when(body.rlike(_PROLOG + r"<rss[\s>]"), F.lit("rss"))
        .when(body.rlike(_PROLOG + r"<feed[\s>]"), F.lit("atom"))
    )
    return fetches.withColumn("kind", kind.cast("string")).withColumn("ok", F.col("kind").isNotNull())


def feed_items(fetches: DataFrame) -> DataFrame:
    """Every item of every usable document, with its raw title and date text."""
    docs = classify_feeds(fetches).filter("ok")
    items = F.when(
        F.col("kind") == "rss",
        F.transform(
            F.from_xml(_document(), RSS_SCHEMA)["channel"]["item"],
            lambda i: F.struct(i["title"].alias("title"), i["pubDate"].alias("date_text")),
        ),
    ).otherwise(
        F.transform(
            F.from_xml(_document(), ATOM_SCHEMA)["entry"],
            lambda i: F.struct(i["title"].alias("title"), i["published"].alias("date_text")),
        )
    )
    return docs.select(
        "fetch_id",
        "podcast_id",
        "fetched_at",
        F.posexplode(F.coalesce(items, F.array().cast("array<struct<title:string,date_text:string>>"))).alias(
            "feed_pos", "item"
        ),
    ).select(
        "fetch_id",
        "podcast_id",
        "fetched_at",
        F.col("feed_pos").cast("int"),
        F.col("item.title").alias("raw_title"),
        F.col("item.date_text").alias("date_text"),
    )


def episodes_from_feeds(fetches: DataFrame) -> DataFrame:
    """One row per item with a title element and a readable date.

    Titles keep case and Unicode, lose surrounding white space; the date is
    the instant and its Europe/London day.  Unreadable items are skipped, not
    the whole feed.
    """
    items = feed_items(fetches).withColumn("published", parse_feed_date(F.col("date_text")))
    return items.filter(F.col("raw_title").isNotNull() & F.col("published").isNotNull()).select(
        "fetch_id",
        "podcast_id",
        "feed_pos",
        strip_space(F.col("raw_title")).alias("title"),
        "published",
        london_day(F.col("published")).alias("day"),
    )


def skipped_items(fetches: DataFrame) -> DataFrame:
    """Per usable fetch: items seen and items skipped (no title or bad date)."""
    items = feed_items(fetches).withColumn("published", parse_feed_date(F.col("date_text")))
    usable = F.col("raw_title").isNotNull() & F.col("published").isNotNull()
    per_fetch = items.groupBy("fetch_id", "podcast_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(~usable).alias("n_skipped")
    )
    docs = classify_feeds(fetches).filter("ok").select("fetch_id", "podcast_id")
    return docs.join(per_fetch, ["fetch_id", "podcast_id"], "left").select(
        "fetch_id",
        "podcast_id",
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("n_skipped", F.lit(0)).alias("n_skipped"),
    )
