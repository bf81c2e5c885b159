"""Saved social-video API responses flattened into rows.

Bodies are parsed with ``from_json`` against fixed schemas; values whose JSON
shape varies (insight values) are read as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REELS_SCHEMA = (
    "data array<struct<id: string, views: bigint, updated_time: string, description: string, "
    "video_insights: struct<data: array<struct<name: string, values: array<struct<value: string>>>>>>>"
)
VIDEOS_SCHEMA = (
    "data struct<videos: array<struct<id: string, create_time: bigint, title: string, "
    "video_description: string, view_count: bigint, like_count: bigint, comment_count: bigint, "
    "share_count: bigint>>>"
)
PAGES_SCHEMA = "data array<struct<id: string, name: string>>"
USER_SCHEMA = "data struct<user: struct<open_id: string, display_name: string>>"

DEFAULT_TIKTOK_NAME = "TikTok Account"


def flatten_reels(payloads: DataFrame) -> DataFrame:
    """One row per reel with a map from insight name to its first value (JSON text)."""
    body = F.from_json("body", REELS_SCHEMA)
    reels = payloads.filter(F.col("endpoint") == "facebook_reels").select(
        "payload_id", F.posexplode(body["data"]).alias("pos", "r")
    )
    entries = F.transform(
        F.coalesce(F.col("r.video_insights.data"), F.array()),
        lambda i: F.struct(
            i["name"].alias("key"),
            F.coalesce(F.try_element_at(i["values"], F.lit(1))["value"], F.lit("{}")).alias("value"),
        ),
    )
    entries = F.filter(entries, lambda e: e["key"].isNotNull())
    return reels.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.id").alias("id"),
        F.col("r.views").alias("views"),
        F.col("r.updated_time").alias("updated_time"),
        F.coalesce(F.col("r.description"), F.lit("")).alias("description"),
        F.map_from_entries(entries).alias("insights"),
    ).withColumn("insights", F.coalesce("insights", F.create_map().cast("map<string,string>")))


def clamp_count(max_count: int) -> int:
    return max(1, min(100, int(max_count)))


def flatten_videos(payloads: DataFrame, max_count: int = 20) -> DataFrame:
    """One row per video among the first ``max_count`` (clamped to 1..100) of each payload."""
    k = clamp_count(max_count)
    videos = F.slice(F.from_json("body", VIDEOS_SCHEMA)["data"]["videos"], 1, k)
    rows = payloads.filter(F.col("endpoint") == "tiktok_videos").select(
        "payload_id", F.posexplode(videos).alias("pos", "v")
    )
    return rows.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("v.id").alias("id"),
        F.col("v.create_time").alias("create_time"),
        F.col("v.title").alias("title"),
        F.coalesce(F.col("v.video_description"), F.lit("")).alias("description"),
        F.col("v.view_count").alias("view_count"),
        F.col("v.like_count").alias("like_count"),
        F.col("v.comment_count").alias("comment_count"),
        F.col("v.share_count").alias("share_count"),
    )


def flatten_accounts(payloads: DataFrame) -> DataFrame:
    """(id, name) rows from page lists and user profiles."""
    pages = payloads.filter(F.col("endpoint") == "facebook_pages").select(
        "payload_id", F.posexplode(F.from_json("body", PAGES_SCHEMA)["data"]).alias("pos", "p")
    ).select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        F.lit("facebook").alias("platform"),
        F.col("p.id").alias("id"),
        F.col("p.name").alias("name"),
    )
    user = F.from_json("body", USER_SCHEMA)["data"]["user"]
    users = (
        payloads.filter(F.col("endpoint") == "tiktok_user")
        .select("payload_id", user.alias("u"))
        .filter(F.col("u.open_id").isNotNull() & (F.col("u.open_id") != ""))
        .select(
            "payload_id",
            F.lit(0).alias("pos"),
            F.lit("tiktok").alias("platform"),
            F.col("u.open_id").alias("id"),
            F.coalesce(F.nullif(F.col("u.display_name"), F.lit("")), F.lit(DEFAULT_TIKTOK_NAME)).alias("name"),
        )
    )
    return pages.unionByName(users)
