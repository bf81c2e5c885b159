"""Jobs over episodes: feeds, snapshots, source choice, releases and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.operators import episodes as E
from showmetrics.operators import reviews as R
from showmetrics.operators import windows as Wn
from showmetrics.plans.context import Pipeline
from showmetrics.sources import feeds, store


def episodes_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Episode rows of every usable fetched feed; skipped items are reported per fetch."""
    p = Pipeline.of(spark, root)
    fetches = p.table("feed_fetches")
    report = feeds.skipped_items(fetches).select(
        "podcast_id",
        F.lit("feed").alias("stage"),
        F.when(F.col("n_skipped") > 0, F.lit("skipped_items")).otherwise(F.lit("ok")).alias("code"),
        F.format_string("%d of %d items skipped", F.col("n_skipped"), F.col("n_items")).alias("detail"),
        "fetch_id",
        "n_items",
        "n_skipped",
    )
    store.write_status(p.spark, p.namespace, "feed", report)
    return feeds.episodes_from_feeds(fetches)


def snapshot_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned cached episode lists, newest 5,000 per show."""
    return E.snapshot_episodes(Pipeline.of(spark, root).snapshots)


def resolve_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each show's episodes from its chosen source at ingest time.

    Writes a status row per show and, for shows that used the feed, a refreshed
    episode snapshot (the cleaned entries, in feed order).
    """
    p = Pipeline.of(spark, root)
    store.write_status(p.spark, p.namespace, "episodes", E.source_status(p.sources))
    used = p.sources.filter(F.col("source") == "feed").select("podcast_id", "fetch_id")
    kept = p.episodes.filter(F.col("source") == "feed").select("podcast_id", "feed_pos")
    refreshed = (
        p.feed_rows.join(used, ["podcast_id", "fetch_id"])
        .join(kept, ["podcast_id", "feed_pos"], "left_semi")
        .join(p.fetches.select("fetch_id", "fetched_at"), "fetch_id")
        .groupBy("podcast_id", "fetched_at")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("feed_pos", "published", "title"))),
                lambda e: F.struct(e["published"].alias("published"), e["title"].alias("title")),
            ).alias("episodes")
        )
    )
    store.write_run(refreshed, store.table_location(p.spark, p.namespace, "episode_snapshots"), store.new_run_id())
    return p.episodes


def episodes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline.of(spark, root).per_day


def attach_episodes(spark: SparkSession, root: str) -> DataFrame:
    a = Pipeline.of(spark, root).attached
    return a.select("podcast_id", "row_pos", "day", "downloads", "episodes_released", "episode_titles")


def title_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return E.title_tfidf(Pipeline.of(spark, root).episodes)


def release_lags(spark: SparkSession, root: str) -> DataFrame:
    a = Wn.release_lags(Pipeline.of(spark, root).attached)
    return a.select(
        "podcast_id",
        "row_pos",
        "released_lag_1",
        "released_lag_2",
        "released_lag_3",
        "released_lag_7",
        "released_rolling_7",
    )


def release_interactions(spark: SparkSession, root: str) -> DataFrame:
    a = Pipeline.of(spark, root).attached
    a = Wn.release_interactions(Wn.calendar_features(Wn.seasonality(Wn.release_lags(a))))
    return a.select(
        "podcast_id",
        "row_pos",
        "e_x_lag_1",
        "e_x_lag_2",
        "e_x_lag_3",
        "e_x_lag_7",
        "e_x_rolling_7",
        "e_x_weekend",
        "e_x_dow_sin",
        "e_x_dow_cos",
    )


def release_lag_matrix(spark: SparkSession, root: str) -> DataFrame:
    a = Wn.release_lag_matrix(Pipeline.of(spark, root).attached)
    return a.select("podcast_id", "row_pos", "downloads", *[f"released_today_{k}" for k in range(8)])


def flag_missing_episodes(spark: SparkSession, root: str) -> DataFrame:
    f = Pipeline.of(spark, root).flags
    return f.select(
        "podcast_id",
        "row_pos",
        "day",
        "is_spike",
        "episodes_released",
        "potential_missing_episode",
        "deduced_episodes_released",
    )


def list_missing_episodes(spark: SparkSession, root: str) -> DataFrame:
    return R.list_missing_episodes(Pipeline.of(spark, root).flags)


def apply_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers' decisions applied to every show; a status row per request."""
    p = Pipeline.of(spark, root)
    store.write_status(p.spark, p.namespace, "review", R.review_status(p.table("review_requests")))
    return p.reviewed


def review_missing_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Apply all reviews to the unreviewed series, store it, list days still flagged.

    Reviews always start from the series as ingested, so rerunning after a
    stop gives the same stored table and the same list.
    """
    p = Pipeline.of(spark, root)
    store.write_status(p.spark, p.namespace, "review", R.review_status(p.table("review_requests")))
    location = store.table_location(p.spark, p.namespace, "reviewed_series")
    run = store.new_run_id()
    store.write_run(p.reviewed, location, run)
    return R.still_flagged(store.read_run(p.spark, location, run))


def episode_performance(spark: SparkSession, root: str) -> DataFrame:
    """Every show's episodes by how far downloads rose after their release."""
    p = Pipeline.of(spark, root)
    return E.episode_performance(p.episodes, p.series)


# DuckDB SQL over episode_snapshots stating the cleaned snapshot (used as a test).
SNAPSHOT_EPISODES_SQL = """
WITH e AS (
    SELECT podcast_id, CAST(generate_subscripts(episodes, 1) - 1 AS INTEGER) AS feed_pos, unnest(episodes) AS ep
    FROM episode_snapshots
), usable AS (
    SELECT podcast_id, feed_pos, ep.title AS title,
           CAST(timezone('Europe/London', ep.published) AS DATE) AS day
    FROM e
    WHERE ep.published IS NOT NULL AND ep.title IS NOT NULL
      AND regexp_replace(ep.title, '^\\s+|\\s+$', '', 'g') <> ''
), dedup AS (
    SELECT podcast_id, day, title, min(feed_pos) AS feed_pos FROM usable GROUP BY 1, 2, 3
)
SELECT podcast_id, day, title, feed_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY podcast_id ORDER BY day DESC, feed_pos) AS r FROM dedup
) WHERE r <= 5000
"""
