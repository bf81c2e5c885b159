"""Catalogue jobs: register, list, find, update and delete shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.operators import catalog as C
from showmetrics.plans.context import Pipeline
from showmetrics.plans.stored import forget_shows
from showmetrics.sources import store

CATALOG_COLUMNS = ("podcast_id", "title", "rss_url", "created")
SHOW_TABLES = (
    "daily",
    "parsed_downloads",
    "reviewed_series",
    "episode_snapshots",
    "models",
    "models_consistent",
    "release_impact",
    "impact_reports",
    "forecasts",
    "reviewed_models",
    "forecast_errors",
    "refreshed_series",
    "show_results",
)


def _write_catalog(p: Pipeline, shows: DataFrame) -> DataFrame:
    location = store.table_location(p.spark, p.namespace, "catalog")
    run = store.new_run_id()
    store.write_run(shows.select(*CATALOG_COLUMNS), location, run)
    return store.read_run(p.spark, location, run)


def register_shows(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every create request; created shows are appended to the catalogue."""
    p = Pipeline.of(spark, root)
    podcasts = p.table("podcasts")
    outcomes = p.materialize(C.register_shows(podcasts, p.table("catalog_requests")))
    created = outcomes.filter(F.col("outcome") == "created").select(
        "podcast_id", "title", "rss_url", F.lit(True).alias("created")
    )
    _write_catalog(p, podcasts.select("podcast_id", "title", "rss_url", F.lit(False).alias("created")).unionByName(created))
    return outcomes.select("request_id", "podcast_id", "title_key", "url_key", "outcome")


def list_shows(spark: SparkSession, root: str) -> DataFrame:
    """Shows with complete metadata in id order, with their 1-based position."""
    p = Pipeline.of(spark, root)
    return C.list_shows(p.table("podcasts"), p.materialize)


def find_shows(spark: SparkSession, root: str) -> DataFrame:
    """Answer every lookup request."""
    p = Pipeline.of(spark, root)
    return C.find_shows(p.table("podcasts"), p.table("catalog_requests"))


def update_shows(spark: SparkSession, root: str) -> DataFrame:
    """Apply replace and patch requests in arrival order; a status row per request."""
    p = Pipeline.of(spark, root)
    out = C.replay_requests(p.table("podcasts"), p.table("catalog_requests"), "update", p.materialize)
    status = out.filter((F.col("kind") == "status") & F.col("method").isin("PUT", "PATCH"))
    store.write_status(
        p.spark,
        p.namespace,
        "catalog_update",
        status.select("podcast_id", F.col("outcome").alias("code"), F.col("method").alias("detail"), "request_id"),
    )
    return out.filter(F.col("kind") == "show").select("podcast_id", "title", "rss_url", "n_updates")


# Stored tables whose runs are also partitioned by show; a purge keeps that layout.
PARTITIONED_BY_SHOW = ("parsed_downloads",)


def purge_shows(p: Pipeline, ids: DataFrame) -> None:
    """Write new snapshots of every stored per-show table without ``ids``."""
    forget_shows(p, ids)
    for table in SHOW_TABLES:
        location = store.table_location(p.spark, p.namespace, table)
        run = store.latest_run_id(p.spark, location)
        if run is None:
            continue
        current = store.read_run(p.spark, location, run)
        layout = ("podcast_id",) if table in PARTITIONED_BY_SHOW else ()
        store.write_run(current.join(ids, "podcast_id", "left_anti"), location, store.new_run_id(), partition_by=layout)


def delete_shows(spark: SparkSession, root: str) -> DataFrame:
    """Delete shows on request and remove their data from every stored table."""
    p = Pipeline.of(spark, root)
    podcasts = p.table("podcasts")
    outcomes = p.materialize(C.delete_outcomes(podcasts, p.table("catalog_requests")))
    gone = outcomes.filter(F.col("outcome") == "deleted").select("podcast_id").distinct()
    _write_catalog(
        p, podcasts.join(gone, "podcast_id", "left_anti").select("podcast_id", "title", "rss_url", F.lit(False).alias("created"))
    )
    purge_shows(p, gone)
    return outcomes


def apply_catalog_requests(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue job: every request in arrival order, written as a new catalogue snapshot."""
    p = Pipeline.of(spark, root)
    podcasts = p.table("podcasts")
    out = C.replay_requests(podcasts, p.table("catalog_requests"), "apply", p.materialize)
    store.write_status(
        p.spark,
        p.namespace,
        "catalog",
        out.filter(F.col("kind") == "status").select(
            "podcast_id", F.col("outcome").alias("code"), F.col("method").alias("detail"), "request_id"
        ),
    )
    shows = out.filter(F.col("kind") == "show").select(*CATALOG_COLUMNS)
    final = _write_catalog(p, shows)
    # A deleted show loses its data even if its id has been taken again since.
    purge_shows(p, out.filter("kind = 'status' and outcome = 'deleted'").select("podcast_id").distinct())
    return final


# DuckDB SQL over the podcasts table stating the show list (used as a test).
LIST_SHOWS_SQL = """
SELECT podcast_id, title, rss_url, CAST(row_number() OVER (ORDER BY podcast_id) AS INTEGER) AS position
FROM podcasts
WHERE title IS NOT NULL AND trim(title) <> '' AND rss_url IS NOT NULL AND trim(rss_url) <> ''
"""

_KEY = "sha256(regexp_replace(lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g'))"

# DuckDB SQL stating delete outcomes (used as a test).
DELETE_SHOWS_SQL = """
SELECT r.request_id, r.podcast_id,
       CASE WHEN p.podcast_id IS NOT NULL
                 AND row_number() OVER (PARTITION BY r.podcast_id ORDER BY r.received_at, r.request_id) = 1
            THEN 'deleted' ELSE 'not_found' END AS outcome
FROM catalog_requests r LEFT JOIN podcasts p ON p.podcast_id = r.podcast_id
WHERE r.method = 'DELETE'
"""

# DuckDB SQL stating lookup answers (used as a test).
FIND_SHOWS_SQL = f"""
WITH shows AS (
    SELECT podcast_id, title, rss_url, {_KEY.format(x="title")} AS tk, {_KEY.format(x="rss_url")} AS uk
    FROM podcasts
    WHERE title IS NOT NULL AND regexp_replace(title, '^\\s+|\\s+$', '', 'g') <> ''
      AND rss_url IS NOT NULL AND regexp_replace(rss_url, '^\\s+|\\s+$', '', 'g') <> ''
), gets AS (
    SELECT request_id, podcast_id, {_KEY.format(x="title")} AS tk, {_KEY.format(x="rss_url")} AS uk
    FROM catalog_requests WHERE method = 'GET'
), picked AS (
    SELECT g.request_id,
           CASE WHEN g.podcast_id IS NOT NULL THEN (SELECT min(podcast_id) FROM shows s WHERE s.podcast_id = g.podcast_id)
                ELSE coalesce((SELECT min(podcast_id) FROM shows s WHERE s.tk = g.tk),
                              (SELECT min(podcast_id) FROM shows s WHERE s.uk = g.uk)) END AS found_id
    FROM gets g
)
SELECT p.request_id, p.found_id, s.title, s.rss_url FROM picked p LEFT JOIN shows s ON s.podcast_id = p.found_id
"""

# DuckDB SQL stating registration outcomes (used as a test).
REGISTER_SHOWS_SQL = f"""
WITH posts AS (
    SELECT request_id, podcast_id, title, rss_url,
           {_KEY.format(x="title")} AS title_key, {_KEY.format(x="rss_url")} AS url_key,
           title IS NOT NULL AND regexp_replace(title, '^\\s+|\\s+$', '', 'g') <> ''
             AND rss_url IS NOT NULL AND regexp_replace(rss_url, '^\\s+|\\s+$', '', 'g') <> '' AS complete
    FROM catalog_requests WHERE method = 'POST'
), existing AS (
    SELECT {_KEY.format(x="title")} AS tk, {_KEY.format(x="rss_url")} AS uk FROM podcasts
)
SELECT request_id, coalesce(podcast_id, url_key) AS podcast_id, title_key, url_key,
       CASE WHEN NOT complete THEN 'missing_fields'
            WHEN podcast_id IS NOT NULL AND podcast_id IN (SELECT podcast_id FROM podcasts) THEN 'id_taken'
            WHEN title_key IN (SELECT tk FROM existing WHERE tk IS NOT NULL)
                 OR EXISTS (SELECT 1 FROM posts q WHERE q.complete AND q.title_key = p.title_key AND q.request_id < p.request_id)
              THEN 'title_taken'
            WHEN url_key IN (SELECT uk FROM existing WHERE uk IS NOT NULL)
                 OR EXISTS (SELECT 1 FROM posts q WHERE q.complete AND q.url_key = p.url_key AND q.request_id < p.request_id)
              THEN 'url_taken'
            ELSE 'created' END AS outcome
FROM posts p
"""
