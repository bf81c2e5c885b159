"""The whole ingest, and stored runs of results."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.operators import clusters as K
from showmetrics.operators import episodes as E
from showmetrics.plans.context import Pipeline
from showmetrics.plans.clusters import cluster_spikes, cluster_titles
from showmetrics.plans.models import summarize_impact
from showmetrics.sources import exports as X
from showmetrics.sources import store

DAILY_COLUMNS = (
    "podcast_id", "row_pos", "ts", "day", "downloads", "episodes_released", "episode_titles",
    "clustered_episode_titles", "rolling_mean", "rolling_std", "is_anomalous", "is_spike", "spike_cluster",
    "potential_missing_episode", "deduced_episodes_released", "day_of_week", "month",
    "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos",
)


def ingest_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Parse and validate exports, resolve episodes, cluster titles and spikes, flag
    missing episodes, add seasonality, and store the enriched daily series.

    Writes status rows for exports and episode sources, and a new snapshot of the
    stored daily table; returns the snapshot.
    """
    p = Pipeline.of(spark, root)
    store.write_status(
        p.spark,
        p.namespace,
        "ingest",
        p.status.select("podcast_id", F.col("status").alias("code"), F.col("mode").alias("detail"), "export_id"),
    )
    store.write_status(p.spark, p.namespace, "episodes", E.source_status(p.sources))
    daily = p.memo("daily", lambda: p.materialize(p.daily))
    titles = cluster_titles(p.spark, p.root)
    with_titles = K.attach_title_clusters(daily, titles)
    spikes = cluster_spikes(p.spark, p.root)
    enriched = K.attach_spike_clusters(with_titles, spikes)
    location = store.table_location(p.spark, p.namespace, "daily")
    run = store.new_run_id()
    store.write_run(enriched.select(*DAILY_COLUMNS, *[f"spike_cluster_{i}" for i in range(K.MAX_K)]), location, run)
    return store.read_run(p.spark, location, run).select(*DAILY_COLUMNS)


RESULT_TABLE = "impact_reports"


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Store this run's release-impact report per show and return the newest run per show.

    Every run holds the newest report of each show, so one run is read and a deleted
    show does not return from an older one.
    """
    p = Pipeline.of(spark, root)
    report = summarize_impact(p.spark, p.root)
    run_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    location = store.table_location(p.spark, p.namespace, RESULT_TABLE)
    stored = store.update_shows(p.spark, location, report.withColumn("run_at", F.lit(run_at).cast("timestamp")))
    return stored.select("podcast_id", "run_at", "days_of_impact", "mean_impact", "impacts")


def ingest_csv_files(spark: SparkSession, root: str, exports: DataFrame, files: str) -> DataFrame:
    """Ingest the ``exports`` whose CSV files lie below ``files``: one row per file with its outcome.

    Stores each show's series, and a status row with the reason for every rejected file.
    """
    p = Pipeline(spark, root, exports)
    p.lines = X.lines_from_files(p.spark, files)
    p.status = p.materialize(p.validated)
    store.write_status(p.spark, p.namespace, "csv_files", p.status.select("podcast_id", F.col("status").alias("code"), F.col("mode").alias("detail"), "export_id"))
    store.write_run(p.series, store.table_location(p.spark, p.namespace, "csv_series"), store.new_run_id())
    usable = p.clean.groupBy("export_id").agg(F.count(F.lit(1)).cast("int").alias("n_clean"), F.sum("downloads").alias("downloads"))
    chosen = p.chosen.select("export_id", F.lit(True).alias("stored"))
    return p.status.join(usable, "export_id", "left").join(chosen, "export_id", "left").select(
        "export_id",
        "podcast_id",
        "status",
        "usable_rows",
        F.coalesce("n_clean", F.lit(0)).alias("n_clean"),
        "downloads",
        F.coalesce("stored", F.lit(False)).alias("stored"),
    )
