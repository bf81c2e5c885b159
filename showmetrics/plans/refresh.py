"""Incremental refresh: new uploads change only the shows that they belong to.

Two stored tables carry the state.  ``refreshed_series`` gains a run with the
series of the changed shows; ``show_results`` gains a run with one row for every
show, where unchanged shows keep the row they had.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.operators import impact as I
from showmetrics.operators import reviews as R
from showmetrics.operators import windows as Wn
from showmetrics.plans.context import Pipeline
from showmetrics.plans.exports import SERIES_COLUMNS
from showmetrics.sources import store
from showmetrics.tables import load

RESULTS = (
    "podcast_id string, export_id bigint, uploaded_at timestamp, n_rows int, slope double, n_missing int, mean_impact double"
)
SETTLING_DAYS = 30


def analyse(p: Pipeline) -> DataFrame:
    """One row of results per show of the pipeline's series."""
    size = p.series.groupBy("podcast_id").agg(F.first("export_id").alias("export_id"), F.count(F.lit(1)).cast("int").alias("n_rows"))
    slope = Wn.trend(p.series).groupBy("podcast_id").agg(F.first("slope").alias("slope"))
    missing = R.list_missing_episodes(p.flags).groupBy("podcast_id").agg(F.count(F.lit(1)).cast("int").alias("n_missing"))
    rows = p.materialize(I.design_rows(p.attached))
    impact = I.summarize_impact(I.release_impact(rows, p.materialize(I.tune_alpha(rows))), p.series)
    return (
        size.join(p.as_of.withColumnRenamed("as_of", "uploaded_at"), "podcast_id")
        .join(slope, "podcast_id", "left")
        .join(missing, "podcast_id", "left")
        .join(impact.select("podcast_id", "mean_impact"), "podcast_id", "left")
        .select(
            "podcast_id", "export_id", "uploaded_at", "n_rows", "slope", F.coalesce("n_missing", F.lit(0)).alias("n_missing"), "mean_impact"
        )
    )


def take_in(spark: SparkSession, root: str, uploads: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Take in ``uploads`` (rows of the exports table) and return every show's stored results.

    ``known`` holds the results so far.  A show changes if its newest accepted upload
    is newer than its stored one; only changed shows are analysed.  Without such a
    show nothing is written but the uploads' status rows.
    """
    p = Pipeline(spark, root, uploads)
    known = spark.createDataFrame([], RESULTS) if known is None else known
    store.write_status(
        p.spark, p.namespace, "refresh", p.status.select("podcast_id", F.col("status").alias("code"), F.col("mode").alias("detail"), "export_id")
    )
    stored = known.select("podcast_id", F.struct("uploaded_at", "export_id").alias("stored"))
    newest = p.chosen.join(uploads.select("export_id", "uploaded_at"), "export_id").join(stored, "podcast_id", "left")
    newer = F.col("stored").isNull() | (F.struct("uploaded_at", "export_id") > F.col("stored"))
    p.chosen = p.materialize(newest.filter(newer).select("podcast_id", "export_id", "status"))
    if p.chosen.isEmpty():
        return known
    run = store.new_run_id()
    series = store.table_location(p.spark, p.namespace, "refreshed_series")
    store.write_run(p.series, series, run)
    p.series = store.read_run(p.spark, series, run).select(*SERIES_COLUMNS)
    kept = known.join(p.chosen.select("podcast_id"), "podcast_id", "left_anti")
    results = store.table_location(p.spark, p.namespace, "show_results")
    store.write_run(kept.unionByName(analyse(p)), results, run)
    return store.read_run(p.spark, results, run)


def refresh_shows(spark: SparkSession, root: str, since: _dt.datetime | None = None) -> DataFrame:
    """Every show's current results, with the uploads after ``since`` taken in on top of the earlier ones.

    By default the last 30 days of uploads are the new ones.
    """
    exports = load(spark, root, "exports")
    if since is None:
        since = exports.agg(F.max("uploaded_at") - F.make_dt_interval(F.lit(SETTLING_DAYS))).first()[0]
    is_new = F.col("uploaded_at") > F.lit(since).cast("timestamp")
    results = take_in(spark, root, exports.filter(~is_new))
    results = take_in(spark, root, exports.filter(is_new), results)
    return results.select("podcast_id", "export_id", is_new.alias("refreshed"), "n_rows", "slope", "n_missing", "mean_impact")
