"""Jobs that cluster each show's spikes and episode titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.operators import clusters as K
from showmetrics.operators import episodes as E
from showmetrics.operators import windows as Wn
from showmetrics.plans.context import Pipeline


def _spike_features(p: Pipeline) -> DataFrame:
    return p.memo("spike_features", lambda: p.materialize(Wn.spike_features(Wn.detect_spikes(p.series))))


def _tfidf(p: Pipeline) -> DataFrame:
    return p.memo("tfidf", lambda: p.materialize(E.title_tfidf(p.episodes)))


def _spike_clusters(p: Pipeline) -> DataFrame:
    return p.memo("spike_clusters", lambda: p.materialize(K.cluster_spikes(_spike_features(p))))


def _title_clusters(p: Pipeline) -> DataFrame:
    return p.memo("title_clusters", lambda: p.materialize(K.cluster_titles(_tfidf(p))))


def _sweeps(p: Pipeline) -> DataFrame:
    return p.memo("sweeps", lambda: _build_sweeps(p))


def _build_sweeps(p: Pipeline) -> DataFrame:
    spikes = K.kmeans_sweep(K.spike_points(_spike_features(p))).withColumn("points", F.lit("spikes"))
    titles = K.kmeans_sweep(K.title_points(_tfidf(p)), sparse=True).withColumn("points", F.lit("titles"))
    return p.materialize(spikes.unionByName(titles))


def kmeans_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Labels and inertia for k = 1..min(10, points), for each show's spikes and titles."""
    return _sweeps(Pipeline.of(spark, root)).select("points", "podcast_id", "k", "point", "label", "inertia")


def elbow_k(spark: SparkSession, root: str) -> DataFrame:
    """The k at the knee of each show's inertia curve, for spikes and for titles."""
    sweeps = _sweeps(Pipeline.of(spark, root))
    out = []
    for kind in ("spikes", "titles"):
        out.append(K.elbow_k(sweeps.filter(F.col("points") == kind)).withColumn("points", F.lit(kind)))
    return out[0].unionByName(out[1]).select("points", "podcast_id", "k")


def cluster_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Cluster label of every spike, k chosen at the knee."""
    return _spike_clusters(Pipeline.of(spark, root))


def attach_spike_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Series rows with their spike cluster and one-hot spike_cluster_<i> columns."""
    p = Pipeline.of(spark, root)
    out = K.attach_spike_clusters(p.series, _spike_clusters(p))
    return out.select("podcast_id", "row_pos", "day", "spike_cluster", *[f"spike_cluster_{i}" for i in range(K.MAX_K)])


def profile_spike_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per spike: its cluster's size and feature statistics, and whether it stands out."""
    p = Pipeline.of(spark, root)
    return K.profile_spike_clusters(_spike_features(p), _spike_clusters(p))


def cluster_titles(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every distinct episode title per show."""
    return _title_clusters(Pipeline.of(spark, root))


def attach_title_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each series row's titles with their cluster (-1 for unknown or null titles)."""
    p = Pipeline.of(spark, root)
    out = K.attach_title_clusters(p.attached, _title_clusters(p))
    return out.select("podcast_id", "row_pos", "day", "episode_titles", "clustered_episode_titles")
