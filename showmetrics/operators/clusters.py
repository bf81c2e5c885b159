"""Per-show k-means of spikes and of episode titles, k chosen at the knee.

Points are grouped by show and clustered in grouped pandas tasks; everything
around them (features, scaling, joins, one-hot columns, profiles) is native
Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showmetrics.operators import kernels

MAX_K = 10
SPIKE_FEATURES = ("spike_height", "spike_timing", "tail_decay")
SWEEP_SCHEMA = "podcast_id string, k int, point string, label int, inertia double"


def spike_points(features: DataFrame) -> DataFrame:
    """Spike features z-scored per show (population deviation; constant columns scale 1)."""
    show = Window.partitionBy("podcast_id")
    cols = []
    for f in SPIKE_FEATURES:
        v = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        sd = F.stddev_pop(v).over(show)
        cols.append((v - F.avg(v).over(show)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd))
    return features.select(
        "podcast_id", F.format_string("%010d", F.col("row_pos")).alias("point"), F.array(*cols).alias("vec")
    )


def title_points(tfidf: DataFrame) -> DataFrame:
    """Each distinct title as a sparse vector: parallel arrays of terms and weights."""
    return tfidf.groupBy("podcast_id", F.col("title").alias("point")).agg(
        F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")
    )


def _sweep(pdf: pd.DataFrame, max_k: int, sparse: bool) -> tuple[np.ndarray, list[np.ndarray], list[float]]:
    """One show's points in order, and their labels and inertia for every k from 1."""
    pdf = pdf.sort_values("point")
    if sparse:
        vocab = sorted({t for ts in pdf["terms"] for t in ts})
        index = {t: i for i, t in enumerate(vocab)}
        rows = [([index[t] for t in ts], list(ws)) for ts, ws in zip(pdf["terms"], pdf["weights"])]
        X = kernels.Points.sparse(rows, len(vocab))
    else:
        X = kernels.Points(dense=np.stack([np.asarray(v, float) for v in pdf["vec"]]))
    labels, inertia = zip(*(kernels.kmeans(X, k) for k in range(1, min(max_k, X.n) + 1)))
    return pdf["point"].to_numpy(), list(labels), list(inertia)


def kmeans_sweep(points: DataFrame, max_k: int = MAX_K, sparse: bool = False) -> DataFrame:
    """Labels and inertia for every k from 1 to min(max_k, points) per show."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        point, labels, inertia = _sweep(pdf, max_k, sparse)
        ks, n = len(labels), len(point)
        return pd.DataFrame(
            {
                "podcast_id": pdf["podcast_id"].iloc[0],
                "k": np.repeat(np.arange(1, ks + 1), n),
                "point": np.tile(point, ks),
                "label": np.concatenate(labels),
                "inertia": np.repeat(inertia, n),
            }
        )

    return points.groupBy("podcast_id").applyInPandas(run, SWEEP_SCHEMA)


def elbow_k(sweep: DataFrame, max_k: int = MAX_K) -> DataFrame:
    """The knee of each show's inertia curve."""
    curve = sweep.select("podcast_id", "k", "inertia").distinct()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("k")
        k = kernels.knee(pdf["k"].tolist(), pdf["inertia"].tolist(), min(max_k, int(pdf["k"].max())))
        return pd.DataFrame({"podcast_id": [pdf["podcast_id"].iloc[0]], "k": [k]})

    return curve.groupBy("podcast_id").applyInPandas(run, "podcast_id string, k int")


def labels_at_knee(points: DataFrame, max_k: int = MAX_K, sparse: bool = False) -> DataFrame:
    """Each point's cluster for the k at the knee; a show's sweep and choice are one task."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        point, labels, inertia = _sweep(pdf, max_k, sparse)
        ks = len(labels)
        k = kernels.knee(list(range(1, ks + 1)), inertia, ks)
        show = pdf["podcast_id"].iloc[0]
        return pd.DataFrame({"podcast_id": show, "k": k, "point": point, "label": labels[k - 1], "inertia": inertia[k - 1]})

    labels = points.groupBy("podcast_id").applyInPandas(run, SWEEP_SCHEMA)
    return labels.select("podcast_id", "point", F.col("label").alias("cluster"), "k")


def cluster_spikes(features: DataFrame, max_k: int = MAX_K) -> DataFrame:
    """Cluster label of every spike (row_pos) per show."""
    labels = labels_at_knee(spike_points(features), max_k)
    return labels.select(
        "podcast_id", F.col("point").cast("int").alias("row_pos"), F.col("cluster").alias("spike_cluster"), F.col("k").alias("n_clusters")
    )


def attach_spike_clusters(series: DataFrame, clusters: DataFrame, max_k: int = MAX_K) -> DataFrame:
    """Series rows with the spike cluster (null off spikes) and one-hot columns."""
    j = series.join(clusters.select("podcast_id", "row_pos", "spike_cluster"), ["podcast_id", "row_pos"], "left")
    return j.withColumns(
        {f"spike_cluster_{i}": F.coalesce((F.col("spike_cluster") == i).cast("int"), F.lit(0)) for i in range(max_k)}
    )


def profile_spike_clusters(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per spike: its cluster's size, feature means and deviations, and whether it stands out.

    A spike stands out when its height is beyond 2 deviations of its cluster's
    mean either way, its decay is more than 2 deviations above, or its cluster
    has fewer than 3 members.
    """
    j = features.join(clusters.select("podcast_id", "row_pos", "spike_cluster"), ["podcast_id", "row_pos"])
    w = Window.partitionBy("podcast_id", "spike_cluster")
    out = j.withColumn("cluster_size", F.count(F.lit(1)).over(w).cast("int"))
    for f, short in (("spike_height", "height"), ("tail_decay", "decay"), ("spike_timing", "timing")):
        out = out.withColumn(f"{short}_mean", F.avg(f).over(w)).withColumn(f"{short}_std", F.stddev_samp(f).over(w))

    def far(c: str, m: str, s: str, sign: int) -> F.Column:
        return F.coalesce(sign * (F.col(c) - F.col(m)) > 2 * F.col(s), F.lit(False))

    anomalous = (
        far("spike_height", "height_mean", "height_std", 1)
        | far("spike_height", "height_mean", "height_std", -1)
        | far("tail_decay", "decay_mean", "decay_std", 1)
        | (F.col("cluster_size") < 3)
    )
    return out.withColumn("is_anomalous", anomalous).select(
        "podcast_id",
        "row_pos",
        "spike_cluster",
        "cluster_size",
        "height_mean",
        "height_std",
        "decay_mean",
        "decay_std",
        "timing_mean",
        "timing_std",
        "is_anomalous",
    )


def cluster_titles(tfidf: DataFrame, max_k: int = MAX_K) -> DataFrame:
    """Cluster of every distinct title per show on its TF-IDF vector."""
    labels = labels_at_knee(title_points(tfidf), max_k, sparse=True)
    return labels.select("podcast_id", F.col("point").alias("title"), "cluster", F.col("k").alias("n_clusters"))


def attach_title_clusters(attached: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each day's titles as {title, cluster}; unknown and null titles get -1."""
    exploded = attached.select(
        "podcast_id", "row_pos", F.posexplode_outer("episode_titles").alias("i", "title")
    )
    j = exploded.join(clusters.select("podcast_id", "title", "cluster"), ["podcast_id", "title"], "left")
    per_row = j.groupBy("podcast_id", "row_pos").agg(
        F.array_sort(F.collect_list(F.when(F.col("i").isNotNull(), F.struct("i", "title", F.coalesce("cluster", F.lit(-1)).alias("cluster"))))).alias("items")
    )
    per_row = per_row.select(
        "podcast_id",
        "row_pos",
        F.transform("items", lambda s: F.struct(s["title"].alias("title"), s["cluster"].alias("cluster"))).alias(
            "clustered_episode_titles"
        ),
    )
    return attached.join(per_row, ["podcast_id", "row_pos"], "left")
