"""Jobs that fit per-show models: release impact and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showmetrics.operators import impact as I
from showmetrics.operators import windows as Wn
from showmetrics.plans.context import Pipeline
from showmetrics.plans.stored import SHOW_INPUTS, kept
from showmetrics.sources import store


def _rows(p: Pipeline) -> DataFrame:
    return p.memo("impact_rows", lambda: p.materialize(I.design_rows(p.attached)))


def _tuned(p: Pipeline) -> DataFrame:
    return p.memo("impact_tuned", lambda: p.materialize(I.tune_alpha(_rows(p))))


def _impact(p: Pipeline) -> DataFrame:
    return p.memo("impact", lambda: kept(p, "release_impact", SHOW_INPUTS, lambda: I.release_impact(_rows(p), _tuned(p))))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-show means and population scales of the release-lag features."""
    p = Pipeline.of(spark, root)
    return I.standardize_features(Wn.release_lag_matrix(p.attached))


def fit_ridge(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Ridge of downloads on standardised release lags, all rows, fixed penalty."""
    return I.fit_ridge(_rows(Pipeline.of(spark, root)), alpha)


def tune_alpha(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated ridge penalty per show for the release-impact model."""
    return _tuned(Pipeline.of(spark, root)).drop("w", "b")


def release_impact(spark: SparkSession, root: str) -> DataFrame:
    """Effect of a release at each lag 0..7 per show; short or flat shows get a status row."""
    p = Pipeline.of(spark, root)
    rows = _rows(p)
    store.write_status(p.spark, p.namespace, "impact", I.too_few_rows_status(rows, 3, "impact"))
    return _impact(p)


def summarize_impact(spark: SparkSession, root: str) -> DataFrame:
    """Number of lags, mean effect and per-lag list per show with a stored series."""
    p = Pipeline.of(spark, root)
    return I.summarize_impact(_impact(p), p.series)

