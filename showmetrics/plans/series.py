"""Jobs over each show's stored series: trend, spikes, features, folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showmetrics.operators import windows as Wn
from showmetrics.plans.context import Pipeline
from showmetrics.sources import store

TREND_DAYS = 7


def rolling_average(spark: SparkSession, root: str, days: int = TREND_DAYS) -> DataFrame:
    """Mean downloads over each full window of the last ``days`` rows."""
    return Wn.rolling_average(Pipeline.of(spark, root).series, days)


def download_trend(spark: SparkSession, root: str, days: int = TREND_DAYS) -> DataFrame:
    """Least-squares trend through each show's rolling average; short shows get a status row."""
    p = Pipeline.of(spark, root)
    store.write_status(p.spark, p.namespace, "trend", Wn.too_short_for_trend(p.series, days))
    return Wn.trend(p.series, days)


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7-row mean and sample deviation, current row included."""
    s = Wn.rolling_stats(Pipeline.of(spark, root).series)
    return s.select("podcast_id", "row_pos", "downloads", "rolling_mean", "rolling_std")


def detect_spikes(spark: SparkSession, root: str) -> DataFrame:
    """z-score spikes and anomalies against the trailing window."""
    s = Wn.detect_spikes(Pipeline.of(spark, root).series)
    return s.select("podcast_id", "row_pos", "z", "is_spike", "is_anomalous")


def spike_features(spark: SparkSession, root: str) -> DataFrame:
    """Height, timing and change from the previous spike, per spike."""
    s = Wn.spike_features(Wn.detect_spikes(Pipeline.of(spark, root).series))
    return s.select("podcast_id", "row_pos", "spike_height", "spike_timing", "tail_decay")


def seasonality_features(spark: SparkSession, root: str) -> DataFrame:
    s = Wn.seasonality(Pipeline.of(spark, root).series)
    return s.select(
        "podcast_id", "row_pos", "day_of_week", "month", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos"
    )


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    s = Wn.calendar_features(Pipeline.of(spark, root).series)
    return s.select(
        "podcast_id", "row_pos", "is_weekend", "fourier_sin_1", "fourier_cos_1", "fourier_sin_2", "fourier_cos_2"
    )


def target_lags(spark: SparkSession, root: str) -> DataFrame:
    s = Wn.target_lags(Pipeline.of(spark, root).series)
    return s.select("podcast_id", "row_pos", "lag_1", "lag_7", "lag_14")


def target_changes(spark: SparkSession, root: str) -> DataFrame:
    s = Wn.target_changes(Pipeline.of(spark, root).series)
    return s.select("podcast_id", "row_pos", "diff_1", "pct_change_1")


def rolling_order_stats(spark: SparkSession, root: str) -> DataFrame:
    s = Wn.rolling_order_stats(Pipeline.of(spark, root).series)
    return s.select("podcast_id", "row_pos", "rolling_min_7", "rolling_max_7", "rolling_median_7")


def expanding_mean(spark: SparkSession, root: str) -> DataFrame:
    s = Wn.expanding_mean(Pipeline.of(spark, root).series)
    return s.select("podcast_id", "row_pos", "expanding_mean")


def cv_folds(spark: SparkSession, root: str) -> DataFrame:
    s = Wn.cv_folds(Pipeline.of(spark, root).series)
    return s.select("podcast_id", "row_pos", "fold", "n_folds", "scoring")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    s = Wn.chronological_split(Pipeline.of(spark, root).series)
    return s.select("podcast_id", "row_pos", "regression_part", "impact_part")


def export_daily_json(spark: SparkSession, root: str) -> DataFrame:
    """The stored series as JSON records with London wall-clock dates, one folder per run."""
    from showmetrics.sources.documents import daily_json_records, write_daily_json

    p = Pipeline.of(spark, root)
    records = daily_json_records(p.series)
    write_daily_json(records, store.table_location(p.spark, p.namespace, "daily_json") + "/" + store.new_run_id())
    return records

