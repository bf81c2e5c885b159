"""Row-based window features of each show's series.

The series has one row per ``(podcast_id, row_pos)``; every offset counts rows,
not days.  All windows share the partitioning ``podcast_id`` and the order
``row_pos``, so Spark sorts each show once and evaluates the frames together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def by_show() -> Window:
    return Window.partitionBy("podcast_id")


def in_order() -> Window:
    return by_show().orderBy("row_pos")


def frame(a: int, b: int) -> Window:
    return in_order().rowsBetween(a, b)


def rolling_average(series: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the last ``days`` rows, full windows only."""
    if not isinstance(days, int) or days < 1:
        raise ValueError("days must be a positive integer")
    return (
        series.withColumn("rolling_avg", F.avg("downloads").over(frame(1 - days, 0)))
        .filter(F.col("row_pos") >= days)
        .select("podcast_id", "row_pos", "day", "rolling_avg")
    )


def trend(series: DataFrame, days: int = 7) -> DataFrame:
    """Least-squares line through each show's rolling average.

    x is the number of days since the show's first retained row.  Shows with
    fewer than two retained rows have no rows.
    """
    avg = rolling_average(series, days)
    x = F.datediff("day", F.min("day").over(by_show())).cast("int")
    out = (
        avg.withColumn("x", x)
        .withColumn("n_kept", F.count(F.lit(1)).over(by_show()))
        .withColumn("slope", F.regr_slope("rolling_avg", "x").over(by_show()))
        .withColumn("intercept", F.regr_intercept("rolling_avg", "x").over(by_show()))
        .filter(F.col("n_kept") >= 2)
        .withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("x"))
    )
    return out.select("podcast_id", "row_pos", "day", "x", "rolling_avg", "fitted", "slope", "intercept")


def too_short_for_trend(series: DataFrame, days: int = 7) -> DataFrame:
    """Status rows for shows whose series cannot give two full windows."""
    n = series.groupBy("podcast_id").agg(F.count(F.lit(1)).alias("n"))
    return n.filter(F.col("n") < days + 1).select(
        "podcast_id",
        F.lit("trend").alias("stage"),
        F.when(F.col("n") < days, F.lit("too_short_for_window")).otherwise(F.lit("too_few_points")).alias("code"),
        F.format_string("%d rows for a %d-row window", F.col("n"), F.lit(days)).alias("detail"),
    )


def rolling_stats(series: DataFrame, window: int = 7) -> DataFrame:
    """Trailing mean and sample deviation over the last ``window`` rows, current included."""
    f = frame(1 - window, 0)
    return series.withColumn("rolling_mean", F.avg("downloads").over(f)).withColumn(
        "rolling_std", F.stddev_samp("downloads").over(f)
    )


def spike_z(warmup: int = 7) -> Column:
    z = F.try_divide(F.col("downloads") - F.col("rolling_mean"), F.col("rolling_std"))
    return F.when((F.col("row_pos") > warmup) & (F.col("rolling_std") != 0), z)


def detect_spikes(
    series: DataFrame, window: int = 7, warmup: int = 7, spike_z_limit: float = 2.0, anomaly_z: float = 3.0
) -> DataFrame:
    """z-score against the trailing window; spikes above 2, anomalies above 3.

    The window includes the current row, so with the defaults z never exceeds
    6/sqrt(7) and no row is anomalous.  Dips are never flagged.
    """
    r = rolling_stats(series, window)
    r = r.withColumn("z", spike_z(warmup))
    return r.withColumn("is_spike", F.coalesce(F.col("z") > spike_z_limit, F.lit(False))).withColumn(
        "is_anomalous", F.coalesce(F.col("z") > anomaly_z, F.lit(False))
    )


def spike_features(spikes: DataFrame) -> DataFrame:
    """Height, days since the first spike and change from the previous spike."""
    s = spikes.filter("is_spike")
    first_day = F.min_by("day", "row_pos").over(by_show())
    return s.select(
        "podcast_id",
        "row_pos",
        "day",
        "downloads",
        (F.col("downloads") - F.col("rolling_mean")).alias("spike_height"),
        F.datediff("day", first_day).cast("int").alias("spike_timing"),
        (F.col("downloads") - F.lag("downloads", 1, 0.0).over(in_order())).alias("tail_decay"),
    )


def seasonality(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Weekday (Monday 0), month and their sine and cosine encodings."""
    d = F.col(day_col)
    two_pi = 2 * math.pi
    return (
        df.withColumn("day_of_week", F.weekday(d).cast("int"))
        .withColumn("month", F.month(d).cast("int"))
        .withColumn("day_of_week_sin", F.sin(two_pi * F.col("day_of_week") / 7))
        .withColumn("day_of_week_cos", F.cos(two_pi * F.col("day_of_week") / 7))
        .withColumn("month_sin", F.sin(two_pi * F.col("month") / 12))
        .withColumn("month_cos", F.cos(two_pi * F.col("month") / 12))
    )


def calendar_features(df: DataFrame, day_col: str = "day", harmonics: int = 2) -> DataFrame:
    """Weekend indicator and yearly Fourier terms of the day of the year."""
    d = F.col(day_col)
    out = df.withColumn("is_weekend", (F.weekday(d) >= 5).cast("int"))
    doy = F.dayofyear(d)
    for k in range(1, harmonics + 1):
        angle = 2 * math.pi * k * doy / 365.25
        out = out.withColumn(f"fourier_sin_{k}", F.sin(angle)).withColumn(f"fourier_cos_{k}", F.cos(angle))
    return out


def lag_allowed(k: int) -> Column:
    """A lag of k rows exists for a show only if k <= max(1, n - 2)."""
    # Counted in the order of the lags, so that both are read in one pass over the show.
    n = F.count(F.lit(1)).over(frame(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.lit(k) <= F.greatest(F.lit(1), n - 2)


def target_lags(df: DataFrame, y: str = "downloads", lags: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    return df.withColumns({f"lag_{k}": F.when(lag_allowed(k), F.lag(y, k).over(in_order())) for k in lags})


def target_changes(df: DataFrame, y: str = "downloads") -> DataFrame:
    prev = F.lag(y, 1).over(in_order())
    return df.withColumn("diff_1", F.col(y) - prev).withColumn(
        "pct_change_1", F.when(prev != 0, F.try_divide(F.col(y) - prev, prev))
    )


def rolling_order_stats(df: DataFrame, y: str = "downloads", window: int = 7, shift: int = 0) -> DataFrame:
    """Min, max and exact median of the up to ``window`` preceding rows.

    ``shift`` moves the frame further back (the regression design shifts these
    one more row).
    """
    f = frame(-window - shift, -1 - shift)
    return df.withColumns(
        {
            f"rolling_min_{window}": F.min(y).over(f),
            f"rolling_max_{window}": F.max(y).over(f),
            f"rolling_median_{window}": F.percentile(F.col(y), F.lit(0.5)).over(f),
        }
    )


def expanding_mean(df: DataFrame, y: str = "downloads") -> DataFrame:
    return df.withColumn("expanding_mean", F.avg(y).over(in_order().rowsBetween(Window.unboundedPreceding, -1)))


def release_lags(df: DataFrame, e: str = "episodes_released", lags: tuple[int, ...] = (1, 2, 3, 7), window: int = 7) -> DataFrame:
    """Lagged release counts (0 before the first row) and the preceding-window sum."""
    found = {f"released_lag_{k}": F.when(lag_allowed(k), F.lag(e, k, 0).over(in_order())).cast("int") for k in lags}
    found[f"released_rolling_{window}"] = F.coalesce(F.sum(e).over(frame(-window, -1)), F.lit(0)).cast("int")
    return df.withColumns(found)


def release_interactions(df: DataFrame, e: str = "episodes_released") -> DataFrame:
    """Today's release count times its lags, rolling sum, weekend and weekday terms."""
    pairs = {
        "e_x_lag_1": "released_lag_1",
        "e_x_lag_2": "released_lag_2",
        "e_x_lag_3": "released_lag_3",
        "e_x_lag_7": "released_lag_7",
        "e_x_rolling_7": "released_rolling_7",
        "e_x_weekend": "is_weekend",
        "e_x_dow_sin": "day_of_week_sin",
        "e_x_dow_cos": "day_of_week_cos",
    }
    return df.withColumns({k: (F.col(e) * F.col(v)).cast("double") for k, v in pairs.items()})


def release_lag_matrix(df: DataFrame, e: str = "episodes_released", max_days: int = 7) -> DataFrame:
    """Release counts at lags 0..max_days rows, 0 where the row does not exist."""
    return df.withColumns(
        {f"released_today_{k}": F.lag(e, k, 0).over(in_order()).cast("int") for k in range(max_days + 1)}
    )


def cv_folds(df: DataFrame) -> DataFrame:
    """Contiguous folds: below 4 rows 2 folds by neg_mae, else min(5, n div 2) by r2.

    Each fold has n div k rows and the first n mod k folds one more.
    """
    n = F.count(F.lit(1)).over(by_show())
    k = F.when(n < 4, F.lit(2)).otherwise(F.least(F.lit(5), F.floor(n / 2).cast("int")))
    out = df.withColumn("_n", n).withColumn("n_folds", k.cast("int"))
    q = F.floor(F.col("_n") / F.col("n_folds"))
    r = F.col("_n") % F.col("n_folds")
    i = F.col("row_pos") - 1
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor(F.try_divide(i - big, q)))
    return (
        out.withColumn("fold", F.coalesce(fold, F.lit(0)).cast("int"))
        .withColumn("scoring", F.when(F.col("_n") < 4, F.lit("neg_mae")).otherwise(F.lit("r2")))
        .drop("_n")
    )


def chronological_split(df: DataFrame) -> DataFrame:
    """Regression tests on the last max(2, round(0.2n)) rows (at most n-1); impact trains on floor(0.8n)."""
    n = F.count(F.lit(1)).over(by_show())
    out = df.withColumn("_n", n)
    t = F.least(F.greatest(F.lit(2), F.round(F.col("_n") * 0.2)), F.col("_n") - 1)
    return (
        out.withColumn(
            "regression_part", F.when(F.col("row_pos") > F.col("_n") - t, F.lit("test")).otherwise(F.lit("train"))
        )
        .withColumn(
            "impact_part",
            F.when(F.col("row_pos") <= F.floor(F.col("_n") * 0.8), F.lit("train")).otherwise(F.lit("test")),
        )
        .drop("_n")
    )
