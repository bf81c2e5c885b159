"""Release impact: a distributed-lag ridge model of downloads per show.

Design rows carry the standardised release counts at lags 0..7 as one array
``x``; y is downloads centred on the show's mean (ridge weights and R2 do not
change under that shift, and the sums stay well conditioned).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showmetrics.operators import ridge
from showmetrics.operators import windows as Wn

MAX_LAG = 7
FEATURES = [f"released_today_{k}" for k in range(MAX_LAG + 1)]
D = len(FEATURES)


def standardize_features(matrix: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per show and feature: mean, population scale (1 when 0) and a constant flag."""
    long = matrix.select(
        "podcast_id",
        F.explode(F.arrays_zip(F.array(*[F.lit(f) for f in features]).alias("feature"), F.array(*[F.col(f).cast("double") for f in features]).alias("value"))).alias("kv"),
    ).select("podcast_id", F.col("kv.feature").alias("feature"), F.col("kv.value").alias("value"))
    stats = long.groupBy("podcast_id", "feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
    return stats.select(
        "podcast_id",
        "feature",
        "mean",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
        (F.col("std") == 0).alias("constant"),
    )


def design_rows(attached: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, scaling): rows have podcast_id, row_pos, downloads, x, y, n; scaling is per show.

    Scaling uses window aggregates over the show, so the series is sorted by
    show once for the lags and the statistics together.
    """
    m = Wn.release_lag_matrix(attached)
    show = Window.partitionBy("podcast_id")
    for f in FEATURES:
        m = m.withColumn(f"_m_{f}", F.avg(F.col(f).cast("double")).over(show)).withColumn(
            f"_s_{f}", F.stddev_pop(F.col(f).cast("double")).over(show)
        )
    x = F.array(
        *[
            F.try_divide(F.col(f) - F.col(f"_m_{f}"), F.when(F.col(f"_s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{f}")))
            for f in FEATURES
        ]
    )
    varying = F.array(*[F.col(f"_s_{f}") != 0 for f in FEATURES])
    rows = (
        m.withColumn("x", x)
        .withColumn("varying", varying)
        .withColumn("mean_y", F.avg("downloads").over(show))
        .withColumn("y", F.col("downloads") - F.col("mean_y"))
        .withColumn("n", F.count(F.lit(1)).over(show))
    )
    return rows.select("podcast_id", "row_pos", "downloads", "x", "y", "mean_y", "n", "varying")


def eligible(rows: DataFrame, min_rows: int) -> DataFrame:
    return rows.filter((F.col("n") >= min_rows) & F.exists("varying", lambda v: v))


def too_few_rows_status(rows: DataFrame, min_rows: int, stage: str) -> DataFrame:
    per_show = rows.groupBy("podcast_id").agg(
        F.first("n").alias("n"), F.first(F.exists("varying", lambda v: v)).alias("any_varying")
    )
    bad = per_show.filter((F.col("n") < min_rows) | ~F.col("any_varying"))
    return bad.select(
        "podcast_id",
        F.lit(stage).alias("stage"),
        F.when(F.col("n") < min_rows, F.lit("too_few_rows")).otherwise(F.lit("no_varying_release_column")).alias("code"),
        F.format_string("%d rows", F.col("n")).alias("detail"),
    )


def _explode_weights(models: DataFrame, extra: list[str]) -> DataFrame:
    """One row per show and varying feature with its lag and weight."""
    return models.select(
        "podcast_id",
        *extra,
        F.posexplode(F.arrays_zip(F.col("w").alias("w"), F.col("varying").alias("v"))).alias("lag", "wv"),
    ).filter(F.col("wv.v")).select("podcast_id", *extra, F.col("lag").cast("int").alias("lag"), F.col("wv.w").alias("coefficient"))


def fit_ridge(rows: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Ridge on all rows of each show with at least 2 rows and a varying column."""
    ok = eligible(rows, 2)
    shows = ok.groupBy("podcast_id").agg(F.first("varying").alias("varying"), F.first("mean_y").alias("mean_y"))
    models = ridge.fit_models(ok, alpha).join(shows, "podcast_id")
    out = _explode_weights(models.withColumn("intercept", F.col("b") + F.col("mean_y")), ["intercept", "n_fit"])
    return out.select(
        "podcast_id",
        F.element_at(F.array(*[F.lit(f) for f in FEATURES]), F.col("lag") + 1).alias("feature"),
        "coefficient",
        "intercept",
        F.col("n_fit").cast("int").alias("n_rows"),
    )


def tune_alpha(rows: DataFrame) -> DataFrame:
    """Best of the 20 log-spaced penalties by mean fold score, per show with at least 3 rows.

    Also the weights ``w`` and intercept ``b`` of the fit on all rows with that penalty.
    """
    return ridge.tune_alpha(Wn.cv_folds(eligible(rows, 3)))


def release_impact(rows: DataFrame, tuned: DataFrame) -> DataFrame:
    """Per show and varying lag: coefficient, penalty and hold-out R2.

    Fit on all rows with the tuned penalty, drop rows whose residual is beyond
    3 sample deviations (unless the deviation is 0 or null, or fewer than 3 rows
    would stay), train on the first 80% of what remains and score the rest.
    """
    scored = ridge.predict(eligible(rows, 3), tuned).withColumn("r", F.col("y") - F.col("pred"))
    show = Window.partitionBy("podcast_id")
    r_mean = F.avg("r").over(show)
    r_std = F.stddev_samp("r").over(show)
    scored = scored.withColumn("_far", F.abs(F.col("r") - r_mean) > 3 * r_std).withColumn(
        "_std", r_std
    )
    scored = scored.withColumn(
        "_kept_n", F.sum(F.when(F.col("_far"), 0).otherwise(1)).over(show)
    )
    keep_all = F.col("_std").isNull() | (F.col("_std") == 0) | (F.col("_kept_n") < 3)
    kept = scored.filter(keep_all | ~F.coalesce(F.col("_far"), F.lit(False)))
    kept = kept.drop("w", "b", "pred", "r", "_far", "_std", "_kept_n")
    order = show.orderBy("row_pos")
    kept = kept.withColumn("_i", F.row_number().over(order)).withColumn("_m", F.count(F.lit(1)).over(show))
    kept = kept.withColumn("_train", F.col("_i") <= F.floor(F.col("_m") * 0.8))
    alphas = tuned.select("podcast_id", "best_alpha")
    shows = kept.groupBy("podcast_id").agg(F.first("varying").alias("varying"))
    model = ridge.fit_models(kept.filter("_train").join(alphas, "podcast_id"), "best_alpha").join(shows, "podcast_id")
    test = ridge.predict(kept.filter(~F.col("_train")), model)
    r2 = test.withColumn("_tm", F.avg("y").over(show)).groupBy("podcast_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col("y") - F.col("pred")) ** 2).alias("sse"),
        F.sum((F.col("y") - F.col("_tm")) ** 2).alias("sst"),
    )
    r2 = r2.select(
        "podcast_id",
        F.when(
            F.col("n_test") >= 2,
            F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
                1 - F.col("sse") / F.col("sst")
            ),
        ).alias("r2"),
    )
    weights = _explode_weights(model.join(alphas, "podcast_id"), ["best_alpha"])
    return weights.join(r2, "podcast_id", "left").select(
        "podcast_id",
        F.col("lag").alias("day_offset"),
        "coefficient",
        F.col("best_alpha").alias("alpha"),
        "r2",
    )


def summarize_impact(impact: DataFrame, shows: DataFrame) -> DataFrame:
    """Per show: number of lags, mean coefficient and coefficients in lag order."""
    agg = impact.groupBy("podcast_id").agg(
        F.count(F.lit(1)).cast("int").alias("days_of_impact"),
        F.avg("coefficient").alias("mean_impact"),
        F.transform(F.array_sort(F.collect_list(F.struct("day_offset", "coefficient"))), lambda s: s["coefficient"]).alias(
            "impacts"
        ),
    )
    return shows.select("podcast_id").distinct().join(agg, "podcast_id", "left").select(
        "podcast_id",
        F.coalesce("days_of_impact", F.lit(0)).alias("days_of_impact"),
        F.coalesce("mean_impact", F.lit(0.0)).alias("mean_impact"),
        F.coalesce("impacts", F.array().cast("array<double>")).alias("impacts"),
    )
