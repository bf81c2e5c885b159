import datetime as dt
import math

from showmetrics.operators import windows as Wn


def series_df(spark, values, start=dt.date(2026, 1, 1), show="s"):
    rows = [(show, i + 1, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "podcast_id string, row_pos int, day date, downloads double")


def test_trend_example(spark):
    out = Wn.trend(series_df(spark, [100, 110, 120, 130]), days=2).orderBy("row_pos").collect()
    assert [r["rolling_avg"] for r in out] == [105.0, 115.0, 125.0]
    assert abs(out[0]["slope"] - 10) < 1e-9 and abs(out[0]["intercept"] - 105) < 1e-9
    assert [r["x"] for r in out] == [0, 1, 2]


def test_spike_z_cannot_pass_anomaly_limit(spark):
    vals = [100] * 7 + [1000] + [100] * 5
    out = {r["row_pos"]: r for r in Wn.detect_spikes(series_df(spark, vals)).collect()}
    assert out[8]["is_spike"] and not out[8]["is_anomalous"]
    assert abs(out[8]["z"] - 6 / math.sqrt(7)) < 1e-9
    assert not any(r["is_spike"] for p, r in out.items() if p < 8)
    wide = {r["row_pos"]: r for r in Wn.detect_spikes(series_df(spark, [100] * 11 + [1000]), window=11).collect()}
    assert wide[12]["is_anomalous"]


def test_lag_rules_and_folds(spark):
    s = series_df(spark, range(1, 9))
    lags = {r["row_pos"]: r for r in Wn.target_lags(s).collect()}
    assert lags[8]["lag_1"] == 7.0 and lags[8]["lag_7"] is None and lags[8]["lag_14"] is None
    folds = Wn.cv_folds(series_df(spark, range(31))).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in folds] == [7, 6, 6, 6, 6]
    split = {r["row_pos"]: r for r in Wn.chronological_split(series_df(spark, range(8))).collect()}
    assert [split[i]["regression_part"] for i in range(1, 9)].count("test") == 2
    assert [split[i]["impact_part"] for i in range(1, 9)].count("train") == 6


def test_rolling_order_stats_and_expanding_mean(spark):
    s = series_df(spark, [5, 1, 4, 2, 8, 7, 3, 6, 9])
    out = {r["row_pos"]: r for r in Wn.expanding_mean(Wn.rolling_order_stats(s)).collect()}
    assert out[1]["rolling_median_7"] is None and out[1]["expanding_mean"] is None
    assert out[9]["rolling_min_7"] == 1.0 and out[9]["rolling_max_7"] == 8.0
    assert out[9]["rolling_median_7"] == 4.0
    assert out[3]["rolling_median_7"] == 3.0
