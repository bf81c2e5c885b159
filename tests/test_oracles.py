"""Queries compared with DuckDB SQL stating the same results over the sample tables."""

import math
import os

import duckdb
import pytest

from showmetrics.plans import catalog, episodes, logs, series
from showmetrics.plans import series_sql as SQ


def run_sql(folder, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def norm(rows, cols):
    """Rows as tuples, sorted by their non-float values (floats compared with a tolerance)."""
    out = []
    for r in rows:
        vals = []
        for c in cols:
            v = r[c]
            if getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            if isinstance(v, list):
                v = tuple(v)
            if isinstance(v, float) and math.isnan(v):
                v = None
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple("" if (x is None or isinstance(x, float)) else str(x) for x in t))


def same(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize(
    "job,sql,tables,cols",
    [
        (logs.error_rate_alerts, logs.ERROR_RATE_ALERTS_SQL, ["app_logs"], ["window_start", "window_end", "total", "errors", "error_rate"]),
        (logs.retry_spike_alerts, logs.RETRY_SPIKE_ALERTS_SQL, ["app_logs"], ["window_start", "window_end", "operation", "retries"]),
        (catalog.list_shows, catalog.LIST_SHOWS_SQL, ["podcasts"], ["podcast_id", "title", "rss_url", "position"]),
        (catalog.delete_shows, catalog.DELETE_SHOWS_SQL, ["podcasts", "catalog_requests"], ["request_id", "podcast_id", "outcome"]),
        (catalog.find_shows, catalog.FIND_SHOWS_SQL, ["podcasts", "catalog_requests"], ["request_id", "found_id", "title", "rss_url"]),
        (
            catalog.register_shows,
            catalog.REGISTER_SHOWS_SQL,
            ["podcasts", "catalog_requests"],
            ["request_id", "podcast_id", "title_key", "url_key", "outcome"],
        ),
        (series.rolling_average, SQ.ROLLING_AVERAGE_SQL, ["exports", "export_lines"], ["podcast_id", "row_pos", "day", "rolling_avg"]),
        (
            series.download_trend,
            SQ.DOWNLOAD_TREND_SQL,
            ["exports", "export_lines"],
            ["podcast_id", "row_pos", "day", "x", "rolling_avg", "fitted", "slope", "intercept"],
        ),
        (
            series.rolling_stats,
            SQ.ROLLING_STATS_SQL,
            ["exports", "export_lines"],
            ["podcast_id", "row_pos", "downloads", "rolling_mean", "rolling_std"],
        ),
        (series.detect_spikes, SQ.DETECT_SPIKES_SQL, ["exports", "export_lines"], ["podcast_id", "row_pos", "z", "is_spike", "is_anomalous"]),
        (series.target_lags, SQ.TARGET_LAGS_SQL, ["exports", "export_lines"], ["podcast_id", "row_pos", "lag_1", "lag_7", "lag_14"]),
        (series.expanding_mean, SQ.EXPANDING_MEAN_SQL, ["exports", "export_lines"], ["podcast_id", "row_pos", "expanding_mean"]),
        (
            series.rolling_order_stats,
            SQ.ROLLING_ORDER_STATS_SQL,
            ["exports", "export_lines"],
            ["podcast_id", "row_pos", "rolling_min_7", "rolling_max_7", "rolling_median_7"],
        ),
        (
            series.seasonality_features,
            SQ.SEASONALITY_FEATURES_SQL,
            ["exports", "export_lines"],
            ["podcast_id", "row_pos", "day_of_week", "month", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos"],
        ),
        (
            series.calendar_features,
            SQ.CALENDAR_FEATURES_SQL,
            ["exports", "export_lines"],
            ["podcast_id", "row_pos", "is_weekend", "fourier_sin_1", "fourier_cos_1", "fourier_sin_2", "fourier_cos_2"],
        ),
        (
            series.chronological_split,
            SQ.CHRONOLOGICAL_SPLIT_SQL,
            ["exports", "export_lines"],
            ["podcast_id", "row_pos", "regression_part", "impact_part"],
        ),
        (series.target_changes, SQ.TARGET_CHANGES_SQL, ["exports", "export_lines"], ["podcast_id", "row_pos", "diff_1", "pct_change_1"]),
        (series.cv_folds, SQ.CV_FOLDS_SQL, ["exports", "export_lines"], ["podcast_id", "row_pos", "fold", "n_folds", "scoring"]),
        (episodes.snapshot_episodes, episodes.SNAPSHOT_EPISODES_SQL, ["episode_snapshots"], ["podcast_id", "day", "title", "feed_pos"]),
    ],
)
def test_matches_sql(spark, data_dir, job, sql, tables, cols):
    folder = os.path.join(data_dir, "sf0.01")
    got = norm([r.asDict() for r in job(spark, folder).collect()], cols)
    want = norm(run_sql(folder, sql, tables), cols)
    assert got and same(got, want)
