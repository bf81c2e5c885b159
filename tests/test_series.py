import datetime as dt

from showmetrics.operators import series as S
from showmetrics.sources import exports as X

from test_exports import exports_df, lines_df


def _pipeline(spark, files, modes):
    ex = exports_df(spark, list(files))
    from pyspark.sql import functions as F

    ex = ex.withColumn("mode", F.create_map(*[x for k, v in modes.items() for x in (F.lit(k), F.lit(v))])[F.col("export_id")]) if modes else ex
    lines = lines_df(spark, files)
    clean = S.clean_series(X.parse_exports(ex, lines))
    status = S.validate_exports(ex, X.canonicalize_headers(lines), S.series_cadence(clean), S.span_days(clean))
    return ex, clean, status


def test_resample_interpolates_levels(spark):
    monthly = [f"2024-{m:02d}-01,{150 + m - 1}" for m in range(1, 13)]
    files = {1: ["date,downloads"] + monthly}
    _, clean, _ = _pipeline(spark, files, {})
    out = S.resample_daily(S.collapse_to_day(clean))
    got = {r["ts"]: r["downloads"] for r in out.collect()}
    assert abs(got[dt.datetime(2024, 1, 16)] - (150 + 15 / 31)) < 1e-9
    assert got[dt.datetime(2024, 2, 1)] == 151


def test_clean_series_numbering_and_duplicates(spark):
    files = {1: ["date,downloads", "2026-01-02,5", "2026-01-01,7", "2026-01-01,3", "Total,15", "2026-01-02,5"]}
    _, clean, _ = _pipeline(spark, files, {})
    rows = sorted((r["row_pos"], r["line_no"], r["downloads"]) for r in clean.collect())
    assert rows == [(1, 3, 3.0), (2, 2, 7.0), (3, 1, 5.0), (4, 5, 5.0)]


def test_resampling_reads_no_frame_anew_for_every_row(spark, capsys):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "a", day + dt.timedelta(days=d), float(d), {"Note": note, "Tag": None}) for d, note in ((0, None), (2, "x"), (4, None))]
    days = spark.createDataFrame(rows, "export_id bigint, podcast_id string, ts timestamp, downloads double, extras map<string,string>")
    out = S.resample_daily(days)
    found = [(r["downloads"], r["extras"]) for r in out.orderBy("ts").collect()]
    assert found == [(float(d), {"Note": "x", "Tag": None}) for d in range(5)]
    out.explain()
    assert "currentrow$(), unboundedfollowing$()" not in capsys.readouterr().out
