"""Results do not depend on input order or partitioning, nor on other shows."""

import os

from pyspark.sql import functions as F

from showmetrics.operators import series as S
from showmetrics.operators import windows as Wn
from showmetrics.sources import exports as X


def _series(exports, lines):
    clean = S.clean_series(X.parse_exports(exports, lines))
    status = S.validate_exports(exports, X.canonicalize_headers(lines), S.series_cadence(clean), S.span_days(clean))
    chosen = S.newest_accepted(status, exports)
    days = S.collapse_to_day(clean).join(chosen.filter("status = 'resampled'").select("export_id"), "export_id", "left_semi")
    return Wn.detect_spikes(S.series_rows(chosen, clean, S.resample_daily(days)))


def _rows(df):
    return sorted(tuple(r) for r in df.select("podcast_id", "row_pos", "ts", "downloads", "z", "is_spike").collect())


def test_series_independent_of_partitioning_and_other_shows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    exports = spark.read.parquet(os.path.join(folder, "exports.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "export_lines.parquet"))
    base = _rows(_series(exports, lines))
    shuffled = lines.repartition(7).orderBy(F.rand(3))
    assert _rows(_series(exports.repartition(3), shuffled)) == base
    one = exports.select("podcast_id").orderBy("podcast_id").first()["podcast_id"]
    alone = _rows(_series(exports.filter(F.col("podcast_id") == one), lines.filter(F.col("podcast_id") == one)))
    assert alone == [r for r in base if r[0] == one]
