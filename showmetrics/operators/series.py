"""Download series: cleaning, cadence, validation, daily resampling, replacement.

All per-export work is keyed by ``export_id`` and all per-show work by
``podcast_id``; aggregates are partial (map-side) and row order lives only in
window specifications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showmetrics.functions.dates import london_day, utc_day

MIN_ROWS = 14
MAX_MEDIAN_GAP_DAYS = 3.0
MIN_RESAMPLE_DAYS = 4
VALID_MODES = ("strict", "resample_daily")
STATUS_COLUMNS = ("export_id", "podcast_id", "mode", "status", "usable_rows", "accepted")


def clean_series(parsed: DataFrame) -> DataFrame:
    """Rows with both a date and a count, numbered per export in date order.

    Repeated rows and duplicate timestamps stay; ties are broken by downloads
    and then line number so numbering never depends on input order.
    """
    w = Window.partitionBy("export_id").orderBy("ts", "downloads", "line_no")
    return (
        parsed.filter(F.col("ts").isNotNull() & F.col("downloads").isNotNull())
        .withColumn("row_pos", F.row_number().over(w).cast("int"))
        .withColumn("day", london_day(F.col("ts")))
        .withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy("export_id")).cast("int"))
    )


def series_cadence(clean: DataFrame) -> DataFrame:
    """Per export: clean rows, distinct UTC days and the exact median gap."""
    days = clean.groupBy("export_id", "podcast_id", utc_day(F.col("ts")).alias("d")).agg(
        F.count(F.lit(1)).alias("rows_on_day")
    )
    gap = F.datediff("d", F.lag("d").over(Window.partitionBy("export_id").orderBy("d")))
    return (
        days.withColumn("gap", gap)
        .groupBy("export_id", "podcast_id")
        .agg(
            F.sum("rows_on_day").cast("int").alias("n_rows"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
            F.percentile(F.col("gap").cast("double"), F.lit(0.5)).alias("median_gap_days"),
        )
        .withColumn(
            "median_gap_days", F.when(F.col("n_days") >= 2, F.col("median_gap_days").cast("double"))
        )
    )


def validate_exports(exports: DataFrame, headers: DataFrame, cadence: DataFrame, resampled_days: DataFrame) -> DataFrame:
    """Accept, resample or reject every export, with the reason.

    ``resampled_days`` gives, per export, the number of days from its first to
    its last UTC date (the row count after daily resampling).
    """
    mode = F.col("mode")
    cad = cadence.select("export_id", "n_rows", "n_days", "median_gap_days")
    e = (
        exports.select("export_id", "podcast_id", "mode")
        .join(headers.select("export_id", "ok"), "export_id", "left")
        .join(cad, "export_id", "left")
        .join(resampled_days, "export_id", "left")
        .withColumn("n_days0", F.coalesce("n_days", F.lit(0)))
        .withColumn("n_rows0", F.coalesce("n_rows", F.lit(0)))
    )
    effective = F.coalesce(mode, F.lit("strict"))
    irregular = F.coalesce(F.col("median_gap_days") > MAX_MEDIAN_GAP_DAYS, F.lit(False))
    resampling = (effective == "resample_daily") & irregular
    rows = F.when(resampling, F.col("span_days")).otherwise(F.col("n_rows0"))
    status = (
        F.when(~effective.isin(*VALID_MODES), F.lit("bad_mode"))
        .when(~F.coalesce(F.col("ok"), F.lit(False)), F.lit("missing_columns"))
        .when(F.col("n_days0") < 2, F.lit("too_few_days"))
        .when((effective == "strict") & irregular, F.lit("irregular_cadence"))
        .when(resampling & (F.col("n_days0") < MIN_RESAMPLE_DAYS), F.lit("too_few_days"))
        .when(rows < MIN_ROWS, F.lit("too_few_rows"))
        .when(resampling, F.lit("resampled"))
        .otherwise(F.lit("ok"))
    )
    out = e.withColumn("status", status).withColumn("usable_rows", rows.cast("int"))
    out = out.withColumn(
        "usable_rows",
        F.when(~F.col("status").isin("bad_mode", "missing_columns", "too_few_days"), F.col("usable_rows")),
    )
    return out.select(
        "export_id",
        "podcast_id",
        effective.alias("mode"),
        "status",
        "usable_rows",
        F.col("status").isin("ok", "resampled").alias("accepted"),
    )


def _extras_long(df: DataFrame, keys: list[str]) -> DataFrame:
    """Explode an ``extras`` map into (keys..., k_pos, key, value) rows."""
    return df.select(
        *keys,
        F.posexplode(F.map_entries("extras")).alias("k_pos", "entry"),
    ).select(*keys, "k_pos", F.col("entry.key").alias("key"), F.col("entry.value").alias("value"))


def _extras_map(long: DataFrame, keys: list[str]) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct("k_pos", "key", "value")))
    return long.groupBy(*keys).agg(
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], e["value"]))).alias("extras")
    )


def _empty_map() -> F.Column:
    return F.create_map().cast("map<string,string>")


def _at_midnight(clean: DataFrame) -> DataFrame:
    return clean.withColumn("ts", F.to_timestamp(utc_day(F.col("ts"))))


def daily_means(clean: DataFrame) -> DataFrame:
    """One row per export and UTC day with the mean count."""
    return _at_midnight(clean).groupBy("export_id", "podcast_id", "ts").agg(F.avg("downloads").alias("downloads"))


def collapse_to_day(clean: DataFrame) -> DataFrame:
    """One row per export and UTC day: mean count, first non-null extras."""
    base = _at_midnight(clean)
    counts = daily_means(clean)
    long = _extras_long(base.select("export_id", "ts", "line_no", "extras"), ["export_id", "ts", "line_no"])
    firsts = long.groupBy("export_id", "ts", "k_pos", "key").agg(
        F.min_by("value", F.when(F.col("value").isNotNull(), F.col("line_no"))).alias("value")
    )
    # A column whose values are all null that day keeps its key with a null value.
    extras = _extras_map(firsts, ["export_id", "ts"])
    return counts.join(extras, ["export_id", "ts"], "left").withColumn(
        "extras", F.coalesce("extras", _empty_map())
    )


def _every_day(days: DataFrame) -> DataFrame:
    """Every UTC day from the first to the last date of each export with at least two."""
    bounds = days.groupBy("export_id", "podcast_id").agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n")
    ).filter(F.col("n") >= 2)
    return bounds.select(
        "export_id",
        "podcast_id",
        F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("d"),
    ).withColumn("ts", F.to_timestamp("d")).drop("d")


def interpolate_daily(days: DataFrame) -> DataFrame:
    """Every UTC day of an export, its count linearly interpolated between the nearest present days.

    ``known_ts`` is the last present day up to the row's.
    """
    spine = _every_day(days)
    present = days.select("export_id", "ts", "downloads", F.col("ts").alias("t_present"))
    joined = spine.join(present, ["export_id", "ts"], "left")
    before = Window.partitionBy("export_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    # The rows after, read backwards: a frame up to the partition's end would be read anew for every row.
    after = Window.partitionBy("export_id").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, 0)
    prev = F.last(F.when(F.col("t_present").isNotNull(), F.struct("t_present", "downloads")), True).over(before)
    nxt = F.last(F.when(F.col("t_present").isNotNull(), F.struct("t_present", "downloads")), True).over(after)
    filled = joined.withColumn("p", prev).withColumn("q", nxt)
    span = F.unix_seconds(F.col("q.t_present")) - F.unix_seconds(F.col("p.t_present"))
    frac = F.try_divide(F.unix_seconds(F.col("ts")) - F.unix_seconds(F.col("p.t_present")), span)
    interp = F.col("p.downloads") + (F.col("q.downloads") - F.col("p.downloads")) * frac
    return filled.select(
        "export_id",
        "podcast_id",
        "ts",
        F.when(F.col("t_present").isNotNull(), F.col("downloads")).otherwise(interp).alias("downloads"),
        F.col("t_present").isNull().alias("resampled"),
        F.col("p.t_present").alias("known_ts"),
    )


def resample_daily(days: DataFrame) -> DataFrame:
    """Every UTC day from an export's first to last date.

    Counts are linearly interpolated in time between the nearest present days;
    extras are filled forward, then backward, per column.  Only exports with at
    least two days are resampled.
    """
    # An export's days have the same columns, so a missing day shares the filled ones of the last present day.
    long = _extras_long(days.select("export_id", "ts", "extras"), ["export_id", "ts"])
    column = Window.partitionBy("export_id", "k_pos").orderBy("ts")
    before = F.last("value", True).over(column.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("value", True).over(column.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    cells = long.withColumn("value", F.coalesce(before, first))
    extras = _extras_map(cells, ["export_id", "ts"]).withColumnRenamed("ts", "known_ts")
    return (
        interpolate_daily(days)
        .join(extras, ["export_id", "known_ts"], "left")
        .withColumn("extras", F.coalesce("extras", _empty_map()))
        .select("export_id", "podcast_id", "ts", "downloads", "extras", "resampled")
    )


def span_days(clean: DataFrame) -> DataFrame:
    """Per export: number of UTC days from its first to last date, inclusive."""
    return clean.groupBy("export_id").agg(
        (F.datediff(F.max(utc_day(F.col("ts"))), F.min(utc_day(F.col("ts")))) + 1).alias("span_days")
    )


def newest_accepted(status: DataFrame, exports: DataFrame) -> DataFrame:
    """Per show, the accepted export with the latest upload (ties: larger id)."""
    acc = status.filter("accepted").select("export_id", "status").join(
        exports.select("export_id", "podcast_id", "uploaded_at"), "export_id"
    )
    return acc.groupBy("podcast_id").agg(
        F.max_by(F.struct("export_id", "status"), F.struct("uploaded_at", "export_id")).alias("pick")
    ).select("podcast_id", "pick.export_id", "pick.status")


def series_rows(chosen: DataFrame, clean: DataFrame, resampled: DataFrame) -> DataFrame:
    """The stored series of each show's chosen export, numbered in date order."""
    plain = clean.join(chosen.filter(F.col("status") == "ok").select("export_id"), "export_id").select(
        "podcast_id", "export_id", "ts", "downloads", F.col("line_no").cast("int")
    )
    filled = resampled.join(
        chosen.filter(F.col("status") == "resampled").select("export_id"), "export_id"
    ).select("podcast_id", "export_id", "ts", "downloads", F.lit(None).cast("int").alias("line_no"))
    w = Window.partitionBy("podcast_id").orderBy("ts", "downloads", "line_no")
    return (
        plain.unionByName(filled)
        .withColumn("row_pos", F.row_number().over(w).cast("int"))
        .withColumn("day", london_day(F.col("ts")))
        .select("podcast_id", "export_id", "row_pos", "ts", "day", "downloads", "line_no")
    )


ROUNDING = 1e-9


def compare_uploads(clean: DataFrame, status: DataFrame, exports: DataFrame) -> DataFrame:
    """Days on which each accepted export differs from its show's accepted export before it.

    Every export's daily means are dealt to the export itself (as the newer
    values) and to its successor (as the older ones), so both sides meet in one
    aggregation by export and day.
    """
    uploads = Window.partitionBy("podcast_id").orderBy("uploaded_at", "export_id")
    accepted = (
        exports.join(status.filter("accepted").select("export_id"), "export_id")
        .select(
            "podcast_id",
            "export_id",
            F.lag("export_id").over(uploads).alias("previous_id"),
            F.lead("export_id").over(uploads).alias("next_id"),
        )
    )
    days = clean.groupBy("export_id", utc_day(F.col("ts")).alias("day")).agg(F.avg("downloads").alias("value"))
    none = F.lit(None)
    sides = F.array(
        F.struct(
            F.when(F.col("previous_id").isNotNull(), F.col("export_id")).alias("export_id"),
            F.col("previous_id").alias("previous_id"),
            none.cast("double").alias("before"),
            F.col("value").alias("after"),
        ),
        F.struct(
            F.col("next_id").alias("export_id"),
            F.col("export_id").alias("previous_id"),
            F.col("value").alias("before"),
            none.cast("double").alias("after"),
        ),
    )
    both = (
        days.join(accepted, "export_id")
        .select("podcast_id", "day", F.inline(sides))
        .filter(F.col("export_id").isNotNull())
        .groupBy("podcast_id", "export_id", "previous_id", "day")
        .agg(F.max("before").alias("downloads_before"), F.max("after").alias("downloads_after"))
    )
    old, new = F.col("downloads_before"), F.col("downloads_after")
    change = (
        F.when(old.isNull(), F.lit("added"))
        .when(new.isNull(), F.lit("removed"))
        .when(F.abs(old - new) > ROUNDING * F.greatest(F.abs(old), F.abs(new)), F.lit("revised"))
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "podcast_id", "export_id", "previous_id", "day", "change", "downloads_before", "downloads_after"
    )
