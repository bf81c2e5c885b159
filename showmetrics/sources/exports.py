"""Uploaded CSV exports: headers, cells and typed download rows.

Exports arrive as a table of text lines (``export_lines``), one row per line
with its 0-based ``line_no``; line 0 is the header.  The lines are shuffled by
export once; each line reads its export's header and day-first choice through
windows over that partition, and everything else is a row-local expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showmetrics.functions.dates import export_date_readings
from showmetrics.functions.numbers import parse_count
from showmetrics.functions.text import csv_fields, csv_value, is_blank, strip_quotes, strip_space

# Normalised header names (lower case, letters and digits only) that name the
# date column and the download-count column.
DATE_ALIASES = (
    "date",
    "day",
    "datetime",
    "timestamp",
    "reportdate",
    "recordeddate",
    "downloaddate",
    "periodstart",
    "startdate",
)
COUNT_ALIASES = (
    "downloads",
    "totaldownloads",
    "downloadcount",
    "downloadscount",
    "numberofdownloads",
    "downloadstotal",
)


def _first_match(normalized: F.Column, aliases: tuple[str, ...]) -> F.Column:
    hits = F.transform(normalized, lambda x: x.isin(*aliases))
    pos = F.array_position(hits, True)
    return F.when(pos > 0, (pos - 1).cast("int"))


HEADER_COLUMNS = ("delimiter", "date_pos", "count_pos", "extra_names", "extra_pos", "ok")


def canonicalize_headers(lines: DataFrame) -> DataFrame:
    """One row per export describing its header line.

    Columns: export_id, delimiter, date_pos, count_pos, extra_names, ok, plus
    ``extra_pos`` (the cell positions of ``extra_names``).
    """
    header = (
        lines.filter(F.col("line_no") == 0)
        .select("export_id", F.col("line").alias("header"))
        .dropDuplicates(["export_id"])
    )
    return header.select("export_id", header_layout(F.col("header")).alias("layout")).select(
        "export_id", *[f"layout.{c}" for c in ("delimiter", "date_pos", "count_pos", "extra_names", "ok", "extra_pos")]
    )


def header_layout(line: F.Column) -> F.Column:
    """What a header line says about its export's columns, as a struct of ``HEADER_COLUMNS``."""
    header = F.regexp_replace(line, "^\ufeff", "")
    semicolons = header.contains(";")
    cells = F.when(semicolons, F.split(header, ";", -1)).otherwise(F.split(header, ",", -1))
    names = F.transform(cells, lambda x: strip_quotes(strip_space(x)))
    normalized = F.transform(names, lambda x: F.regexp_replace(F.lower(x), "[^a-z0-9]", ""))
    date_pos, count_pos = (_first_match(normalized, aliases) for aliases in (DATE_ALIASES, COUNT_ALIASES))

    def keep(i: F.Column) -> F.Column:
        return F.coalesce(i != date_pos, F.lit(True)) & F.coalesce(i != count_pos, F.lit(True))

    extra_pos = F.filter(F.sequence(F.lit(0), F.size(names) - 1), keep)
    found = {
        "delimiter": F.when(semicolons, F.lit(";")).otherwise(F.lit(",")),
        "date_pos": date_pos,
        "count_pos": count_pos,
        "extra_names": F.transform(extra_pos, lambda p: F.element_at(names, p + 1)),
        "extra_pos": extra_pos,
        "ok": date_pos.isNotNull() & count_pos.isNotNull(),
    }
    return F.struct(*[found[c].alias(c) for c in HEADER_COLUMNS])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (export_id, line_no); rows equal on those keys are copies."""
    return lines.repartition("export_id").dropDuplicates(["export_id", "line_no"])


def lines_of(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """The lines of ``exports``; ids grow with time, so their range lets the scan skip other uploads' files."""
    ids = exports.agg(F.min("export_id").alias("low"), F.max("export_id").alias("high")).first()
    in_range = F.col("export_id").between(F.lit(ids["low"]), F.lit(ids["high"]))
    return lines.filter(in_range).join(exports.select("export_id"), "export_id", "left_semi")


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header."""
    return lines.filter((F.col("line_no") >= 1) & ~is_blank(F.col("line")))


def trim_cells(lines: DataFrame) -> DataFrame:
    """One row per cell of every data line: export_id, line_no, pos, value."""
    cells = _fields_with_header(lines).withColumn("cells", F.transform("fields", csv_value))
    return cells.select(
        "export_id", "line_no", F.posexplode("cells").alias("pos", "value")
    ).withColumn("pos", F.col("pos").cast("int"))


def _cell(pos: F.Column) -> F.Column:
    return csv_value(F.try_element_at("fields", pos + 1))


def _owned_cells(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines with their export's header columns and raw fields, in one pass.

    Lines are shuffled by export once; each line then reads its export's header
    line through a window over that same partition, so the line table is
    scanned and shuffled a single time (no per-export table joined back).
    """
    cells = _fields_with_header(lines)
    owners = exports.select("export_id", F.col("podcast_id").alias("owner_id"))
    cells = cells.join(owners, "export_id", "left").drop("podcast_id").withColumnRenamed("owner_id", "podcast_id")
    return cells.withColumn("count_raw", _cell(F.col("count_pos")))


def _fields_with_header(lines: DataFrame) -> DataFrame:
    """Data lines of exports with a header line, with header columns and raw fields; only the fields used are trimmed."""
    # Only header lines are taken apart; the other lines of the export get the outcome.
    is_header = (F.col("line_no") == 0) & F.col("line").isNotNull()
    layout = F.max(F.when(is_header, header_layout(F.col("line")))).over(Window.partitionBy("export_id"))
    lines = distinct_lines(lines).select("podcast_id", "export_id", "line_no", "line", layout.alias("header"))
    rows = data_lines(lines.filter(F.col("header").isNotNull())).select("podcast_id", "export_id", "line_no", "line", "header.*")
    return rows.withColumn("fields", csv_fields(F.col("line"), F.col("delimiter")))


def parsed_cells(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines with raw date and count cells, parsed values and extras."""
    cells = _owned_cells(exports, lines).withColumn("date_raw", _cell(F.col("date_pos")))
    # Cells are parsed before the window, so that filters on the results don't parse them again.
    with_day_first, with_month_first = export_date_readings(F.col("date_raw"))
    cells = cells.withColumns(
        {"with_day_first": with_day_first, "with_month_first": with_month_first, "downloads": parse_count(F.col("count_raw"))}
    )
    needs_day_first = F.col("with_day_first").isNotNull() & F.col("with_month_first").isNull()
    day_first = F.coalesce(F.max(needs_day_first).over(Window.partitionBy("export_id")), F.lit(False))
    extras = F.map_from_arrays(F.col("extra_names"), F.transform("extra_pos", _cell))
    as_day_first = F.coalesce("with_day_first", "with_month_first")
    return (
        cells.withColumn("day_first", day_first)
        .withColumn("ts", F.when(F.col("day_first"), as_day_first).otherwise(F.col("with_month_first")))
        .withColumn("extras", extras)
    )


def parse_exports(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed download rows, one per data line of exports with date and count columns."""
    return parsed_cells(exports, lines).filter("ok").select(
        "podcast_id", "export_id", "line_no", "ts", "downloads", "extras"
    )


def parse_counts(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw and parsed count cell per data line of exports with a count column."""
    return (
        _owned_cells(exports, lines)
        .filter(F.col("count_pos").isNotNull())
        .select("export_id", "line_no", F.col("count_raw").alias("raw"), parse_count(F.col("count_raw")).alias("downloads"))
    )


def parse_dates(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw and parsed date cell per data line of exports with a date column."""
    return (
        parsed_cells(exports, lines)
        .filter(F.col("date_pos").isNotNull())
        .select("export_id", "line_no", F.col("date_raw").alias("raw"), "ts", "day_first")
    )


def lines_from_files(spark, paths: str | list[str]) -> DataFrame:
    """Landed CSV export files as export lines.

    Files are expected at ``.../<podcast_id>/<export_id>.csv``.  Each file is
    read whole (one row per file, bounded by the file size) and split into
    numbered lines at its line feeds, also inside quotes; the last line feed makes
    no further line, and an empty file has no lines.
    """
    name = r"/([^/]+)/([0-9]+)\.csv$"
    path = F.col("_metadata.file_path")
    files = spark.read.option("recursiveFileLookup", True).text(paths, wholetext=True)
    return files.filter(path.rlike(name) & (F.col("value") != "")).select(
        F.regexp_extract(path, name, 1).alias("podcast_id"),
        F.regexp_extract(path, name, 2).cast("bigint").alias("export_id"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("line_no", "line"),
    )
