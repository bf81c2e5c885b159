"""Results that later sessions read instead of computing them again.

The stored series comes with a record of the uploads it contains.  A job first asks
which uploads the record lacks, and reads the lines of those alone; without any, it
reads no lines at all.  An upload's lines are complete when its row appears in the
exports table, and files that were read are never changed: where one was, everything
is read again.

Other results (models, reports) are taken from the store as long as the input files
they were built from are the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showmetrics.operators import series as S
from showmetrics.sources import store
from showmetrics.tables import table_path

#: Changes whenever stored results would be computed differently.
VERSION = 1
FILES = "path string, size bigint, modified bigint"
SERIES, UPLOADS = "series", "series_uploads"
#: Input tables that decide a show's series and releases.
SHOW_INPUTS = ("exports", "export_lines", "feed_fetches", "episode_snapshots")
UPLOAD = ("export_id", "podcast_id", "uploaded_at", "requested_mode")


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every data file below ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        file = files.next()
        if not file.getPath().getName().startswith(("_", ".")):  # markers and checksums change without the data
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def files_of(p, tables: tuple[str, ...]) -> set[tuple]:
    """The files of some input tables, with the version of this library's results."""
    found = {file for table in tables for file in input_files(p.spark, table_path(p.root, table))}
    return found | {(f"version {VERSION}", 0, 0)}


def write_with_files(p, table: str, rows: DataFrame, run: str, files: set[tuple]) -> DataFrame:
    """Write a run after the record of the files it was built from."""
    record = p.spark.createDataFrame(sorted(files), FILES).coalesce(1)
    store.write_run(record, store.table_location(p.spark, p.namespace, f"{table}_files"), run)
    location = store.table_location(p.spark, p.namespace, table)
    store.write_run(rows, location, run)
    return store.read_run(p.spark, location, run)


def newest_run(p, table: str) -> tuple[str | None, set[tuple]]:
    """The newest run of a table and the files it was built from (none if it has no such record)."""
    run = store.latest_run_id(p.spark, store.table_location(p.spark, p.namespace, table))
    location = store.table_location(p.spark, p.namespace, f"{table}_files")
    if run is None or not store.path_exists(p.spark, store.run_path(location, run)):
        return run, set()
    return run, {tuple(row) for row in store.read_run(p.spark, location, run).collect()}


def kept(p, table: str, inputs: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
    """The stored ``table`` if it was built from the present ``inputs``, else a new run of it."""
    files = files_of(p, inputs)
    run, built_from = newest_run(p, table)
    if run is not None and built_from == files:
        return store.read_run(p.spark, store.table_location(p.spark, p.namespace, table), run)
    return write_with_files(p, table, build(), store.new_run_id(), files)


def extended(p, table: str, inputs: tuple[str, ...]) -> DataFrame | None:
    """The stored ``table`` if none of the files it was built from has changed since; there may be new ones."""
    run, built_from = newest_run(p, table)
    if run is None or not built_from or not built_from <= files_of(p, inputs):
        return None
    return store.read_run(p.spark, store.table_location(p.spark, p.namespace, table), run)


def write_extended(p, table: str, inputs: tuple[str, ...], known: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Write a run with the rows ``known`` and ``fresh``."""
    rows = fresh if known is None else known.unionByName(fresh)
    return write_with_files(p, table, rows, store.new_run_id(), files_of(p, inputs))


def stored_uploads(p) -> tuple[DataFrame, DataFrame]:
    """(validation outcome of every upload, every show's series), with new uploads taken in."""
    exports = p.exports.withColumnRenamed("mode", "requested_mode").select(*UPLOAD)
    files = files_of(p, ("export_lines",))
    run, read = newest_run(p, UPLOADS)
    location = {table: store.table_location(p.spark, p.namespace, table) for table in (SERIES, UPLOADS)}
    if run is None or not read or not read <= files:
        known, part = None, p
    else:
        known = store.read_run(p.spark, location[UPLOADS], run)
        same = [F.col(f"known.{c}").eqNullSafe(F.col(f"now.{c}")) for c in UPLOAD]
        changed = known.alias("known").join(exports.alias("now"), same, "left_anti").select("podcast_id").distinct()
        known = p.materialize(known.join(changed, "podcast_id", "left_anti"))
        fresh = p.exports.join(known, "export_id", "left_anti")
        part = None if fresh.isEmpty() else type(p)(p.spark, p.root, p.materialize(fresh))
        if part is None and changed.isEmpty():
            return known.select(*S.STATUS_COLUMNS), store.read_run(p.spark, location[SERIES], run)

    status = p.spark.createDataFrame([], known.select(*S.STATUS_COLUMNS).schema) if part is None else part.validated
    status = p.materialize(status if known is None else known.select(*S.STATUS_COLUMNS).unionByName(status))
    chosen = p.materialize(S.newest_accepted(status, p.exports))
    rows = None
    if part is not None:
        rows = part.series_of(chosen if known is None else chosen.join(part.exports.select("export_id"), "export_id", "left_semi"))
    if known is not None:
        stays = chosen.select("podcast_id", "export_id")
        before = store.read_run(p.spark, location[SERIES], run).join(stays, ["podcast_id", "export_id"], "left_semi")
        rows = before if rows is None else before.unionByName(rows)
    new = store.new_run_id()
    store.write_run(rows, location[SERIES], new)
    # the record comes last, so it never names a series that isn't complete
    record = write_with_files(p, UPLOADS, status.join(exports.drop("podcast_id"), "export_id"), new, files)
    return record.select(*S.STATUS_COLUMNS), store.read_run(p.spark, location[SERIES], new)


def forget_shows(p, ids: DataFrame) -> None:
    """Write new runs of the stored series and its record without the shows in ``ids``.

    Uploads of these shows that still exist count as new ones from then on.
    """
    run, files = newest_run(p, UPLOADS)
    if run is None or not files:
        return
    new = store.new_run_id()
    rows = {
        table: store.read_run(p.spark, store.table_location(p.spark, p.namespace, table), run).join(ids, "podcast_id", "left_anti")
        for table in (SERIES, UPLOADS)
    }
    store.write_run(rows[SERIES], store.table_location(p.spark, p.namespace, SERIES), new)
    write_with_files(p, UPLOADS, rows[UPLOADS], new, files)
