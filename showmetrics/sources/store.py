"""Stored tables: each write is a new run, readers see the newest complete run.

A table lives in one folder, with a folder ``run_id=...`` for each run.  Spark's
committer marks a run's folder when all of it is written; readers pass over runs
without the mark, and writers of different runs share no files.  A run without
rows is a run like any other.  Run ids sort by time.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showmetrics.session import store_root


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def namespace_for(source_root: str) -> str:
    """A stable folder name for the stored tables derived from one source root."""
    return hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:16]


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    return f"{store_root(spark)}/{namespace}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def run_path(location: str, run_id: str) -> str:
    return f"{location}/run_id={run_id}"


def write_run(df: DataFrame, location: str, run_id: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as run ``run_id`` of the table at ``location``."""
    path = run_path(location, run_id)
    df.write.partitionBy(*partition_by).parquet(path)
    if partition_by and df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).option(
        "pathGlobFilter", "part-*"
    ).load(path).select("path").isEmpty():
        df.limit(0).write.mode("append").parquet(path)  # keeps the columns of a run without rows


def read_run(spark: SparkSession, location: str, run_id: str) -> DataFrame:
    return spark.read.parquet(run_path(location, run_id))


def latest_run_id(spark: SparkSession, location: str, before: str | None = None) -> str | None:
    """The newest committed run (older than ``before``), found by listing the run folders (no data read)."""
    if not path_exists(spark, location):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted(
        (
            st.getPath().getName()[len("run_id=") :]
            for st in fs.listStatus(path)
            if st.isDirectory() and st.getPath().getName().startswith("run_id=")
        ),
        reverse=True,
    )
    if before is not None:
        runs = [run for run in runs if run < before]
    committed = (run for run in runs if path_exists(spark, f"{run_path(location, run)}/_SUCCESS"))
    return next(committed, None)


def read_latest(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The newest run of a stored table, or an empty table of ``schema``."""
    run = latest_run_id(spark, location)
    if run is None:
        return spark.createDataFrame([], schema)
    return read_run(spark, location, run).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def update_shows(spark: SparkSession, location: str, fresh: DataFrame) -> DataFrame:
    """Write and return a new run in which the shows of ``fresh`` replace theirs and the others stay."""
    previous = read_latest(spark, location, fresh.schema)
    kept = previous.join(fresh.select("podcast_id").distinct(), "podcast_id", "left_anti")
    run = new_run_id()
    write_run(kept.select(fresh.columns).unionByName(fresh), location, run)
    return read_run(spark, location, run)


STATUS_COLUMNS = ("podcast_id", "stage", "code", "detail")


def write_status(spark: SparkSession, namespace: str, stage: str, rows: DataFrame) -> None:
    """Append one run of status rows (at least podcast_id, code, detail) for ``stage``."""
    cols = [c for c in rows.columns if c not in STATUS_COLUMNS]
    out = rows.select(
        *[F.col(c) for c in STATUS_COLUMNS if c in rows.columns],
        *[F.col(c) for c in cols],
    )
    if "stage" not in out.columns:
        out = out.withColumn("stage", F.lit(stage))
    write_run(out, table_location(spark, namespace, f"status_{stage}"), new_run_id())
