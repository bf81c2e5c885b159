"""Session settings and storage locations shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LONDON = "Europe/London"
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session configured the way the jobs expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed join partitions; the session zone is UTC so that
    parsed instants never depend on the machine's zone.
    """
    builder = SparkSession.builder.appName("showmetrics")
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Sorts need several times a partition's shuffled size; smaller ones keep a task's memory level as tables grow.
    if not spark.conf.get(PARTITION_SIZE, None):
        spark.conf.set(PARTITION_SIZE, "16m")
    # Export headers may repeat a column name; the later column wins in maps.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    _ship_package(spark)
    return spark


_SHIPPED: set[int] = set()


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers on other machines.

    Grouped pandas kernels import this package on the executors.  Submit the
    package with ``--py-files``; or name a zip of it (on storage the cluster can
    read) in ``showmetrics.package.zip`` and it is added once per session.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    _SHIPPED.add(id(sc))
    archive = spark.conf.get("showmetrics.package.zip", None)
    if archive:
        sc.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local session without one gets a fresh
    scratch folder, so tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="showmetrics-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def store_root(spark: SparkSession) -> str:
    """Where jobs keep their stored tables (series, catalogue, models, results).

    ``showmetrics.store.dir`` wins; otherwise a folder in the shared folder that
    ``spark.checkpoint.dir`` names.  Only a session with neither, as in tests, keeps
    its tables with its own checkpoints.
    """
    explicit = spark.conf.get("showmetrics.store.dir", None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return shared.rstrip("/") + "/showmetrics-store"


def new_run_path(spark: SparkSession, table: str) -> str:
    """A fresh snapshot folder for one write of ``table``; never reused."""
    return f"{store_root(spark)}/{table}/run-{uuid.uuid4().hex}"
