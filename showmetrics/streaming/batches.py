"""Tables that micro-batches leave to each other, below a stream's sink.

Each batch writes under its own id, so a batch repeated after a stop replaces its own
output, and reads what the batch before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from showmetrics.sources.store import path_exists


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LEAST_PARTITIONS = 24


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state has two partitions per core, unless the session asks for fewer.

    Every batch writes the files of every partition, however little is in them.  A stream
    keeps the number that it first started with.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    enough = max(LEAST_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(usual), enough))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def write_batch(rows: DataFrame, sink: str, name: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")


def read_batch(spark: SparkSession, sink: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """What a batch left; nothing before the first one."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{sink}/{name}/batch_id={batch_id}")


def read_all(spark: SparkSession, sink: str, name: str, schema: str) -> DataFrame:
    """The rows of all batches."""
    if not path_exists(spark, f"{sink}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{sink}/{name}").drop("batch_id")


def last_batch(spark: SparkSession, sink: str, name: str, schema: str) -> int:
    """The id of the newest batch that wrote the table, -1 if none did."""
    if not path_exists(spark, f"{sink}/{name}"):
        return -1
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{sink}/{name}").agg(F.max("batch_id")).first()[0]
