"""Intermediate tables on the storage that all machines of a cluster share.

A table written here cuts a plan's lineage: later stages read files that
survive the loss of an executor instead of recomputing what came before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from showmetrics.session import checkpoint_root


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the session's checkpoint folder; never reused."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared storage and return the table read back."""
    spark = df.sparkSession
    path = shared_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
