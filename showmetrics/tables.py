"""Readers for the input tables.

Each table is one Parquet dataset below a root folder.  Reading goes through
``spark.read.parquet`` so projections and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "podcasts",
    "exports",
    "export_lines",
    "feed_fetches",
    "episode_snapshots",
    "catalog_requests",
    "review_requests",
    "plan_requests",
    "social_payloads",
    "app_logs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table below ``root``."""
    return spark.read.parquet(table_path(root, name))
