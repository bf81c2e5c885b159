"""Jobs over saved social-video API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showmetrics.plans.context import Pipeline
from showmetrics.sources import social


def flatten_reels(spark: SparkSession, root: str) -> DataFrame:
    return social.flatten_reels(Pipeline.of(spark, root).table("social_payloads"))


def flatten_videos(spark: SparkSession, root: str, max_count: int = 20) -> DataFrame:
    return social.flatten_videos(Pipeline.of(spark, root).table("social_payloads"), max_count)


def flatten_accounts(spark: SparkSession, root: str) -> DataFrame:
    return social.flatten_accounts(Pipeline.of(spark, root).table("social_payloads"))
