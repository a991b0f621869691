"""Data-quality jobs over the feed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.operators import quality as Q
from ratingscope.session import new_run_dir
from ratingscope.sources.tables import read_feeds


def run_feed_validation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows breaking each basic rule, per table; the report is written with the run's outputs."""
    feeds = read_feeds(spark, data_dir, "business", "reviewer", "review", "tip", "checkin")
    path = out_dir or new_run_dir(spark, "feed_validation_report")
    Q.feed_validation_report(feeds).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_orphan_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review and tip rows that name an unknown business or user, per referenced id."""
    f = read_feeds(spark, data_dir, "business", "reviewer", "review", "tip")
    return Q.orphan_activity_report(f["business"], f["reviewer"], f["review"], f["tip"])


def run_duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once, with their copies and distinct versions."""
    return Q.duplicate_key_report(read_feeds(spark, data_dir, "business", "reviewer", "review", "checkin"))
