"""Trending jobs: which businesses gathered the most good experiences in a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.operators.experience import good_experience_count, trending_businesses, trending_from_dataset
from ratingscope.plans.datasets import build_business_dataset
from ratingscope.session import new_run_dir
from ratingscope.sources.tables import read_feeds


def _stored(result: DataFrame, path: str) -> DataFrame:
    result.write.mode("errorifexists").parquet(path)
    return result.sparkSession.read.parquet(path)


def run_trending_businesses(spark: SparkSession, data_dir: str, year: int = 2017, n: int = 2,
                            by: str = "state", out_dir: str | None = None) -> DataFrame:
    """Top `n` businesses per `by` group for `year`, written as Parquet and returned from the stored copy."""
    f = read_feeds(spark, data_dir, "business", "review", "tip", "checkin")
    result = trending_businesses(f["business"], f["review"], f["tip"], f["checkin"], year=year, n=n, by=by)
    return _stored(result, out_dir or new_run_dir(spark, f"trending_{year}"))


def rank_stored_dataset(spark: SparkSession, dataset_path: str, year: int = 2017, n: int = 2, by: str = "state",
                        out_dir: str | None = None) -> DataFrame:
    """The same ranking from a stored nested business dataset, for users who keep no feeds."""
    result = trending_from_dataset(spark.read.parquet(dataset_path), year, n, by)
    return _stored(result, out_dir or new_run_dir(spark, f"trending_{year}"))


def run_trending_from_stored_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the nested dataset of `data_dir`, then rank its businesses from it alone."""
    return rank_stored_dataset(spark, build_business_dataset(spark, data_dir))


def run_good_experience_count(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Every business's good-experience score for `year` with its three parts."""
    f = read_feeds(spark, data_dir, "business", "review", "tip", "checkin")
    return good_experience_count(f["business"], f["review"], f["tip"], f["checkin"], year)
