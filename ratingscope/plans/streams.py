"""Streaming jobs run over a data folder treated as the landing folder of the feeds.

Each run gets its own work folder (checkpoint, state tables, outputs) and
processes everything available, then returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.session import new_run_dir
from ratingscope.sources.tables import read_table
from ratingscope.streaming import jobs as J
from ratingscope.streaming import pairs as P


def run_stream_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_review_counts")
    J.review_counts(spark, data_dir, work)
    return J.review_counts_result(spark, work, read_table(spark, data_dir, "business"))


def run_stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_trending")
    J.trending(spark, data_dir, work, read_table(spark, data_dir, "business"), read_table(spark, data_dir, "checkin"))
    return J.trending_result(spark, work)


def run_stream_business_dataset_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_business_dataset")
    J.business_dataset_upsert(spark, data_dir, work, read_table(spark, data_dir, "business"),
                              read_table(spark, data_dir, "checkin"))
    return J.business_dataset_result(spark, work)


def run_stream_daily_state_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_daily_state_reviews")
    J.daily_state_reviews(spark, data_dir, work, read_table(spark, data_dir, "business"))
    return J.daily_state_reviews_result(spark, work)


def run_stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_user_sessions")
    J.user_sessions(spark, data_dir, work)
    return J.user_sessions_result(spark, work)


def run_stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_landing_ingest")
    J.landing_ingest(spark, data_dir, work)
    return J.landing_ingest_result(spark, work)


def run_stream_review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_review_dedup")
    J.review_dedup(spark, data_dir, work)
    return J.review_dedup_result(spark, work)


def run_stream_tip_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips with the same user's reviews of the same business within a day; every row counts, however late."""
    work = new_run_dir(spark, "stream_tip_review_pairs")
    P.tip_review_pairs(spark, data_dir, work, P.ANY_LATENESS, closed=True)
    return P.tip_review_pairs_result(spark, work)
