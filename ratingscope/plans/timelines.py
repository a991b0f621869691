"""Jobs that relate reviews to what happened before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.timeparse import parse_time
from ratingscope.operators.analytics import known_keys
from ratingscope.operators.canonical import checkin_times
from ratingscope.operators.timelines import DAY, count_events_within, last_event_before, sliding_days
from ratingscope.sources.tables import read_feeds


def _timed_reviews(review: DataFrame) -> DataFrame:
    return review.select("review_id", "business_id", parse_time("date").alias("review_time"))


def run_review_last_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with the latest tip that its business had received before it."""
    feeds = read_feeds(spark, data_dir, "review", "tip")
    tips = feeds["tip"].select("business_id", parse_time("date").alias("tip_time"), F.col("text").alias("tip_text"),
                               F.col("user_id").alias("tip_user_id"))
    found = last_event_before(_timed_reviews(feeds["review"]), tips, "business_id", "review_time", "tip")
    return found.select("review_id", "business_id", "review_time", "tip.tip_time", "tip.tip_user_id", "tip.tip_text")


def run_checkins_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with the number of check-ins at its business in the 24 hours before it."""
    feeds = read_feeds(spark, data_dir, "business", "review", "checkin")
    times = checkin_times(feeds["checkin"]).join(known_keys(feeds["business"], "business_id"), "business_id", "left_semi")
    return count_events_within(_timed_reviews(feeds["review"]), times, "business_id", "review_time", "checkin_time", DAY, "checkins")


def run_business_28_day_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's reviews and mean rating over the last 28 days, for every day on which it was reviewed."""
    feeds = read_feeds(spark, data_dir, "business", "review")
    rows = (feeds["review"].select("business_id", "stars", parse_time("date").alias("time"))
            .join(known_keys(feeds["business"], "business_id"), "business_id", "left_semi"))
    return (sliding_days(rows, "business_id", "time", "stars", 28)
            .withColumnsRenamed({"rows": "reviews", "mean": "mean_stars"}))
