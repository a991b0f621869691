"""Flat feature tables derived from the nested datasets.

Every feature is an array expression on one row, so the jobs are a single
projection with no shuffle. Expressions extract the needed field before
counting (`REVIEW.star_rating`, not `REVIEW`), which lets the Parquet scan
skip the review and tip text entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.predicates import checkin_count, count_of, good_count, is_rfn

NESTED_BUSINESS_COLUMNS = ["BUSINESS", "REVIEW", "TIP", "CHECKIN"]
NESTED_USER_COLUMNS = ["USER", "REVIEW", "TIP"]


def _first(column: str, field: str) -> Column:
    """Field of the first (smallest) entry of a sorted list, NULL for a NULL or empty list."""
    return F.get(F.col(f"{column}.{field}"), 0)


def _count_or_zero(df: DataFrame, column: str, field: str) -> Column:
    return count_of(F.col(f"{column}.{field}")) if column in df.columns else F.lit(0).cast("long")


def _good_or_zero(df: DataFrame) -> Column:
    return good_count(F.col("REVIEW.star_rating")) if "REVIEW" in df.columns else F.lit(0).cast("long")


def business_attributes(dataset: DataFrame) -> list[Column]:
    """business_name, state and city of the first BUSINESS entry, unchanged."""
    return [_first("BUSINESS", "name").alias("business_name"), _first("BUSINESS", "state").alias("state"),
            _first("BUSINESS", "city").alias("city")]


def category_flag(dataset: DataFrame) -> Column:
    """is_rfn of the first BUSINESS entry's categories."""
    return is_rfn(_first("BUSINESS", "categories")).alias("is_rfn")


def activity_counts(dataset: DataFrame) -> list[Column]:
    """num_checkins, num_tips, num_reviews and good_review_count; a missing activity column counts 0."""
    checkins = (checkin_count(_first("CHECKIN", "timestamps")) if "CHECKIN" in dataset.columns
                else F.lit(0).cast("long"))
    return [checkins.alias("num_checkins"),
            _count_or_zero(dataset, "TIP", "timestamp").alias("num_tips"),
            _count_or_zero(dataset, "REVIEW", "star_rating").alias("num_reviews"),
            _good_or_zero(dataset).alias("good_review_count")]


def business_features(dataset: DataFrame) -> DataFrame:
    """Counts, name, place and the restaurant-food-nightlife flag per business.

    A missing activity column counts 0; a missing BUSINESS column is an error.
    Columns other than the nested ones pass through after the features.
    """
    if "BUSINESS" not in dataset.columns:
        raise ValueError("business dataset has no BUSINESS column; cannot derive name, place or categories")
    features = [*activity_counts(dataset), *business_attributes(dataset), category_flag(dataset)]
    rest = [c for c in dataset.columns if c not in NESTED_BUSINESS_COLUMNS and c != "business_id"]
    return dataset.select("business_id", *features, *rest)


def user_features(dataset: DataFrame) -> DataFrame:
    """Tip, review and good-review counts per user; the feed's own review_count is not used."""
    features = [
        _count_or_zero(dataset, "TIP", "timestamp").alias("num_tips"),
        _count_or_zero(dataset, "REVIEW", "star_rating").alias("num_reviews"),
        _good_or_zero(dataset).alias("good_review_count"),
    ]
    rest = [c for c in dataset.columns if c not in NESTED_USER_COLUMNS and c != "user_id"]
    return dataset.select("user_id", *features, *rest)
