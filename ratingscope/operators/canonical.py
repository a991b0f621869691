"""Choosing one record per key when feeds deliver a key more than once.

Every business-level job reads the same record of a business: the smallest in
ascending order of (name, city, state, categories, stars), NULLs first. It is
found with `min(struct(...))`, an aggregate with a map-side partial step, so a
key delivered many times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.timeparse import parse_time

# Fields that order a business's records; the first in this order is the one read.
BUSINESS_ORDER = ["name", "city", "state", "categories", "stars"]


def first_records(df: DataFrame, key: str, order: list[str], keep: list[str] | None = None,
                  count_as: str | None = None, drop_null_key: bool = True) -> DataFrame:
    """One row per key: the smallest record by `order` (NULLs first), with `keep` fields after it."""
    fields = list(order) + [c for c in (keep or []) if c not in order]
    rows = df.where(F.col(key).isNotNull()) if drop_null_key else df
    aggs = [F.min(F.struct(*fields)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_first.{c}").alias(c) for c in fields]
    return out.select(*cols, *([count_as] if count_as else []))


def canonical_business(business: DataFrame, keep: list[str] | None = None, count_as: str | None = None) -> DataFrame:
    """The record every business-level job reads, one per non-NULL business_id."""
    return first_records(business, "business_id", BUSINESS_ORDER, keep=keep, count_as=count_as)


def business_profile(business: DataFrame) -> DataFrame:
    """business_id, business_name, state, city and categories of each business's first record."""
    return canonical_business(business).select(
        "business_id", F.col("name").alias("business_name"), "state", "city", "categories", "stars")


def first_checkin(checkin: DataFrame) -> DataFrame:
    """Per business, the date string of its first check-in record (smallest, NULL first)."""
    agg = (checkin.where(F.col("business_id").isNotNull()).groupBy("business_id")
           .agg(F.min("date").alias("_min"), F.bool_or(F.col("date").isNull()).alias("_has_null")))
    return agg.select("business_id", F.when(~F.col("_has_null"), F.col("_min")).alias("date"))


def checkin_times(checkin: DataFrame) -> DataFrame:
    """One row per piece of each business's first check-in record, with its parsed time."""
    first = first_checkin(checkin).where(F.col("date").isNotNull())
    pieces = first.select("business_id", F.posexplode(F.split("date", ", ", -1)).alias("pos", "piece"))
    return pieces.select("business_id", (F.col("pos") + 1).cast("int").alias("position"), "piece",
                         parse_time("piece").alias("checkin_time"))


def review_dedup(review: DataFrame) -> DataFrame:
    """One current row per review_id: latest parsable date, then greatest text, then greatest stars.

    `max(struct(...))` keeps the winner with a map-side partial step, so repeats
    of a review collapse before the shuffle.
    """
    order = F.struct(
        parse_time("date").alias("_t"), F.col("text").alias("_x"), F.col("stars").alias("_s"),
        *[F.col(c) for c in review.columns],
    )
    best = (review.where(F.col("review_id").isNotNull()).groupBy("review_id")
            .agg(F.max(order).alias("_best")))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in review.columns])
