"""Nesting feeds into one row per entity.

Each feed is projected to its entry struct, gathered into a sorted list per
key, and the lists are left-joined onto the entity's own records. The first
feed defines the rows: a key that only activity rows name is dropped, and an
entity without activity keeps NULL, not an empty list.

Plan shape: every feed is aggregated by key (partial aggregation on the map
side, then one exchange on the key) and the joins reuse that partitioning, so
each feed crosses the network once. One key's list lives in one row, so a very
popular business needs its whole list in one task; the feature jobs never read
the text field of such lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.functions.timeparse import parse_time
from ratingscope.schemas import BUSINESS_ENTRY, CHECKIN_ENTRY, REVIEW_ENTRY, TIP_ENTRY, USER_ENTRY


def project_business(business: DataFrame) -> DataFrame:
    """Business entry: six fields, `stars` renamed `star_rating`."""
    return business.select("business_id", "name", "city", "state", "categories",
                           F.col("stars").alias("star_rating"))


def project_review(review: DataFrame) -> DataFrame:
    """Review entry: `date` parsed into `timestamp`, `stars` renamed `star_rating`."""
    return review.select("business_id", "user_id", "review_id", parse_time("date").alias("timestamp"),
                         F.col("stars").alias("star_rating"), "text")


def project_checkin(checkin: DataFrame) -> DataFrame:
    """Check-in entry: the packed `date` string kept unchanged as `timestamps`."""
    return checkin.select("business_id", F.col("date").alias("timestamps"))


def project_tip(tip: DataFrame) -> DataFrame:
    """Tip entry: both keys, text and the parsed `timestamp`."""
    return tip.select("business_id", "user_id", "text", parse_time("date").alias("timestamp"))


def project_user(user: DataFrame) -> DataFrame:
    """User entry: `average_stars` renamed `average_rating`."""
    return user.select("user_id", "name", "review_count", F.col("average_stars").alias("average_rating"))


def nest_by_key(entries: DataFrame, key: str, name: str) -> DataFrame:
    """One row per key with all its entries, repeats kept, as a list sorted by the entry fields."""
    fields = [F.col(c) for c in entries.columns]
    return entries.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def join_feeds(dfs: list[DataFrame], key: str) -> DataFrame:
    """Left outer join of nested feeds; the first defines the keys."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.join(df, key, "left")
    return out


@dataclass
class Feed:
    """One input of an entity dataset: its rows, and how to project them to an entry."""

    rows: DataFrame | None
    project: callable
    entry: T.StructType


def entity_dataset(key: str, base_name: str, base: Feed, activity: dict[str, Feed]) -> DataFrame:
    """Nested dataset of any entity: `key`, the base list, then one list per activity feed.

    A feed given as None yields a NULL list column of the right type.
    """
    nested = [nest_by_key(base.project(base.rows), key, base_name)]
    nulls: dict[str, Column] = {}
    for name, feed in activity.items():
        if feed.rows is None:
            nulls[name] = F.lit(None).cast(T.ArrayType(feed.entry))
            continue
        rows = feed.project(feed.rows).where(F.col(key).isNotNull())
        nested.append(nest_by_key(rows, key, name))
    out = join_feeds(nested, key)
    if nulls:
        out = out.withColumns(nulls)
    return out.select(key, base_name, *activity.keys())


def business_dataset(business: DataFrame, review: DataFrame | None = None, tip: DataFrame | None = None,
                     checkin: DataFrame | None = None) -> DataFrame:
    """One nested row per business: BUSINESS, REVIEW, TIP and CHECKIN lists."""
    return entity_dataset(
        "business_id", "BUSINESS", Feed(business, project_business, BUSINESS_ENTRY),
        {"REVIEW": Feed(review, project_review, REVIEW_ENTRY),
         "TIP": Feed(tip, project_tip, TIP_ENTRY),
         "CHECKIN": Feed(checkin, project_checkin, CHECKIN_ENTRY)},
    )


def user_dataset(user: DataFrame, review: DataFrame | None = None, tip: DataFrame | None = None) -> DataFrame:
    """One nested row per user: USER, REVIEW and TIP lists."""
    return entity_dataset(
        "user_id", "USER", Feed(user, project_user, USER_ENTRY),
        {"REVIEW": Feed(review, project_review, REVIEW_ENTRY),
         "TIP": Feed(tip, project_tip, TIP_ENTRY)},
    )
