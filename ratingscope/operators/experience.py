"""Good experiences: good reviews, check-ins and tips of a business in a calendar year.

The three kinds of activity are projected to (business_id, year, part) rows,
unioned and summed in a single aggregation. Partial aggregation on the map side
means a very popular business contributes one row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.predicates import checkin_pieces, count_of, is_good
from ratingscope.functions.timeparse import parse_time, year_of
from ratingscope.operators.canonical import business_profile, checkin_times
from ratingscope.operators.features import business_attributes
from ratingscope.operators.ranking import top_n_per_group


def experience_events(review: DataFrame, tip: DataFrame, checkin: DataFrame,
                      year: int | None = None) -> DataFrame:
    """(business_id, year, r, c, t) rows: one per good review, check-in piece and tip with a year."""
    r = (review.where(F.col("business_id").isNotNull() & is_good("stars"))
         .select("business_id", year_of("date").alias("year"),
                 F.lit(1).alias("r"), F.lit(0).alias("c"), F.lit(0).alias("t")))
    t = (tip.where(F.col("business_id").isNotNull())
         .select("business_id", year_of("date").alias("year"),
                 F.lit(0).alias("r"), F.lit(0).alias("c"), F.lit(1).alias("t")))
    c = (checkin_times(checkin)
         .select("business_id", F.year("checkin_time").alias("year"),
                 F.lit(0).alias("r"), F.lit(1).alias("c"), F.lit(0).alias("t")))
    events = r.unionByName(t).unionByName(c).where(F.col("year").isNotNull())
    if year is not None:
        events = events.where(F.col("year") == F.lit(year))
    return events


def good_experience_by_year(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame,
                            year: int | None = None) -> DataFrame:
    """Per known business and year with activity: good_reviews, checkins, tips and their total."""
    sums = (experience_events(review, tip, checkin, year).groupBy("business_id", "year")
            .agg(F.sum("r").cast("long").alias("good_reviews"), F.sum("c").cast("long").alias("checkins"),
                 F.sum("t").cast("long").alias("tips")))
    known = business.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    return (sums.join(known, "business_id", "left_semi")
            .select("business_id", F.col("year").cast("int"), "good_reviews", "checkins", "tips",
                    (F.col("good_reviews") + F.col("checkins") + F.col("tips")).alias("total")))


def year_scores(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame,
                year: int) -> DataFrame:
    """Every known business with its first record's profile and its score for `year` (0 when idle)."""
    totals = (experience_events(review, tip, checkin, year).groupBy("business_id")
              .agg((F.sum("r") + F.sum("c") + F.sum("t")).cast("long").alias("score")))
    return (business_profile(business).join(totals, "business_id", "left")
            .withColumn("score", F.coalesce("score", F.lit(0).cast("long"))))


def rank_by_score(scored: DataFrame, group: list[str], n: int) -> DataFrame:
    """Top n per group by score, ties broken by business_id ascending, with rank 1..n."""
    return top_n_per_group(scored, group, [F.col("score").desc(), F.col("business_id").asc()], n)


def trending_businesses(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame,
                        year: int = 2017, n: int = 2, by: str = "state") -> DataFrame:
    """The n businesses per `by` group with the most good experiences in `year`.

    The score column is named `good_experience_count_<year>`; a score of 0 qualifies.
    """
    ranked = rank_by_score(year_scores(business, review, tip, checkin, year), [by], n)
    return ranked.select(by, "business_id", "business_name",
                         F.col("score").alias(f"good_experience_count_{year}"))


def dataset_scores(dataset: DataFrame, year: int) -> DataFrame:
    """Name, place and score for `year` of every business in a nested dataset, without its feeds.

    A list that the dataset lacks counts 0. Only the times and ratings of the
    lists are read, not their text.
    """

    def in_year(time: Column) -> Column:
        return F.coalesce(F.year(time) == F.lit(year), F.lit(False))

    flags = {
        "REVIEW": lambda: F.zip_with("REVIEW.timestamp", "REVIEW.star_rating", lambda t, s: in_year(t) & is_good(s)),
        "TIP": lambda: F.transform("TIP.timestamp", lambda t: in_year(t)),
        "CHECKIN": lambda: F.transform(checkin_pieces(F.get(F.col("CHECKIN.timestamps"), 0)),
                                       lambda piece: in_year(parse_time(piece))),
    }
    score = F.lit(0).cast("long")
    for name, made in flags.items():
        if name in dataset.columns:
            score = score + count_of(F.filter(made(), lambda counts: counts))
    return (dataset.where(F.col("business_id").isNotNull())
            .select("business_id", *business_attributes(dataset), score.alias("score")))


def trending_from_dataset(dataset: DataFrame, year: int = 2017, n: int = 2, by: str = "state") -> DataFrame:
    """The ranking of `trending_businesses`, from a nested business dataset alone."""
    ranked = rank_by_score(dataset_scores(dataset, year), [by], n)
    return ranked.select(by, "business_id", "business_name", F.col("score").alias(f"good_experience_count_{year}"))


def good_experience_count(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame,
                          year: int = 2017) -> DataFrame:
    """Every known business with its good reviews, check-ins and tips in `year`, and their total (0 when idle)."""
    parts = (experience_events(review, tip, checkin, year).groupBy("business_id")
             .agg(F.sum("r").alias("good_reviews"), F.sum("c").alias("checkins"), F.sum("t").alias("tips")))
    out = business_profile(business).join(parts, "business_id", "left")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["good_reviews", "checkins", "tips"]]
    total = sum((F.coalesce(c, F.lit(0)) for c in ["good_reviews", "checkins", "tips"]), F.lit(0)).cast("long")
    return out.select("business_id", "state", "business_name", F.lit(year).cast("int").alias("year"), *zero,
                      total.alias("total"))
