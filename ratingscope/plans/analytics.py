"""Analytics jobs over the feed tables of a data folder.

Each `run_*` function reads the tables it needs with declared schemas and
returns the lazy result; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators import analytics as A
from ratingscope.operators.canonical import canonical_business, review_dedup
from ratingscope.operators.experience import good_experience_by_year, year_scores
from ratingscope.operators.places import nearest_in_groups
from ratingscope.sources.tables import read_feeds, read_table

BUSINESS_FEEDS = ("business", "review", "tip", "checkin")


def _feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    f = read_feeds(spark, data_dir, *names)
    return [f[n] for n in names]


def run_canonical_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one record per business_id that business-level jobs read, with its record count."""
    return canonical_business(read_table(spark, data_dir, "business"), count_as="records")


def run_review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed reduced to one current row per review_id."""
    return review_dedup(read_table(spark, data_dir, "review"))


def run_checkin_times_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit time of each business's first check-in record."""
    return A.checkin_times_exploded(*_feeds(spark, data_dir, "business", "checkin"))


def run_good_experience_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business and year: good reviews, check-ins, tips and their total."""
    return good_experience_by_year(*_feeds(spark, data_dir, *BUSINESS_FEEDS))


def run_checkins_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per state and year."""
    return A.checkins_by_year(*_feeds(spark, data_dir, "business", "checkin"))


def run_business_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised (business_id, category) pairs."""
    return A.business_category_pairs(read_table(spark, data_dir, "business"))


def run_category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boolean column per category label for every business."""
    return A.category_one_hot(read_table(spark, data_dir, "business"))


def run_trending_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five businesses per state and city for 2017."""
    return A.trending_by_city(*_feeds(spark, data_dir, *BUSINESS_FEEDS))


def run_trending_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two businesses per state for each year 2012-2021."""
    return A.trending_all_years(*_feeds(spark, data_dir, *BUSINESS_FEEDS))


def run_rfn_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two restaurant, food or nightlife businesses per state for 2017."""
    return A.rfn_trending(*_feeds(spark, data_dir, *BUSINESS_FEEDS))


def run_business_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business activity counts as of the end of 2017."""
    return A.business_features_as_of(*_feeds(spark, data_dir, *BUSINESS_FEEDS))


def run_state_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state business, review, tip and check-in totals."""
    return A.state_activity_summary(A.flat_business_features(*_feeds(spark, data_dir, *BUSINESS_FEEDS)))


def run_good_experience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good-experience totals by state and year with subtotals."""
    business, review, tip, checkin = _feeds(spark, data_dir, *BUSINESS_FEEDS)
    return A.good_experience_rollup(good_experience_by_year(business, review, tip, checkin), business)


def run_user_business_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and business: reviews, good reviews, tips and latest activity."""
    return A.user_business_interactions(*_feeds(spark, data_dir, "business", "reviewer", "review", "tip"))


def run_user_category_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, normalised weights of the categories they visited."""
    business, user, review, tip = _feeds(spark, data_dir, "business", "reviewer", "review", "tip")
    return A.user_category_vector(A.user_business_interactions(business, user, review, tip),
                                  A.business_category_pairs(business))


def run_personalized_trending(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Per user, the two top-scoring businesses of the year in the user's strongest category."""
    business, user, review, tip, checkin = _feeds(spark, data_dir, "business", "reviewer", "review", "tip",
                                                  "checkin")
    pairs = A.business_category_pairs(business)
    vector = A.user_category_vector(A.user_business_interactions(business, user, review, tip), pairs)
    return A.personalized_trending(vector, pairs, year_scores(business, review, tip, checkin, year))


def run_city_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coordinates per state and city."""
    return A.city_coordinates(read_table(spark, data_dir, "business"))


def run_business_coordinate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business with usable coordinates."""
    return A.business_coordinate_fill(read_table(spark, data_dir, "business"))


def run_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stars against delivered review ratings."""
    return A.rating_drift(*_feeds(spark, data_dir, "business", "review"))


def run_business_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review volume and rating per business."""
    return A.business_monthly_trend(*_feeds(spark, data_dir, "business", "review"))


def run_checkins_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per weekday and hour over all businesses."""
    return A.checkins_by_weekday_hour(*_feeds(spark, data_dir, "business", "checkin"))


def run_user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, first and last activity, active days and events."""
    return A.user_activity_span(*_feeds(spark, data_dir, "reviewer", "review", "tip"))


def run_top_reviewers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three users with the most good reviews per state."""
    return A.top_reviewers_by_state(*_feeds(spark, data_dir, "business", "reviewer", "review"))


def run_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five businesses for each user that most of their friends liked."""
    return A.friend_recommendations(*_feeds(spark, data_dir, "business", "reviewer", "review", "tip"))


def run_category_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year, the three categories with the most good experiences."""
    business, review, tip, checkin = _feeds(spark, data_dir, *BUSINESS_FEEDS)
    return A.category_trending(good_experience_by_year(business, review, tip, checkin),
                               A.business_category_pairs(business), business)


def run_review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated against delivered review counts for businesses and users."""
    return A.review_count_reconciliation(*_feeds(spark, data_dir, "business", "reviewer", "review"))


def run_nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest businesses within 5 km that share a category with each business."""
    business = read_table(spark, data_dir, "business")
    located = A.first_located_records(business).where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    places = (A.business_category_pairs(business).join(located, "business_id")
              .select(F.col("business_id").alias("id"), F.col("category").alias("group"), "latitude", "longitude"))
    return (nearest_in_groups(places, 3, 5)
            .withColumnsRenamed({"id": "business_id", "neighbour_id": "competitor_id"}))
