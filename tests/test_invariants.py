"""Results do not depend on the session time zone or on the number of shuffle partitions."""

import pytest

from ratingscope.plans import analytics, search, trending


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [
    trending.run_trending_businesses, analytics.run_business_monthly_trend, analytics.run_user_activity_span,
    analytics.run_checkins_by_weekday_hour, analytics.run_business_features_as_of,
])
def test_time_zone_does_not_matter(spark, data_root, job):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = _rows(job(spark, data_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        b = _rows(job(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b


@pytest.mark.parametrize("job", [search.run_review_documents, analytics.run_good_experience_by_year,
                                 analytics.run_personalized_trending])
def test_partition_count_does_not_matter(spark, data_root, job):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = _rows(job(spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = _rows(job(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
