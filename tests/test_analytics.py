import pytest

from ratingscope.plans import analytics
from ratingscope.plans.statements import statement
from tests.helpers import assert_same_rows, duck_rows

JOBS = [
    "canonical_business", "review_dedup", "checkin_times_exploded", "good_experience_by_year",
    "checkins_by_year", "business_category_pairs", "trending_by_city", "trending_all_years", "rfn_trending",
    "business_features_as_of", "state_activity_summary", "good_experience_rollup", "user_business_interactions",
    "user_category_vector", "personalized_trending", "city_coordinates", "business_coordinate_fill",
    "rating_drift", "business_monthly_trend", "checkins_by_weekday_hour", "user_activity_span",
    "top_reviewers_by_state", "friend_recommendations", "category_trending","review_count_reconciliation",
]


def test_category_one_hot_matches_pairs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    wide = analytics.run_category_one_hot(spark, data_dir)
    pairs = {(r.business_id, r.category) for r in analytics.run_business_category_pairs(spark, data_dir).collect()}
    labels = [c for c in wide.columns if c != "business_id"]
    got = {(r["business_id"], c) for r in wide.collect() for c in labels if r[c]}
    assert got == pairs
    assert sorted(labels) == sorted({c for _, c in pairs})


def test_user_category_weights_sum_to_one(spark, data_root):
    vec = analytics.run_user_category_vector(spark, f"{data_root}/odd")
    sums = vec.groupBy("user_id").sum("weight").collect()
    assert sums and all(abs(r[1] - 1.0) < 1e-9 for r in sums)


@pytest.mark.parametrize("many", [1, 3, 1000])
def test_friends_whom_many_follow_give_the_same_recommendations(spark, data_root, many):
    from ratingscope.operators.analytics import friend_recommendations
    from ratingscope.sources.tables import read_feeds
    data_dir = f"{data_root}/sf0.01"
    feeds = read_feeds(spark, data_dir, "business", "reviewer", "review", "tip")
    assert_same_rows(friend_recommendations(*feeds.values(), many=many), duck_rows(data_dir, statement("friend_recommendations")))


def test_categories_are_unpacked_after_users_are_dealt_out(spark, data_root):
    plan = analytics.run_user_category_vector(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    dealt = plan.index("REPARTITION_BY_NUM")
    assert plan.index("explode(categories") < dealt and plan.index("partial_sum(n") < dealt  # parents are printed first
