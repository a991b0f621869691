"""Plan-shape checks: pruning, pushdown, group limits and no Python evaluation in the hot paths."""

import pytest

from ratingscope.operators import analytics as A
from ratingscope.operators.experience import trending_businesses
from ratingscope.operators.features import business_features, user_features
from ratingscope.operators.nesting import business_dataset, user_dataset
from ratingscope.plans import datasets
from ratingscope.sources.tables import read_feeds

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return read_feeds(spark, f"{data_root}/sf0.01", "business", "reviewer", "review", "tip", "checkin")


def test_feature_scan_skips_text(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    path = datasets.build_business_dataset(spark, f"{data_root}/sf0.001")
    plan = plan_text(business_features(spark.read.parquet(path)))
    schema = plan[plan.index("ReadSchema"):]
    assert "star_rating" in schema and "text" not in schema.split("]")[0]
    user_path = datasets.build_user_dataset(spark, f"{data_root}/sf0.001")
    uplan = plan_text(user_features(spark.read.parquet(user_path)))
    assert "text" not in uplan[uplan.index("ReadSchema"):].split("]")[0]


def test_trending_limits_groups_before_shuffle(feeds):
    plan = plan_text(trending_businesses(feeds["business"], feeds["review"], feeds["tip"], feeds["checkin"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(business_id)" in plan


@pytest.mark.parametrize("build", [
    lambda f: business_dataset(f["business"], f["review"], f["tip"], f["checkin"]),
    lambda f: user_dataset(f["reviewer"], f["review"], f["tip"]),
    lambda f: trending_businesses(f["business"], f["review"], f["tip"], f["checkin"]),
    lambda f: A.good_experience_rollup(
        A.good_experience_by_year(f["business"], f["review"], f["tip"], f["checkin"]), f["business"]),
    lambda f: A.user_activity_span(f["reviewer"], f["review"], f["tip"]),
    lambda f: A.category_trending(A.good_experience_by_year(f["business"], f["review"], f["tip"], f["checkin"]),
                                  A.business_category_pairs(f["business"]), f["business"]),
])
def test_no_python_evaluation(feeds, build):
    plan = plan_text(build(feeds))
    assert not any(n in plan for n in PYTHON_NODES)


def test_aggregations_are_partial(feeds):
    plan = plan_text(business_dataset(feeds["business"], feeds["review"], feeds["tip"], feeds["checkin"]))
    assert plan.count("partial_collect_list") == 4


def test_search_pushes_terms_into_postings_scan(spark, data_root):
    from ratingscope.operators import search as S
    from ratingscope.plans import search as P
    from ratingscope.sources.text_index import open_index
    _, index_path = P.review_index(spark, f"{data_root}/sf0.001")
    ix = open_index(spark, index_path)
    exp = P._expansions(ix, S.query_frame(spark, "green curry", 1, 10))
    plan = plan_text(S.scored_hits(exp, ix.postings, ix.n_docs, ix.avgdl))
    assert "PushedFilters: [In(term" in plan or "PushedFilters: [IsNotNull(term), In(term" in plan


def test_bucketed_groups_join_without_an_exchange(spark, data_root):
    from ratingscope.plans.statements import statement
    from tests.helpers import assert_same_rows, duck_rows
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        data_dir = f"{data_root}/sf0.001"
        view = datasets.bucketed_business_view(spark, data_dir, buckets=4)
        plan = plan_text(view)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert_same_rows(view, duck_rows(data_dir, statement("business_client_view")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
