import datetime as dt

import pytest

from ratingscope.plans import datasets, trending
from ratingscope.plans.statements import statement
from tests.helpers import assert_same_rows, duck_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranking_from_a_stored_dataset_equals_that_from_feeds(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(trending.run_trending_from_stored_dataset(spark, data_dir),
                     duck_rows(data_dir, statement("trending_businesses")))


def test_hand_worked_ranking_of_a_stored_dataset(spark):
    from ratingscope.operators.experience import trending_from_dataset
    from ratingscope.schemas import BUSINESS_DATASET
    day, late = dt.datetime(2017, 12, 31, 23, 59, 59), dt.datetime(2018, 1, 1)

    def place(name, state):
        return [("b", name, "c", state, None, 3.0)]

    rows = [  # invented businesses
        ("b1", place("One", "NV"), [("b1", "u", "r", t, s, "x") for t, s in ((day, 4.0), (day, 3.5), (late, 5.0), (None, 5.0),
                                                                         (day, float("nan")), (day, None))], None, None),
        ("b2", place("Two", "NV"), None, [("b2", "u", "x", day), ("b2", "u", "x", late)],
         [("b2", "2017-1-2 3:4:5, 2017-12-31 23:59:60, 2017-02-30 01:00:00, 2018-01-01 00:00:00")]),
        ("b3", place("Three", "NV"), None, None, None),
        ("b4", place("Four", None), None, None, None),
        (None, place("None", "NV"), None, None, None),
    ]
    dataset = spark.createDataFrame(rows, BUSINESS_DATASET)
    assert sorted(map(tuple, trending_from_dataset(dataset).collect()), key=str) == [
        ("NV", "b1", "One", 1), ("NV", "b2", "Two", 2), (None, "b4", "Four", 0)]
    without = trending_from_dataset(dataset.select("business_id", "BUSINESS"), n=1)
    assert {r[1]: r[3] for r in without.collect()} == {"b1": 0, "b4": 0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_view_of_three_column_groups(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = duck_rows(data_dir, f"SELECT * FROM (\n{statement('business_client_view')}\n) JOIN (\n"
                               f"{statement('business_coordinate_fill')}\n) USING (business_id)")
    assert_same_rows(datasets.run_business_view_with_coordinates(spark, data_dir), want)


def test_features_need_business_column(spark, data_root):
    from ratingscope.operators.features import business_features
    ds = spark.read.parquet(datasets.build_business_dataset(spark, f"{data_root}/sf0.001")).drop("BUSINESS")
    with pytest.raises(ValueError):
        business_features(ds)


def test_dataset_from_some_feeds_counts_zero(spark, data_root):
    from ratingscope.operators.features import business_features
    path = datasets.build_business_dataset(spark, f"{data_root}/sf0.001", feeds=("review",))
    ds = spark.read.parquet(path)
    assert ds.where("TIP IS NOT NULL OR CHECKIN IS NOT NULL").count() == 0
    feats = business_features(ds).collect()
    assert all(r.num_tips == 0 and r.num_checkins == 0 for r in feats)
    assert sum(r.num_reviews for r in feats) > 0


def test_dataset_refuses_existing_path(spark, data_root):
    path = datasets.build_business_dataset(spark, f"{data_root}/sf0.001")
    with pytest.raises(Exception):
        datasets.build_business_dataset(spark, f"{data_root}/sf0.001", out_dir=path)
