"""Row-level rules on small invented rows: time text, ratings, check-in strings, categories, projections."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ratingscope.functions.predicates import checkin_count, good_count, is_good, is_rfn
from ratingscope.functions.timeparse import parse_time, year_of
from ratingscope.operators.nesting import project_business, project_checkin, project_review, project_tip, project_user


def one(spark, value, ddl, expr):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,want", [
    ("2017-03-05 07:04:09", dt.datetime(2017, 3, 5, 7, 4, 9)),
    ("2017-3-5 7:4:9", dt.datetime(2017, 3, 5, 7, 4, 9)),
    ("  2017-12-31 23:59:59 ", dt.datetime(2017, 12, 31, 23, 59, 59)),
    ("2018-01-01 00:00:00", dt.datetime(2018, 1, 1, 0, 0, 0)),
    ("2017-02-30 10:00:00", None),
    ("2017-03-05T07:04:09", None),
    ("2017", None),
    ("", None),
    (None, None),
    ("2017-03-05 24:00:00", None),
    ("2017-003-05 07:04:09", None),
    ("not a date", None),
])
def test_parse_time(spark, text, want):
    assert one(spark, text, "string", parse_time) == want


@pytest.mark.parametrize("stars,want", [(4.0, True), (4.5, True), (3.5, False), (5.0, True), (None, False),
                                        (float("nan"), False), (1.0, False)])
def test_is_good(spark, stars, want):
    assert one(spark, stars, "double", is_good) is want


def test_good_count_in_arrays(spark):
    assert one(spark, [4.0, 3.5, None, float("nan"), 5.0], "array<double>", good_count) == 2
    assert one(spark, None, "array<double>", good_count) == 0


@pytest.mark.parametrize("packed,want", [("a, b, c", 3), ("", 1), ("a,b", 1), (",", 1), (", ", 2), (None, 0),
                                         ("2017-01-01 10:00:00, 2017-02-01 11:00:00", 2)])
def test_checkin_count(spark, packed, want):
    assert one(spark, packed, "string", checkin_count) == want


@pytest.mark.parametrize("categories,want", [
    ("Restaurants, Pizza", True), ("Bars,  NIGHTLIFE ", True), ("Coffee & Tea,Food", True),
    ("Fast Food, Food Trucks", False), ("Seafood", False), ("\tfood\t", True), (" Food", True),
    (None, False), ("", False), ("Shopping , Fashion", False),
])
def test_is_rfn(spark, categories, want):
    assert one(spark, categories, "string", is_rfn) is want


def test_projections(spark):
    # Invented feed rows with the shapes the feeds deliver.
    b = spark.createDataFrame([("b1", "Café Uno", "Town", "NV", "Food, Bars", 4.5)],
                              "business_id string, name string, city string, state string, categories string, stars double")
    assert tuple(project_business(b).first()) == ("b1", "Café Uno", "Town", "NV", "Food, Bars", 4.5)
    r = spark.createDataFrame([("r1", "u1", "b1", 5.0, "great", "2017-1-2 3:04:05")],
                              "review_id string, user_id string, business_id string, stars double, text string, date string")
    assert tuple(project_review(r).first()) == ("b1", "u1", "r1", dt.datetime(2017, 1, 2, 3, 4, 5), 5.0, "great")
    c = spark.createDataFrame([("b1", "2017-01-01 10:00:00, 2017-01-02 10:00:00")], "business_id string, date string")
    assert tuple(project_checkin(c).first()) == ("b1", "2017-01-01 10:00:00, 2017-01-02 10:00:00")
    t = spark.createDataFrame([("u1", "b1", "nice", "bad date")], "user_id string, business_id string, text string, date string")
    assert tuple(project_tip(t).first()) == ("b1", "u1", "nice", None)
    u = spark.createDataFrame([("u1", "Ann", 10, 4.5)], "user_id string, name string, review_count long, average_stars double")
    assert tuple(project_user(u).first()) == ("u1", "Ann", 10, 4.5)


def test_nested_lists_sorted_nulls_first_and_orphans_dropped(spark):
    from ratingscope.operators.nesting import business_dataset
    # Invented rows: a repeated business record, a NULL key, an orphan review, NULL and NaN ratings.
    b = spark.createDataFrame([("b1", "Zed", "X", "NV", "Food", 3.0), ("b1", "Abe", "X", "NV", "Food", 4.0),
                               (None, "Nil", None, None, None, None), ("b2", "Two", "Y", "AZ", None, 2.0)],
                              "business_id string, name string, city string, state string, categories string, stars double")
    r = spark.createDataFrame([("r2", "u1", "b1", 5.0, "t", "2017-01-01 00:00:00"),
                               ("r1", "u1", "b1", None, "t", "2017-01-01 00:00:00"),
                               ("r3", None, "b1", float("nan"), None, None),
                               ("r4", "u2", "zz", 5.0, "orphan", "2017-01-01 00:00:00"),
                               ("r5", "u2", None, 5.0, "no key", "2017-01-01 00:00:00")],
                              "review_id string, user_id string, business_id string, stars double, text string, date string")
    rows = {x.business_id: x for x in business_dataset(b, r).collect()}
    assert set(rows) == {"b1", "b2", None}
    assert [e.name for e in rows["b1"].BUSINESS] == ["Abe", "Zed"]
    assert [e.review_id for e in rows["b1"].REVIEW] == ["r3", "r1", "r2"]
    assert rows["b2"].REVIEW is None and rows[None].REVIEW is None and rows["b1"].TIP is None
    assert math.isnan(rows["b1"].REVIEW[0].star_rating)


def test_entity_dataset_is_generic(spark):
    from pyspark.sql import types as T
    from ratingscope.operators.nesting import Feed, entity_dataset
    # Invented rows: shops keyed by city, with visits; one visit names an unknown city.
    shops = spark.createDataFrame([("Reno", "s1"), ("Reno", "s0"), ("Elko", "s2")], "city string, shop string")
    visits = spark.createDataFrame([("Reno", 3), ("Reno", 1), ("Nowhere", 9)], "city string, n int")
    entry = T.StructType([T.StructField("city", T.StringType()), T.StructField("n", T.IntegerType())])
    ds = entity_dataset("city", "SHOP", Feed(shops, lambda d: d.select("city", "shop"), None),
                        {"VISIT": Feed(visits, lambda d: d.select("city", "n"), entry),
                         "NONE": Feed(None, lambda d: d, entry)})
    rows = {r.city: r for r in ds.collect()}
    assert set(rows) == {"Reno", "Elko"}
    assert [s.shop for s in rows["Reno"].SHOP] == ["s0", "s1"]
    assert [v.n for v in rows["Reno"].VISIT] == [1, 3]
    assert rows["Elko"].VISIT is None and rows["Reno"].NONE is None
    assert ds.schema["NONE"].dataType == T.ArrayType(entry)


def test_second_sixty_is_no_time(spark):
    times = ["2017-12-31 23:59:60", "2017-12-31 23:59:59", "2017-1-2 3:4:5"]
    found = spark.createDataFrame([(t,) for t in times], "t string").select(year_of("t")).collect()
    assert [r[0] for r in found] == [None, 2017, 2017]
