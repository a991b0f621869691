"""Joins and frames over time against DuckDB statements and plain loops over made-up events."""

import datetime as dt
import random

import pytest

from ratingscope.operators.timelines import count_events_within, last_event_before, seconds, sliding_days
from ratingscope.plans import timelines
from ratingscope.plans.statements import statement
from tests.helpers import assert_same_rows, duck_rows, normalise

START = dt.datetime(1969, 12, 28)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["review_last_tip", "checkins_before_review", "business_28_day_reviews"])
def test_job_matches_statement(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(timelines, f"run_{name}")(spark, data_dir), duck_rows(data_dir, statement(name)))


def made_up_times(seed: int, n: int) -> list[tuple]:
    """Keys and times on few distinct seconds around bucket edges, some missing."""
    dice = random.Random(seed)
    return [(dice.choice(["a", "a", "a", "b", "c", None]),
             dice.choice([None] + [START + dt.timedelta(seconds=dice.randrange(0, 9 * 24) * 3600 + dice.choice([0, 0, 1, -1]))] * 9))
            for _ in range(n)]


def test_last_earlier_event_with_ties(spark):
    rows = made_up_times(1, 300)
    events = [(k, t, random.Random(i).choice([None, "", "x", "y"])) for i, (k, t) in enumerate(made_up_times(2, 80))]
    events += events[:20]
    left = spark.createDataFrame(rows, "k string, event timestamp_ntz")  # a name that is used inside, too
    right = spark.createDataFrame(events, "k string, t timestamp_ntz, note string")
    want = []
    for k, t in rows:
        earlier = [(e, note is not None, note or "") for key, e, note in events if k and t and key == k and e and e < t]
        last = max(earlier, default=None)
        want.append((k, t, last and (last[0], last[2] if last[1] else None)))
    found = last_event_before(left, right, "k", "event", "last").collect()
    assert normalise([(r.k, r.event, r.last and tuple(r.last)) for r in found]) == normalise(want)
    assert last_event_before(left, right.limit(0), "k", "event", "last").where("last is not null").count() == 0


@pytest.mark.parametrize("span", [3600, 24 * 3600])
def test_events_within_a_span(spark, span):
    rows, events = made_up_times(3, 300), made_up_times(4, 200)
    events += events[:30]
    left = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    right = spark.createDataFrame(events, "k string, e timestamp_ntz")
    want = [(k, t, None if t is None else sum(bool(k and key == k and e and t - dt.timedelta(seconds=span) <= e <= t)
                                              for key, e in events)) for k, t in rows]
    found = count_events_within(left, right, "k", "t", "e", span, "n").collect()
    assert normalise([tuple(r) for r in found]) == normalise(want)


def test_frame_over_days_without_rows(spark):
    days = [(1, 4.0), (1, None), (2, float("nan")), (8, 1.0), (9, 2.0), (30, None)]
    rows = spark.createDataFrame([("k", dt.datetime(2020, 1, d, 5), v) for d, v in days], "k string, t timestamp_ntz, v double")
    found = {r.day.day: (r.rows, r.mean) for r in sliding_days(rows, "k", "t", "v", 7).collect()}
    assert found == {1: (2, 4.0), 2: (3, 4.0), 8: (2, 1.0), 9: (2, 1.5), 30: (1, None)}


def test_seconds_do_not_depend_on_the_time_zone(spark):
    """02:30 doesn't exist in New York on the day that summer time begins; a feed's zone-less time can still hold it."""
    times = [dt.datetime(2020, 3, 8, 2, 30), dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(2020, 11, 1, 1, 30)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select("t", seconds("t").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.t: r.s for r in rows} == {t: (t - dt.datetime(1970, 1, 1)).total_seconds() for t in times}
