import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ratingscope.plans import incremental, streams
from ratingscope.plans.statements import statement
from ratingscope.schemas import TABLE_SCHEMAS
from ratingscope.sources.batches import current_rows, write_batch
from ratingscope.sources.tables import read_table
from ratingscope.streaming import jobs as J
from ratingscope.streaming.pairs import ANY_LATENESS, tip_review_pairs, tip_review_pairs_result
from tests.helpers import assert_same_rows, duck_rows


def split_into_files(src: str, folder: str, table: str, parts: int, seed: int = 7) -> list[str]:
    """Write a shuffled copy of one table as `parts` files named <table>-NNN.parquet."""
    t = pq.read_table(src)
    order = list(range(t.num_rows))
    random.Random(seed).shuffle(order)
    t = t.take(order)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


def _stage(data_dir, landing, tables, parts, upto):
    """Place the first `upto` files of each split table into the landing folder."""
    staging = landing + "-all"
    os.makedirs(staging, exist_ok=True)
    os.makedirs(landing, exist_ok=True)
    for t in tables:
        if not os.path.exists(os.path.join(staging, f"{t}-000.parquet")):
            split_into_files(f"{data_dir}/{t}.parquet", staging, t, parts)
        for i in range(upto):
            name = f"{t}-{i:03d}.parquet"
            dst = os.path.join(landing, name)
            if not os.path.exists(dst):
                os.link(os.path.join(staging, name), dst)


PAT = {"review": "review-*.parquet", "tip": "tip-*.parquet"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_review_counts_resumes(spark, data_root, scale, landing, tmp_path):
    data_dir = f"{data_root}/{scale}"
    work = str(tmp_path / "work")
    _stage(data_dir, landing, ["review"], 4, 2)
    J.review_counts(spark, landing, work, PAT["review"], max_files=1)
    _stage(data_dir, landing, ["review"], 4, 4)
    J.review_counts(spark, landing, work, PAT["review"], max_files=1)
    J.review_counts(spark, landing, work, PAT["review"], max_files=1)
    got = J.review_counts_result(spark, work, read_table(spark, data_dir, "business"))
    assert_same_rows(got, duck_rows(data_dir, statement("stream_review_counts")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_trending_resumes(spark, data_root, scale, landing, tmp_path):
    data_dir = f"{data_root}/{scale}"
    work = str(tmp_path / "work")
    b, c = read_table(spark, data_dir, "business"), read_table(spark, data_dir, "checkin")
    _stage(data_dir, landing, ["review", "tip"], 3, 1)
    J.trending(spark, landing, work, b, c, pattern=PAT, max_files=1)
    _stage(data_dir, landing, ["review", "tip"], 3, 3)
    J.trending(spark, landing, work, b, c, pattern=PAT, max_files=1)
    assert_same_rows(J.trending_result(spark, work), duck_rows(data_dir, statement("trending_businesses")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_business_dataset_upsert(spark, data_root, scale, landing, tmp_path):
    data_dir = f"{data_root}/{scale}"
    work = str(tmp_path / "work")
    b, c = read_table(spark, data_dir, "business"), read_table(spark, data_dir, "checkin")
    _stage(data_dir, landing, ["review", "tip"], 3, 2)
    J.business_dataset_upsert(spark, landing, work, b, c, pattern=PAT, max_files=1)
    _stage(data_dir, landing, ["review", "tip"], 3, 3)
    J.business_dataset_upsert(spark, landing, work, b, c, pattern=PAT, max_files=1)
    assert_same_rows(J.business_dataset_result(spark, work), duck_rows(data_dir, statement("business_dataset")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_daily_state_reviews(spark, data_root, scale, landing, tmp_path):
    data_dir = f"{data_root}/{scale}"
    work = str(tmp_path / "work")
    _stage(data_dir, landing, ["review"], 3, 3)
    J.daily_state_reviews(spark, landing, work, read_table(spark, data_dir, "business"), PAT["review"], 1)
    assert_same_rows(J.daily_state_reviews_result(spark, work), duck_rows(data_dir, statement("stream_daily_state_reviews")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_user_sessions(spark, data_root, scale, landing, tmp_path):
    data_dir = f"{data_root}/{scale}"
    work = str(tmp_path / "work")
    _stage(data_dir, landing, ["review", "tip"], 3, 1)
    J.user_sessions(spark, landing, work, pattern=PAT, max_files=1)
    _stage(data_dir, landing, ["review", "tip"], 3, 3)
    J.user_sessions(spark, landing, work, pattern=PAT, max_files=1)
    assert_same_rows(J.user_sessions_result(spark, work), duck_rows(data_dir, statement("stream_user_sessions")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_review_dedup(spark, data_root, scale, landing, tmp_path):
    data_dir = f"{data_root}/{scale}"
    work = str(tmp_path / "work")
    _stage(data_dir, landing, ["review"], 4, 4)
    J.review_dedup(spark, landing, work, PAT["review"], 1)
    assert_same_rows(J.review_dedup_result(spark, work), duck_rows(data_dir, statement("review_dedup")))


def test_merge_twice_changes_nothing(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    f = {t: read_table(spark, data_dir, t) for t in ["business", "review", "tip", "checkin"]}
    path = str(tmp_path / "feats")
    old = f["review"].where("date < '2019'")
    new = f["review"].where("date >= '2019' OR date IS NULL")
    incremental.create_feature_table(f["business"], old, f["tip"].limit(0), f["checkin"], path, "s1")
    incremental.merge_slice(path, new, f["tip"], "s2")
    once = sorted(map(tuple, incremental.read_features(spark, path).collect()), key=str)
    incremental.merge_slice(path, new, f["tip"], "s2")
    twice = sorted(map(tuple, incremental.read_features(spark, path).collect()), key=str)
    assert once == twice


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    folder = str(tmp_path / "tables")
    for t in ["business", "review"]:
        spark.read.parquet(f"{data_dir}/{t}.parquet").repartition(3).write.parquet(f"{folder}/{t}.parquet")
    got = streams.run_stream_review_counts(spark, folder)
    assert_same_rows(got, duck_rows(data_dir, statement("stream_review_counts")))


def test_batches_keep_the_latest_rows_of_every_key(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k string, n int"

    def now(wanted=None) -> list:
        return sorted(map(tuple, current_rows(spark, path, ["k"], wanted).collect()), key=str)

    write_batch(spark.createDataFrame([], schema), path, ["k"], 0)
    assert now() == []
    write_batch(spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], schema), path, ["k"], 9)
    for _ in range(2):  # the second time repeats the batch, as after a failure
        write_batch(spark.createDataFrame([("b", 20), ("b", 21), (None, None), ("c", 4)], schema), path, ["k"], 10)
        assert now() == sorted([("a", 1), ("a", 1), ("b", 20), ("b", 21), (None, None), ("c", 4)], key=str)
    assert now(spark.createDataFrame([("b",), ("x",), (None,)], "k string")) == [("b", 20), ("b", 21)]


def test_dataset_stream_goes_on_after_a_stopped_first_write(spark, data_root, tmp_path):
    data_dir, work = f"{data_root}/sf0.001", str(tmp_path / "work")
    os.makedirs(f"{work}/dataset/batch_id=0/_temporary/0")  # made to look like a first write that was killed
    J.business_dataset_upsert(spark, data_dir, work, read_table(spark, data_dir, "business"), read_table(spark, data_dir, "checkin"))
    assert_same_rows(J.business_dataset_result(spark, work), duck_rows(data_dir, statement("business_dataset")))


def test_trending_stream_starts_with_a_batch_of_other_years(spark, data_root, landing, tmp_path):
    data_dir, work = f"{data_root}/sf0.001", str(tmp_path / "work")
    _stage(data_dir, landing, ["review", "tip"], 1, 1)
    f = {t: spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("business", "checkin")}
    J.trending(spark, landing, work, f["business"], f["checkin"].limit(0), year=1999,
               pattern={"review": "review-*.parquet", "tip": "tip-*.parquet"})
    assert {r.good_experience_count_1999 for r in J.trending_result(spark, work, 1999).collect()} == {0}


def test_stream_landing_reports_quarantine_and_unrouted(spark, data_root, landing, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    work = str(tmp_path / "work")
    _stage(data_dir, landing, ["feed_line"], 2, 2)
    J.landing_ingest(spark, landing, work, "feed_line-*.parquet", 1)
    files = {r.file_path.rsplit("/", 1)[-1] for r in J.unrouted_files(spark, work).collect()}
    assert files == {"photo.json", "Business_extra.JSON"}
    bad = J.landing_quarantine(spark, work).collect()
    assert bad and all(r.line is not None and r.line_no >= 1 for r in bad)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tip_review_pairs_in_any_order(spark, data_root, scale, landing, tmp_path):
    data_dir = f"{data_root}/{scale}"
    work = str(tmp_path / "work")
    _stage(data_dir, landing, ["review", "tip"], 3, 1)
    tip_review_pairs(spark, landing, work, ANY_LATENESS, pattern=PAT, max_files=1)
    _stage(data_dir, landing, ["review", "tip"], 3, 3)
    tip_review_pairs(spark, landing, work, ANY_LATENESS, closed=True, pattern=PAT, max_files=1)
    assert_same_rows(tip_review_pairs_result(spark, work), duck_rows(data_dir, statement("stream_tip_review_pairs")))


def test_tip_review_pairs_forget_old_rows(spark, landing, tmp_path):
    """With two days of lateness, later rows push earlier ones out of the state and settle unpaired tips."""
    work = str(tmp_path / "work")
    os.makedirs(landing)

    def arrive(table: str, part: int, rows: list[tuple]) -> None:
        schema = TABLE_SCHEMAS[table]
        names = ["user_id", "business_id", "date", "text" if table == "tip" else "review_id"]
        full = [tuple(dict(zip(names, row)).get(f.name) for f in schema) for row in rows]
        pq.write_table(spark.createDataFrame(full, schema).toArrow(), f"{landing}/{table}-{part}.parquet")

    def run(closed: bool = False) -> set:
        tip_review_pairs(spark, landing, work, timedelta(days=2), closed=closed, pattern=PAT)
        return {(r.tip_text, r.review_id) for r in tip_review_pairs_result(spark, work).collect()}

    def waiting(side: str) -> int:
        return spark.read.format("statestore").option("joinSide", side).load(f"{work}/checkpoint").count()

    arrive("tip", 0, [("u", "b", "1960-01-02 00:00:00", "a day apart"), ("u", "b", "1960-01-05 00:00:00", "alone"),
                      ("", "", "1960-01-05 00:00:00", "empty ids")])
    arrive("review", 0, [("u", "b", "1960-01-03 00:00:00", "r1"), ("u", "b", "1960-01-03 00:00:01", "r2"),
                         ("u", "other", "1960-01-05 00:00:00", "r3")])
    assert run() == {("a day apart", "r1")}
    assert (waiting("left"), waiting("right")) == (3, 3)
    arrive("tip", 1, [("u", "b", "1960-03-01 00:00:00", "new")])
    assert run() == {("a day apart", "r1")}  # reviews may still come: the slower feed sets the limit
    arrive("tip", 2, [("v", "other", "1960-03-01 00:00:00", "newest")])
    arrive("review", 1, [("v", "b", "1960-03-01 00:00:00", "r4")])
    assert run() == {("a day apart", "r1"), ("alone", None), ("empty ids", None)}
    assert (waiting("left"), waiting("right")) == (2, 1)
    arrive("review", 2, [("u", "b", "1960-01-05 00:00:00", "too late"), ("u", "b", "1960-02-29 12:00:00", "late")])
    settled = {("a day apart", "r1"), ("alone", None), ("empty ids", None), ("new", "late")}
    assert run() == settled
    assert run(closed=True) == settled | {("newest", None)}
