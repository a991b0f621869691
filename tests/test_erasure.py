"""Erasing users: what is left equals what the feeds without them give."""

import pytest
from pyspark.sql import functions as F

from ratingscope.plans import erasure
from ratingscope.session import cut_lineage
from ratingscope.sources.tables import read_table
from ratingscope.sources.text_index import open_index
from tests.helpers import  normalise

TABLES = ["business_dataset", "business_features", "user_dataset", "user_features"]


def rows(df) -> list:
    return normalise([tuple(r) for r in df.collect()])


def test_every_table_equals_one_built_without_the_users(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    gone = read_table(spark, data_dir, "reviewer").where(F.col("user_id").rlike("^[A-D]")).select("user_id").distinct()
    for name in ["business", "reviewer", "review", "tip", "checkin"]:
        table = read_table(spark, data_dir, name)
        if "user_id" in table.columns:
            table = table.join(gone, "user_id", "left_anti").select(*table.columns)
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    stored = erasure.store_all(spark, data_dir)
    once, want = erasure.erase_users(spark, stored, gone), erasure.store_all(spark, str(tmp_path))

    for name in TABLES:
        found, expected = (spark.read.parquet(getattr(s, name)) for s in (once, want))
        assert rows(found.select(*expected.columns)) == rows(expected), name
        assert rows(found) != rows(spark.read.parquet(getattr(stored, name))), name
    columns = ["business_id", "review_id", "review_text", "user_id"]
    found, expected = (spark.read.parquet(s.documents).select(*columns) for s in (once, want))
    assert rows(found) == rows(expected)
    left, full = open_index(spark, once.index), open_index(spark, want.index)
    assert (left.n_docs, left.avgdl) == (full.n_docs, full.avgdl)
    assert rows(left.vocabulary) == rows(full.vocabulary)
    kept = spark.read.parquet(once.documents).select("id")
    assert left.postings.join(kept, "id", "left_anti").count() == 0

    review, tip = (read_table(spark, data_dir, t).where("business_id is not null") for t in ("review", "tip"))
    known = read_table(spark, data_dir, "business").select("business_id").distinct()
    counts = [{r.user_id: r["count"] for r in t.join(known, "business_id", "left_semi").groupBy("user_id").count().collect()}
              for t in (review, tip)]
    report = {r.user_id: (r.reviews, r.tips) for r in spark.read.parquet(once.report).collect()}
    assert report == {r.user_id: tuple(c.get(r.user_id, 0) for c in counts) for r in gone.collect()}

    # Again, and in two portions.
    again = erasure.erase_users(spark, once, gone)
    first = erasure.erase_users(spark, stored, gone.where(F.col("user_id").rlike("^[AB]")))
    second = erasure.erase_users(spark, first, gone.where(F.col("user_id").rlike("^[CD]")))
    for name in [*TABLES, "documents"]:
        expected = rows(spark.read.parquet(getattr(once, name)))
        assert rows(spark.read.parquet(getattr(again, name))) == expected
        assert rows(spark.read.parquet(getattr(second, name))) == expected
    assert sum(r.reviews + r.tips for r in spark.read.parquet(again.report).collect()) == 0


def test_lists_are_cut_without_shuffling_them(spark, data_root):
    from ratingscope.operators.erasure import erase_entries
    from ratingscope.plans.datasets import build_business_dataset
    stored = spark.read.parquet(build_business_dataset(spark, f"{data_root}/odd"))
    users = cut_lineage(stored.select(F.explode("REVIEW.user_id").alias("user_id")).where("user_id < 'M'").distinct())
    left = erase_entries(stored, users)
    assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    assert left.count() == stored.count() and left.where("exists(REVIEW, e -> e.user_id < 'M')").count() == 0
