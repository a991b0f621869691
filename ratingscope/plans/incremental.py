"""Refreshing the stored business feature table with new slices of activity, by merging.

The table is stored batch by batch (see `sources.batches`) and holds business_features
rows plus the list of slices already merged into each row. A merge adds the
slice's review, good-review and tip counts to the businesses it touches and
writes only their new rows. A row that already lists the slice is left alone,
so rerunning a merge, or replaying one that failed halfway, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.predicates import is_good
from ratingscope.functions.timeparse import parse_time
from ratingscope.operators.analytics import flat_business_features
from ratingscope.session import cut_lineage, new_run_dir
from ratingscope.sources.batches import current_rows, has_batches, last_batch, write_batch
from ratingscope.sources.tables import read_feeds

FEATURE_COLUMNS = ["business_id", "num_checkins", "num_tips", "num_reviews", "good_review_count",
                   "business_name", "state", "city", "is_rfn"]
SLICES = "merged_slices"


def create_feature_table(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame,
                         path: str, slice_id: str) -> str:
    """Build the feature table from a first slice of reviews and tips."""
    if has_batches(business.sparkSession, path):
        raise FileExistsError(f"{path} already holds a table")
    feats = (flat_business_features(business, review, tip, checkin, include_null_key=True)
             .withColumn(SLICES, F.array(F.lit(slice_id))))
    write_batch(feats, path, ["business_id"], 0)
    return path


def merge_slice(path: str, review: DataFrame, tip: DataFrame, slice_id: str) -> int:
    """Add one slice of reviews and tips to the stored features; returns the businesses updated."""
    spark = review.sparkSession
    r = review.select("business_id", F.lit(1).alias("r"), F.when(is_good("stars"), 1).otherwise(0).alias("g"),
                      F.lit(0).alias("t"))
    t = tip.select("business_id", F.lit(0).alias("r"), F.lit(0).alias("g"), F.lit(1).alias("t"))
    delta = (r.unionByName(t).where(F.col("business_id").isNotNull()).groupBy("business_id")
             .agg(F.sum("r").alias("dr"), F.sum("g").alias("dg"), F.sum("t").alias("dt")))
    current = current_rows(spark, path, ["business_id"], delta)
    todo = current.where(~F.array_contains(SLICES, slice_id)).join(delta, "business_id")
    updated = todo.select(
        "business_id", "num_checkins", (F.col("num_tips") + F.col("dt")).cast("long").alias("num_tips"),
        (F.col("num_reviews") + F.col("dr")).cast("long").alias("num_reviews"),
        (F.col("good_review_count") + F.col("dg")).cast("long").alias("good_review_count"),
        "business_name", "state", "city", "is_rfn", F.array_append(SLICES, F.lit(slice_id)).alias(SLICES))
    updated = cut_lineage(updated)
    count = updated.count()
    if count:
        write_batch(updated, path, ["business_id"], last_batch(spark, path) + 1)
    return count


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return current_rows(spark, path, ["business_id"]).select(*FEATURE_COLUMNS)


# Activity dated before this time forms the first slice; everything else is merged later.
SPLIT_TIME = "2021-01-01 00:00:00"


def run_incremental_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from activity before 2021, merge the rest, and return the stored table."""
    f = read_feeds(spark, data_dir, "business", "review", "tip", "checkin")
    split = parse_time(F.lit(SPLIT_TIME))

    def older(df: DataFrame) -> DataFrame:
        return df.where(F.coalesce(parse_time("date") < split, F.lit(False)))

    def newer(df: DataFrame) -> DataFrame:
        return df.where(~F.coalesce(parse_time("date") < split, F.lit(False)))

    path = new_run_dir(spark, "incremental_business_features")
    create_feature_table(f["business"], older(f["review"]), older(f["tip"]), f["checkin"], path, "before-2021")
    merge_slice(path, newer(f["review"]), newer(f["tip"]), "from-2021")
    return read_features(spark, path)
