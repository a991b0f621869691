"""Erasing users from everything that is derived from the feeds and stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators.erasure import erase_entries, erased_per_user, touched_keys
from ratingscope.operators.features import business_features
from ratingscope.operators.search import broadcast_if_small
from ratingscope.plans.datasets import (
    build_business_dataset, build_business_features, build_user_dataset, build_user_features,
)
from ratingscope.plans.search import store_review_documents
from ratingscope.session import cut_lineage, new_run_dir
from ratingscope.sources.column_groups import write_column_group
from ratingscope.sources.tables import read_table
from ratingscope.sources.text_index import build_index, copy_without


@dataclass
class StoredData:
    """Folders of the tables derived from the feeds; `report` has the entries erased per user, if any were."""

    business_dataset: str
    business_features: str
    user_dataset: str
    user_features: str
    documents: str
    index: str
    report: str | None = None


def store_all(spark: SparkSession, data_dir: str) -> StoredData:
    """Build and store every derived table of the feeds in `data_dir`."""
    business, user = build_business_dataset(spark, data_dir), build_user_dataset(spark, data_dir)
    documents = store_review_documents(spark, data_dir)
    return StoredData(business, build_business_features(spark, business), user, build_user_features(spark, user), documents,
                      build_index(spark.read.parquet(documents), new_run_dir(spark, "review_index")))


def erase_users(spark: SparkSession, stored: StoredData, users: DataFrame) -> StoredData:
    """New copies of all stored tables without the activity of `users` (column user_id).

    Businesses keep their rows and all else they had; the users' own rows go.
    Search documents keep their ids. The old folders aren't touched: delete them
    once nothing reads them any more. Erasing the same users again, or in
    several portions, leads to the same tables.
    """
    root = new_run_dir(spark, "erased")
    users = broadcast_if_small(cut_lineage(users.select("user_id").where("user_id is not null").distinct()))
    out = StoredData(*[f"{root}/{name}" for name in StoredData.__dataclass_fields__])

    before = spark.read.parquet(stored.business_dataset)
    touched = cut_lineage(touched_keys(before, users))
    write_column_group(erased_per_user(before, users), out.report)
    write_column_group(erase_entries(before, users), out.business_dataset)

    features = spark.read.parquet(stored.business_features)
    renewed = business_features(spark.read.parquet(out.business_dataset).join(touched, "business_id", "left_semi"))
    write_column_group(features.join(touched, "business_id", "left_anti").unionByName(renewed), out.business_features)

    for old, new in ((stored.user_dataset, out.user_dataset), (stored.user_features, out.user_features)):
        write_column_group(spark.read.parquet(old).join(users, "user_id", "left_anti"), new)

    documents = spark.read.parquet(stored.documents)
    write_column_group(documents.join(users, "user_id", "left_anti"), out.documents)
    copy_without(spark, stored.index, documents.join(users, "user_id", "left_semi").select("id"), out.index)
    return out


def run_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored business dataset after users whose id begins with A to D asked for deletion."""
    requests = read_table(spark, data_dir, "reviewer").where(F.col("user_id").rlike("^[A-D]"))
    return spark.read.parquet(erase_users(spark, store_all(spark, data_dir), requests).business_dataset)
