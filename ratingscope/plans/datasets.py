"""Jobs that build, store and serve the nested datasets, feature tables and client views.

Each job reads the stored feed tables of a data folder with declared schemas,
writes its result as a Parquet column group into a fresh folder (refusing an
existing one) and returns the stored table read back, so callers work from
the materialised copy rather than recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingscope.operators.analytics import business_coordinate_fill
from ratingscope.operators.features import business_features, user_features
from ratingscope.operators.nesting import business_dataset, user_dataset
from ratingscope.schemas import BUSINESS_COORDINATES, BUSINESS_DATASET, BUSINESS_FEATURES, USER_DATASET, USER_FEATURES
from ratingscope.session import new_run_dir
from ratingscope.sources.column_groups import join_column_groups, read_column_group, write_bucketed_group, write_column_group
from ratingscope.sources.tables import read_feeds, read_table


def build_business_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           feeds: tuple[str, ...] = ("review", "tip", "checkin")) -> str:
    """Nest business, review, tip and check-in feeds per business and store the result; returns its path."""
    given = {name: read_table(spark, data_dir, name) for name in feeds}
    ds = business_dataset(read_table(spark, data_dir, "business"), given.get("review"), given.get("tip"),
                          given.get("checkin"))
    return write_column_group(ds, out_dir or new_run_dir(spark, "business_dataset"))


def build_user_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Nest reviewer, review and tip feeds per user and store the result; returns its path."""
    ds = user_dataset(read_table(spark, data_dir, "reviewer"), read_table(spark, data_dir, "review"),
                      read_table(spark, data_dir, "tip"))
    return write_column_group(ds, out_dir or new_run_dir(spark, "user_dataset"))


def build_business_features(spark: SparkSession, dataset_path: str, out_dir: str | None = None) -> str:
    """Derive the flat business features from a stored business dataset and store them."""
    feats = business_features(spark.read.parquet(dataset_path))
    return write_column_group(feats, out_dir or new_run_dir(spark, "business_features"))


def build_user_features(spark: SparkSession, dataset_path: str, out_dir: str | None = None) -> str:
    """Derive the flat user features from a stored user dataset and store them."""
    feats = user_features(spark.read.parquet(dataset_path))
    return write_column_group(feats, out_dir or new_run_dir(spark, "user_features"))


def build_business_coordinates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Store every business's coordinates, filled from its city's mean, as a column group; returns its path."""
    return write_column_group(business_coordinate_fill(read_table(spark, data_dir, "business")),
                              out_dir or new_run_dir(spark, "business_coordinates"))


def client_view(spark: SparkSession, groups: list[tuple[str, StructType]], key: str, strict: bool = False) -> DataFrame:
    """Any stored column groups of one entity, each a path and its declared schema, inner-joined on `key`."""
    return join_column_groups([read_column_group(spark, path, schema, strict) for path, schema in groups], key)


def business_client(spark: SparkSession, dataset_path: str, features_path: str, strict: bool = False) -> DataFrame:
    """The nested business dataset and the business features as one view."""
    return client_view(spark, [(dataset_path, BUSINESS_DATASET), (features_path, BUSINESS_FEATURES)], "business_id", strict)


def user_client(spark: SparkSession, dataset_path: str, features_path: str, strict: bool = False) -> DataFrame:
    """The nested user dataset and the user features as one view."""
    return client_view(spark, [(dataset_path, USER_DATASET), (features_path, USER_FEATURES)], "user_id", strict)


def run_business_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored nested business dataset built from the feeds of `data_dir`."""
    return spark.read.parquet(build_business_dataset(spark, data_dir))


def run_user_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored nested user dataset built from the feeds of `data_dir`."""
    return spark.read.parquet(build_user_dataset(spark, data_dir))


def run_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business features derived from a freshly built and stored business dataset."""
    return spark.read.parquet(build_business_features(spark, build_business_dataset(spark, data_dir)))


def run_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """User features derived from a freshly built and stored user dataset."""
    return spark.read.parquet(build_user_features(spark, build_user_dataset(spark, data_dir)))


def run_business_client_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both business column groups, then serve them joined as the 13-column client view."""
    ds = build_business_dataset(spark, data_dir)
    return business_client(spark, ds, build_business_features(spark, ds))


def run_business_view_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business view with a third column group: where each business lies."""
    ds = build_business_dataset(spark, data_dir)
    return client_view(spark, [(ds, BUSINESS_DATASET), (build_business_features(spark, ds), BUSINESS_FEATURES),
                               (build_business_coordinates(spark, data_dir), BUSINESS_COORDINATES)], "business_id")


def run_user_client_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both user column groups, then serve them joined as the 7-column client view."""
    ds = build_user_dataset(spark, data_dir)
    return user_client(spark, ds, build_user_features(spark, ds))


def bucketed_business_view(spark: SparkSession, data_dir: str, buckets: int = 32) -> DataFrame:
    """The business view from column groups stored in buckets by business, so that its join moves no nested lists."""
    root = new_run_dir(spark, "business_buckets")
    suffix = root.rsplit("-", 1)[1]
    feeds = read_feeds(spark, data_dir, "business", "review", "tip", "checkin")
    dataset = write_bucketed_group(business_dataset(*feeds.values()), f"business_dataset_{suffix}", f"{root}/dataset",
                                   "business_id", buckets)
    features = write_bucketed_group(business_features(spark.table(dataset)), f"business_features_{suffix}", f"{root}/features",
                                    "business_id", buckets)
    return join_column_groups([spark.table(dataset), spark.table(features)], "business_id")


def run_business_view_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-column business view, joined bucket by bucket."""
    return bucketed_business_view(spark, data_dir)
