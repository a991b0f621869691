"""Results by key that grow batch by batch, as ordinary Parquet partitions.

A batch is written to the partition `batch_id=<n>`, with one row for each key that
it concerns: the key and the list of all its result rows. The current result is the
latest list of every key, one grouping away. A batch that is written again after a
failure repeats its lists and so changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.sources.storage import exists, folders


def write_batch(rows: DataFrame, path: str, keys: list[str], batch_id: int) -> None:
    """Store `rows` as all that holds for their keys from this batch on. Null is a key like any other."""
    values = [c for c in rows.columns if c not in keys]
    lists = rows.groupBy(*keys).agg(F.collect_list(F.struct(*values)).alias("rows"))
    lists.write.mode("append").parquet(f"{path}/batch_id={batch_id}")


def has_batches(spark: SparkSession, path: str) -> bool:
    """Whether any batch in `path` was written to its end."""
    return any(exists(spark, f"{folder}/_SUCCESS") for folder in folders(spark, path))


def last_batch(spark: SparkSession, path: str) -> int:
    """The highest batch number in `path`."""
    return spark.read.parquet(path).agg(F.max("batch_id")).first()[0]


def current_rows(spark: SparkSession, path: str, keys: list[str], wanted: DataFrame | None = None) -> DataFrame:
    """The current rows of all keys, or of those that `wanted` has."""
    lists = spark.read.parquet(path)
    if wanted is not None:
        lists = lists.join(wanted.select(*keys), keys, "left_semi")
    return lists.groupBy(*keys).agg(F.max_by("rows", "batch_id").alias("rows")).select(*keys, F.inline("rows"))
