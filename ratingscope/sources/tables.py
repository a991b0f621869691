"""Reading the stored feed tables with their declared schemas.

A data folder holds one Parquet table per feed (`business.parquet`,
`review.parquet`, ...). Reading with the declared schema lets Catalyst prune
columns and push filters into the scan, and keeps the job's types fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratingscope.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One stored table of `data_dir`, read with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Several tables of `data_dir` by name."""
    return {n: read_table(spark, data_dir, n) for n in names}


def scan_json(spark: SparkSession, paths: str | list[str], schema: T.StructType,
              mode: str = "PERMISSIVE") -> DataFrame:
    """JSON Lines files read with a declared schema; malformed lines follow `mode`."""
    return spark.read.schema(schema).option("mode", mode).json(paths)
