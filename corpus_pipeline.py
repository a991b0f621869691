"""From raw documents to packed training windows.

Each stage works on everything its predecessor kept, and its result is stored before
the next one reads it: quality rules, exact copies, near copies, repeated passages,
and packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.llm import exact, jaccard, packing, quality, segments
from ratingscope.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return jaccard.drop_similar(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in another place."""
    return segments.drop_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training windows."""
    return packing.pack_documents(docs, packing.default_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`; returns the packed pieces."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
