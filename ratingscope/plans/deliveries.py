"""Bringing a stored delivery of a feed up to date with the next one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ratingscope.operators.deliveries import apply_changes, changes_by_key, delivery_changes
from ratingscope.session import new_run_dir


@dataclass
class Update:
    """Folders of the changed rows with their `copies`, the changes for each key, and the updated delivery."""

    changes: str
    report: str
    updated: str


def update_delivery(spark: SparkSession, old: str, new: str, key: str) -> Update:
    """Compare the stored deliveries `old` and `new`, and store what changed and `old` with the changes applied."""
    root = new_run_dir(spark, "delivery_update")
    out = Update(f"{root}/changes", f"{root}/report", f"{root}/updated")
    before, after = spark.read.parquet(old), spark.read.parquet(new)
    delivery_changes(before, after).write.parquet(out.changes)
    changes = spark.read.parquet(out.changes)
    changes_by_key(before, after, changes, key).write.parquet(out.report)
    apply_changes(before, changes).write.parquet(out.updated)
    return out
