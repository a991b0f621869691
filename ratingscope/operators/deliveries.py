"""Comparing two deliveries of a feed as multisets of whole rows, and applying the difference.

Null equals null and NaN equals NaN. Equal rows are counted where they are read, so
many copies of one row reach the comparison as one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "copies"


def delivery_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows that one delivery has more often, with the number of `copies`: above 0 for added ones, below for removed."""
    sides = [df.select(*old.columns, F.lit(sign).cast("long").alias(COPIES)) for df, sign in ((old, -1), (new, 1))]
    return (sides[0].unionByName(sides[1]).groupBy(*old.columns).agg(F.sum(COPIES).alias(COPIES))
            .where(F.col(COPIES) != 0))


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def changes_by_key(old: DataFrame, new: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """(key, change, rows_removed, rows_added) for each key whose rows differ; null is a key, too.

    `changes` is the stored result of `delivery_changes`. A key is 'added' if `old`
    has no row of it, 'removed' if `new` has none, and otherwise 'changed'.
    """
    n = F.col(COPIES)
    sums = changes.groupBy(key).agg(F.sum(F.when(n < 0, -n).otherwise(0)).alias("rows_removed"),
                                    F.sum(F.when(n > 0, n).otherwise(0)).alias("rows_added"))
    for side, df in (("in_old", old), ("in_new", new)):
        keys = df.select(F.col(key).alias("of"), F.lit(True).alias(side)).distinct()
        sums = sums.join(keys, F.col(key).eqNullSafe(F.col("of")), "left").drop("of")
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").otherwise("changed")
    return sums.select(key, change.alias("change"), "rows_removed", "rows_added")


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The newer delivery: `old` with the stored `changes` applied, repeats included.

    Only rows of which copies are removed are counted again; all others pass as they are.
    """
    columns, n = old.columns, F.col(COPIES)
    removed = changes.where(n < 0)
    counted = old.join(removed, _same(old, removed, columns), "left_semi").groupBy(*columns).agg(F.count("*").alias(COPIES))
    left = counted.unionByName(removed).groupBy(*columns).agg(F.sum(COPIES).alias(COPIES))
    more = left.unionByName(changes.where(n > 0)).where(n > 0)
    return old.join(removed, _same(old, removed, columns), "left_anti").unionByName(
        more.withColumn(COPIES, F.explode(F.sequence(F.lit(1), n))).drop(COPIES))
