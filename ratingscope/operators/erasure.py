"""Removing users' activity from stored nested datasets, features and reports.

Entries are taken out of the lists in place. `users` is a table with the column `user_id`. Ids
compare exactly, and entries without a user stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.search import broadcast_if_small
from ratingscope.session import cut_lineage

ACTIVITY = ("REVIEW", "TIP")


def _activity(dataset: DataFrame, key: str) -> DataFrame:
    """(key, user_id, list) for each entry of the activity lists, without reading their texts."""
    parts = [dataset.select(key, F.explode(F.col(f"{name}.user_id")).alias("user_id"), F.lit(name).alias("list"))
             for name in ACTIVITY]
    return parts[0].unionByName(parts[1])


def touched_keys(dataset: DataFrame, users: DataFrame, key: str = "business_id") -> DataFrame:
    """The keys of rows whose lists hold an entry of one of `users`."""
    return _activity(dataset, key).join(users, "user_id", "left_semi").select(key).distinct()


def erase_entries(dataset: DataFrame, users: DataFrame, key: str = "business_id") -> DataFrame:
    """`dataset` without the entries of `users`; a list left without entries becomes NULL, and every row stays.

    Only user ids are unpacked, to find the places of the users' entries. The lists
    are cut at these places where they are, so no text is shuffled or sorted again.
    """
    out = dataset
    for name in ACTIVITY:
        gone = (dataset.select(key, F.posexplode(F.col(f"{name}.user_id")).alias("place", "user_id"))
                .join(users, "user_id", "left_semi").groupBy(key).agg(F.collect_list("place").alias("_gone")))
        every = F.sequence(F.lit(0), F.size(name) - 1)
        out = (out.join(broadcast_if_small(cut_lineage(gone)), key, "left")
               .withColumn("_kept", F.when(F.col("_gone").isNotNull(), F.array_except(every, "_gone"))))
        left = F.when(F.size("_kept") > 0, F.expr(f"transform(_kept, i -> get({name}, i))"))
        out = out.withColumn(name, F.when(F.col("_gone").isNull(), F.col(name)).otherwise(left)).drop("_gone", "_kept")
    return out.select(*dataset.columns)


def erased_per_user(dataset: DataFrame, users: DataFrame, key: str = "business_id") -> DataFrame:
    """(user_id, reviews, tips): the entries of each of `users` in the dataset, 0 without any."""
    counts = _activity(dataset, key).groupBy("user_id").agg(
        *[F.count(F.when(F.col("list") == name, 1)).alias(column) for name, column in zip(ACTIVITY, ("reviews", "tips"))])
    return (users.select("user_id").distinct().join(counts, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reviews", "tips")]))
