"""Feed quality: rule violations, orphaned activity and keys delivered more than once.

Every report is a handful of aggregations per table. Keys are checked against
the entity feeds with anti-joins, and repeats are counted with a two-level
aggregation (per whole row, then per key) so a key delivered very many times
is combined on the map side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.timeparse import parse_time

# Entity key of each checked table.
TABLE_KEYS = {"business": "business_id", "reviewer": "user_id", "review": "review_id", "checkin": "business_id"}


def _repeated_key_rows(df: DataFrame, table: str, key: str) -> DataFrame:
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long")
                       .alias("bad_rows")).select(F.lit(table).alias("table_name"),
                                                  F.lit("repeated_key").alias("rule"), "bad_rows")


def _exact_repeats(df: DataFrame, table: str) -> DataFrame:
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("bad_rows")).select(
        F.lit(table).alias("table_name"), F.lit("exact_repeat").alias("rule"), "bad_rows")


def _unknown(df: DataFrame, table: str, rule: str, col: str, keys: DataFrame) -> DataFrame:
    orphans = df.where(F.col(col).isNotNull()).select(col).join(keys, col, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("bad_rows")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "bad_rows")


def _bad_stars(c: Column) -> Column:
    return c.isNull() | F.isnan(c) | (c < 1) | (c > 5)


def _row_rules(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Counts of several row-level rules of one table in a single aggregation, one output row per rule."""
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(rule) for rule, cond in rules.items()])
    pairs = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("bad_rows")) for rule in rules])
    return counts.select(F.lit(table).alias("table_name"), F.inline(pairs))


def feed_validation_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, bad_rows) for every rule of every checked table, zeros included.

    Row-level rules (NULL key, bad date, bad stars) share one pass per table;
    repeats and unknown references each need their own grouping or anti-join.
    """
    b, u, r, t, c = (feeds[n] for n in ["business", "reviewer", "review", "tip", "checkin"])
    biz_keys = b.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    user_keys = u.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    row_rules = {
        "business": {"null_key": F.col("business_id").isNull(), "bad_stars": _bad_stars(F.col("stars"))},
        "reviewer": {"null_key": F.col("user_id").isNull()},
        "review": {"null_key": F.col("review_id").isNull(), "bad_date": parse_time("date").isNull(),
                   "bad_stars": _bad_stars(F.col("stars"))},
        "tip": {"bad_date": parse_time("date").isNull()},
        "checkin": {"null_key": F.col("business_id").isNull()},
    }
    parts = [_row_rules(feeds[name], name, rules) for name, rules in row_rules.items()]
    parts += [_repeated_key_rows(feeds[name], name, key) for name, key in TABLE_KEYS.items()]
    parts += [_exact_repeats(r, "review"), _exact_repeats(t, "tip")]
    parts += [_unknown(df, name, "unknown_business", "business_id", biz_keys)
              for name, df in [("review", r), ("tip", t), ("checkin", c)]]
    parts += [_unknown(df, name, "unknown_user", "user_id", user_keys) for name, df in [("review", r), ("tip", t)]]
    return reduce(DataFrame.unionByName, parts).select("table_name", "rule", F.col("bad_rows").cast("long"))


def orphan_activity_report(business: DataFrame, user: DataFrame, review: DataFrame, tip: DataFrame) -> DataFrame:
    """(feed, reason, ref_id, rows): activity naming a business or user that no feed row has."""
    biz_keys = business.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    user_keys = user.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    parts = []
    for feed, df in [("review", review), ("tip", tip)]:
        for reason, col, keys in [("unknown_business", "business_id", biz_keys), ("unknown_user", "user_id", user_keys)]:
            counted = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
                       .join(keys, col, "left_anti"))
            parts.append(counted.select(F.lit(feed).alias("feed"), F.lit(reason).alias("reason"),
                                        F.col(col).alias("ref_id"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_key_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, copies, versions) for keys on two or more rows of a table.

    Versions are distinct whole rows, with NULL equal to NULL and NaN equal to
    NaN, nested fields included (Spark's grouping semantics).
    """
    parts = []
    for name, key in TABLE_KEYS.items():
        df = feeds[name]
        whole = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
        per_version = (df.where(F.col(key).isNotNull()).groupBy(key, whole)
                       .agg(F.count(F.lit(1)).alias("n")))
        per_key = (per_version.groupBy(key).agg(F.sum("n").cast("long").alias("copies"),
                                                F.count(F.lit(1)).alias("versions"))
                   .where(F.col("copies") >= 2))
        parts.append(per_key.select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"),
                                    "copies", "versions"))
    return reduce(DataFrame.unionByName, parts)
