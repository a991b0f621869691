"""Joins and frames over time: the last earlier event, events within a span, and sliding sums.

A busy key can hold a large part of all rows, so no task gets a key's whole history.
Rows are grouped by key and time bucket. What earlier buckets contribute is first
reduced to one row for each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 3600


def seconds(time: str) -> Column:
    """Seconds since 1970 of a zone-less time, the same in every session time zone."""
    return F.unix_date(F.to_date(time)).cast("long") * DAY + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def last_event_before(rows: DataFrame, events: DataFrame, key: str, time: str, into: str, bucket: int = DAY) -> DataFrame:
    """`rows` with the latest of `events` that has the same `key` and is strictly earlier, as a struct `into`.

    `events` has `key`, then a time and other columns; of events at the same time,
    the greatest by those columns counts, null lowest. Rows without a key, a time
    or an earlier event get null. Repeated rows stay, and repeated events change
    nothing. Buckets have `bucket` seconds.
    """
    event_time, *_ = fields = [c for c in events.columns if c != key]
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    placed = rows.select(key, F.col(time).alias("at"), own.alias("row")).withColumn("bucket", F.floor(seconds("at") / bucket))
    happened = (events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull())
                .select(key, F.col(event_time).alias("at"), F.struct(*fields).alias("event"))
                .withColumn("bucket", F.floor(seconds("at") / bucket)))

    # The last event of all earlier buckets opens each bucket.
    latest = happened.groupBy(key, "bucket").agg(F.max("event").alias("event"))
    asked = placed.where(F.col(key).isNotNull() & F.col("at").isNotNull()).select(key, "bucket").distinct()
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (asked.withColumn("event", F.lit(None).cast(latest.schema["event"].dataType)).unionByName(latest)
               .groupBy(key, "bucket").agg(F.max("event").alias("event"))
               .select(key, "bucket", F.last("event", ignorenulls=True).over(earlier).alias("event"))
               .where("event is not null"))

    # At equal times rows come before events, so that only earlier ones count.
    every = (placed.withColumn("kind", F.lit(1))
             .unionByName(happened.withColumn("kind", F.lit(2)), allowMissingColumns=True)
             .unionByName(carried.withColumn("kind", F.lit(0)), allowMissingColumns=True))
    known = F.col(key).isNotNull() & F.col("bucket").isNotNull()
    so_far = Window.partitionBy(key, "bucket").orderBy(F.col("kind") > 0, "at", "kind", "event")
    found = every.where(known).withColumn("last", F.last("event", ignorenulls=True).over(
        so_far.rowsBetween(Window.unboundedPreceding, 0))).where("kind = 1")
    nothing = every.where(~known & (F.col("kind") == 1)).withColumn("last", F.lit(None).cast(found.schema["last"].dataType))
    out = found.unionByName(nothing)
    return out.select(*[F.col(f"row.`{c}`") for c in rows.columns], F.col("last").alias(into))


def count_events_within(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, span: int,
                        into: str) -> DataFrame:
    """`rows` with the number of `events` of the same `key` in the `span` seconds up to `time`, both ends included.

    Equal events count each time. Rows without a match get 0, and rows without a
    time null. No pair of a row and an event is ever made: with buckets as long as
    the span, the events in question lie in a row's own bucket, up to its time, and in
    the one before, from the beginning of the span. Running sums give both.
    """
    at = seconds("at")
    points = (rows.select(key, F.col(time).alias("at")).where(F.col(key).isNotNull() & F.col("at").isNotNull()).distinct()
              .select(key, "at", at.alias("second")))
    happened = (events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull())
                .select(key, F.col(event_time).alias("at")).withColumn("second", at)
                .groupBy(key, "second").agg(F.count("*").alias("n")))
    bucket = F.floor(F.col("second") / span)
    # In its own bucket a point counts what came up to it. In the one before, it counts what came from `span` earlier on.
    sides = happened.select(key, bucket.alias("bucket"), "second", "n", F.lit(0).alias("side")).unionByName(
        points.select(key, bucket.alias("bucket"), "second", "at", F.lit(0).cast("long").alias("n"), F.lit(1).alias("side")),
        allowMissingColumns=True).unionByName(
        points.select(key, (bucket - 1).alias("bucket"), (F.col("second") - span).alias("second"), "at",
                      F.lit(0).cast("long").alias("n"), F.lit(-1).alias("side")))
    up_to = Window.partitionBy(key, "bucket").orderBy("second", "side").rowsBetween(Window.unboundedPreceding, 0)
    from_on = Window.partitionBy(key, "bucket").orderBy(F.desc("second"), F.desc("side")).rowsBetween(Window.unboundedPreceding, 0)
    counted = (sides.withColumn("m", F.when(F.col("side") == 1, F.sum("n").over(up_to)).otherwise(F.sum("n").over(from_on)))
               .where("side != 0").groupBy(key, "at").agg(F.sum("m").alias("m")).where("m > 0"))
    joined = rows.join(counted.select(F.col(key).alias("of"), "at", "m"),
                       (F.col(key) == F.col("of")) & (F.col(time) == F.col("at")), "left")
    return joined.select(*[rows[f"`{c}`"] for c in rows.columns],
                         F.when(F.col(time).isNotNull(), F.coalesce("m", F.lit(0))).alias(into))


def sliding_days(rows: DataFrame, key: str, time: str, value: str, days: int) -> DataFrame:
    """(key, day, rows, mean): for each day with rows, their number and mean `value` over it and the `days` - 1 days before.

    Days without rows count as part of the frame. Null and NaN values count as
    rows but not for the mean, in which all others weigh the same. Rows are summed
    by day first, so the frame moves over one row a day.
    """
    valid = F.when(F.col(value).isNotNull() & ~F.isnan(value), F.col(value))
    daily = (rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, F.to_date(time).alias("day"))
             .agg(F.count("*").alias("n"), F.count(valid).alias("valued"), F.sum(valid).alias("total")))
    frame = Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    sums = {c: F.sum(c).over(frame) for c in ("n", "valued", "total")}
    return daily.select(key, "day", sums["n"].alias("rows"),
                        F.when(sums["valued"] > 0, sums["total"] / sums["valued"]).alias("mean"))
