"""Activity sessions: maximal runs of one user's events with gaps of at most a given length.

Sessions are found without putting all of a user's events in one task. Events
are ordered within (user, day) windows; the link across days uses a per-day
summary (one row per active day), whose per-user window is bounded by the
calendar rather than by activity. A session's start is the latest event that
begins a session at or before each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """(user_id, session_start, session_end, events) from (user_id, ts) rows; equal times all count."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    ev = events.select("user_id", "ts", F.to_date("ts").alias("day"))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    days = ev.groupBy("user_id", "day").agg(F.max("ts").alias("day_last"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.withColumn("prev_day_last", F.lag("day_last").over(by_day))
    ev = (ev.join(days.select("user_id", "day", "prev_day_last"), ["user_id", "day"])
          .withColumn("prev", F.coalesce(F.lag("ts").over(in_day), F.col("prev_day_last"))))
    ev = ev.withColumn("starts", F.col("prev").isNull() | (F.col("ts") > F.col("prev") + gap))
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("open_start", F.max(F.when(F.col("starts"), F.col("ts"))).over(running))
    day_starts = ev.groupBy("user_id", "day").agg(F.max(F.when(F.col("starts"), F.col("ts"))).alias("last_start"))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("carried", F.last("last_start", ignorenulls=True).over(earlier))
    ev = ev.join(day_starts.select("user_id", "day", "carried"), ["user_id", "day"])
    ev = ev.withColumn("session_start", F.coalesce("open_start", "carried"))
    return (ev.groupBy("user_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events")))
