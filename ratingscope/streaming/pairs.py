"""Pairing tips with reviews while both feeds arrive.

The job is an outer join of two streams. Spark keeps the rows of both sides as
state and drops a row once the watermark shows that no partner can come. A tip
that found no partner is written at that moment. When the feeds end, nothing
moves the watermark any more, so closing the job adds one row from the far
future to each side: it pushes out all that still waits.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.timeparse import parse_time
from ratingscope.operators.timelines import DAY, seconds
from ratingscope.sources.storage import is_directory
from ratingscope.streaming.common import append_until_caught_up, read_feed_stream

# Feed times have four-digit years. The event clock starts before year 0, as a watermark never lies before 1970.
CLOCK_SHIFT = 720_000 * DAY
LAST_SECOND = 3_660_000 * DAY
ANY_LATENESS = timedelta(days=3_660_000)


def _timed(events: DataFrame, ends: DataFrame, time: str, lateness: timedelta, clock: str) -> DataFrame:
    """Events with ids and a time, joined by the rows that end the feed, under a watermark on `clock`."""
    rows = (events.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col(time).isNotNull())
            .withColumn("second", seconds(time) + CLOCK_SHIFT))
    ends = ends.select(F.lit("").alias("user_id"), F.lit("").alias("business_id"), "second")
    return (rows.unionByName(ends, allowMissingColumns=True)
            .withColumn(clock, F.timestamp_seconds("second")).withColumnRenamed("second", f"{clock}_second")
            .withWatermark(clock, f"{int(lateness.total_seconds())} seconds"))


def tip_review_pairs(spark: SparkSession, folder: str, work: str, lateness: timedelta, closed: bool = False,
                     pattern: dict[str, str] | None = None, max_files: int | None = None) -> None:
    """Pair tips with the same user's reviews of the same business at most 24 hours apart, then stop.

    A row may come up to `lateness` after the latest row of the slower feed; later
    ones may be left out, and `ANY_LATENESS` counts every row. Repeated rows give repeated pairs. Rows
    without an id or a valid time take no part. A run goes on where the last one
    stopped. Old rows are forgotten in runs in which both feeds bring new ones. With `closed`, the feeds are complete: tips still without a partner
    are written too, and rows that arrive afterwards no longer count.
    """
    pattern = pattern or {}
    ends_dir = f"{work}/ends"
    if not is_directory(spark, ends_dir):
        spark.range(0).select(F.col("id").alias("second")).write.parquet(ends_dir)

    def catch_up() -> None:
        ends = spark.readStream.schema("second long").parquet(ends_dir)
        tips = _timed(read_feed_stream(spark, folder, "tip", pattern.get("tip"), max_files)
                      .select("user_id", "business_id", F.col("text").alias("tip_text"), parse_time("date").alias("tip_time")),
                      ends, "tip_time", lateness, "tip_clock")
        reviews = _timed(read_feed_stream(spark, folder, "review", pattern.get("review"), max_files)
                         .select("user_id", "business_id", "review_id", parse_time("date").alias("review_time")),
                         ends, "review_time", lateness, "review_clock")
        # The seconds decide. The range of clocks tells Spark how long to keep rows; it is wider, as a day of the
        # session's time zone can have 23 to 25 hours.
        near = F.expr(f"""t.user_id = r.user_id AND t.business_id = r.business_id
            AND abs(review_clock_second - tip_clock_second) <= {DAY}
            AND review_clock >= tip_clock - INTERVAL 26 HOURS AND review_clock <= tip_clock + INTERVAL 26 HOURS""")
        pairs = (tips.alias("t").join(reviews.alias("r"), near, "left")
                 .select("t.user_id", "t.business_id", "tip_text", "tip_time", "review_id", "review_time"))
        append_until_caught_up(pairs, f"{work}/pairs", f"{work}/checkpoint")

    catch_up()
    if closed:
        end = CLOCK_SHIFT + LAST_SECOND + int(lateness.total_seconds())
        spark.range(1).select(F.lit(end).cast("long").alias("second")).write.mode("append").parquet(ends_dir)
        catch_up()


def tip_review_pairs_result(spark: SparkSession, work: str) -> DataFrame:
    """All pairs so far, and the tips that can't get one any more with null in the review's columns."""
    return spark.read.parquet(f"{work}/pairs").where("tip_time IS NOT NULL")  # rows that end a feed have no time
