"""Streaming jobs that keep stored results current while feeds arrive.

Each job reads its feeds as file streams, keeps its state in Spark's
checkpointed state store or in stored tables, and writes through
`foreachBatch`. Sinks write absolute values per key, or folders named by the
batch id, so a replayed micro-batch after a failure leaves the same result.
These jobs set no watermark: late rows must still count, and the state they need
is bounded by keys (businesses, review ids, states times days), not by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.predicates import is_good
from ratingscope.functions.timeparse import parse_time, year_of
from ratingscope.operators.canonical import business_profile, checkin_times
from ratingscope.operators.experience import rank_by_score
from ratingscope.operators.nesting import business_dataset, project_review, project_tip
from ratingscope.operators.sessions import sessionize
from ratingscope.session import cut_lineage
from ratingscope.sources import landing as L
from ratingscope.sources.batches import current_rows, has_batches, write_batch
from ratingscope.streaming.common import append_until_caught_up, read_feed_stream, run_until_caught_up

LOG_BUCKETS = 64


def review_counts(spark: SparkSession, folder: str, work: str, pattern: str | None = None,
                  max_files: int | None = None) -> None:
    """Running review and good-review counts per business, upserted after every batch."""
    reviews = read_feed_stream(spark, folder, "review", pattern, max_files)
    counts = (reviews.where(F.col("business_id").isNotNull()).groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("num_reviews"),
                   F.count(F.when(is_good("stars"), 1)).alias("good_review_count")))
    run_until_caught_up(counts, lambda batch, n: write_batch(batch, f"{work}/counts", ["business_id"], n),
                        f"{work}/checkpoint")


def review_counts_result(spark: SparkSession, work: str, business: DataFrame) -> DataFrame:
    """Current counts for every known business, 0 where no review has arrived."""
    keys = business.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    if not has_batches(spark, f"{work}/counts"):
        return keys.select("business_id", F.lit(0).cast("long").alias("num_reviews"),
                           F.lit(0).cast("long").alias("good_review_count"))
    counts = current_rows(spark, f"{work}/counts", ["business_id"])
    out = keys.join(counts, "business_id", "left")
    return out.select("business_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                       for c in ["num_reviews", "good_review_count"]])


def trending(spark: SparkSession, folder: str, work: str, business: DataFrame, checkin: DataFrame,
             year: int = 2017, n: int = 2, pattern: dict[str, str] | None = None,
             max_files: int | None = None) -> None:
    """Yearly good-experience scores from review and tip streams; the top n per state is published per batch.

    Scores only grow as rows arrive, so a business outside the published top n
    can only enter it when its own score changes. After the first batch the new
    top list is ranked from the previous list plus the businesses the batch
    touched, which is exact and costs work in proportion to the batch.
    """
    pattern = pattern or {}
    static = cut_lineage(
        business_profile(business).join(
            checkin_times(checkin).where(F.year("checkin_time") == year).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("checkins")), "business_id", "left")
        .select("business_id", "business_name", "state", F.coalesce("checkins", F.lit(0)).alias("checkins")))
    reviews = (read_feed_stream(spark, folder, "review", pattern.get("review"), max_files)
               .where(is_good("stars") & (year_of("date") == year)).select("business_id"))
    tips = (read_feed_stream(spark, folder, "tip", pattern.get("tip"), max_files)
            .where(year_of("date") == year).select("business_id"))
    scores = (reviews.unionByName(tips).where(F.col("business_id").isNotNull())
              .groupBy("business_id").agg(F.count(F.lit(1)).alias("events")))

    def rank(candidates: DataFrame) -> DataFrame:
        return rank_by_score(candidates, ["state"], n).select("state", "business_id", "business_name", "score")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        write_batch(batch, f"{work}/scores", ["business_id"], batch_id)
        last = current_rows(spark, f"{work}/top", ["state"]) if has_batches(spark, f"{work}/top") else None
        if last is None:
            cands = static.join(current_rows(spark, f"{work}/scores", ["business_id"]), "business_id", "left")
        else:
            touched = static.join(batch.select("business_id", "events"), "business_id")
            kept = (last.join(batch.select("business_id"), "business_id", "left_anti")
                    .select("business_id", "business_name", "state", F.col("score").alias("checkins"),
                            F.lit(0).cast("long").alias("events")))
            cands = kept.unionByName(touched)
        scored = cands.withColumn("score", (F.col("checkins") + F.coalesce("events", F.lit(0))).cast("long"))
        write_batch(rank(scored), f"{work}/top", ["state"], batch_id)

    run_until_caught_up(scores, sink, f"{work}/checkpoint")


def trending_result(spark: SparkSession, work: str, year: int = 2017) -> DataFrame:
    """The current top list, with the score column named for its year."""
    top = current_rows(spark, f"{work}/top", ["state"])
    return top.select("state", "business_id", "business_name", F.col("score").alias(f"good_experience_count_{year}"))


def business_dataset_upsert(spark: SparkSession, folder: str, work: str, business: DataFrame, checkin: DataFrame,
                            pattern: dict[str, str] | None = None, max_files: int | None = None) -> None:
    """Keep the stored nested business dataset current as reviews and tips arrive.

    The dataset starts from the static business and check-in feeds. Each batch
    adds only the rows of the businesses it touched, with their full
    sorted REVIEW and TIP lists taken from the streaming aggregation's state.
    """
    pattern = pattern or {}
    path = f"{work}/dataset"
    if not has_batches(spark, path):
        write_batch(business_dataset(business, None, None, checkin), path, ["business_id"], 0)
    r = project_review(read_feed_stream(spark, folder, "review", pattern.get("review"), max_files))
    t = project_tip(read_feed_stream(spark, folder, "tip", pattern.get("tip"), max_files))
    entries = (r.select("business_id", F.struct(*r.columns).alias("r"), F.lit(None).alias("t"))
               .unionByName(t.select("business_id", F.lit(None).alias("r"), F.struct(*t.columns).alias("t")),
                            allowMissingColumns=True))
    lists = (entries.where(F.col("business_id").isNotNull()).groupBy("business_id")
             .agg(F.collect_list("r").alias("_r"), F.collect_list("t").alias("_t")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upd = batch.select("business_id",
                           F.when(F.size("_r") > 0, F.sort_array("_r")).alias("REVIEW"),
                           F.when(F.size("_t") > 0, F.sort_array("_t")).alias("TIP"))
        upd = cut_lineage(upd)
        base = current_rows(spark, path, ["business_id"], upd).select("business_id", "BUSINESS", "CHECKIN")
        rows = base.join(upd, "business_id").select("business_id", "BUSINESS", "REVIEW", "TIP", "CHECKIN")
        write_batch(rows, path, ["business_id"], batch_id + 1)  # the static feeds are number 0

    run_until_caught_up(lists, sink, f"{work}/checkpoint")


def business_dataset_result(spark: SparkSession, work: str) -> DataFrame:
    return current_rows(spark, f"{work}/dataset", ["business_id"]).select("business_id", "BUSINESS", "REVIEW", "TIP", "CHECKIN")


def daily_state_reviews(spark: SparkSession, folder: str, work: str, business: DataFrame,
                        pattern: str | None = None, max_files: int | None = None) -> None:
    """Reviews and good reviews per state in daily event-time windows; late rows update their day."""
    states = cut_lineage(business_profile(business).select("business_id", "state"))
    reviews = (read_feed_stream(spark, folder, "review", pattern, max_files)
               .select("business_id", "stars", parse_time("date").alias("ts"))
               .where(F.col("ts").isNotNull() & F.col("business_id").isNotNull())
               .join(states, "business_id"))
    daily = (reviews.groupBy("state", F.window("ts", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("reviews"), F.count(F.when(is_good("stars"), 1)).alias("good_reviews"))
             .select("state", F.to_date(F.col("w.start")).alias("day"), "reviews", "good_reviews"))
    run_until_caught_up(daily, lambda batch, n: write_batch(batch, f"{work}/daily", ["state", "day"], n),
                        f"{work}/checkpoint")


def daily_state_reviews_result(spark: SparkSession, work: str) -> DataFrame:
    return current_rows(spark, f"{work}/daily", ["state", "day"]).select("state", "day", "reviews", "good_reviews")


def _log_bucket() -> Column:
    """The part of the event log that holds a user, so that a batch reads only its users' parts."""
    return F.pmod(F.xxhash64("user_id"), F.lit(LOG_BUCKETS)).cast("int")


def user_sessions(spark: SparkSession, folder: str, work: str, gap_minutes: int = 60,
                  pattern: dict[str, str] | None = None, max_files: int | None = None) -> None:
    """Activity sessions per user from review and tip streams.

    Events first go to an append-only event log (Spark's exactly-once file
    sink). A second stream over that log recomputes, per batch, the sessions of
    the users it touched from their whole logged history and upserts them, so
    late events join or merge sessions exactly.
    """
    pattern = pattern or {}
    events = (read_feed_stream(spark, folder, "review", pattern.get("review"), max_files).select("user_id", "date")
              .unionByName(read_feed_stream(spark, folder, "tip", pattern.get("tip"), max_files)
                           .select("user_id", "date"))
              .select("user_id", parse_time("date").alias("ts"))
              .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .withColumn("bucket", _log_bucket()))
    log = f"{work}/events"
    append_until_caught_up(events, log, f"{work}/checkpoints/events", partition_by="bucket")
    logged = spark.readStream.schema(spark.read.parquet(log).schema).parquet(log)

    def sink(batch: DataFrame, batch_id: int) -> None:
        users = cut_lineage(batch.select("user_id").distinct())
        touched = [r[0] for r in users.select(_log_bucket()).distinct().collect()]
        history = (spark.read.parquet(log).where(F.col("bucket").isin(touched))
                   .join(users, "user_id", "left_semi").select("user_id", "ts"))
        write_batch(sessionize(history, gap_minutes), f"{work}/sessions", ["user_id"], batch_id)

    run_until_caught_up(logged, sink, f"{work}/checkpoints/sessions", output_mode="append")


def user_sessions_result(spark: SparkSession, work: str) -> DataFrame:
    return current_rows(spark, f"{work}/sessions", ["user_id"]).select("user_id", "session_start", "session_end", "events")


def landing_ingest(spark: SparkSession, folder: str, work: str, pattern: str | None = None,
                   max_files: int | None = None) -> None:
    """Classify landing lines as they arrive: valid records, quarantined lines, blank and unrouted lines.

    One append-only stream through Spark's exactly-once file sink; every line is
    kept once with its status, so valid records, the quarantine and the files
    no kind fits are all read from the same output.
    """
    lines = read_feed_stream(spark, folder, "feed_line", pattern, max_files)
    append_until_caught_up(L.classify_lines(lines), f"{work}/lines", f"{work}/checkpoint")


def landing_ingest_result(spark: SparkSession, work: str) -> DataFrame:
    """Valid records: line_id, feed_kind and key fields."""
    return (spark.read.parquet(f"{work}/lines").where(F.col("status") == "valid")
            .select("line_id", "feed_kind", "business_id", "user_id", "review_id", "stars", "date"))


def landing_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Invalid lines with their file, line number and raw text."""
    return (spark.read.parquet(f"{work}/lines").where(F.col("status") == "invalid")
            .select("line_id", "file_path", "line_no", "feed_kind", "line"))


def unrouted_files(spark: SparkSession, work: str) -> DataFrame:
    """Landing files that no feed kind fits, with their line counts so far."""
    return (spark.read.parquet(f"{work}/lines").where(F.col("status") == "unrouted")
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("lines")))


def review_dedup(spark: SparkSession, folder: str, work: str, pattern: str | None = None,
                 max_files: int | None = None) -> None:
    """The current version of every review_id, kept in state and upserted into a stored table."""
    reviews = read_feed_stream(spark, folder, "review", pattern, max_files)
    cols = reviews.columns
    order = F.struct(parse_time("date").alias("_t"), F.col("text").alias("_x"), F.col("stars").alias("_s"),
                     *[F.col(c) for c in cols])
    best = (reviews.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(F.max(order).alias("_b"))
            .select(*[F.col(f"_b.{c}").alias(c) for c in cols]))
    run_until_caught_up(best, lambda batch, n: write_batch(batch, f"{work}/reviews", ["review_id"], n),
                        f"{work}/checkpoint")


def review_dedup_result(spark: SparkSession, work: str) -> DataFrame:
    return current_rows(spark, f"{work}/reviews", ["review_id"])
