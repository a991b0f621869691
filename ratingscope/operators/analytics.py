"""Business, user and place analytics over the flat feeds.

These jobs work from the flat feeds rather than the nested datasets: each is a
few aggregations keyed by business, user, place or category, with partial
aggregation before every shuffle. Per-entity facts (first business record,
first check-in record) are computed once per key and joined on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.predicates import checkin_count, is_good, is_rfn, strip_unicode
from ratingscope.functions.timeparse import parse_time
from ratingscope.operators.canonical import (
    BUSINESS_ORDER, business_profile, checkin_times, first_checkin, first_records,
)
from ratingscope.operators.experience import good_experience_by_year, rank_by_score, year_scores
from ratingscope.operators.ranking import top_n_per_group
from ratingscope.session import cut_lineage


def known_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of `key`."""
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def flat_business_features(business: DataFrame, review: DataFrame, tip: DataFrame,
                           checkin: DataFrame, include_null_key: bool = False) -> DataFrame:
    """business_features computed from the flat feeds, one row per non-NULL business_id.

    With `include_null_key` the NULL business_id also gets its row (counts 0),
    exactly as in the nested dataset's features.
    """
    reviews = (review.where(F.col("business_id").isNotNull()).groupBy("business_id")
               .agg(F.count(F.lit(1)).alias("num_reviews"),
                    F.count(F.when(is_good("stars"), 1)).alias("good_review_count")))
    tips = tip.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("num_tips"))
    checks = first_checkin(checkin).select("business_id", checkin_count("date").alias("num_checkins"))
    prof = first_records(business, "business_id", BUSINESS_ORDER, drop_null_key=not include_null_key).select(
        "business_id", F.col("name").alias("business_name"), "state", "city", "categories")
    out = (prof.join(checks, "business_id", "left").join(tips, "business_id", "left")
           .join(reviews, "business_id", "left"))
    return out.select("business_id", _zero("num_checkins"), _zero("num_tips"), _zero("num_reviews"),
                      _zero("good_review_count"), "business_name", "state", "city",
                      is_rfn("categories").alias("is_rfn"))


def business_category_pairs(business: DataFrame) -> DataFrame:
    """One row per business and normalised category label of its first record."""
    prof = business_profile(business).where(F.col("categories").isNotNull())
    labels = prof.select("business_id", F.explode(F.split("categories", ",", -1)).alias("raw"))
    return (labels.select("business_id", F.lower(strip_unicode("raw")).alias("category"))
            .where(F.col("category") != "").distinct())


def category_one_hot(business: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One boolean column per category label, one row per non-NULL business_id.

    The label list is the distinct labels of the data unless given; Spark
    gathers it in one small job (bounded by `spark.sql.pivotMaxValues`).
    """
    pairs = business_category_pairs(business)
    grouped = pairs.groupBy("business_id")
    wide = (grouped.pivot("category", labels) if labels is not None else grouped.pivot("category")).agg(
        F.lit(True))
    keys = known_keys(business, "business_id")
    out = keys.join(wide, "business_id", "left")
    flags = [c for c in out.columns if c != "business_id"]
    return out.select("business_id", *[F.coalesce(F.col(f"`{c}`"), F.lit(False)).alias(c) for c in flags])


def checkin_times_exploded(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Each known business's first check-in record unpacked into one row per piece."""
    return checkin_times(checkin).join(known_keys(business, "business_id"), "business_id", "left_semi")


def checkins_by_year(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Check-in times per state and year, with the number of contributing businesses."""
    times = (checkin_times_exploded(business, checkin).where(F.col("checkin_time").isNotNull())
             .select("business_id", F.year("checkin_time").alias("year")))
    per_business = times.groupBy("business_id", "year").agg(F.count(F.lit(1)).alias("n"))
    with_state = per_business.join(business_profile(business).select("business_id", "state"), "business_id")
    return (with_state.groupBy("state", "year")
            .agg(F.sum("n").cast("long").alias("checkins"), F.count(F.lit(1)).alias("businesses"))
            .select("state", F.col("year").cast("int"), "checkins", "businesses"))


def checkins_by_weekday_hour(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Check-ins in each of the 168 (ISO weekday, hour) cells, 0 where none fall."""
    times = checkin_times_exploded(business, checkin).where(F.col("checkin_time").isNotNull())
    counts = (times.select((F.weekday("checkin_time") + 1).alias("day_of_week"),
                           F.hour("checkin_time").alias("hour"))
              .groupBy("day_of_week", "hour").agg(F.count(F.lit(1)).alias("checkins")))
    spark = business.sparkSession
    cells = spark.range(7 * 24).select((F.col("id") / 24 + 1).cast("int").alias("day_of_week"),
                                       (F.col("id") % 24).cast("int").alias("hour"))
    return (cells.join(F.broadcast(counts), ["day_of_week", "hour"], "left")
            .select("day_of_week", "hour", _zero("checkins")))


def trending_all_years(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame,
                       first_year: int = 2012, last_year: int = 2021, n: int = 2) -> DataFrame:
    """Top n businesses per state for every year of a range; idle businesses score 0."""
    totals = good_experience_by_year(business, review, tip, checkin).select("business_id", "year", "total")
    cands = business_profile(business).select(
        "business_id", "business_name", "state",
        F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    scored = (cands.join(totals, ["business_id", "year"], "left")
              .withColumn("score", F.coalesce("total", F.lit(0)).cast("long")))
    ranked = rank_by_score(scored, ["year", "state"], n)
    return ranked.select(F.col("year").cast("int"), "state", "rank", "business_id", "business_name", "score")


def trending_by_city(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame,
                     year: int = 2017, n: int = 5) -> DataFrame:
    """Top n businesses per (state, city) for one year, with their rank."""
    ranked = rank_by_score(year_scores(business, review, tip, checkin, year), ["state", "city"], n)
    return ranked.select("state", "city", "rank", "business_id", "business_name", "score")


def rfn_trending(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame,
                 year: int = 2017, n: int = 2) -> DataFrame:
    """Trending among restaurant, food and nightlife businesses only."""
    scored = year_scores(business, review, tip, checkin, year).where(is_rfn("categories"))
    ranked = rank_by_score(scored, ["state"], n)
    return ranked.select("state", "business_id", "business_name",
                         F.col("score").alias(f"good_experience_count_{year}"))


def business_features_as_of(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame,
                            as_of_year: int = 2017) -> DataFrame:
    """Activity counts using only activity dated before the start of `as_of_year + 1`."""
    cutoff = F.make_timestamp_ntz(F.lit(as_of_year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    r = (review.where(F.col("business_id").isNotNull() & (parse_time("date") < cutoff))
         .groupBy("business_id").agg(F.count(F.lit(1)).alias("num_reviews"),
                                     F.count(F.when(is_good("stars"), 1)).alias("good_review_count")))
    t = (tip.where(F.col("business_id").isNotNull() & (parse_time("date") < cutoff))
         .groupBy("business_id").agg(F.count(F.lit(1)).alias("num_tips")))
    c = (checkin_times(checkin).where(F.col("checkin_time") < cutoff)
         .groupBy("business_id").agg(F.count(F.lit(1)).alias("num_checkins")))
    keys = known_keys(business, "business_id")
    out = keys.join(c, "business_id", "left").join(t, "business_id", "left").join(r, "business_id", "left")
    return out.select("business_id", F.lit(as_of_year).cast("int").alias("as_of_year"), _zero("num_checkins"),
                      _zero("num_tips"), _zero("num_reviews"), _zero("good_review_count"))


def state_activity_summary(features: DataFrame) -> DataFrame:
    """Per state: businesses, restaurant-type businesses, and their review, tip and check-in totals."""
    return (features.where(F.col("business_id").isNotNull()).groupBy("state")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.count(F.when(F.col("is_rfn"), 1)).alias("rfn_businesses"),
                 F.sum("num_reviews").cast("long").alias("reviews"),
                 F.sum("good_review_count").cast("long").alias("good_reviews"),
                 F.sum("num_tips").cast("long").alias("tips"),
                 F.sum("num_checkins").cast("long").alias("checkins")))


def good_experience_rollup(by_year: DataFrame, business: DataFrame) -> DataFrame:
    """Good-experience sums per (state, year), per state and overall, as one rollup."""
    states = business_profile(business).select("business_id", "state")
    rows = by_year.join(states, "business_id")
    sums = [F.sum(c).cast("long").alias(c) for c in ["good_reviews", "checkins", "tips", "total"]]
    rolled = rows.rollup("state", "year").agg(F.grouping_id().alias("_g"), *sums)
    level = (F.when(F.col("_g") == 0, "state_year").when(F.col("_g") == 1, "state").otherwise("all"))
    return rolled.select(level.alias("level"), "state", F.col("year").cast("int"),
                         "good_reviews", "checkins", "tips", "total")


def user_business_interactions(business: DataFrame, user: DataFrame, review: DataFrame,
                               tip: DataFrame) -> DataFrame:
    """Per (known user, known business) pair: reviews, good reviews, tips and latest parsable activity."""
    r = review.select("user_id", "business_id", F.lit(1).alias("r"),
                      F.when(is_good("stars"), 1).otherwise(0).alias("g"), F.lit(0).alias("t"),
                      parse_time("date").alias("ts"))
    t = tip.select("user_id", "business_id", F.lit(0).alias("r"), F.lit(0).alias("g"), F.lit(1).alias("t"),
                   parse_time("date").alias("ts"))
    rows = r.unionByName(t).where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    pairs = (rows.groupBy("user_id", "business_id")
             .agg(F.sum("r").cast("long").alias("reviews"), F.sum("g").cast("long").alias("good_reviews"),
                  F.sum("t").cast("long").alias("tips"), F.max("ts").alias("last_activity")))
    return (pairs.join(known_keys(user, "user_id"), "user_id", "left_semi")
            .join(known_keys(business, "business_id"), "business_id", "left_semi")
            .select("user_id", "business_id", "reviews", "good_reviews", "tips", "last_activity"))


def user_category_vector(interactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per user, the share of their review and tip rows at businesses of each category.

    Businesses bring their categories as one list, which is unpacked after users are
    dealt out. So the many visitors of a popular business aren't counted in one task.
    Users go to twice the usual number of tasks: with the same number, Spark would
    keep the rows as an earlier join dealt them, merged into a few large tasks.
    """
    parts = 2 * int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = pairs.groupBy("business_id").agg(F.collect_list("category").alias("categories"))
    visits = (interactions.select("user_id", "business_id", (F.col("reviews") + F.col("tips")).alias("n"))
              .join(lists, "business_id").select("user_id", "n", "categories").repartition(parts, "user_id"))
    raw = visits.select("user_id", "n", F.explode("categories").alias("category")).groupBy("user_id", "category").agg(F.sum("n").alias("raw"))
    total = F.sum("raw").over(Window.partitionBy("user_id"))
    return raw.select("user_id", "category", (F.col("raw") / total).cast("double").alias("weight"))


def personalized_trending(vector: DataFrame, pairs: DataFrame, scores: DataFrame, n: int = 2) -> DataFrame:
    """Each user's top category and the n best-scoring businesses of that category.

    The per-category ranking is computed once and joined to users, so no
    user-business pairs are formed.
    """
    top_cat = top_n_per_group(vector, ["user_id"], [F.col("weight").desc(), F.col("category").asc()], 1,
                              "_r").select("user_id", "category")
    in_cat = pairs.join(scores.select("business_id", "score"), "business_id", "left").withColumn(
        "score", F.coalesce("score", F.lit(0)).cast("long"))
    best = rank_by_score(in_cat, ["category"], n)
    # n rows per category are stored by themselves. Spark then sees their size and broadcasts them, or splits
    # the users of a category that is the top one of many.
    return top_cat.join(cut_lineage(best), "category").select("user_id", "category", "rank", "business_id", "score")


def first_located_records(business: DataFrame) -> DataFrame:
    """Each business's first record, ordered also by its coordinates."""
    return first_records(business, "business_id", BUSINESS_ORDER + ["latitude", "longitude"])


def _located(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def city_coordinates(business: DataFrame) -> DataFrame:
    """Mean coordinates of the located businesses of each (state, city)."""
    firsts = first_located_records(business).where(F.col("state").isNotNull() & F.col("city").isNotNull())
    ok = _located(F.col("latitude"), F.col("longitude"))
    return (firsts.groupBy("state", "city")
            .agg(F.count(F.lit(1)).alias("businesses"), F.count(F.when(ok, 1)).alias("located"),
                 F.avg(F.when(ok, F.col("latitude"))).alias("latitude"),
                 F.avg(F.when(ok, F.col("longitude"))).alias("longitude")))


def business_coordinate_fill(business: DataFrame) -> DataFrame:
    """Every business's coordinates, filled from its city's mean when missing or zero."""
    firsts = first_located_records(business)
    means = city_coordinates(business).select("state", "city", F.col("latitude").alias("_lat"),
                                              F.col("longitude").alias("_lon"))
    joined = firsts.join(means, ["state", "city"], "left")
    fill = ~_located(F.col("latitude"), F.col("longitude")) & F.col("_lat").isNotNull()
    return joined.select("business_id",
                         F.when(fill, F.col("_lat")).otherwise(F.col("latitude")).alias("latitude"),
                         F.when(fill, F.col("_lon")).otherwise(F.col("longitude")).alias("longitude"),
                         fill.alias("filled"))


def rating_drift(business: DataFrame, review: DataFrame) -> DataFrame:
    """Listed stars against the mean delivered review rating, per business."""
    valid = F.col("stars").isNotNull() & ~F.isnan("stars")
    r = (review.where(F.col("business_id").isNotNull() & valid).groupBy("business_id")
         .agg(F.count(F.lit(1)).alias("review_n"), F.avg("stars").alias("review_mean")))
    prof = business_profile(business).select("business_id", F.col("stars").alias("listed_stars"))
    out = prof.join(r, "business_id", "left")
    return out.select("business_id", "listed_stars", _zero("review_n"), "review_mean",
                      (F.col("review_mean") - F.col("listed_stars")).alias("drift"))


def business_monthly_trend(business: DataFrame, review: DataFrame) -> DataFrame:
    """Monthly reviews, good reviews and mean rating of each known business."""
    valid = F.col("stars").isNotNull() & ~F.isnan("stars")
    rows = (review.select("business_id", "stars", parse_time("date").alias("ts"))
            .where(F.col("business_id").isNotNull() & F.col("ts").isNotNull())
            .join(known_keys(business, "business_id"), "business_id", "left_semi"))
    return (rows.groupBy("business_id", F.date_format("ts", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count(F.when(is_good("stars"), 1)).alias("good_reviews"),
                 F.avg(F.when(valid, F.col("stars"))).alias("mean_stars")))


def user_activity_span(user: DataFrame, review: DataFrame, tip: DataFrame) -> DataFrame:
    """First and last dated activity, active days and event count of each known user.

    Events are first summed per (user, day), so a very active user reaches the
    final aggregation as one row per day.
    """
    ev = (review.select("user_id", parse_time("date").alias("ts"))
          .unionByName(tip.select("user_id", parse_time("date").alias("ts")))
          .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
          .join(known_keys(user, "user_id"), "user_id", "left_semi"))
    days = ev.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n"))
    return days.groupBy("user_id").agg(F.min("lo").alias("first_activity"), F.max("hi").alias("last_activity"),
                                       F.count(F.lit(1)).alias("active_days"),
                                       F.sum("n").cast("long").alias("events"))


def top_reviewers_by_state(business: DataFrame, user: DataFrame, review: DataFrame, n: int = 3) -> DataFrame:
    """The n users with the most good reviews of each state's businesses."""
    good = (review.where(is_good("stars") & F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
            .join(known_keys(user, "user_id"), "user_id", "left_semi"))
    with_state = good.join(business_profile(business).select("business_id", "state"), "business_id")
    per_state = with_state.groupBy("state", "user_id").agg(F.sum("n").cast("long").alias("good_reviews"))
    ranked = top_n_per_group(per_state, ["state"], [F.col("good_reviews").desc(), F.col("user_id").asc()], n)
    return ranked.select("state", "rank", "user_id", "good_reviews")


def friendships(user: DataFrame) -> DataFrame:
    """Distinct (user_id, friend) pairs of known users, in the direction they are listed."""
    listed = user.where(F.col("user_id").isNotNull()).select("user_id", F.explode(F.split("friends", ",", -1)).alias("raw"))
    pairs = listed.select("user_id", strip_unicode("raw").alias("friend")).where("friend != user_id").distinct()
    return pairs.join(known_keys(user, "user_id").withColumnRenamed("user_id", "friend"), "friend", "left_semi")


# A friend of more users than this counts as followed by many.
MANY_FOLLOWERS = 1000


def friend_recommendations(business: DataFrame, user: DataFrame, review: DataFrame, tip: DataFrame,
                           n: int = 5, many: int = MANY_FOLLOWERS) -> DataFrame:
    """Per user, the n businesses that most friends liked and that the user has no review or tip for.

    Likes are reduced to distinct (user, business) pairs first, so repeated
    reviews neither count twice nor make the join larger.

    A friend whom more than `many` users list can like very many businesses, and
    few of them are recommended to any one user. So the likes of such friends are
    ranked once for all users who have the same ones (their `circle`). A user takes
    from this ranking what other friends like too, and the first n of the rest.
    """
    pair = ["user_id", "business_id"]
    liked = (review.where(is_good("stars") & F.col("user_id").isNotNull()).select(*pair).distinct()
             .join(known_keys(business, "business_id"), "business_id", "left_semi")
             .withColumnRenamed("user_id", "friend"))
    visited = review.select(*pair).unionByName(tip.select(*pair)).dropna().distinct()
    friends = cut_lineage(friendships(user))
    followed = cut_lineage(friends.groupBy("friend").count().where(F.col("count") > many).select("friend"))
    counted = (friends.join(followed, "friend", "left_anti").join(liked, "friend")
               .groupBy(*pair).agg(F.count(F.lit(1)).alias("friends_liking")))

    circles = cut_lineage(friends.join(followed, "friend").groupBy("user_id")
                          .agg(F.sort_array(F.collect_list("friend")).alias("circle")))
    place = F.row_number().over(Window.partitionBy("circle").orderBy(F.col("likes").desc(), "business_id"))
    ranking = cut_lineage(circles.select("circle").distinct().select("circle", F.explode("circle").alias("friend"))
                          .join(liked, "friend").groupBy("circle", "business_id").agg(F.count(F.lit(1)).alias("likes"))
                          .withColumn("place", place))

    # What other friends like or the user has visited, with its place in the ranking of the user's circle.
    known = (counted.withColumn("visited", F.lit(False))
             .unionByName(visited.select(*pair, F.lit(0).cast("long").alias("friends_liking"), F.lit(True).alias("visited")))
             .groupBy(*pair).agg(F.sum("friends_liking").alias("friends_liking"), F.bool_or("visited").alias("visited")))
    known = cut_lineage(known.join(circles, "user_id", "left").join(ranking, ["circle", "business_id"], "left")
                        .where("not visited or place is not null").drop("circle"))
    others = known.where(~F.col("visited")).select(*pair, (F.col("friends_liking") + F.coalesce("likes", F.lit(0))).alias("friends_liking"))

    taken = known.where("place is not null").groupBy("user_id").agg(F.collect_list("place").alias("taken"))
    free = F.expr(f"slice(array_except(sequence(1, {n} + size(taken)), taken), 1, {n})")
    rest = (circles.join(taken, "user_id", "left").withColumn("taken", F.coalesce("taken", F.array().cast("array<int>")))
            .select("user_id", "circle", F.explode(free).alias("place")).join(ranking, ["circle", "place"])
            .select(*pair, F.col("likes").alias("friends_liking")))
    ranked = top_n_per_group(others.unionByName(rest), ["user_id"],
                             [F.col("friends_liking").desc(), F.col("business_id").asc()], n)
    return ranked.select("user_id", "rank", "business_id", "friends_liking")


def category_trending(by_year: DataFrame, pairs: DataFrame, business: DataFrame, n: int = 3) -> DataFrame:
    """Per state and year, the n categories whose businesses gathered the most good experiences."""
    states = business_profile(business).select("business_id", "state")
    rows = by_year.select("business_id", "year", "total").join(states, "business_id").join(pairs, "business_id")
    scores = (rows.groupBy("state", "year", "category").agg(F.sum("total").cast("long").alias("score"))
              .where(F.col("score") > 0))
    ranked = top_n_per_group(scores, ["state", "year"], [F.col("score").desc(), F.col("category").asc()], n)
    return ranked.select("state", F.col("year").cast("int"), "rank", "category", "score")


def review_count_reconciliation(business: DataFrame, user: DataFrame, review: DataFrame) -> DataFrame:
    """Stated against delivered review counts, for businesses and for users."""

    def side(entity: str, feed: DataFrame, key: str) -> DataFrame:
        stated = feed.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("review_count").alias("stated"))
        counted = review.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("counted"))
        out = stated.join(counted, key, "left")
        return out.select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "stated", _zero("counted"),
                          (F.coalesce("counted", F.lit(0)) - F.col("stated")).cast("long").alias("gap"))

    return side("business", business, "business_id").unionByName(side("user", user, "user_id"))
