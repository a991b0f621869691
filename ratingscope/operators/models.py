"""Models learned from the feeds with Spark ML: recommendations, a category classifier, a rating predictor.

Text features are hashed term frequencies weighted by IDF over our own tokens
(`functions.text`). Only rows that are not held out are used to fit. Scores are computed per
review and, where a business-level answer is wanted, averaged per business in
log-odds, so no business's texts are ever gathered into one row.

Held-out rows are those whose id begins with one of the letters A to P. Ids are
random, so this is a quarter of them, and it stays the same when rows arrive. The
prepared rows are stored once, as fitting reads them many times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.predicates import is_rfn
from ratingscope.functions.text import tokens
from ratingscope.operators.canonical import business_profile, review_dedup
from ratingscope.operators.factors import best_items
from ratingscope.operators.ids import assign_dense_ids
from ratingscope.session import cut_lineage

HASH_FEATURES = 1 << 16


def held_out(id_col: str) -> Column:
    """True for ids that begin with one of A to P (uppercase), which are kept for testing."""
    return F.coalesce(F.col(id_col).rlike("^[A-P]"), F.lit(False))


def _text_pipeline(final) -> Pipeline:
    return Pipeline(stages=[HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES),
                            IDF(inputCol="tf", outputCol="features", minDocFreq=2), final])


@dataclass
class Fitted:
    """Scores for every row, the fitted model, and the held-out quality figures."""

    scores: DataFrame
    model: PipelineModel
    report: dict[str, float]


def rfn_classifier(business: DataFrame, review: DataFrame, reg: float = 0.01) -> Fitted:
    """Learn is_rfn from review texts; p_rfn for every business with a non-blank review text."""
    prof = business_profile(business).select("business_id", is_rfn("categories").alias("is_rfn"))
    docs = cut_lineage(review.where(F.col("text").rlike(r"(?U)\S")).select("business_id", tokens("text").alias("words"))
            .join(prof, "business_id")
            .select("business_id", "words", "is_rfn", F.col("is_rfn").cast("double").alias("label"),
                    held_out("business_id").alias("in_test")))
    model = _text_pipeline(LogisticRegression(maxIter=20, regParam=reg, elasticNetParam=0.0)).fit(
        docs.where(~F.col("in_test")))
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    per_doc = model.transform(docs).select("business_id", "in_test", "is_rfn", F.log(p / (1 - p)).alias("logit"))
    scores = (per_doc.groupBy("business_id", "in_test", "is_rfn").agg(F.avg("logit").alias("_l"))
              .select("business_id", "in_test", "is_rfn", (1 / (1 + F.exp(-F.col("_l")))).alias("p_rfn")))
    test = scores.where("in_test").select(F.col("p_rfn").alias("rawPrediction"),
                                          F.col("is_rfn").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)
    return Fitted(scores, model, {"test_auc": auc})


def star_predictor(review: DataFrame, reg: float = 0.3) -> Fitted:
    """Learn stars from review text over the current (deduplicated) reviews; predictions clipped to 1..5."""
    rows = cut_lineage(review_dedup(review).where(F.col("stars").isNotNull() & ~F.isnan("stars"))
            .select("review_id", "stars", tokens("text").alias("words"), held_out("review_id").alias("in_test"))
            .where(F.array_size("words") > 0))
    train = rows.where(~F.col("in_test")).withColumn("label", F.col("stars"))
    model = _text_pipeline(LinearRegression(maxIter=20, regParam=reg, elasticNetParam=0.0)).fit(train)
    scored = model.transform(rows).select("review_id", "in_test", "stars",
                                          F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0)).alias("predicted"))
    mean = train.agg(F.avg("stars")).first()[0]
    test = scored.where("in_test").agg(F.avg(F.abs(F.col("predicted") - F.col("stars"))).alias("mae"),
                                       F.avg(F.abs(F.lit(mean) - F.col("stars"))).alias("baseline")).first()
    return Fitted(scored, model, {"test_mae": test["mae"], "baseline_mae": test["baseline"], "fit_mean": mean})


def als_recommendations(business: DataFrame, user: DataFrame, review: DataFrame, k: int = 10,
                        rank: int = 16, reg: float = 0.1, iterations: int = 10, seed: int = 7) -> DataFrame:
    """Top-k businesses per user by matrix factorisation of current review ratings.

    Users and businesses get dense integer ids from a distributed numbering
    (no driver-side label map). Only pairs that may be among a user's best are scored.
    """
    known_u = user.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    known_b = business.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    rated = cut_lineage(review_dedup(review).where(F.col("stars").isNotNull() & ~F.isnan("stars"))
                        .select("user_id", "business_id", F.col("stars").cast("float").alias("rating"))
                        .join(known_u, "user_id", "left_semi").join(known_b, "business_id", "left_semi"))
    uids = assign_dense_ids(rated.select("user_id").distinct(), [F.col("user_id")], "u")
    bids = assign_dense_ids(rated.select("business_id").distinct(), [F.col("business_id")], "b")
    ratings = rated.join(uids, "user_id").join(bids, "business_id").select(
        F.col("u").cast("int").alias("u"), F.col("b").cast("int").alias("b"), "rating")
    model = ALS(userCol="u", itemCol="b", ratingCol="rating", rank=rank, regParam=reg, maxIter=iterations,
                coldStartStrategy="drop", seed=seed, nonnegative=True).fit(ratings)
    return (best_items(model.userFactors, model.itemFactors, k)
            .join(uids.select(F.col("u").alias("user"), "user_id"), "user")
            .join(bids.select(F.col("b").alias("item"), "business_id"), "item")
            .select("user_id", "rank", "business_id", F.col("score").cast("double").alias("predicted_rating")))
