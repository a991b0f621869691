"""Model jobs: fit, store the model and its held-out figures, and return the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.operators import models as M
from ratingscope.session import new_run_dir
from ratingscope.sources.tables import read_table


def _store(spark: SparkSession, fitted: M.Fitted, name: str) -> str:
    root = new_run_dir(spark, name)
    fitted.model.write().save(f"{root}/model")
    spark.createDataFrame([(k, float(v)) for k, v in fitted.report.items()], "metric string, value double") \
        .coalesce(1).write.parquet(f"{root}/report")
    return root


def run_rfn_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of being a restaurant, food or nightlife place, learned from review texts."""
    fitted = M.rfn_classifier(read_table(spark, data_dir, "business"), read_table(spark, data_dir, "review"))
    root = _store(spark, fitted, "rfn_text_classifier")
    fitted.scores.write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def run_star_rating_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted star rating of every current review, learned from review texts."""
    fitted = M.star_predictor(read_table(spark, data_dir, "review"))
    root = _store(spark, fitted, "star_rating_predictor")
    fitted.scores.write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def run_als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended businesses per user from collaborative filtering on review ratings."""
    return M.als_recommendations(read_table(spark, data_dir, "business"), read_table(spark, data_dir, "reviewer"),
                                 read_table(spark, data_dir, "review"))
