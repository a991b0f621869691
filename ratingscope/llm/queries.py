"""Corpus jobs over stored tables; each takes a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingscope.llm import (
    bpe, chat, collocations, compression, counts, exact, jaccard, lines, packing, quality, segments,
)
from ratingscope.llm.packing import default_vocabulary


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged, verdict = quality.judge(docs, keep_text=False)
    return judged.select("doc_id", F.expr(f"{verdict}.*"))


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal one that stays, its group's size and its content's digest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact.mark_copies(docs).select("doc_id", "copy.*")


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of five-word shingles and its component of similar documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return jaccard.similar_documents(docs).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def run_cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier, and the number of words cut."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return segments.drop_repeats(docs, cut="n_words_cut")


def run_packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training windows of 1024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    packed = packing.pack_documents(docs, default_vocabulary("byte_bpe_50k.json"))
    return packed.withColumn("tokens", F.crc32("tokens")).withColumnRenamed("tokens", "ids_crc32")


def run_encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text they decode to."""
    docs, vocabulary = _table(spark, folder, "documents").select("doc_id", "text"), default_vocabulary("word_bpe_49k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words and of greedy word pieces."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return counts.count_tokens(docs, default_vocabulary("byte_bpe_50k.tiktoken"))


def run_chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one begins with, as training text."""
    return chat.format_conversations(_table(spark, folder, "conversations"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return compression.score(docs, compression.learn(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many of them stand in other documents too and go, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return lines.drop_common_lines(docs, counts="counts").select("doc_id", "counts.*", kept.alias("kept_sha256"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases of two and three words that belong together most."""
    return collocations.find_collocations(_table(spark, folder, "documents").select("text", "lang"))
