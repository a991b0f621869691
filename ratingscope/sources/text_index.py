"""The stored word index of a set of documents: ordinary Parquet tables, partitioned by batch and by term.

    postings/batch=<name>/bucket=<n>/   (term, id, tf, dl), sorted by term
    variants/batch=<name>/bucket=<n>/   (variant, term): terms with up to two letters deleted
    vocabulary/batch=<name>/            (term, df) within the batch
    lengths/batch=<name>/               (id, dl)
    stats/batch=<name>/                 one row (n, tokens)

A bucket is a hash of the term, or of the variant, so a lookup reads only the folders
of its terms. Buckets of many postings fill several files, each sorted by itself. Documents
that arrive later are a new batch, and readers add up the batches' counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators import search as S
from ratingscope.sources.storage import CODEC, exists

BUCKETS = 64
# Words of text whose postings one task sorts, so more text takes more tasks and not more memory in each.
SORTED_WORDS = 1 << 21
# Bytes of stored postings that one task copies at once; they take some twenty times as many while they are sorted.
COPIED_BYTES = 16 << 20
SCHEMAS = {"postings": "term string, id long, tf long, dl long, batch string, bucket int",
           "variants": "variant string, term string, batch string, bucket int",
           "vocabulary": "term string, df long, batch string", "lengths": "id long, dl long, batch string",
           "stats": "n long, tokens long, batch string"}


@dataclass
class TextIndex:
    """The tables of an index; `postings` and `variants` have the column `bucket` they are partitioned by."""

    postings: DataFrame
    variants: DataFrame
    lengths: DataFrame
    vocabulary: DataFrame
    n_docs: int
    avgdl: float


def bucket_of(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def in_buckets_of(table: DataFrame, words: DataFrame, word: str) -> DataFrame:
    """The rows of `table` in the folders where the `word`s of the stored table `words` belong."""
    found = [r[0] for r in words.select(bucket_of(word)).distinct().collect()]  # at most BUCKETS
    return table.where(F.col("bucket").isin(found))


def _dealt_out(postings: DataFrame, words: int) -> DataFrame:
    """`postings` of texts with `words` words in all, with their bucket, in tasks of about `SORTED_WORDS`.

    Up to a task for each bucket, buckets stay whole. Beyond that, each is split evenly by document.
    """
    tasks = -(-words // SORTED_WORDS) or 1
    splits = -(-tasks // BUCKETS)
    part = F.col("bucket") * splits + F.pmod(F.xxhash64("id"), F.lit(splits))
    return postings.withColumn("bucket", bucket_of("term")).repartitionById(min(tasks, BUCKETS) * splits, part.cast("int"))


def _store(df: DataFrame, path: str, bucket_by: str | None = None) -> DataFrame:
    """Write `df`, unless an interrupted run has already done so, and read it back."""
    if not exists(df.sparkSession, f"{path}/_SUCCESS"):
        if bucket_by:
            if "bucket" not in df.columns:  # rebalancing splits large buckets over several files and keeps small ones whole
                df = df.withColumn("bucket", bucket_of(bucket_by)).hint("rebalance", "bucket")
            (df.sortWithinPartitions("bucket", bucket_by).write.mode("append").option("compression", CODEC)
             .partitionBy("bucket").parquet(path))
        else:
            df.write.mode("append").option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_batch(postings: DataFrame, lengths: DataFrame, path: str, batch: str) -> int:
    """Store a batch's postings and lengths and all that follows from them; returns its number of documents."""
    lengths = _store(lengths, f"{path}/lengths/batch={batch}")
    if "bucket" not in postings.columns:
        postings = _dealt_out(postings, lengths.agg(F.sum("dl")).first()[0] or 0)
    stored = _store(postings, f"{path}/postings/batch={batch}", "term")
    words = _store(S.vocabulary(stored), f"{path}/vocabulary/batch={batch}")
    _store(S.deletion_variants(words), f"{path}/variants/batch={batch}", "variant")
    counts = lengths.agg(F.count("*").alias("n"), F.coalesce(F.sum("dl"), F.lit(0)).alias("tokens"))
    return _store(counts, f"{path}/stats/batch={batch}").first()["n"]


def build_index(docs: DataFrame, path: str, id_col: str = "id", text_col: str = "review_text", batch: str = "first") -> str:
    """Index `docs` into a new folder; returns the folder."""
    if exists(docs.sparkSession, f"{path}/stats"):
        raise FileExistsError(f"there is an index at {path} already")
    _write_batch(S.postings(docs, id_col, text_col), S.lengths(docs, id_col, text_col), path, batch)
    return path


def append_to_index(docs: DataFrame, path: str, batch: str, id_col: str = "id", text_col: str = "review_text") -> int:
    """Add the documents of `docs` that no other batch holds as batch `batch`; returns how many the batch has.

    A batch that is complete stays as it is, so running it again changes nothing.
    """
    known = _table(docs.sparkSession, path, "lengths").where(F.col("batch") != batch).select(F.col("id").alias(id_col))
    # Only ids go through this join. Few documents come again, so those that do are left out without moving any text.
    again = S.materialise(docs.select(id_col).join(known, id_col, "left_semi"))
    fresh = docs.join(S.broadcast_if_small(again), id_col, "left_anti")
    return _write_batch(S.postings(fresh, id_col, text_col), S.lengths(fresh, id_col, text_col), path, batch)


def copy_without(spark: SparkSession, path: str, ids: DataFrame, new_path: str) -> str:
    """A new index without the documents `ids` (column id); all counts are those of the remaining documents.

    Postings are read in small pieces and stay in their buckets. So each piece is
    sorted in memory, and no postings are shuffled.
    """
    pieces = spark.newSession()
    pieces.conf.set("spark.sql.files.maxPartitionBytes", COPIED_BYTES)
    gone = S.broadcast_if_small(S.materialise(ids))
    postings, lengths = (_table(pieces, path, t).drop("batch").join(gone, "id", "left_anti") for t in ("postings", "lengths"))
    _write_batch(postings, lengths, new_path, "first")
    return new_path


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path}/{name}")


def open_index(spark: SparkSession, path: str) -> TextIndex:
    """The index at `path` with all its batches."""
    stats = _table(spark, path, "stats").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens")).first()
    vocabulary = _table(spark, path, "vocabulary").groupBy("term").agg(F.sum("df").alias("df"))
    return TextIndex(_table(spark, path, "postings").drop("batch"), _table(spark, path, "variants").drop("batch"),
                     _table(spark, path, "lengths").drop("batch"), vocabulary, stats["n"] or 0,
                     stats["tokens"] / stats["n"] if stats["n"] else 0.0)
