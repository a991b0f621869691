"""Exact duplicates found by sorting contents.

Texts are compared without their white space. Documents are range-partitioned by
the start of that content with split points that Spark samples, each partition
is sorted (on disk where memory is short), and equal contents then stand side by
side, where whole contents are compared. Of equal texts, the one with the most
characters stays, then the smallest id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratingscope.llm.batches import free_name

COMMON_SPACE, RARE_SPACE = " \n", "\t\r\x0b\f"
HEAD_CHARS = 32
HOT_ROWS = 1000
SLICES = 1000


def without_white_space(text: Column) -> Column:
    """`text` (null: empty) with every white space character deleted."""
    whole = F.coalesce(text, F.lit(""))

    def delete(out: Column, characters: str) -> Column:
        return reduce(lambda x, c: F.replace(x, F.lit(c), F.lit("")), characters, out)

    # Looking for a character is much cheaper than replacing it.
    has_rare = reduce(lambda x, c: x | whole.contains(c), RARE_SPACE, F.lit(False))
    return delete(F.when(has_rare, delete(whole, RARE_SPACE)).otherwise(whole), COMMON_SPACE)


def mark_copies(docs: DataFrame, id_column: str = "doc_id", into: str = "copy") -> DataFrame:
    """`docs` with a struct column `into`: keep_id, group_size, kept and text_sha256.

    Exactly one row of each group of equal texts is kept. A null text counts as
    empty, and empty texts equal each other. Null ids come last; of rows equal in
    length and id, an arbitrary one stays. `into` must not be a column of `docs`.

    A text that holds over a thousandth of all rows, and over 1000, would fill one
    partition. There are at most 1000 such texts. Their counts and their row to
    keep are added up before the sort and broadcast, and the sort deals their rows
    to slices by id.
    """
    content = without_white_space(F.col("text"))
    digest = F.coalesce(F.sha2(content.cast("binary"), 256), F.lit(""))  # never null
    first = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("shorter"),
                     F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"))
    totals = docs.groupBy(digest.alias("_hot")).agg(F.count("*").alias("_rows"), F.min(first).alias("_first"))
    hot = F.broadcast(totals.where(F.col("_rows") > max(HOT_ROWS, docs.count() // SLICES)))

    row, own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]), F.col("_row.text")
    key = F.col(f"_row.`{id_column}`")
    size = F.length(F.coalesce(own, F.lit("")))
    rows = (docs.select(row.alias("_row"), F.substring(content, 1, HEAD_CHARS).alias("_head"), digest.alias("_digest"))
            .join(hot, F.col("_digest") == F.col("_hot"), "left")
            .withColumn("_slice", F.when(F.col("_rows").isNotNull(), F.pmod(F.xxhash64(key), F.lit(SLICES)))
                        .otherwise(F.lit(0)))
            .repartitionByRange("_head", "_digest", "_slice")
            .withColumn("_content", without_white_space(own)))
    equal = Window.partitionBy("_head", "_digest", "_slice", "_content")
    best_first = equal.orderBy(size.desc(), key.asc_nulls_last())
    ranked = rows.select("_row", "_digest", "_rows", "_first", F.row_number().over(best_first).alias("_place"),
                         F.first(key).over(best_first).alias("_keep"), F.count("*").over(equal).alias("_here"))
    is_hot = F.col("_rows").isNotNull()
    kept = (F.col("_place") == 1) & (~is_hot | key.eqNullSafe(F.col("_first.id")))
    found = F.struct(F.when(is_hot, F.col("_first.id")).otherwise(F.col("_keep")).alias("keep_id"),
                     F.coalesce("_rows", "_here").alias("group_size"), kept.alias("kept"),
                     F.col("_digest").alias("text_sha256"))
    return ranked.select(*[F.col(f"_row.`{c}`") for c in docs.columns], found.alias(into))


def drop_copies(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    name = free_name(docs, "copy")
    return mark_copies(docs, id_column, name).where(F.col(name)["kept"]).drop(name)
