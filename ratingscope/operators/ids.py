"""Gap-free row numbers in a global sort order, without a single-task window.

`row_number()` over an unpartitioned window moves every row into one task. We
instead range-partition and sort the rows, store that layout as a reliable
checkpoint (range bounds come from sampling, so every later pass must see the
same copy), count each partition, and add each partition's offset, a tiny
table with one row per partition, to the row's position inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import cut_lineage

# monotonically_increasing_id() puts the partition index in the bits above this one.
_PARTITION_SHIFT = 33


def assign_dense_ids(df: DataFrame, order: list[Column], id_col: str = "id",
                     partitions: int | None = None) -> DataFrame:
    """`df` with `id_col` numbering its rows 0..n-1 in `order` (rows equal in `order` in any order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A random last key splits a large group of rows equal in `order` over several
    # range partitions; such rows are interchangeable, so any order among them is right.
    salted = [*order, F.col("_salt")]
    laid_out = cut_lineage(df.withColumn("_salt", F.rand(17)).repartitionByRange(n, *salted)
                           .sortWithinPartitions(*salted).drop("_salt"))
    positioned = laid_out.select("*", F.spark_partition_id().alias("_pid"),
                                 F.monotonically_increasing_id().alias("_mid"))
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT)
    # One offset row per partition: a size bounded by the partition count.
    out = positioned.join(F.broadcast(offsets), "_pid").withColumn(id_col, (F.col("_offset") + local).cast("long"))
    return out.drop("_pid", "_mid", "_offset")
