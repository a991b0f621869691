"""Bloom filters of 64-bit hashes, of bounded size, built by Spark and read in tasks or joins.

Each hash sets two bits in one 64-bit word of the filter. A hash that was entered
always passes, and a few others do too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

MOST_WORDS, LEAST_WORDS = 1 << 24, 1 << 10  # 128 MB and 8 KB
SHIFTS = (40, 50)  # where a hash holds the numbers of its two bits


def cells(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's word in a filter of `words` words (a power of two), and its two bits in that word."""
    one, two = ((hashes >> np.uint64(shift)) & np.uint64(63) for shift in SHIFTS)
    return (hashes & np.uint64(words - 1)).astype(np.int64), (np.uint64(1) << one) | (np.uint64(1) << two)


def filter_words(entries: int) -> int:
    """Words of a filter with 16 bits for each entry, up to a fixed bound; beyond it, more others pass."""
    return min(MOST_WORDS, max(LEAST_WORDS, 1 << max(0, entries // 4 - 1).bit_length()))


def filter_rows(hashes: DataFrame, words: int) -> DataFrame:
    """A Bloom filter of the column `hash` as rows (word, bits), one for each word that isn't zero."""
    return hashes.groupBy(word_of("hash", words).alias("word")).agg(F.bit_or(bits_of("hash")).alias("bits"))


def word_of(column: str, words: int) -> Column:
    return F.col(column).bitwiseAND(F.lit(words - 1))


def bits_of(column: str) -> Column:
    return F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned({column}, {shift}) & 63 as int))" for shift in SHIFTS))


def filter_table(hashes: DataFrame) -> np.ndarray:
    """A filter of the stored column `hash` as an array, for tasks."""
    table = np.zeros(filter_words(hashes.count()), np.uint64)
    rows = filter_rows(hashes, len(table)).toArrow()
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def mark_passing(rows: DataFrame, hashed: Column, hashes: DataFrame, into: str) -> DataFrame:
    """`rows` with a column `into`: whether `hashed` is in the stored column `hash` of `hashes`; false for most others.

    The filter is broadcast, so the rows aren't shuffled.
    """
    words = filter_words(hashes.count())
    cells_of = F.broadcast(filter_rows(hashes, words).toDF(f"{into}_word", f"{into}_bits"))
    named = rows.withColumn(into, hashed)
    passes = F.col(f"{into}_bits").bitwiseAND(bits_of(into)) == bits_of(into)
    return (named.join(cells_of, word_of(into, words) == F.col(f"{into}_word"), "left")
            .withColumn(into, F.coalesce(passes, F.lit(False))).drop(f"{into}_word", f"{into}_bits"))
