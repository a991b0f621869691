"""Quality rules whose limits follow the documents themselves, per language and source.

Every document gets plain counts (words, symbols, repeated lines and passages).
Fixed base rules reject texts that are too short or repeat themselves. All other
limits are adaptive: quantile sketches of each measure are built per language
and source, merged per language and over everything, and blended with these for
small groups. A document is rejected when it lies far outside the usual range of its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ratingscope.llm.batches import chunks, free_name, text_column
from ratingscope.llm.words import IS_SPACE, Words, find_words, mix, range_hashes, text_bytes, window_hashes
from ratingscope.session import cut_lineage

BUCKET_GROWTH = 1.01
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
# Measure: (counted, per, smallest spread taken for usual, counts beyond the limit that are always allowed)
RATES = {
    "word_length": ("word_chars", "n_words", 0.15, 40),
    "symbols": ("n_symbols", "n_words", 0.03, 3),
    "dup_lines": ("n_dup_lines", "n_lines", 0.1, 2),
}


def repeated_words(words: Words, width: int = 5) -> np.ndarray:
    """Per text, how many words lie in a run of `width` words that the text holds more than once."""
    runs, first = window_hashes(words, width)
    kept = np.diff(first)
    keys = runs + mix(np.repeat(np.arange(len(kept), dtype=np.uint64), kept), 7)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(kept), np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    begins = (np.arange(len(runs)) + np.repeat(words.first[:-1] - first[:-1], kept))[twice[at] == keys]
    steps = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(steps, begins, 1)
    np.add.at(steps, begins + width, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])
    return np.diff(covered[words.first])


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def repeated_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that hold a word, and how many of them equal an earlier one."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    solid = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    worded = solid[ends] > solid[starts]
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(bounds, starts, "right") - 1
    _, firsts = np.unique(range_hashes(data, starts, ends) + mix(owner.astype(np.uint64), 7), return_index=True)
    lines = np.bincount(owner, minlength=len(bounds) - 1)
    return lines, lines - np.bincount(owner[firsts], minlength=len(bounds) - 1)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of `COUNTS` for each text."""
    data, bounds = text_bytes(texts)
    words = find_words(texts, lower=False)
    lines, dup_lines = repeated_lines(data, bounds)
    return {
        "n_words": words.counts,
        "word_chars": _per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(SYMBOLS[data], bounds),
        "n_lines": lines,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated_words(words),
    }


def with_counts(docs: DataFrame, into: str, keep_text: bool = True) -> DataFrame:
    """`docs` with a struct column `into` of its text's counts; `keep_text=False` drops the text."""
    schema = T.StructType([f for f in docs.schema.fields if keep_text or f.name != "text"]
                          + [T.StructField(into, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            counts = text_counts(text_column(part))
            measured = pa.StructArray.from_arrays([pa.array(counts[c], pa.int64()) for c in COUNTS], list(COUNTS))
            rest = [c for c in part.schema.names if keep_text or c != "text"]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in rest] + [measured], [*rest, into])

    return docs.mapInArrow(measure, schema)


def base_failed(counts: Column, min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return ((counts["n_words"] < min_words)
            | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))


def usual_ranges(counted: DataFrame, counts: str, min_group: int = 200) -> DataFrame:
    """Quartiles of every measure per language and source, from mergeable quantile sketches.

    A sketch counts values in buckets whose bounds grow by `BUCKET_GROWTH`, and each
    bucket keeps its smallest value. Counts just add up, so the quartiles don't
    depend on the order of rows, and running again gives the same verdicts.

    The quartiles of a group of fewer than `min_group` documents are blended with
    those of its language, and a small language's with those of all documents. Their
    own weight grows evenly with the count, up to 1 at `min_group`, so no size makes the
    limits jump. Documents that fail the base rules don't count. Returns lang, source
    and `<measure>_low` and `<measure>_high` (the first and third quartile).
    """
    m = F.col(counts)
    rates = [F.struct(F.lit(name).alias("measure"), (m[part] / F.greatest(m[whole], F.lit(1))).alias("value"))
             for name, (part, whole, _, _) in RATES.items()]
    bucket = F.when(F.col("value") > 0, F.floor(F.log("value") / math.log(BUCKET_GROWTH)))  # null for 0, which comes first
    sketches = cut_lineage(counted.where(~base_failed(m)).select("lang", "source", F.inline(F.array(*rates)))
                           .groupBy("lang", "source", "measure", bucket.alias("bucket"))
                           .agg(F.count("*").alias("n"), F.min("value").alias("value")))

    def quartiles(*level: str) -> DataFrame:
        own = Window.partitionBy(*level, "measure")
        merged = sketches.groupBy(*level, "measure", "bucket").agg(F.sum("n").alias("n"), F.min("value").alias("value"))
        placed = merged.select(*level, "measure", "value", F.sum("n").over(own.orderBy("bucket")).alias("up_to"),
                               F.sum("n").over(own).alias("n"))
        return placed.groupBy(*level).agg(F.max("n").alias("n"), *[
            F.min(F.when((F.col("measure") == name) & (F.col("up_to") >= q * F.col("n")), F.col("value"))).alias(f"{name}_{end}")
            for name in RATES for end, q in (("low", 0.25), ("high", 0.75))])

    joined = (quartiles("lang", "source").alias("g").join(quartiles("lang").alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
              .join(F.broadcast(quartiles().alias("o"))))  # one row

    def blend(own: Column, n: Column, wider: Column) -> Column:
        weight = F.least(n / min_group, F.lit(1.0))
        return weight * own + (1 - weight) * wider

    return joined.select("g.lang", "g.source", *[
        blend(F.col(f"g.{c}"), F.col("g.n"), blend(F.col(f"l.{c}"), F.col("l.n"), F.col(f"o.{c}"))).alias(c)
        for name in RATES for c in (f"{name}_low", f"{name}_high")])


def judge(docs: DataFrame, keep_text: bool = True, reach: float = 3.0, min_group: int = 200) -> tuple[DataFrame, str]:
    """`docs` with a struct column of counts and the verdicts `base_failed` and `kept`, and that column's name.

    A document is kept when it passes the base rules and each of its counts is at
    most `reach` times the usual spread (the distance between the quartiles)
    above the third quartile of its group; word lengths have a lower limit too.
    A few counts beyond the limit are always allowed, so chance in a short text
    doesn't reject it. A null or empty text has no words and fails. Null
    languages and sources form groups of their own. Rows, repeated ones too, are
    judged one by one, and all other columns pass unchanged.
    """
    counts = free_name(docs, "quality")
    counted = with_counts(docs, counts, keep_text)
    small = with_counts(docs.select("text", "lang", "source"), counts, keep_text=False)
    limits = usual_ranges(small, counts, min_group)
    m, bad = F.col(f"d.{counts}"), F.lit(False)
    for name, (part, whole, least, allowed) in RATES.items():
        low, high = F.col(f"u.{name}_low"), F.col(f"u.{name}_high")
        spread = reach * F.greatest(high - low, F.lit(least))
        bad = bad | (m[part] > (high + spread) * m[whole] + allowed)
        if name == "word_length":
            bad = bad | (m[part] < (low - spread) * m[whole] - allowed)
    failed = base_failed(m)
    verdict = F.struct(*[m[c].alias(c) for c in COUNTS if c != "n_lines"], failed.alias("base_failed"),
                       (~failed & ~F.coalesce(bad, F.lit(False))).alias("kept"), m["n_lines"].alias("n_lines"))
    on = F.col("d.lang").eqNullSafe(F.col("u.lang")) & F.col("d.source").eqNullSafe(F.col("u.source"))
    rest = [F.col(f"d.`{c}`") for c in counted.columns if c != counts]
    return counted.alias("d").join(limits.alias("u"), on, "left").select(*rest, verdict.alias(counts)), counts


def keep_good(docs: DataFrame, **settings) -> DataFrame:
    """The documents that pass all quality rules, with their own columns only."""
    judged, verdict = judge(docs, **settings)
    return judged.where(F.col(verdict)["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])
