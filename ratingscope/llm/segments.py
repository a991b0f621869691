"""Passages that stand in more than one place, found by content-defined chunks.

A gear hash rolls over the words of a text, and a word ends a chunk where that hash
is least among its neighbours. The ends follow from the few words around them, so
text put in before a passage doesn't move the chunks within it. Each chunk and the
one after it are named by a digest. Only the first place of a digest stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ratingscope.llm.batches import chunks, text_column
from ratingscope.llm.words import Words, find_words, mix, sequence_hashes

REACH = 3  # a chunk's end has the least gear hash of this many words to each side


def chunk_ends(words: Words) -> np.ndarray:
    """The words that end chunks, as indexes into all words of the batch."""
    gear = words.hashes.copy()
    for k in range(1, 4):  # shifted by 16 bits a word, a word leaves the hash after four steps
        gear[k:] += words.hashes[:-k] << np.uint64(16 * k)
    gear = mix(gear, 5)
    least = np.ones(len(gear), bool)
    for k in range(1, REACH + 1):
        least[k:] &= gear[k:] < gear[:-k]
        least[:-k] &= gear[:-k] <= gear[k:]
    return np.flatnonzero(least)


def text_spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, word after the last, and digest of every pair of neighbouring chunks."""
    ends = chunk_ends(words) + 1
    start, stop = ends[:-2], ends[2:]
    owner = np.searchsorted(words.first, start, "right") - 1
    inside = stop <= words.first[owner + 1]
    start, stop, owner = start[inside], stop[inside], owner[inside]
    return owner, start - words.first[owner], stop - words.first[owner], sequence_hashes(words.hashes, start, stop)


def find_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        owner, start, stop, digest = text_spans(find_words(text_column(part)))
        rows = part.select(["id", "version"]).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
             pa.array(digest.view(np.int64))], ["id", "version", "start", "stop", "digest"])


def cut_text(text: str, words: Words, d: int, spans: list[dict], least_words: int) -> tuple[str, int]:
    """Text d without the joined spans of `least_words` words and more, and the number of words cut."""
    runs: list[list[int]] = []
    for s in sorted((s["start"], s["stop"]) for s in spans):
        if runs and s[0] <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], s[1])
        else:
            runs.append(list(s))
    runs = [r for r in runs if r[1] - r[0] >= least_words]
    if not runs:
        return text, 0
    raw, base, first, count = text.encode(), words.bounds[d], words.first[d], words.counts[d]
    kept, at = [], 0
    for start, stop in runs:
        kept.append(raw[at:words.starts[first + start] - base])
        at = words.starts[first + stop] - base if stop < count else len(raw)
    return b"".join([*kept, raw[at:]]).decode(), sum(b - a for a, b in runs)


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", least_words: int = 20,
                 cut: str | None = None) -> DataFrame:
    """`docs` with every repeated passage cut from `text`, except where it first stands.

    The first place is that with the smallest id, then the earliest in the text.
    Runs of repeated chunks shorter than `least_words` words stay. Words are
    compared without regard to the case of A to Z or the white space between them.
    No row is dropped: a text that repeats throughout keeps only what lies outside
    its chunks, and null stays null. Rows alike in id and text are cut alike; rows without an id
    come last. `cut` names a column to add with the number of words cut.
    """
    # Inside, columns go by their places, so that any names will do.
    names = [*docs.columns, *([cut] if cut else [])]
    rows = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    key, text = (f"c{docs.columns.index(c)}" for c in (id_column, "text"))
    version = F.xxhash64(text)
    texts = rows.select(F.col(key).alias("id"), version.alias("version"), F.col(text).alias("text"))
    id_type = dict(texts.dtypes)["id"]
    spans = texts.where("text is not null").mapInArrow(
        find_spans, f"id {id_type}, version long, start int, stop int, digest long")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "version", "start")
    firsts = (spans.groupBy("digest").agg(F.min(place).alias("one"), F.max(place).alias("other"))
              .where("one != other").select("digest", "one"))
    repeats = (spans.join(firsts, "digest").where(place != F.col("one"))
               .groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    joined = rows.join(repeats, F.col(key).eqNullSafe(F.col("id")) & (version == F.col("version")), "left")
    own = rows.columns
    out = rows.schema if cut is None else rows.select("*", F.lit(0).cast("long").alias("cut")).schema

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text):
            texts, spans = part.column(text).to_pylist(), part.column("spans").to_pylist()
            words = find_words(text_column(part, text)) if any(spans) else None
            done = [cut_text(t, words, d, s, least_words) if s else (t, 0) for d, (t, s) in enumerate(zip(texts, spans))]
            columns = [pa.array([t for t, _ in done], part.schema.field(text).type) if c == text else part.column(c)
                       for c in own]
            extra = [] if cut is None else [pa.array([n for _, n in done], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + extra, out.names)

    return joined.select(*own, "spans").mapInArrow(rewrite, out).toDF(*names)
