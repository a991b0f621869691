"""Lines that stand in many documents, found with two Bloom filters and dropped.

The first filter holds the hashes of lines seen once. It is dealt over the tasks
that receive those hashes, so it grows with the table. A hash that is already in it
goes into the second filter, that of lines seen twice, which every task gets. Only
lines that this filter lets pass are shuffled as text, to count their documents exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ratingscope.llm.batches import chunks, text_column
from ratingscope.llm.filters import cells, filter_table, mark_passing
from ratingscope.llm.words import IS_SPACE, LOWER, range_hashes, text_bytes
from ratingscope.session import cut_lineage

ONCE_WORDS = 1 << 21  # 64-bit words of a task's filter of lines seen once, 16 MB
RECENT = 1 << 16      # hashes that a task remembers to send frequent ones on only twice


def long_lines(texts: pa.Array, least_chars: int) -> tuple[np.ndarray, ...]:
    """Text, place, hash, first byte and end of every line of at least `least_chars` characters.

    White space at both ends doesn't belong to a line, and A to Z count as lower case.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))  # each text has one line more than breaks
    solid = np.flatnonzero(~IS_SPACE[data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    line = np.flatnonzero(b > a)
    starts, ends = solid[a[line]], solid[b[line] - 1] + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    enough = characters[ends] - characters[starts] >= least_chars
    line, starts, ends = line[enough], starts[enough], ends[enough]
    owner = np.searchsorted(first, line, "right") - 1
    return owner, line - first[owner], range_hashes(data, starts, ends), starts, ends


def line_hashes(least_chars: int):
    """A function from texts to the hashes of their long lines, one for each text that has the line.

    A task sends a hash on twice at most while it remembers it, so a line of very
    many documents doesn't fill the task that receives it.
    """

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent, sent = np.zeros(RECENT, np.uint64), np.zeros(RECENT, np.int64)
        for part in chunks(batches):
            owner, _, found, _, _ = long_lines(text_column(part), least_chars)
            each = np.unique(np.stack([found, owner.astype(np.uint64)]), axis=1)[0]
            values, times = np.unique(each, return_counts=True)
            slot = (values & np.uint64(RECENT - 1)).astype(np.int64)
            before = np.where(recent[slot] == values, sent[slot], 0)
            now = np.minimum(times, 2 - before)
            recent[slot], sent[slot] = values, before + now
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(values, now).view(np.int64))], ["hash"])

    return hashes


def seen_again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes that came before in the same task, and a few others. Equal hashes must come to one task."""
    once = np.zeros(ONCE_WORDS, np.uint64)
    for batch in batches:
        values, times = np.unique(batch.column("hash").to_numpy().view(np.uint64), return_counts=True)
        word, bits = cells(values, ONCE_WORDS)
        again = (times > 1) | (once[word] & bits == bits)
        np.bitwise_or.at(once, word, bits)
        yield pa.RecordBatch.from_arrays([pa.array(values[again].view(np.int64))], ["hash"])


def repeated_lines(twice, least_chars: int):
    """A function from (id, version, text) to the lines that filter `twice` lets pass, with their places."""

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = twice.value
        for part in chunks(batches):
            texts = text_column(part)
            owner, place, found, starts, ends = long_lines(texts, least_chars)
            word, bits = cells(found, len(table))
            kept = np.flatnonzero(table[word] & bits == bits)
            raw = LOWER[text_bytes(texts)[0]].tobytes() if len(kept) else b""
            places: dict[tuple[int, bytes], list[int]] = {}
            for i in kept:
                places.setdefault((int(owner[i]), raw[starts[i]:ends[i]]), []).append(int(place[i]))
            rows = part.select(["id", "version"]).take(pa.array([d for d, _ in places], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([line for _, line in places], pa.binary()).cast(pa.string()),
                 pa.array(list(places.values()), pa.list_(pa.int32()))], ["id", "version", "line", "places"])

    return lines


def drop_lines(text: str, places: Iterable[int]) -> str:
    gone = set(places)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


def _lines_to_drop(texts: DataFrame, id_type: str, least_chars: int, least_docs: int) -> DataFrame:
    """The places of the lines to drop, by id and version of their text."""
    context = texts.sparkSession.sparkContext
    hashes = texts.select("text").mapInArrow(line_hashes(least_chars), "hash long")
    again = cut_lineage(hashes.repartition("hash").mapInArrow(seen_again, "hash long"))
    suspects = cut_lineage(texts.mapInArrow(
        repeated_lines(context.broadcast(filter_table(again)), least_chars),
        f"id {id_type}, version long, line string, places array<int>"))
    # Stored by itself, so that the join with a very common line can be split.
    common = cut_lineage(suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("last"))
                         .where(F.col("n") >= least_docs).select("line", "last"))
    return (suspects.join(common, "line").where(~F.col("id").eqNullSafe(F.col("last")))
            .groupBy("id", "version").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))


def drop_common_lines(docs: DataFrame, id_column: str = "doc_id", least_chars: int = 40, least_docs: int = 5,
                      counts: str | None = None) -> DataFrame:
    """`docs` without the lines that stand in at least `least_docs` rows, except in the row with the largest id.

    Lines end at line feeds. They are compared without white space at their ends
    and without regard to the case of A to Z; those of fewer than `least_chars`
    characters always stay. Other lines keep their order and spelling. No row is
    dropped: a null text stays null, an empty text empty, and a text may become
    empty. Each row counts as a document, repeated ones too. Rows with the same
    largest id all keep the line; a null id is smaller than any other. `counts`
    names a column to add, or to replace, with a struct of n_lines (before
    dropping; a null text has one) and n_dropped.

    Texts without a line to drop, however long, aren't shuffled.
    """
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    key, text = (f"c{names.index(c)}" for c in (id_column, "text"))
    id_type, version = dict(rows.dtypes)[key], F.xxhash64(text)
    texts = rows.select(F.col(key).alias("id"), version.alias("version"), F.col(text).alias("text"))
    drops = cut_lineage(_lines_to_drop(texts.where("text is not null"), id_type, least_chars, least_docs))

    # Only texts that a filter of those concerned lets pass go through the join.
    marked = mark_passing(rows.withColumn("version", version), F.xxhash64(key, "version"),
                          drops.select(F.xxhash64("id", "version").alias("hash")), "passes")
    changed = marked.where("passes").select(*rows.columns, "version").join(
        drops.withColumnRenamed("version", "of"), F.col(key).eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text):
            places = part.column("places").to_pylist()
            before = part.column(text).to_pylist()
            texts = [drop_lines(t, p) if p else t for t, p in zip(before, places)]
            columns = [pa.array(texts, part.schema.field(c).type) if c == text else part.column(c) for c in own]
            found = [[(t or "").count("\n") + 1 for t in before], [len(p or ()) for p in places]]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(f, pa.int64()) for f in found]], schema.names)

    breaks = F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit("")))
    same = marked.where("not passes").select(*rows.columns, (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("lines"),
                                        F.lit(0).cast("long").alias("dropped"))
    own, schema = rows.columns, same.schema
    done = changed.select(*rows.columns, "places").mapInArrow(rewrite, schema).unionByName(same)
    out = [F.col(f"c{i}").alias(name) for i, name in enumerate(names) if name != counts]
    if counts:
        out.append(F.struct(F.col("lines").alias("n_lines"), F.col("dropped").alias("n_dropped")).alias(counts))
    return done.select(*out)
