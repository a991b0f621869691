"""Documents whose sets of word runs (shingles) overlap by a given share, found with adaptive prefixes.

All shingles have one global order: seldom ones first. Two sets that overlap in at
least t shingles must share k of them within their first size - t + k. Each document
chooses its k: the more candidates the shingles of its prefix would bring, the longer
its prefix and the more shared shingles a pair needs before the texts are compared.

Groups of near copies can hold a large part of all documents, so their pairs are never
all made. First every document is compared with the first document that shares one
of its prefix shingles, which joins most copies. Then only pairs that share prefix
shingles and are still in different components are counted, and compared where the
count allows the similarity.

Many texts made from one pattern can share most shingles and still not be similar
enough. A shingle in the prefixes of many such documents pairs none of them by itself.
Each is compared with one leading document, and what it has more or less than that one
is its difference. Similar documents have differences that are nearly equal, so they
share one of the seldom shingles that their differences begin with.

Before texts are compared, a few bits for each shingle rule out most pairs that
can't be similar enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ratingscope.llm.batches import chunks, free_name, text_column
from ratingscope.llm.components import connected_components
from ratingscope.llm.filters import mark_passing
from ratingscope.llm.words import find_words, mix, shingle_sets
from ratingscope.session import cut_lineage

WIDTH = 5
PERCENT = 80
CELLS = 1 << 20      # size of the frequency table that every task gets, in bytes
FREQUENT = 8         # shingles of fewer prefixes than this all count as seldom
CROWD = 30           # a shingle with more open documents pairs them by their differences to a leading one
SEEN_SETS = 1 << 20  # digests that a task remembers to pass over repeated sets


def least_overlap(size: np.ndarray | int) -> np.ndarray | int:
    """The fewest shingles that a set shares with any set that is similar enough."""
    return -(-PERCENT * size // 100)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for part in chunks(batches):
        yield part.column(0), shingle_sets(find_words(text_column(part)), WIDTH)


def _digest(own: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set, whatever its order."""
    return tuple(int(mix(own, seed).sum(dtype=np.uint64).view(np.int64)) for seed in (11, 23))


def _new_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and sets, without sets that the same task has just seen in another document."""
    seen: set[tuple[int, int]] = set()
    for ids, sets in _sets(batches):
        if len(seen) > SEEN_SETS:
            seen.clear()
        fresh = []
        for d, own in enumerate(sets):
            if len(own) and (name := _digest(own)) not in seen:
                seen.add(name)
                fresh.append(d)
        if fresh:
            yield ids.take(pa.array(fresh)), [sets[d] for d in fresh]


def set_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _sets(batches):
        names = [_digest(own) for own in sets]
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([a for a, _ in names], pa.int64()),
             pa.array([b for _, b in names], pa.int64())], ["id", "size", "digest_a", "digest_b"])


def first_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each document's shortest prefix when all count as seldom."""
    for _, sets in _new_sets(batches):
        prefixes = [s[:len(s) - least_overlap(len(s)) + 1] for s in sets]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(prefixes).view(np.int64))], ["shingle"])


def all_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _new_sets(batches):
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["shingle"])


def frequency_table(shingles: DataFrame) -> np.ndarray:
    """How frequent shingles are, as one byte (the logarithm of their count) in a table of fixed size.

    Shingles that share a cell count as equally frequent, which only changes the
    order. Where there are many frequent shingles, only the most frequent ones
    are entered, at most one for eight cells.
    """
    level = F.floor(F.log2("count")).cast("int")
    frequent = cut_lineage(shingles.groupBy("shingle").count().where(F.col("count") >= FREQUENT)
                           .select("shingle", level.alias("level")))
    least, room = 64, CELLS // 8
    for row in sorted(frequent.groupBy("level").count().collect(), reverse=True):  # at most 64 levels
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    cells = (frequent.where(F.col("level") >= least)
             .groupBy(F.col("shingle").bitwiseAND(F.lit(CELLS - 1)).alias("cell")).agg(F.max("level").alias("level"))
             .toArrow())
    table = np.zeros(CELLS, np.uint8)
    table[cells["cell"].to_numpy()] = cells["level"].to_numpy()
    return table


def prefix_rows(table) -> object:
    """A function from documents to their prefixes: one row per shingle with the k that its place asks for."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels_of = table.value
        for ids, sets in _new_sets(batches):
            out, sizes, own_k, places = [], [], [], []
            for own in sets:
                level = levels_of[(own & np.uint64(CELLS - 1)).astype(np.int64)]
                ordered = own[np.argsort(level, kind="stable")] if level.any() else own
                shortest, t = len(own) - least_overlap(len(own)) + 1, least_overlap(len(own))
                cost = int((1 << np.sort(level)[:shortest].astype(np.int64)).sum()) // shortest if level.any() else 1
                k = min(t, max(1, cost.bit_length()))
                out.append(ordered[:shortest + k - 1])
                sizes.append(len(own))
                own_k.append(k)
                places.append(np.maximum(np.arange(shortest + k - 1) - shortest + 2, 1))
            counts = [len(x) for x in out]
            owner = np.repeat(np.arange(len(sets)), counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(out).view(np.int64)), ids.take(pa.array(owner)),
                 pa.array(np.repeat(sizes, counts).astype(np.int32)), pa.array(np.repeat(own_k, counts).astype(np.int16)),
                 pa.array(np.concatenate(places).astype(np.int16))], ["shingle", "id", "size", "k", "place"])

    return rows


def compare_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, text_a, text_b) whose sets are similar enough, by exact intersection."""
    for part in chunks(batches, "text_a"):
        a, b = (shingle_sets(find_words(text_column(part, c)), WIDTH) for c in ("text_a", "text_b"))
        shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
        union = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64) - shared
        yield part.select(["a", "b"]).filter(pa.array((100 * shared >= PERCENT * union) & (shared > 0)))


def parities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text: in which cells the number of its shingles is odd, as bits in 64-bit words.

    There are two to four cells for a shingle, and their number is a power of two.
    """
    for ids, sets in _sets(batches):
        odd = []
        for own in sets:
            cells = max(64, 1 << (2 * len(own) - 1).bit_length()) if len(own) else 64
            counts = np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
            odd.append(np.packbits((counts & 1).astype(bool), bitorder="little").view(np.int64))
        ends = np.cumsum([0] + [len(x) for x in odd])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(x) for x in sets], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(odd)))], ["id", "size", "odd"])


def difference_rows(table) -> object:
    """A function from (a, b, label, text_a, text_b) to the beginnings of b's difference to its leading document a.

    Sets of sizes x and y that are similar enough differ in at most
    (x + y) * (100 - PERCENT) / (100 + PERCENT) shingles, which is at most
    x * (100 - PERCENT) / PERCENT. So no more of a difference's shingles are
    needed than one above that. A row with place 0 says that a and b are similar.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels_of = table.value
        for part in chunks(batches, "text_b"):
            leading, sets = (shingle_sets(find_words(text_column(part, c)), WIDTH) for c in ("text_a", "text_b"))
            out, sizes, gaps, places = [], [], [], []
            for first, own in zip(leading, sets):
                gap = np.setxor1d(first, own, assume_unique=True)
                shared = (len(first) + len(own) - len(gap)) // 2
                similar = 100 * shared >= PERCENT * (shared + len(gap))
                level = levels_of[(gap & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.int16)
                level = np.where(np.isin(gap, first, assume_unique=True), 128 - level, level)  # seldom ones are mostly missing
                begins = gap[np.argsort(level, kind="stable")][:len(own) * (100 - PERCENT) // PERCENT + 1]
                out.append(np.concatenate([np.zeros(int(similar), np.uint64), begins]))
                places.append(np.arange(1 - int(similar), len(begins) + 1))
                sizes.append(len(own))
                gaps.append(len(gap))
            counts = [len(x) for x in out]
            owner = pa.array(np.repeat(np.arange(len(sets)), counts))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c).take(owner) for c in ("a", "b", "label")], pa.array(np.concatenate(out).view(np.int64)),
                 pa.array(np.repeat(sizes, counts).astype(np.int32)), pa.array(np.repeat(gaps, counts).astype(np.int32)),
                 pa.array(np.concatenate(places).astype(np.int32))],
                ["leader", "id", "label", "shingle", "size", "gap", "place"])

    return rows


def _texts_near(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the stored `ids`, and a few others, without a shuffle."""
    hashes = ids.select(F.xxhash64("id").alias("hash"))
    return mark_passing(texts.select("id", "text"), F.xxhash64("id"), hashes, "near").where("near").select("id", "text")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The stored `pairs` (a, b, ...) with text_a and text_b. Only their own texts go through the joins."""
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    near = _texts_near(ends, texts)
    a, b = (near.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b")


def _halved(odd: Column, other: Column) -> Column:
    """`odd` for half as many cells where it has more than `other`."""
    half = F.size(other)
    folded = F.zip_with(F.slice(odd, 1, half), F.slice(odd, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(odd) > half, folded).otherwise(odd)


def may_be_similar(pairs: DataFrame, texts: DataFrame, id_type: str) -> DataFrame:
    """The stored `pairs` (a, b) without most of those that can't be similar enough.

    Each shingle that only one of two sets has changes the parity of one cell, so
    the sets differ in at least as many shingles as there are cells of unlike
    parity. This needs a small part of the bytes that comparing the texts needs.
    """
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    marks = _texts_near(ends, texts).mapInArrow(parities, f"id {id_type}, size long, odd array<long>")
    a, b = (marks.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"), F.col("odd").alias(f"odd_{c}")) for c in "ab")
    unlike = F.aggregate(F.zip_with(_halved(F.col("odd_a"), F.col("odd_b")), _halved(F.col("odd_b"), F.col("odd_a")),
                                    lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b"))
            .where((100 + PERCENT) * unlike <= (100 - PERCENT) * (F.col("size_a") + F.col("size_b")))
            .select("a", "b").distinct())


def _similar(pairs: DataFrame, texts: DataFrame, id_type: str) -> DataFrame:
    """The pairs (a, b) of ids that are similar enough."""
    possible = may_be_similar(cut_lineage(pairs.select("a", "b")), texts, id_type)
    both = _with_texts(cut_lineage(possible), texts)
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare_pairs, f"a {id_type}, b {id_type}")


def _relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """`rows` with the components that their `label` now belongs to."""
    known = labels.where("node != component").withColumnRenamed("node", "label")
    return rows.join(known, "label", "left").withColumn("label", F.coalesce("component", "label")).drop("component")


def _leaders(crowded: DataFrame) -> DataFrame:
    """For each crowded shingle, the document that consists of such shingles most: few documents lead, typical ones."""
    share = crowded.groupBy("id").agg((-F.count("*") / F.first("size")).alias("share"))
    return (crowded.join(share, "id").groupBy("shingle").agg(F.min(F.struct("share", "id"))["id"].alias("leader")))


def _one_of_alike(rows: DataFrame) -> DataFrame:
    """`rows` (leader, shingle, ...) without shingles that bring no pair of components, or none that another doesn't bring.

    Texts that share a paragraph share all of its shingles. Of shingles that stand in
    the same differences, the first in order brings the same pairs as all of them.
    """
    alike = (rows.groupBy("leader", "shingle")
             .agg(F.count("*").alias("n"), F.sum(F.xxhash64("id", "size", "gap").cast("decimal(20,0)")).alias("members"),
                  F.min("place").alias("place"), F.min("label").alias("x"), F.max("label").alias("y")).where("x < y"))
    first = (alike.groupBy("leader", "n", "members").agg(F.min(F.struct("place", "shingle"))["shingle"].alias("shingle"))
             .select("leader", "shingle"))
    return rows.join(first, ["leader", "shingle"], "left_semi")


def _crowd_pairs(crowded: DataFrame, links: DataFrame, texts: DataFrame,
                 id_type: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """`links` with those to leading documents, their components so far, and the pairs still to compare in crowds.

    Where two similar documents' differences have nothing in common, both are
    similar to the leading document, so its links join them.
    """
    members = cut_lineage(crowded.join(_leaders(crowded), "shingle").where("id != leader")
                          .select(F.col("leader").alias("a"), F.col("id").alias("b"), "label").distinct())
    near = _texts_near(members.select(F.col("b").alias("id")), texts)
    table = texts.sparkSession.sparkContext.broadcast(frequency_table(near.mapInArrow(all_shingles, "shingle long")))
    rows = cut_lineage(_with_texts(members, texts).select("a", "b", "label", "text_a", "text_b").mapInArrow(
        difference_rows(table),
        f"leader {id_type}, id {id_type}, label {id_type}, shingle long, size int, gap int, place int"))
    links = links.unionByName(rows.where("place = 0").select(F.col("leader").alias("a"), F.col("id").alias("b")))
    labels = cut_lineage(connected_components(links, rounds=2))
    labelled = cut_lineage(_one_of_alike(_relabel(rows.where("place > 0"), labels)))
    wide, narrow = (labelled.select(
        "leader", "shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "label", "size", "gap", "place")]) for s in "ab")
    narrow = narrow.where(2 * PERCENT * (F.col("place_b") - 1) <= (100 - PERCENT) * F.col("size_b"))
    most = F.floor((F.col("size_a") + F.col("size_b")) * (100 - PERCENT) / (100 + PERCENT))  # shingles that may differ
    more = F.col("gap_a") - F.col("gap_b")
    pairs = (wide.join(narrow, ["leader", "shingle"])
             .where((F.col("label_a") != F.col("label_b")) & ((more > 0) | ((more == 0) & (F.col("id_a") < F.col("id_b")))))
             .where((2 * (F.col("place_a") - 1) <= most + more) & (2 * (F.col("place_b") - 1) <= most - more))
             .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    return links, labels, pairs


def similar_documents(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each row's id, its number of shingles and its component: columns id, size and component.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; the component is the smallest id reachable by
    links. Words end at ASCII white space and A to Z count as lower case. A text
    of fewer words is one shingle; a null or empty text has none and no links.
    Rows with the same id are one document. Rows without an id are returned
    with a null component and link to nothing.
    """
    spark, id_type = docs.sparkSession, dict(docs.dtypes)[id_column]
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), "text")
    named = texts.where("id is not null")
    digests = cut_lineage(texts.mapInArrow(set_digests, f"id {id_type}, size long, digest_a long, digest_b long"))
    sets = ["size", "digest_a", "digest_b"]
    worded = digests.where("size > 0 and id is not null")
    copies = (worded.join(worded.groupBy(*sets).agg(F.min("id").alias("first")), sets)
              .where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")))

    table = spark.sparkContext.broadcast(frequency_table(named.mapInArrow(first_shingles, "shingle long")))
    rows = named.mapInArrow(prefix_rows(table), f"shingle long, id {id_type}, size int, k short, place short")
    shared = cut_lineage(rows.withColumns({
        "first": F.expr("min(id) over (partition by shingle)"), "last": F.expr("max(id) over (partition by shingle)"),
    }).where("first < last").drop("last"))

    # Compare with the first document of each shared shingle where enough of them agree.
    firsts = (shared.where("id != first").groupBy(F.col("first").alias("a"), F.col("id").alias("b"))
              .agg(F.count("*").alias("n"), F.first("size").alias("size")).where("20 * n >= size"))
    links = cut_lineage(_similar(firsts, named, id_type).unionByName(copies))
    labels = cut_lineage(connected_components(links, rounds=1))

    # Count what documents of different components share, and compare where the similarity is possible.
    label = F.coalesce("component", "id")
    placed = shared.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "shingle", "id", "size", "k", "place", label.alias("label"))
    mixed = placed.groupBy("shingle").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    one_of_each = copies.select(F.col("a").alias("id"), F.col("b").alias("same"))  # equal sets are one candidate
    open_rows = cut_lineage(placed.join(mixed.select("shingle"), "shingle", "left_semi").join(one_of_each, "id", "left")
                            .select("shingle", F.coalesce("same", "id").alias("id"), "size", "k", "place", "label").distinct())
    crowds = cut_lineage(open_rows.groupBy("shingle").count().where(F.col("count") > CROWD).select("shingle"))
    crowded = cut_lineage(open_rows.join(crowds, "shingle").select("shingle", "id", "size", "label"))
    links, labels, crowd_pairs = _crowd_pairs(crowded, links, named, id_type)
    calm = _relabel(open_rows.join(crowds, "shingle", "left_anti"), labels)
    x, y = (calm.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "size", "k", "place", "label")])
            for s in "ab")
    k = F.least("k_a", "k_b")
    enough = F.ceil((F.col("size_a") + F.col("size_b")) * PERCENT / (100 + PERCENT))
    rest = F.ceil(F.greatest("size_a", "size_b") * PERCENT / 100) - k
    candidates = (x.join(y, "shingle").where("label_a < label_b")
                  .where(100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b"))
                  .where((F.col("place_a") <= k) & (F.col("place_b") <= k))
                  .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
                  .agg(F.count("*").alias("n"), F.first(k).alias("k"), F.first(enough - rest).alias("least"))
                  .where("n >= k and n >= least"))
    more = cut_lineage(_similar(candidates.select("a", "b").unionByName(crowd_pairs), named, id_type))
    final = connected_components(links.unionByName(more))
    return (digests.join(final.withColumnRenamed("node", "id"), "id", "left")
            .select("id", "size", F.coalesce("component", "id").alias("component")))


def drop_similar(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One document of each component (that with the smallest id), and every row without an id."""
    found = similar_documents(docs, id_column)
    name = free_name(docs, "dropped")
    dropped = found.where("id != component").select(F.col("id").alias(name)).distinct()
    return docs.join(dropped, F.col(f"`{id_column}`") == F.col(name), "left_anti")
