"""Phrases whose words stand together more often than their parts, mined with truncated suffix trees.

Every word begins a suffix of its piece of text, cut to the longest phrase. Suffixes
are grouped by their first word, which is a vertical slice of the suffix tree, and
there are as many groups as the memory budget asks for. A word that begins a large
share of all suffixes is extended by the next one, so its part of the tree is spread
over groups too. Each group builds its subtrees by itself, and a phrase's count is the
total of its leaf. The trees grow by one word at a time. A path is only followed where
its beginning and its end are frequent, as no longer phrase is more frequent than its parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from ratingscope.llm.batches import chunks, text_column
from ratingscope.llm.filters import cells, filter_table
from ratingscope.session import cut_lineage

STOP = b"\xff"  # ends a piece of text; this byte is in no UTF-8 text
FOLD = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
HELD = 500_000          # counts that a task holds before it sends them on
GROUP_SIZE = 4_000_000  # words of text for each group
PARTS = 1 << 16         # part numbers of word prefixes, from which groups are made
SLICES = 16             # parts of a language that are ranked by themselves first
HEAVY_SHARE = 1000      # a word with more than this part of all words is extended; so there are fewer such words


def _words_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of some texts of one language, with a stop sign after each piece."""
    for part in chunks(batches, limit=1 << 20):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(part.column("lang").to_pylist(), text_column(part).cast(pa.large_binary()).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            yield lang, (STOP.join(own) + STOP).translate(FOLD).replace(STOP, b" " + STOP + b" ").split()


def _sums(counted: Iterable[tuple[str, Iterable]]) -> Iterator[dict[str, Counter]]:
    """Counts by language, sent on whenever many are held."""
    held: dict[str, Counter] = {}
    for lang, things in counted:
        things = iter(things)
        while some := list(islice(things, HELD)):
            held.setdefault(lang, Counter()).update(some)
            if sum(map(len, held.values())) > HELD:
                yield held
                held = {}
    yield held


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string())


def word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in _sums(_words_by_language(batches)):
        for lang, counts in held.items():
            del counts[STOP]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), _strings(list(counts)), pa.array(list(counts.values()), pa.int64())],
                ["lang", "phrase", "n"])


# A path's hash is the exclusive or of its words' hashes, each turned by its place. Spark and tasks compute the same.
TURN = 21
PATH_HASH = f"""aggregate(transform(split(phrase, ' '), (word, i) ->
    shiftleft(xxhash64(lang, word), {TURN} * i % 64) | shiftrightunsigned(xxhash64(lang, word), 64 - {TURN} * i % 64)),
    0L, (x, y) -> x ^ y)"""


def _path_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hashes of all paths of `length` words, from those of the words."""
    paths = max(0, len(words) - length + 1)
    out = words[:paths].copy()
    for i in range(1, length):
        own, turn = words[i:i + paths], np.uint64(TURN * i % 64)
        out ^= (own << turn) | (own >> (np.uint64(64) - turn))
    return out


def _passing(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    word, bits = cells(hashes, len(table))
    return table[word] & bits == bits


def path_counts(length: int, heavy: set[tuple[str, str]], words_filter, paths_filter):
    """A function from texts to their paths of `length` words: columns part, lang, phrase and n.

    All words, and all but the last and all but the first word together, must pass
    the filters. Paths with the same first word, or first two where the first is
    heavy, have the same part number.
    """
    extended: dict[str, set[bytes]] = {}
    for lang, word in heavy:
        extended.setdefault(lang, set()).add(word.encode())

    def promising(lang: str, words: list[bytes]) -> Iterator[tuple[bytes, ...]]:
        known, seed = list(set(words) - {STOP}), xxh64_intdigest(lang.encode(), 42)
        code = {word: i for i, word in enumerate(known)} | {STOP: len(known)}
        codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
        own = np.fromiter((xxh64_intdigest(word, seed) for word in known), np.uint64, len(known))
        fits, hashes = np.append(_passing(own, words_filter.value), False)[codes], np.append(own, np.uint64(0))[codes]
        if length > 2:  # of each shorter path, whether all of its words fit and whether it does as a whole
            whole = _passing(_path_hashes(hashes, length - 1), paths_filter.value)
            for i in range(length - 1):
                whole &= fits[i:i + len(whole)]
            fits = whole
        return compress(zip(*[words[i:] for i in range(length)]), (fits[:-1] & fits[1:]).tolist())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _sums((lang, promising(lang, words)) for lang, words in _words_by_language(batches)):
            for lang, counts in held.items():
                parts = {word: xxh64_intdigest(word) % PARTS for word in {path[0] for path in counts} - extended.get(lang, set())}
                part = [parts[path[0]] if path[0] in parts else xxh64_intdigest(b" ".join(path[:2])) % PARTS for path in counts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), pa.array([lang] * len(counts), pa.string()),
                     _strings(list(map(b" ".join, counts))), pa.array(list(counts.values()), pa.int64())],
                    ["part", "lang", "phrase", "n"])

    return count


def phrase_counts(docs: DataFrame, longest: int, least_count: int) -> tuple[DataFrame, DataFrame]:
    """How often each phrase of one to `longest` words occurs in a language, and the languages' numbers of words.

    Phrases with fewer occurrences than `least_count` are left out.
    """
    context = docs.sparkSession.sparkContext
    words = cut_lineage(docs.mapInArrow(word_counts, "lang string, phrase string, n long")
                        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    totals = cut_lineage(words.groupBy("lang").agg(F.sum("n").alias("n")))
    total = totals.agg(F.sum("n")).first()[0] or 0
    heavy = {tuple(r) for r in words.where(F.col("n") * HEAVY_SHARE > total).select("lang", "phrase").collect()}
    levels = [words.where(F.col("n") >= least_count)]
    filters = []
    for length in range(2, longest + 1):
        hashes = levels[-1].select(F.expr(PATH_HASH).alias("hash"))
        filters.append(context.broadcast(filter_table(hashes)))
        paths = (docs.mapInArrow(path_counts(length, heavy, filters[0], filters[-1]),
                                 "part int, lang string, phrase string, n long")
                 .repartition(-(-total // GROUP_SIZE) or 1, "lang", "part"))
        # All paths with one beginning are in one group, so their leaves need no other shuffle.
        leaves = paths.groupBy("lang", "part", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
        levels.append(cut_lineage(leaves.select("lang", "phrase", "n")))
    return reduce(DataFrame.unionByName, levels), totals


def find_collocations(docs: DataFrame, longest: int = 3, least_count: int = 10, cover_percent: int = 50,
                      top: int = 2000) -> DataFrame:
    """Each language's first `top` phrases of two to `longest` words: lang, rank, phrase, a, l, r, n and score.

    `docs` has text and lang; other columns are ignored. A to Z count as lower case.
    Words end at spaces and tabs, and no phrase goes beyond a line or one of
    `.,;:!?`. A phrase occurs `a` times, at least `least_count`. Cut in two, its
    parts occur `l` and `r` times by themselves, and a * a / (l * r) says how much they
    belong together; its score is that of the weakest cut in millionths, rounded
    down. The earliest of equally weak cuts counts. A phrase inside a longer one
    that has at least `cover_percent` of its occurrences is left out. `n` is the
    language's number of words. Equal scores are ordered by `a`, then by phrase.

    Null texts count as empty and a null language as `und`. Repeated rows count
    each time. Without a phrase that is frequent enough there is no row.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts, totals = phrase_counts(docs, longest, least_count)
    phrases = counts.withColumn("length", F.size(F.split("phrase", " "))).where("length > 1")

    at = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "length", at).select(
        "lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"),
        F.expr("substring_index(phrase, ' ', cut - length)").alias("right"))
    left, right = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
                   for part, name in (("left", "l"), ("right", "r")))
    score = F.expr("(1000000BD * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))) div "
                   "(cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(weakest.alias("weakest")))

    inner = phrases.where("length > 2").select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, length - 1), k -> transform(sequence(1, length - k + 1), "
        "i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")).alias("phrase"))
    covers = inner.groupBy("lang", "phrase").agg(F.max("n").alias("cover"))
    free = scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("cover").isNull() | (100 * F.col("cover") < cover_percent * F.col("a")))

    # Ranked in slices first, so that no task gets all phrases of a language.
    best_first = [F.desc("weakest.score"), F.desc("a"), "phrase"]
    sliced = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*best_first)
    best = free.withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= top)
    order = Window.partitionBy("lang").orderBy(*best_first)
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
