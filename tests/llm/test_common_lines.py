"""Dropping lines of many documents, against a plain computation on small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa

from ratingscope.llm import filters, lines

SCHEMA = "doc_id long, text string, id long, version string, line string, hash int, dropped int"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\f"))


def made_up_rows() -> list[tuple]:
    dice = random.Random(3)
    common = [f"Common line number {k} with the letters äöü and words {'x' * k}" for k in range(12)]
    texts = [None, "", "\n", " \n\n ", "short\nshort", common[0] + "\r\n" + common[0].upper(), common[1]]
    for n in range(60):
        own = [f"line {n}-{i} that no other document has at all, surely" for i in range(dice.randrange(4))]
        some = [dice.choice(["", "  ", "\t"]) + dice.choice(common[:dice.choice([2, 12])]) + dice.choice(["", " \r", "\x0b"])
                for _ in range(dice.randrange(4))]
        texts.append("\n".join(dice.sample(own + some + ["short"] * 2, len(own + some) + 2)))
    texts += ["ü" * 39, "ü" * 40] * 6 + [" ".join(["very long"] * 60_000)] * 6  # one line of 600,000 characters
    return [(i, t, i, "x", None, 1, 2) for i, t in enumerate(texts)] + [(None, common[1], 1, "x", "y", 1, 2)] * 2


def expected(rows: list[tuple]) -> list[tuple]:
    holders: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(-1 if i is None else i)
    out = []
    for i, text, *_ in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(k := key(x)) < 40 or len(holders[k]) < 5 or (-1 if i is None else i) == max(holders[k])]
        out.append((i, text if text is None else "\n".join(kept), len(every), len(every) - len(kept)))
    return sorted(out, key=str)


def test_common_lines_stay_in_the_last_document_only(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    done = lines.drop_common_lines(docs.repartition(5), counts="counts")
    assert done.columns == [*docs.columns, "counts"]
    found = done.collect()
    assert sorted(((r.doc_id, r.text, *r.counts) for r in found), key=str) == expected(rows)
    assert {r.version for r in found} == {"x"}
    assert sum(r.counts.n_dropped for r in found) > 50


def test_a_count_column_replaces_one_of_that_name(spark):
    docs = spark.createDataFrame([(1, "a\nb", "old")], "doc_id long, text string, counts string")
    assert [tuple(r.counts) for r in lines.drop_common_lines(docs, counts="counts").collect()] == [(2, 0)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    done = lines.drop_common_lines(docs)
    assert done.columns == docs.columns and done.count() == 0


def test_filters_never_miss_a_repeated_hash(monkeypatch):
    monkeypatch.setattr(lines, "ONCE_WORDS", 1 << 8)  # so small that many others pass too
    numbers = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 3000)
    repeated = numbers[:500]
    batches = [pa.RecordBatch.from_arrays([pa.array(part)], ["hash"]) for part in (numbers[:1500], numbers[1500:], repeated)]
    assert set(repeated) <= {h for b in lines.seen_again(batches) for h in b.column("hash").to_pylist()}
    assert [filters.filter_words(n) for n in (0, 5000, 10**12)] == [1 << 10, 1 << 11, 1 << 24]
