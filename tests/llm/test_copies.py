"""Exact copies, near copies and repeated passages against plain computations on small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from ratingscope.llm import exact, jaccard, segments
from ratingscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, copy string"


def prose(seed: int, n: int) -> list[str]:
    return [f"w{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(n)]


def made_up_documents() -> list[tuple]:
    base, passage = prose(1, 200), prose(2, 60)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", " ".join(base), "\n".join(base), " ".join(base) + "  "]
    for k in range(12):  # edited copies, each further from the first
        edited = list(base)
        for i in range(0, k * 4, 4):
            edited[i * 3 % 200] = f"x{k}-{i}"
        texts.append(" ".join(edited))
    texts += [" ".join(prose(10 + k, 80) + passage + prose(40 + k, 80)) for k in range(5)]
    texts += [" ".join(prose(70 + k, 120)) for k in range(5)]
    return [(i, t, "en", "x") for i, t in enumerate(texts)] + [(None, "no id", None, None)]


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4)) or frozenset([tuple(words)] if words else [])


def test_equal_texts_keep_the_longest_then_the_smallest_id(spark):
    rows = made_up_documents()
    marked = exact.mark_copies(spark.createDataFrame(rows, SCHEMA).drop("copy")).collect()
    groups: dict = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    assert len(marked) == len(rows)
    for row in marked:
        group = groups[re.sub(r"[\x20\x09-\x0D]+", "", row.text or "")]
        assert (row["copy"].keep_id, row["copy"].group_size) == (min(group)[3], len(group))
        assert row["copy"].kept == (row.doc_id == min(group)[3])


def test_a_text_that_fills_the_table_is_marked_alike(spark, monkeypatch):
    monkeypatch.setattr(exact, "HOT_ROWS", 2)
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 > 0, F.lit("same text"))
                                  .otherwise(F.col("id").cast("string")).alias("text"))
    rows = exact.mark_copies(docs).collect()
    same = [r for r in rows if r.text == "same text"]
    assert {(r["copy"].keep_id, r["copy"].group_size) for r in same} == {(1, 40)}
    assert [r.doc_id for r in same if r["copy"].kept] == [1]


def test_dropping_copies_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.select(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s", "")).distinct().count()
    assert exact.drop_copies(docs.limit(0)).count() == 0


def linked_by_all_pairs(sets: dict[int, frozenset]) -> dict[int, int]:
    links = [(i, j) for i, a in sets.items() for j, b in sets.items()
             if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b)]
    component, before = {i: i for i in sets}, None
    while component != before:  # spread the smallest id over links until nothing changes
        before = dict(component)
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return component


def test_components_equal_those_of_all_pairs(spark):
    rows = made_up_documents()
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    component = linked_by_all_pairs(sets)
    found = {r.id: (r.size, r.component) for r in jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()} | {None: (1, None)}
    assert component[14] == 6 and component[15] == 15  # linked through the copies between, and too far


def test_many_texts_of_one_pattern(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWD", 4)
    dice, texts = random.Random(5), []
    for n in range(240):  # made-up texts, each with some words of the pattern or of an earlier text changed
        words = list(prose(3, 90) if n % 3 else texts[dice.randrange(n)] if n else prose(3, 90))
        words = words[:dice.choice([90, 90, 80, 110])] + prose(500 + n, dice.choice([0, 0, 6]))
        for _ in range(dice.randrange(7)):
            words[dice.randrange(len(words))] = f"x{dice.randrange(400)}"
        texts.append(words)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    component = linked_by_all_pairs({i: shingles(t) for i, t in rows})
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.component for r in found} == component
    assert 20 < len(set(component.values())) < 220


def texts_of_stock_paragraphs() -> list[tuple[int, str]]:
    """Made-up texts of ten out of thirty paragraphs each; every eighth is the one before with another last paragraph."""
    dice, stock = random.Random(8), [" ".join(prose(900 + k, 40)) for k in range(30)]
    chosen: list[list[int]] = []
    for n in range(160):
        chosen.append([*chosen[-1][:9], dice.randrange(30)] if n % 8 == 7 else dice.sample(range(30), 10))
    return [(n, "\n".join(stock[k] for k in own)) for n, own in enumerate(chosen)]


def test_texts_of_stock_paragraphs_are_hardly_compared(spark):
    rows = texts_of_stock_paragraphs()
    sets = {i: shingles(t) for i, t in rows}
    docs = spark.createDataFrame(rows, "id long, text string")
    pairs = docs.select(F.col("id").alias("a")).join(docs.select(F.col("id").alias("b")), F.col("a") < F.col("b"))
    left = {tuple(r) for r in jaccard.may_be_similar(pairs, docs, "long").collect()}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar and similar <= left and len(left) <= 2 * len(similar)
    found = {r.id: r.component for r in jaccard.similar_documents(docs, "id").collect()}
    assert found == linked_by_all_pairs(sets)


def test_similar_documents_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert jaccard.similar_documents(docs).count() == 0
    assert jaccard.drop_similar(docs).columns == docs.columns


def test_columns_of_any_name_pass_through(spark):
    names = ["id", "version", "spans", "_spans", "_id", "_copy", "copy", "c0", "word", "bits", "near", "dropped", "component"]
    text = " ".join(prose(4, 90))
    rows = [(i, t, *range(len(names))) for i, t in enumerate([text, text + " more", text, None, ""])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for operator, left in ((exact.drop_copies, 3), (jaccard.drop_similar, 3), (segments.drop_repeats, 5)):
        done = operator(docs)
        assert done.columns == docs.columns
        found = done.collect()
        assert len(found) == left and {tuple(r)[2:] for r in found} == {tuple(range(len(names)))}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_a_repeated_passage_stays_where_it_first_stands(spark):
    passage = " ".join(prose(2, 60))
    docs = spark.createDataFrame(made_up_documents(), SCHEMA).where(f"text like '%{passage}%' or text is null or doc_id > 25")
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in segments.drop_repeats(docs, cut="n_cut").collect()}
    holders = sorted(i for i, t in before.items() if t and passage in t)
    assert len(holders) == 5 and after.keys() == before.keys()
    assert [i for i in after if after[i].text and passage in after[i].text] == holders[:1]
    for i, text in before.items():
        if i in holders[1:]:
            assert 20 <= after[i].n_cut <= 60 and len(after[i].text.split()) == len(text.split()) - after[i].n_cut
        else:
            assert (after[i].text, after[i].n_cut) == (text, 0)
