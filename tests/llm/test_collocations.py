"""Phrases and their scores against a plain count on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from ratingscope.llm import collocations

SCHEMA = "text string, lang string, phrase string, n int, prefix string"


def made_up_texts() -> list[tuple]:
    dice = random.Random(8)
    rows = [(None, "en"), ("", None), (" .,\t", "en"), ("... one", "en"), ("New York", None)]
    for n in range(400):
        words = [dice.choice(["the", "The", "of", "a", "new", "york", "new york", "new york times", "día", "x"]) for _ in range(30)]
        gaps = [dice.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in words]
        rows.append(("".join(w + g for w, g in zip(words, gaps)), dice.choice(["en", "en", "es", None])))
    rows += [("long text " * 40_000, "long")] + [("hot pair", "en")] * 3000
    return [(*r, "x", 1, None) for r in rows]


def expected(rows: list[tuple], longest: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}
        ranked = []
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if not any(100 * b >= 50 * a for b in longer):
                score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in own.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 15), (2, 2000)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest, top):
    monkeypatch.setattr(collocations, "HELD", 500)
    monkeypatch.setattr(collocations, "GROUP_SIZE", 5000)
    rows = made_up_texts()
    found = collocations.find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), longest=longest, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, longest, top)


def test_no_texts(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.find_collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
