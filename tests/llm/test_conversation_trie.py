"""The tree of conversations against a plain one, on made-up turns."""

import hashlib
import random
import re

from ratingscope.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a string, weight int"


def made_up_turns() -> list[tuple]:
    dice, rows = random.Random(6), []
    for c in range(3, 90):  # few words, so that many conversations begin alike or are equal
        turns = [(t, dice.choice(["user", None]), dice.choice(["hi there", "yes", "", None])) for t in range(dice.randrange(1, 5))]
        rows += [(c, *turn) for turn in turns]
    rows += [(c, 0, "user", "the same for many") for c in range(5000, 12_000, 10)]
    rows += [(90, t, "user", f"turn {t} of a very long conversation") for t in range(700)]
    rows += [(91, None, "user", "late"), (91, 0, "user", "b"), (91, 0, "user", "a"), (91, 0, "user", "a"), (None, 1, "user", "no one")]
    return [(*r, 1, "x", 1) for r in rows]


def expected(rows: list[tuple], silent: list[int]) -> list[tuple]:
    turns: dict[int, list] = {c: [] for c in silent}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = {}, {}, {}
    for c in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[c]))
        ends.setdefault(path, []).append(c)
        for d in range(len(path) + 1):
            if path[:d] not in members and d:
                children.setdefault(path[:d - 1], []).append(path[:d])
            members.setdefault(path[:d], []).append(c)
    leaves, saved, out = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        below = children.get(p, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        leaves[p] = sum(leaves[q] for q in below) or 1
        saved[p] = (len(members[p]) - 1) * words + sum(saved[q] for q in below)
        ids = ",".join(map(str, ends.get(p, [])))
        out.append((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(below), leaves[p], saved[p],
                    hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def nodes(found) -> list[tuple]:
    return sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2])


def test_nodes_equal_those_of_a_plain_tree(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert nodes(conversation_trie.describe_nodes(turns)) == expected(rows, [])
    ids = spark.createDataFrame([(1,), (2,), (2,), (5,), (None,)], "conv_id long")  # 1 and 2 have no turns
    assert nodes(conversation_trie.describe_nodes(turns, ids)) == expected(rows, [1, 2])


def test_who_ends_where(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "a"), (3, 0, "user", "a")]
    found, ends = conversation_trie.build_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.depth): r.ended_by for r in found.collect()} == {(1, 0): None, (1, 1): 2, (1, 2): 1}
    assert sorted(map(tuple, ends.collect())) == [(1, 1), (2, 2), (2, 3)]


def test_no_conversations_and_silent_ones(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nodes(conversation_trie.describe_nodes(empty)) == []
    ids = spark.createDataFrame([(4,), (7,)], "conv_id long")
    assert nodes(conversation_trie.describe_nodes(empty, ids)) == expected([], [4, 7])
