"""Differences of deliveries against counters, on made-up rows with repeats, nulls and NaN."""

import random
from collections import Counter

from ratingscope.plans.deliveries import update_delivery

SCHEMA = "id string, stars double, text string"


def plain(rows) -> Counter:
    return Counter(tuple("nan" if v != v else v for v in r) for r in rows)


def test_update_gives_the_newer_delivery(spark, tmp_path):
    dice = random.Random(2)
    some = [(dice.choice([None, "a", "b", "c", "d", "e", "f"]), dice.choice([None, float("nan"), 1.0]), dice.choice([None, "", "x"]))
            for _ in range(60)]
    old = dice.choices(some, k=80) + [("hot", 1.0, "same")] * 500 + [("gone", 1.0, "x")]
    new = dice.choices(some, k=50) + [("hot", 1.0, "same")] * 300 + [("fresh", 1.0, "x")] * 2
    for name, rows in (("old", old), ("new", new)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}")
    out = update_delivery(spark, f"{tmp_path}/old", f"{tmp_path}/new", "id")

    before, after = plain(old), plain(new)
    change = Counter(after)
    change.subtract(before)
    stored = spark.read.parquet(out.changes).collect()
    assert {next(iter(plain([r[:3]]))): r.copies for r in stored} == {r: n for r, n in change.items() if n}
    assert plain(spark.read.parquet(out.updated).collect()) == after

    want = {}
    for key in {r[0] for r, n in change.items() if n}:
        own = [n for r, n in change.items() if r[0] == key]
        held = [any(r[0] == key for r in side) for side in (old, new)]
        kind = "added" if not held[0] else "changed" if held[1] else "removed"
        want[key] = (kind, -sum(n for n in own if n < 0), sum(n for n in own if n > 0))
    assert {r[0]: tuple(r)[1:] for r in spark.read.parquet(out.report).collect()} == want
    assert want["gone"] == ("removed", 1, 0) and want["fresh"] == ("added", 0, 2) and want["hot"] == ("changed", 200, 0)
