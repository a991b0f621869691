from pyspark.sql import functions as F

from ratingscope.operators import factors
from ratingscope.operators import models as M
from ratingscope.sources.tables import read_table


def test_rfn_classifier_quality(spark, data_root):
    d = f"{data_root}/sf0.01"
    fitted = M.rfn_classifier(read_table(spark, d, "business"), read_table(spark, d, "review"))
    assert fitted.report["test_auc"] >= 0.85
    rows = fitted.scores.collect()
    assert rows and all(0.0 <= r.p_rfn <= 1.0 for r in rows)
    assert len({r.business_id for r in rows}) == len(rows)


def test_star_predictor_beats_mean(spark, data_root):
    d = f"{data_root}/sf0.01"
    fitted = M.star_predictor(read_table(spark, d, "review"))
    assert fitted.report["test_mae"] <= 0.9 * fitted.report["baseline_mae"]
    bounds = fitted.scores.agg(F.min("predicted"), F.max("predicted")).first()
    assert 1.0 <= bounds[0] <= bounds[1] <= 5.0


def test_ids_from_a_to_p_are_held_out(spark, data_root):
    ids = spark.createDataFrame([("Ab",), ("P-",), ("Q1",), ("ab",), ("_A",), ("",), (None,)], "id string")
    assert [r[0] for r in ids.select(M.held_out("id")).collect()] == [True, True] + [False] * 5
    fitted = M.star_predictor(read_table(spark, f"{data_root}/sf0.001", "review"))
    marks = {(r.review_id[0] in "ABCDEFGHIJKLMNOP", r.in_test) for r in fitted.scores.where("review_id != ''").collect()}
    assert marks == {(True, True), (False, False)}


def test_als_recommends_known_pairs(spark, data_root):
    d = f"{data_root}/sf0.01"
    recs = M.als_recommendations(read_table(spark, d, "business"), read_table(spark, d, "reviewer"),
                                 read_table(spark, d, "review"), k=5)
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("rank"), F.max("rank")).collect()
    assert per_user and all(r.n == 5 and r["min(rank)"] == 1 and r["max(rank)"] == 5 for r in per_user)
    known = {r.business_id for r in read_table(spark, d, "business").select("business_id").collect()}
    assert {r.business_id for r in recs.select("business_id").distinct().collect()} <= known


def test_best_items_are_found_without_scoring_every_pair(spark, monkeypatch):
    import numpy as np
    for name, size in {"FIRST_ITEMS": 20, "USER_BLOCK": 16, "ITEM_BLOCK": 16}.items():
        monkeypatch.setattr(factors, name, size)
    dice = np.random.default_rng(5)  # made-up vectors of small whole numbers, so many scores are equal; the first is zero
    users = dice.integers(-1, 4, (100, 3)) * (np.arange(100) > 0)[:, None]
    items = dice.integers(0, 4, (400, 3)) * np.where(np.arange(400) % 10 == 0, 5, 1)[:, None]
    u, b = (spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(m)], "id int, features array<float>")
            for m in (users, items))
    want = {(i, rank, item, float(s[item])) for i, s in enumerate(users @ items.T)
            for rank, item in enumerate(np.lexsort((np.arange(400), -s))[:5].tolist(), 1)}
    assert {(r.user, r["rank"], r.item, r.score) for r in factors.best_items(u, b, 5).collect()} == want
    assert {(r.user, r.item) for r in factors.best_items(u, b.where("id < 3"), 5).collect()} == {(i, j) for i in range(100) for j in range(3)}
    met = factors.blocks_to_score(u.where("id > 0"), b, 5).where("needed > 0").count()
    assert met < 7 * 25 / 2  # of all pairs of blocks
