import pytest
from pyspark.sql import functions as F

from ratingscope.operators import search as S
from ratingscope.plans import search
from ratingscope.sources.text_index import append_to_index, build_index, open_index

JOBS = ["review_documents", "review_text_index", "index_vocabulary", "match_search", "fuzzy_search",
        "batch_search_requests", "search_hit_counts", "text_index_append"]


def test_documents_are_numbered_without_gaps(spark, data_root):
    docs = search.run_review_documents(spark, f"{data_root}/odd")
    ids = sorted(r.id for r in docs.select("id").collect())
    assert ids == list(range(len(ids)))


def test_fuzziness_zero_equals_match(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    for q in ["green curry", "spicy noodles", "RUDE staff!!"]:
        a = [tuple(r) for r in search.run_match_search(spark, data_dir, q, 20).orderBy("rank").collect()]
        b = [tuple(r) for r in search.run_fuzzy_search(spark, data_dir, q, 0, 20).orderBy("rank").collect()]
        assert a == b


def test_case_and_punctuation_do_not_matter(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    a = search.run_fuzzy_search(spark, data_dir, "green curry", 1).collect()
    b = search.run_fuzzy_search(spark, data_dir, "  GREEN, curry!! ", 1).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_append_is_idempotent_and_equals_full_build(spark, tmp_path):
    rows = [(0, "Green curry, green!"), (1, None), (2, "   "), (3, "Curry ＧＲＥＥＮ café"), (4, "noodles and curry")]
    docs = spark.createDataFrame(rows, "id long, review_text string")
    full = open_index(spark, build_index(docs, str(tmp_path / "full")))
    path = build_index(docs.where("id < 2"), str(tmp_path / "inc"))
    assert append_to_index(docs, path, "later") == 2
    assert append_to_index(docs, path, "later") == 2
    inc = open_index(spark, path)
    for a, b in [(full.postings, inc.postings), (full.vocabulary, inc.vocabulary), (full.lengths, inc.lengths)]:
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert (full.n_docs, round(full.avgdl, 12)) == (inc.n_docs, round(inc.avgdl, 12))


def test_token_rules(spark):
    text = "Caf\u00e9-au-lait 42x, e\u0301te\u0301 \u00e9t\u00e9 \u62c9\u9762!"
    df = spark.createDataFrame([(text,)], "t string")
    toks = df.select(S.tokens("t").alias("t")).first().t
    assert toks == ["caf\u00e9", "au", "lait", "42x", "e", "te", "\u00e9t\u00e9", "\u62c9\u9762"]


def test_published_index_follows_its_inputs(spark, data_root, tmp_path):
    import shutil
    from ratingscope.sources.storage import fingerprint
    src = f"{data_root}/sf0.001"
    copy = tmp_path / "feeds"
    copy.mkdir()
    for t in ["business", "review"]:
        shutil.copyfile(f"{src}/{t}.parquet", copy / f"{t}.parquet")
    first = search.review_index(spark, str(copy))
    assert search.review_index(spark, str(copy)) == first
    before = fingerprint(spark, [str(copy / "review.parquet")])
    spark.read.parquet(str(copy / "review.parquet")).limit(10).toPandas().to_parquet(copy / "review.parquet")
    assert fingerprint(spark, [str(copy / "review.parquet")]) != before
    second = search.review_index(spark, str(copy))
    assert second != first
    assert spark.read.parquet(second[0]).count() <= 10


def test_dense_ids_split_equal_rows_and_stay_gap_free(spark):
    from ratingscope.operators.ids import assign_dense_ids
    from pyspark.sql import functions as F
    # Invented rows: a third of them are identical copies.
    rows = [("k", 1)] * 300 + [(f"a{i:03d}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, v int")
    out = assign_dense_ids(df, [F.col("key"), F.col("v")], partitions=6)
    got = sorted((r.id, r.key, r.v) for r in out.collect())
    assert [g[0] for g in got] == list(range(900))
    assert [(k, v) for _, k, v in got] == sorted(rows)
    per_part = out.where("key = 'k'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1


def test_scores_of_three_documents_worked_by_hand(spark, tmp_path):
    # Lengths 2, 1 and 3, so the mean is 2. "curry" is in two of three documents: ln(1 + 1.5 / 2.5) = 0.470004.
    # Document 0: 0.470004 * 1 * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / 2)) = 0.470004
    # Document 2: 0.470004 * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2)) = 0.566580
    # Within one edit, "currx" is in document 1 too. Its weight is halved, and all use the larger count of documents.
    # Document 1: 0.470004 * 1 * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 1 / 2)) / 2 = 0.295431
    docs = spark.createDataFrame([(0, "Green curry", "a"), (1, "currx", "b"), (2, "curry, curry rice", None)],
                                 "id long, review_text string, business_id string")
    index = open_index(spark, build_index(docs, str(tmp_path / "index")))

    def hits(fuzziness):
        return [(r.id, r.score) for r in search.search_requests(index, docs, S.query_frame(spark, "Curry!", fuzziness)).orderBy("rank").collect()]

    assert hits(0) == [(2, 0.566580), (0, 0.470004)]
    assert hits(1) == [(2, 0.566580), (0, 0.470004), (1, 0.295431)]


def test_terms_found_by_variants_are_those_within_the_edits(spark, tmp_path):
    import random
    dice = random.Random(4)  # made-up words of few letters, some too long to have variants
    words = sorted({"".join(dice.choice("ab\u00e9") for _ in range(dice.choice([1, 2, 3, 4, 5, 6]))) for _ in range(150)}
                   | {"a" * n for n in range(27, 36)})
    docs = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "id long, review_text string")
    index = open_index(spark, build_index(docs, str(tmp_path / "index")))
    asked = dice.sample(words, 12) + ["a" * 30, "a" * 31, "b" * 40, "x"]
    requests = spark.createDataFrame([(i, w, i % 4, 5) for i, w in enumerate(asked)],
                                     "request_id long, query_text string, fuzziness int, top_k int")

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    want = set()
    for i, q in enumerate(asked):
        near = sorted((d, w) for w in words if (d := distance(q, w)) <= i % 4)
        want |= {(i, w, d) for d, w in near[:S.MAX_EXPANSIONS]}
    assert {(r.request_id, r.term, r.d) for r in search._expansions(index, requests).collect()} == want


def test_a_search_reads_only_the_folders_of_its_terms(spark, data_root):
    from ratingscope.sources.text_index import in_buckets_of
    _, path = search.review_index(spark, f"{data_root}/sf0.001")
    index, terms = open_index(spark, path), spark.createDataFrame([("green",), ("curry",)], "term string")
    found = in_buckets_of(index.postings, terms, "term")
    assert len({f.split("bucket=")[1].split("/")[0] for f in found.inputFiles()}) > 2  # all folders, before the filter
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert found.select(F.input_file_name()).distinct().count() <= 2
    assert found.join(terms, "term").count() == index.postings.join(terms, "term").count()


def test_terms_are_counted_without_a_shuffle(spark):
    docs = spark.createDataFrame([(1, "b a B, c b"), (2, "a"), (3, " "), (4, None)], "id long, review_text string")
    found = S.postings(docs)
    assert sorted(map(tuple, found.collect())) == [("a", 1, 1, 5), ("a", 2, 1, 1), ("b", 1, 3, 5), ("c", 1, 1, 5)]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_more_text_is_sorted_by_more_tasks(spark, tmp_path, monkeypatch):
    from ratingscope.sources import text_index
    monkeypatch.setattr(text_index, "BUCKETS", 2)
    monkeypatch.setattr(text_index, "SORTED_WORDS", 100)
    docs = spark.range(2000).select("id", F.lit("curry").alias("review_text"))
    path = build_index(docs.where("id < 1000"), str(tmp_path / "index"))
    assert append_to_index(docs, path, "later") == 1000
    found = open_index(spark, path).postings
    assert found.select("id").distinct().count() == found.count() == 2000
    files = [r[1] for r in found.groupBy(F.input_file_name()).count().collect()]
    assert len(files) == 10 and max(files) < 300  # five tasks for each batch, about 200 postings in each


def test_more_documents_are_numbered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(S, "SORTED_BYTES", 10_000)
    business = spark.createDataFrame([("b", "Curry House")], "business_id string, name string").selectExpr(
        "*", *[f"cast(null as string) {c}" for c in ["city", "state", "categories"]], "cast(null as double) stars")
    review = spark.range(1000).selectExpr("cast(id as string) review_id", "'u' user_id", "'b' business_id", "5.0D stars",
                                          "repeat('curry ', 50) text", "'2020-01-01 00:00:00' date")
    found = S.review_documents(business, review).select("id", F.spark_partition_id().alias("part")).collect()
    assert sorted(r.id for r in found) == list(range(1000))
    sizes = [sum(r.part == p for r in found) for p in {r.part for r in found}]
    assert len(sizes) > 30 and max(sizes) < 100
