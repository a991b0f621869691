"""Search jobs: store review documents, index them, and answer ranked text searches.

The index is built once and stored; searches read the stored snapshot, so
many requests share one build. Every search request, including a single
query string, runs as a table of requests through the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.text import distinct_tokens
from ratingscope.functions.timeparse import parse_time
from ratingscope.operators import search as S
from ratingscope.session import checkpoint_root, new_run_dir
from ratingscope.sources.storage import CODEC, exists, fingerprint, publish_or_reuse
from ratingscope.sources.tables import read_table, table_path
from ratingscope.sources.text_index import TextIndex, append_to_index, build_index, in_buckets_of, open_index

DEFAULT_QUERY = "green curry"
DOCUMENT_COLUMNS = ["id", "business_name", "business_id", "review_id", "review_text"]


def store_review_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Number the review documents and store them (with their parsed time) for indexing."""
    docs = S.review_documents(read_table(spark, data_dir, "business"), read_table(spark, data_dir, "review"))
    path = out_dir or new_run_dir(spark, "review_documents")
    docs.write.mode("errorifexists").option("compression", CODEC).parquet(path)
    return path


# Version of the stored document and index layout; part of the published location.
INDEX_LAYOUT = 3


def _published_index(spark: SparkSession, data_dir: str) -> str:
    key = fingerprint(spark, [table_path(data_dir, "business"), table_path(data_dir, "review")])
    return f"{checkpoint_root(spark)}/ratingscope/review_search-v{INDEX_LAYOUT}-{key}"


def publish_review_index(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Build the documents and index of `data_dir` afresh and publish them for later searches.

    Returns the fresh build's (documents, index) paths. The build is published
    under a fingerprint of the business and review files unless an identical
    build is already published there.
    """
    staging = new_run_dir(spark, "review_search_build")
    docs_path = store_review_documents(spark, data_dir, f"{staging}/documents")
    build_index(spark.read.parquet(docs_path), f"{staging}/index")
    target = _published_index(spark, data_dir)
    if not exists(spark, target):
        publish_or_reuse(spark, staging, target)
        staging = target
    return f"{staging}/documents", f"{staging}/index"


def review_index(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The published documents and index of the reviews in `data_dir`, built first if there is none.

    Searches over unchanged feeds share one build; a changed feed has another
    fingerprint and gets its own.
    """
    target = _published_index(spark, data_dir)
    if not exists(spark, f"{target}/index/stats"):
        return publish_review_index(spark, data_dir)
    return f"{target}/documents", f"{target}/index"


def search_requests(index: TextIndex, docs: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, rank, id, business_id, score) for a table of (request_id, query_text, fuzziness, top_k).

    NULL fuzziness means exact match, NULL top_k means 10 hits.
    """
    exp = _expansions(index, requests)
    hits = S.scored_hits(exp, in_buckets_of(index.postings, exp, "term"), index.n_docs, index.avgdl)
    k_by = S.materialise(requests.select("request_id", F.coalesce("top_k", F.lit(S.DEFAULT_K)).alias("k")))
    most = k_by.agg(F.max("k")).first()[0] or 0
    ranked = S.materialise(S.rank_hits(hits, S.broadcast_if_small(k_by), most))
    ids = ranked.select("id").distinct()
    biz = docs.select("id", "business_id").join(S.broadcast_if_small(ids), "id")
    return ranked.join(biz, "id").select("request_id", F.col("rank").cast("int"), "id", "business_id", "score")


def _expansions(index: TextIndex, requests: DataFrame) -> DataFrame:
    terms = (S.request_terms(requests)
             .join(requests.select("request_id", F.coalesce("fuzziness", F.lit(0)).alias("f")), "request_id"))
    terms = S.materialise(terms)
    probes = S.materialise(S.probe_variants(terms))
    stored = in_buckets_of(index.variants, probes, "variant")
    return S.materialise(S.expansions(terms, index.vocabulary, probes, stored))


def hit_counts(index: TextIndex, requests: DataFrame) -> DataFrame:
    """(request_id, query_terms, hits): matching documents per request before any top-k cut."""
    exp = _expansions(index, requests)
    matched = (S.postings_for(in_buckets_of(index.postings, exp, "term"), exp).join(S.broadcast_if_small(exp.select("request_id", "term")), "term")
               .select("request_id", "id").distinct()
               .groupBy("request_id").agg(F.count(F.lit(1)).alias("hits")))
    base = requests.select("request_id", F.array_size(distinct_tokens("query_text")).cast("int").alias("query_terms"))
    return (base.join(matched, "request_id", "left")
            .select("request_id", "query_terms", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))


def _single(spark: SparkSession, data_dir: str, query: str, fuzziness: int, k: int) -> DataFrame:
    docs_path, index_path = review_index(spark, data_dir)
    req = S.query_frame(spark, query, fuzziness, k)
    res = search_requests(open_index(spark, index_path), spark.read.parquet(docs_path), req)
    return res.select("rank", "id", "business_id", "score")


def run_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored, numbered review documents."""
    return spark.read.parquet(store_review_documents(spark, data_dir)).select(*DOCUMENT_COLUMNS)


def run_review_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings (term, id, tf) of a freshly built review index, which is also published for searches."""
    _, index_path = publish_review_index(spark, data_dir)
    return open_index(spark, index_path).postings.select("term", "id", "tf")


def run_index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indexed term with its document frequency."""
    _, index_path = review_index(spark, data_dir)
    return open_index(spark, index_path).vocabulary.select("term", "df")


def run_match_search(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, k: int = S.DEFAULT_K) -> DataFrame:
    """Top k review documents for `query` by BM25."""
    return _single(spark, data_dir, query, 0, k)


def run_fuzzy_search(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, fuzziness: int = 2,
                     k: int = S.DEFAULT_K) -> DataFrame:
    """Top k review documents for `query`, allowing `fuzziness` edits per query word."""
    return _single(spark, data_dir, query, fuzziness, k)


def run_batch_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked hits of every stored search request."""
    docs_path, index_path = review_index(spark, data_dir)
    return search_requests(open_index(spark, index_path), spark.read.parquet(docs_path),
                           read_table(spark, data_dir, "search_request"))


def run_search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching documents per stored search request, before any top-k cut."""
    _, index_path = review_index(spark, data_dir)
    return hit_counts(open_index(spark, index_path), read_table(spark, data_dir, "search_request"))


# Documents of reviews dated before this time form the first build; the rest arrive later.
APPEND_SPLIT = "2021-01-01 00:00:00"


def run_text_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index older reviews, then append the newer ones to the stored index; returns its postings."""
    docs = spark.read.parquet(store_review_documents(spark, data_dir))
    split = parse_time(F.lit(APPEND_SPLIT))
    older = docs.where(F.col("timestamp") < split)
    newer = docs.where(~(F.col("timestamp") < split) | F.col("timestamp").isNull())
    path = build_index(older, new_run_dir(spark, "review_index"))
    append_to_index(newer, path, "newer")
    return open_index(spark, path).postings.select("term", "id", "tf")
