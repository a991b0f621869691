"""Ranked review search: documents, the word index, BM25 match and fuzzy match.

Scoring is BM25 with k1 = 1.2 and b = 0.75:

    idf(df) = ln(1 + (N - df + 0.5) / (df + 0.5))
    w(tf, dl) = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

Fuzzy search expands each query term to the vocabulary terms within an edit
distance, keeps the 50 closest by (distance, term), gives them all the largest
df among them, divides each weight by 1 + distance, takes each document's best
expansion per query term and sums over query terms.

Plan shape: query terms are few, so they are joined to the index as a broadcast
table, once their size in bytes is checked. Two words within two edits are equal
after up to two letters are deleted from each. So vocabulary candidates are found
with an equality join on such variants, which are stored with the index. Postings carry their
document length so scoring needs no join with a per-document table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.functions.text import distinct_tokens, tokens
from ratingscope.functions.timeparse import parse_time
from ratingscope.operators.canonical import business_profile
from ratingscope.operators.ids import assign_dense_ids
from ratingscope.operators.ranking import top_n_per_group
from ratingscope.session import cut_lineage

# Largest query-side table joined as a broadcast, in bytes of its values; larger ones take a shuffle join.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The stored table `df`, marked for broadcast when its values have at most `max_bytes` bytes."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


K1 = 1.2
B = 0.75
# Expansions kept per query term in fuzzy search.
MAX_EXPANSIONS = 50
# Letters deleted for the stored variants, and the longest term that has them: their number grows with the square of the length.
DELETIONS = 2
LONGEST_VARIED = 30
# Hits returned when a request does not name its own count.
DEFAULT_K = 10
SCORE_PLACES = 6
# Bytes of documents that one task sorts to number them, and what a document takes besides its text.
SORTED_BYTES = 64 << 20
ROW_BYTES = 200

DOCUMENT_ORDER = ["business_id", "review_id", "timestamp", "star_rating", "review_text"]


def review_documents(business: DataFrame, review: DataFrame) -> DataFrame:
    """One search document per review of a known business, numbered 0..n-1 without gaps.

    Ids follow ascending (business_id, review_id, timestamp, star_rating, text),
    NULLs first. The parsed `timestamp` is kept for incremental indexing, and
    `user_id` to find a user's documents. More text is sorted by more tasks, not with
    more memory in each.
    """
    size = review.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    tasks = max(int(review.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SORTED_BYTES))
    names = business_profile(business).select("business_id", "business_name")
    rows = (review.where(F.col("business_id").isNotNull())
            .select("business_id", "review_id", "user_id", parse_time("date").alias("timestamp"),
                    F.col("stars").alias("star_rating"), F.col("text").alias("review_text"))
            .join(names, "business_id"))
    numbered = assign_dense_ids(rows, [F.col(c).asc_nulls_first() for c in DOCUMENT_ORDER], partitions=tasks)
    return numbered.select("id", "business_name", "business_id", "review_id", "review_text", "timestamp", "user_id")


def postings(docs: DataFrame, id_col: str = "id", text_col: str = "review_text") -> DataFrame:
    """(term, id, tf, dl) for every term occurring in a document; each document is one row of `docs`.

    A document's terms are counted within its own row: its sorted tokens form one run
    for each term. So no table of counts is held in memory, and nothing is shuffled.
    """
    toks = docs.select(F.col(id_col).alias("id"), F.sort_array(tokens(text_col)).alias("_t")).where(F.array_size("_t") > 0)
    starts = toks.withColumn("_s", F.expr("filter(sequence(0, size(_t) - 1), i -> i = 0 or get(_t, i) != get(_t, i - 1))"))
    runs = F.expr("transform(_s, (s, i) -> struct(get(_t, s) as term, coalesce(get(_s, i + 1), size(_t)) - s as tf))")
    return (starts.select("id", F.array_size("_t").cast("long").alias("dl"), F.inline(runs))
            .select("term", "id", F.col("tf").cast("long").alias("tf"), "dl"))


def lengths(docs: DataFrame, id_col: str = "id", text_col: str = "review_text") -> DataFrame:
    """(id, dl) for documents with at least one token."""
    return (docs.select(F.col(id_col).alias("id"), F.array_size(tokens(text_col)).cast("long").alias("dl"))
            .where(F.col("dl") > 0))


def vocabulary(post: DataFrame) -> DataFrame:
    """(term, df): documents containing each term."""
    return post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_stats(lens: DataFrame) -> DataFrame:
    """One row (N, avgdl) over the documents with tokens."""
    return lens.agg(F.count(F.lit(1)).alias("N"), F.avg("dl").alias("avgdl"))


def bm25(idf_df: Column, tf: Column, dl: Column, n_docs: Column, avgdl: Column) -> Column:
    idf = F.log(F.lit(1.0) + (n_docs - idf_df + F.lit(0.5)) / (idf_df + F.lit(0.5)))
    return idf * tf * F.lit(K1 + 1) / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / avgdl))


def request_terms(requests: DataFrame, text_col: str = "query_text") -> DataFrame:
    """(request_id, qterm) for the distinct tokens of each request's text; token-free texts give none."""
    return requests.select("request_id", F.explode(distinct_tokens(text_col)).alias("qterm"))


def query_frame(spark: SparkSession, query: str, fuzziness: int = 0, k: int = DEFAULT_K) -> DataFrame:
    """A one-request table for a single query string."""
    return spark.createDataFrame([(0, query, fuzziness, k)],
                                 "request_id long, query_text string, fuzziness int, top_k int")


def variants(word: str, deletions: Column | int) -> Column:
    """Every distinct text that is left after deleting up to `deletions` (at most 2) letters of column `word`."""
    once = F.expr(f"transform(sequence(1, length({word})), i -> overlay({word} placing '' from i for 1))")
    twice = F.expr(f"flatten(transform(sequence(1, length({word}) - 1), i -> transform(sequence(i, length({word}) - 1), "
                   f"j -> overlay(overlay({word} placing '' from i for 1) placing '' from j for 1))))")
    least, none = F.lit(deletions) if isinstance(deletions, int) else deletions, F.array().cast("array<string>")
    one = F.when((least >= 1) & (F.length(word) > 0), once).otherwise(none)
    two = F.when((least >= 2) & (F.length(word) > 1), twice).otherwise(none)
    return F.array_distinct(F.concat(F.array(word), one, two))


def deletion_variants(vocab: DataFrame) -> DataFrame:
    """(variant, term) for the terms of up to `LONGEST_VARIED` letters."""
    return (vocab.where(F.length("term") <= LONGEST_VARIED)
            .select(F.explode(variants("term", DELETIONS)).alias("variant"), "term"))


def probe_variants(terms: DataFrame) -> DataFrame:
    """`terms` (request_id, qterm, f) with one row for each `variant` of the query term."""
    return terms.select("request_id", "qterm", "f", F.explode(variants("qterm", F.col("f"))).alias("variant"))


def expansions(terms: DataFrame, vocab: DataFrame, probes: DataFrame, stored_variants: DataFrame) -> DataFrame:
    """(request_id, qterm, term, d, df, df_star) for each kept vocabulary expansion of each query term.

    `terms` holds (request_id, qterm, f) and `probes` their variants; both are
    stored tables. Terms too long to have variants, and all terms where f is over
    `DELETIONS`, are found by their length instead.
    """
    near = stored_variants.join(broadcast_if_small(probes), "variant").select("request_id", "qterm", "f", "term")
    special = terms.where((F.length("qterm") + F.col("f") > LONGEST_VARIED) | (F.col("f") > DELETIONS))
    lengths = F.explode(F.sequence(F.length("qterm") - F.col("f"), F.length("qterm") + F.col("f")))
    by_length = (vocab.select("term", F.length("term").alias("letters"))
                 .join(special.select("request_id", "qterm", "f", lengths.alias("letters")), "letters")
                 .where((F.col("letters") > LONGEST_VARIED) | (F.col("f") > DELETIONS))
                 .select("request_id", "qterm", "f", "term"))
    cands = (near.unionByName(by_length).withColumn("d", F.expr("levenshtein(term, qterm, f)")).where(F.col("d") >= 0)
             .select("request_id", "qterm", "term", "d").distinct())
    kept = materialise(top_n_per_group(cands, ["request_id", "qterm"], [F.col("d").asc(), F.col("term").asc()],
                                       MAX_EXPANSIONS, "_r").drop("_r"))
    counted = vocab.join(broadcast_if_small(kept), "term").select("request_id", "qterm", "term", "d", "df")
    return counted.withColumn("df_star", F.max("df").over(Window.partitionBy("request_id", "qterm")))


# Most distinct expansion terms pushed into the postings scan as a literal IN list.
PUSHDOWN_TERMS = 10_000


def postings_for(post: DataFrame, exp: DataFrame) -> DataFrame:
    """Postings restricted to the expansion terms, with the term list pushed into the Parquet scan.

    Postings files are sorted by term, so the scan skips row groups whose term
    range holds none of the wanted terms. The list is gathered only when its
    counted size is within `PUSHDOWN_TERMS`; beyond it, the folders of the terms
    and the join filter.
    """
    terms = exp.select("term").distinct()
    if terms.count() > PUSHDOWN_TERMS:
        return post
    return post.where(F.col("term").isin([r[0] for r in terms.collect()]))


def materialise(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small derived table, so counting and joining it read one copy."""
    return cut_lineage(df)


def scored_hits(exp: DataFrame, post: DataFrame, n_docs: int, avgdl: float) -> DataFrame:
    """(request_id, id, score) summed over query terms of each document's best expansion.

    `exp` should be materialised first (see `materialise`) so its row count and the join read one copy.
    """
    hits = postings_for(post, exp).join(
        broadcast_if_small(exp.select("request_id", "qterm", "term", "d", "df_star")), "term")
    w = bm25(F.col("df_star").cast("double"), F.col("tf").cast("double"), F.col("dl").cast("double"),
             F.lit(float(n_docs)), F.lit(float(avgdl))) / (F.lit(1.0) + F.col("d"))
    best = hits.groupBy("request_id", "id", "qterm").agg(F.max(w).alias("_w"))
    return (best.groupBy("request_id", "id").agg(F.sum("_w").alias("_s"))
            .select("request_id", "id", F.round("_s", SCORE_PLACES).alias("score")))


def rank_hits(hits: DataFrame, k_by_request: DataFrame, max_k: int) -> DataFrame:
    """Top hits per request by score then id, cut to each request's own k (at most `max_k`).

    `k_by_request` is (request_id, k), already marked for broadcast when small.
    """
    ranked = top_n_per_group(hits, ["request_id"], [F.col("score").desc(), F.col("id").asc()], max_k)
    return ranked.join(k_by_request, "request_id").where(F.col("rank") <= F.col("k")).drop("k")
