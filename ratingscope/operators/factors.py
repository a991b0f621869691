"""The best items of every user from factor vectors, where the inner product of two vectors is the score.

To score every user with every item takes time in proportion to both. An inner product
is at most the product of the two vectors' lengths. So each user is scored with the
longest items first, and what the k-th best of them scores is the least that counts.
Only items long enough to reach it for some user of a block are scored with that block.
The result is that of scoring every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.ranking import top_n_per_group
from ratingscope.session import cut_lineage

# Items that every user is scored with first.
FIRST_ITEMS = 1000
# Users and items whose scores are held in memory at once.
USER_BLOCK = 1024
ITEM_BLOCK = 4096
# Share of the largest possible score by which the same score may differ, as it is summed up in single precision.
ROUNDING = 1e-5

Batches = Iterable[pa.RecordBatch]


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The column `features` as one row of a matrix for each vector."""
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(batch.num_rows, -1)


def _least_scores(first: np.ndarray, k: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Adds to users the score that their best `k` items reach, and the length that an item needs for it."""
    longest = np.linalg.norm(first, axis=1).max(initial=0)

    def add(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, USER_BLOCK) for b in batches for i in range(0, b.num_rows, USER_BLOCK)):
            users = _vectors(batch)
            lengths = np.linalg.norm(users, axis=1)
            least = np.full(len(users), -np.inf, np.float32)
            if len(first) >= k:
                least = np.partition(users @ first.T, -k, axis=1)[:, -k] - ROUNDING * longest * lengths
            needed = np.divide(least, lengths, out=np.full(len(users), -np.inf, np.float32), where=lengths > 0)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").cast(pa.int64()), "features": batch.column("features"),
                "least": pa.array(least, pa.float32()), "needed": pa.array(needed, pa.float32())})
    return add


def _packed(size: int, bound: str, least: bool = False) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Packs up to `size` rows into one: ids, vectors, least scores if asked for, and the first and last value of `bound`."""
    def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, size) for b in batches for i in range(0, b.num_rows, size)):
            bounds = batch.column(bound).to_numpy(zero_copy_only=False)
            row = {"ids": batch.column("id").to_numpy().astype(np.int64).tobytes(), "vectors": _vectors(batch).tobytes()}
            if least:
                row["least"] = batch.column("least").to_numpy().astype(np.float32).tobytes()
            yield pa.RecordBatch.from_pydict({c: pa.array([v], pa.binary()) for c, v in row.items()}
                                             | {bound: pa.array([bounds.min() if least else bounds.max()], pa.float64())})
    return pack


def _best_of_blocks(k: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Scores each block of users with its block of items; at most `k` items for each user, none below the least score."""
    def find(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            users, items = np.frombuffer(row["user_ids"], np.int64), np.frombuffer(row["item_ids"], np.int64)
            scores = (np.frombuffer(row["user_vectors"], np.float32).reshape(len(users), -1)
                      @ np.frombuffer(row["item_vectors"], np.float32).reshape(len(items), -1).T)
            u, i = np.divmod(np.flatnonzero(scores >= np.frombuffer(row["least"], np.float32)[:, None]), len(items))
            found = scores[u, i]
            order = np.lexsort((items[i], -found, u))
            u, i, found = u[order], i[order], found[order]
            best = np.arange(len(u)) - np.searchsorted(u, u) < k
            yield pa.RecordBatch.from_pydict({"user": users[u[best]], "item": items[i[best]], "score": found[best]})
    return find


def blocks_to_score(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Each block of users with every block of items that may hold one of a user's best `k`."""
    parts = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_length = items.withColumn("length", F.expr("sqrt(aggregate(features, 0D, (s, x) -> s + x * x))")).orderBy(F.desc("length"))
    first = np.array([r[0] for r in by_length.limit(max(FIRST_ITEMS, k)).select("features").collect()], np.float32)
    rated = users.mapInArrow(_least_scores(first, k), "id long, features array<float>, least float, needed float")
    # Users who need items of like length share a block. Their blocks are then dealt out, as some meet more items than others.
    user_blocks = cut_lineage(rated.orderBy("needed").mapInArrow(
        _packed(USER_BLOCK, "needed", least=True), "ids binary, vectors binary, least binary, needed double").repartition(parts))
    item_blocks = cut_lineage(by_length.mapInArrow(_packed(ITEM_BLOCK, "length"), "ids binary, vectors binary, length double"))
    return (user_blocks.withColumnsRenamed({"ids": "user_ids", "vectors": "user_vectors"})
            .join(item_blocks.withColumnsRenamed({"ids": "item_ids", "vectors": "item_vectors"}).hint("shuffle_replicate_nl"),
                  F.col("length") >= F.col("needed")))


def best_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(user, rank, item, score): the `k` items with the highest scores for each user, of equal ones those with the smallest id.

    `users` and `items` hold an integer `id` and the vector `features`.
    """
    found = blocks_to_score(users, items, k).mapInArrow(_best_of_blocks(k), "user long, item long, score float")
    return top_n_per_group(found, ["user"], [F.col("score").desc(), F.col("item").asc()], k)
