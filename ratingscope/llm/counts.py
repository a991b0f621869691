"""Numbers of word pieces, without building the pieces.

Words are split greedily: each piece is the longest entry of a vocabulary that the rest
of the word begins with. A trie of the vocabulary finds the pieces in one pass: where it
has no edge for the next byte, a failure link leads to the node of what is left
after the finished pieces, and their number is known beforehand for every node.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from ratingscope.llm.batches import chunks, text_column
from ratingscope.llm.pieces import WordCache


class PieceCounter:
    """Counts greedy longest-match pieces. A byte that is no entry of the vocabulary is a piece of its own."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.edges: list[dict[int, int]] = [{}]
        entry = [False]
        for piece in [*vocabulary, *[bytes([b]) for b in range(256)]]:
            node = 0
            for byte in piece:
                if byte not in self.edges[node]:
                    self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                    entry.append(False)
                node = self.edges[node][byte]
            entry[node] = True
        self.link = [0] * len(self.edges)    # the node of what is left after the pieces of a node's string
        self.popped = [0] * len(self.edges)  # the number of those pieces
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for byte, child in self.edges[node].items():
                waiting.append(child)
                if entry[child]:
                    self.popped[child] = 1
                    continue
                left, count = self.link[node], self.popped[node]
                while byte not in self.edges[left]:
                    count += self.popped[left]
                    left = self.link[left]
                self.link[child], self.popped[child] = self.edges[left][byte], count

    def count(self, word: bytes) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        node = pieces = 0
        for byte in word:
            while byte not in edges[node]:
                pieces += popped[node]
                node = link[node]
            node = edges[node][byte]
        while node:
            pieces += popped[node]
            node = link[node]
        return pieces


@cache  # a worker's tasks share the words it has seen
def counting(path: str) -> WordCache:
    with open(path, "rb") as file:
        counter = PieceCounter(base64.b64decode(line.split()[0]) for line in file if line.strip())
    return WordCache(lambda words: [[counter.count(w.encode())] for w in words])


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with its `text` replaced by `n_words` and `n_tokens`; a null or empty text has none of either.

    `vocabulary` is the path of a rank file (a base64 token and a number on each
    line) that every executor can read. Words are split as byte-level
    vocabularies do, with the space before a word as part of it. `docs` must
    have no columns of the new names.
    """
    rest = [f for f in docs.schema.fields if f.name != "text"]
    names = [f.name for f in rest]
    new = ["n_words", "n_tokens"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = counting(vocabulary)
        for part in chunks(batches, limit=1 << 20):
            found = words.encode(text_column(part).to_pylist())
            pieces = np.concatenate([[0], np.cumsum(found.values, dtype=np.int64)])[found.first]
            yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], pa.array(np.diff(found.first), pa.int64()),
                                              pa.array(np.diff(pieces), pa.int64())], names + new)

    return docs.mapInArrow(count, T.StructType([*rest, *[T.StructField(n, T.LongType()) for n in new]]))
