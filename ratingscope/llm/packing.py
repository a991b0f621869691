"""Documents as token ids packed into training windows of one length with little padding.

Documents are cut into pieces, and the pieces of a group of documents are dealt to as
many windows as their tokens need. The dealing is multiway number partitioning by
differencing: partial partitions are merged with opposing imbalances until one is left,
whose windows are nearly equal. If one still exceeds the capacity, a window is added.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, types as T

from ratingscope.llm.batches import chunks, text_column
from ratingscope.llm.pieces import WordCache, byte_letters

PIECE_SHARE = 4      # pieces are at most this part of a window, so that windows can be balanced
GROUP_WINDOWS = 128  # windows that are balanced together
END = bytes(4)


def balance(sizes: np.ndarray, windows: int) -> list[np.ndarray]:
    """Deals items to windows so that the sums are nearly equal; returns the items of each window."""
    order = np.argsort(-sizes, kind="stable")
    rows = np.concatenate([order, np.full(-len(order) % windows, -1)]).reshape(-1, windows)
    padded = np.append(sizes, 0)
    parts = [(padded[row], [row]) for row in rows]  # sums from the largest down, and the items behind them
    while len(parts) > 1:
        parts.sort(key=lambda p: p[0][0] - p[0][-1])
        (a, in_a), (b, in_b) = parts.pop(), parts.pop()
        sums = a + b[::-1]
        turn = np.argsort(-sums, kind="stable")
        parts.append((sums[turn], [i[turn] for i in in_a] + [i[::-1][turn] for i in in_b]))
    return [column[column >= 0] for column in np.stack(parts[0][1], axis=1)]


def fill_windows(sizes: np.ndarray, capacity: int) -> list[np.ndarray]:
    """The items of each window, with no window over its capacity."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        dealt = balance(sizes, windows)
        if max(int(sizes[w].sum()) for w in dealt) <= capacity:
            return dealt
        windows += 1


@cache  # a worker's tasks share the words it has seen
def byte_level_encoder(path: str) -> WordCache:
    """Encodes texts as the tokenizers library does with the byte-level vocabulary file at `path`.

    Single words are encoded by tiktoken, which is faster and takes the same vocabulary.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items()}
    words = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return WordCache(lambda new: map(words.encode_ordinary, new),
                     {t["content"]: t["id"] for t in stored["added_tokens"]})


def pack_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", capacity: int = 1024) -> DataFrame:
    """The pieces of all documents with their places in windows of `capacity` tokens.

    A document is its text's token ids and a closing id 0; a null text is empty.
    Returns for each piece the document's id, start (its document's ids before
    it), length, tokens (little-endian 32-bit ids), doc_tokens (its document's
    ids), sequence_id (its window) and offset (its place there). Windows are
    filled from their start and padded at their end. Each task packs the
    documents it reads, a group of windows at a time, so nothing is shuffled and
    memory stays bounded. `vocabulary` is the path of a byte-level vocabulary
    file that every executor can read.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType)] + [
        T.StructField(n, t) for n, t in (
            ("start", T.LongType()), ("length", T.LongType()), ("tokens", T.BinaryType()), ("doc_tokens", T.LongType()),
            ("sequence_id", T.LongType()), ("offset", T.LongType()))])
    largest = max(1, capacity // PIECE_SHARE)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary)
        sequence, id_type = TaskContext.get().partitionId() << 33, None
        pieces: list[tuple] = []  # id, start, ids, tokens of the document

        def rows(windows: Iterable[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for key, start, ids, total in window:
                    out.append((key, start, len(ids) // 4, ids, total, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], schema.names)

        def balanced() -> pa.RecordBatch:
            sizes = np.array([len(p[2]) // 4 for p in pieces])
            return rows([[pieces[i] for i in w] for w in fill_windows(sizes, capacity)])

        waiting = 0
        for part in chunks(batches, limit=1 << 20):
            id_type, full = part.schema.field(id_column).type, []
            encoded = encoder.encode(text_column(part).to_pylist())
            for d, key in enumerate(part.column(id_column).to_pylist()):
                ids = encoded.values[encoded.first[d]:encoded.first[d + 1]].astype("<u4").tobytes() + END
                total, start = len(ids) // 4, 0
                while total - start >= capacity:
                    full.append([(key, start, ids[4 * start:4 * (start + capacity)], total)])
                    start += capacity
                waiting += total - start
                while start < total:
                    pieces.append((key, start, ids[4 * start:4 * (start + largest)], total))
                    start += largest
                if waiting >= GROUP_WINDOWS * capacity:
                    yield balanced()
                    pieces, waiting = [], 0
            if full:
                yield rows(full)
        if pieces:
            yield balanced()

    return docs.select(id_column, "text").mapInArrow(pack, schema)


def default_vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
