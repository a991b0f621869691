"""Byte-pair encoding by a trie of words, and decoding.

Every prefix of a word has one last token: the only token that ends there and is
stable beside the last token of what stands before it. Going down a trie of all new
words, each shared prefix gets its last token once, and a word's tokens are read off
by stepping back from its end.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, types as T

from ratingscope.llm.batches import chunks, text_column
from ratingscope.llm.pieces import WordCache, byte_letters

END_OF_WORD = "</w>"
NEVER = 1 << 60


class TrieEncoder:
    """Token ids of words for a byte-pair vocabulary whose last token of a word ends in `</w>`."""

    def __init__(self, model: dict):
        letters, vocab = byte_letters(), model["vocab"]
        self.inner: dict[bytes, int] = {}  # tokens within a word
        self.final: dict[bytes, int] = {}  # tokens at its end
        for token, i in vocab.items():
            own, table = (token[:-4], self.final) if token.endswith(END_OF_WORD) else (token, self.inner)
            table[bytes(letters[c] for c in own)] = i
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): n for n, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], n) for n, (a, b) in enumerate(merges)}
        self.size_of = {i: len(t) for table in (self.inner, self.final) for t, i in table.items()}
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.pairs: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at this side while `token` was merged, with the merge that ended each."""
        out = [(token, NEVER)]
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            out.append((token, until))
        return out

    def stable(self, a: int, b: int) -> bool:
        """Whether no merge joins anything across the border of neighbouring tokens a and b."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            known = self.pairs[a, b] = not any(
                (n := self.rank.get((x, y))) is not None and n < until_x and n <= until_y
                for x, until_x in self._edge(a, 1) for y, until_y in self._edge(b, 0))
        return known

    def _last(self, prefix: bytes, table: dict[bytes, int], tokens: list[int]) -> int:
        """The last token of `prefix`, given the last token of each shorter one."""
        size = len(prefix)
        for start in range(max(0, size - self.longest), size):
            token = table.get(prefix[start:])
            if token is not None and (start == 0 or self.stable(tokens[start], token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def encode(self, words: Iterable[str]) -> list[list[int]]:
        """Token ids of each word. Sorted words visit their trie depth first; `tokens` holds the path to the root."""
        words = [w.encode() for w in words]
        out: dict[bytes, list[int]] = {}
        path, tokens = b"", [-1]  # tokens[n]: last token of the path's first n bytes
        for word in sorted(set(words)):
            shared = 0
            most = min(len(path), len(word) - 1)
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del tokens[shared + 1:]
            for n in range(shared + 1, len(word)):
                tokens.append(self._last(word[:n], self.inner, tokens))
            path = word[:-1]
            token, at, found = self._last(word, self.final, tokens), len(word), []
            while at:
                found.append(token)
                at -= self.size_of[token]
                token = tokens[at]
            out[word] = found[::-1]
        return [out[w] for w in words]


def _fold(text: str) -> str:
    """Composed and lower-case text; each character is folded by itself, so a final sigma is as any other."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def folding(path: str) -> Callable[[str], str]:
    """The vocabulary's own normalisation, by Python's faster one where the two agree on every character."""
    from tokenizers import Tokenizer, normalizers

    own = Tokenizer.from_file(path).normalizer
    letters = [chr(c) for c in range(0x80, 0x110000) if not 0xD800 <= c < 0xE000 and not chr(c).isspace()]
    lowered = normalizers.Lowercase().normalize_str("\n".join(letters)).split("\n")
    differ = regex.compile("[" + "".join(c for c, low in zip(letters, lowered) if _fold(c) != unicodedata.normalize("NFC", low)) + "\0]")
    return lambda text: own.normalize_str(text) if differ.search(text) else _fold(text)


@cache  # a worker's tasks share the words it has seen
def word_encoder(path: str) -> WordCache:
    """Encodes texts with the word-level vocabulary file at `path`."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    return WordCache(TrieEncoder(stored["model"]).encode, {t["content"]: t["id"] for t in stored["added_tokens"]},
                     folding(path), keep_space=False)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with its `text` replaced by `ids`, the text's token ids; a null or empty text has none.

    `vocabulary` is the path of a byte-pair vocabulary file that folds case, drops
    white space and marks word ends; every executor must be able to read it. `docs`
    must have no column `ids`.
    """
    rest = [f for f in docs.schema.fields if f.name != "text"]
    names = [f.name for f in rest]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for part in chunks(batches, limit=1 << 20):
            found = encoder.encode(text_column(part).to_pylist())
            ids = pa.ListArray.from_arrays(pa.array(found.first.astype(np.int32)), pa.array(found.values.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], ids], [*names, "ids"])

    return docs.mapInArrow(encode, T.StructType([*rest, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


@cache
def token_strings(path: str) -> pa.Array:
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    strings = {i: t for t, i in stored["model"]["vocab"].items()} | {t["id"]: t["content"] for t in stored["added_tokens"]}
    return pa.array([strings.get(i, "") for i in range(max(strings) + 1)], pa.string())


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """`encoded` with a column `decoded`: the strings of its `ids` in the vocabulary, joined by one space."""
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = token_strings(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column("ids")
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))]), pa.int32()),
                    strings.take(ids.flatten()))
                decoded = pc.binary_join(lists, " ")
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], schema.names)

    return encoded.mapInArrow(decode, schema)
