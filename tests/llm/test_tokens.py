"""Token operators against the tokenizers library and greedy matching, on made-up strings with odd characters."""

import os
import random
import zlib

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from ratingscope.llm import bpe, counts, packing

ODD = "ab 'stredvml \n\t  9é²٣漢字 !?- ́ǅ\x1c\x85ΣİI's"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(1)
    out = ["".join(pick.choices(ODD, k=pick.randint(0, 40))) for _ in range(2000)]
    return out + [None, "", "a<|endoftext|>b <|endoftext|>", "'s", "x's'tll", "a" * 60, "!" * 60, "the cat sat " * 900]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_equal_the_library(spark, texts):
    path = file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.decode_documents(bpe.encode_documents(table(spark, texts), path), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_windows_hold_every_token_once(spark, texts):
    path = file("byte_bpe_50k.json")
    library, documents, windows = Tokenizer.from_file(path), {}, {}
    for p in packing.pack_documents(table(spark, texts), path).collect():
        documents.setdefault(p.doc_id, []).append(p)
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        pieces = sorted(documents[i], key=lambda p: p.start)
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p.tokens for p in pieces) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for places in windows.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_balanced_windows_have_little_padding():
    sizes = np.random.default_rng(3).integers(1, 257, 1000)
    dealt = packing.fill_windows(sizes, 1024)
    assert sorted(np.concatenate(dealt)) == list(range(1000))
    assert len(dealt) <= sizes.sum() / 1024 * 1.02 + 1


def test_piece_counts_equal_greedy_matching():
    vocabulary = [b"a", b"ab", b"abcd", b"bc", b"cde", b"dd", b"abcdabcx"]
    counter, every, pick = counts.PieceCounter(vocabulary), {*vocabulary, *[bytes([b]) for b in range(256)]}, random.Random(2)
    for _ in range(3000):
        word = "".join(pick.choices("abcdex", k=pick.randint(0, 14))).encode()
        left, pieces = word, 0
        while left:
            left = left[next(n for n in range(len(left), 0, -1) if left[:n] in every):]
            pieces += 1
        assert counter.count(word) == pieces, word


def test_word_counts_follow_the_split_pattern(spark, texts):
    pattern = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    for row in counts.count_tokens(table(spark, [t for t in texts if not t or "<|" not in t]), file("byte_bpe_50k.tiktoken")).collect():
        text = [t for t in texts if not t or "<|" not in t][row.doc_id] or ""
        assert row.n_words == len(pattern.findall(text)) and row.n_tokens >= row.n_words
