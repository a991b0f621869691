"""Texts as words and words as token ids, for many texts at once; each distinct word is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import regex

from ratingscope.llm.words import sequence_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)
# Endings that stand with their apostrophe as a word of their own, in the order in which they are tried.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
MOST_WORDS = 500_000


def runs_of(pattern: str, text: str) -> Iterable[tuple[int, int]]:
    return (m.span() for m in regex.finditer(pattern, text))


def runs_in_split_rules(pattern: str, text: str) -> Iterable[tuple[int, int]]:
    """As `runs_of`, with the character tables of vocabularies that split text by a pattern of their own."""
    from tokenizers import Regex, pre_tokenizers

    return (span for _, span in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text))


@cache
def character_kinds(find_runs: Callable = runs_of) -> np.ndarray:
    """The kind of every code point."""
    codes = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])  # without surrogates
    every, kinds = "".join(map(chr, codes.tolist())), np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for start, stop in find_runs(pattern, every):
            kinds[codes[start:stop]] = kind
    return kinds


def word_starts(codes: np.ndarray, bounds: np.ndarray, text: str, keep_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """The first character of every word, and the kind of each character.

    Runs of letters, numbers and other characters are words, and an apostrophe with
    one of `ENDINGS` is one too. With `keep_space`, a space belongs to the word
    after it and other white space is a word. Without it, white space only
    separates (its runs are returned, to be passed over) and each digit stands alone.
    """
    kind = character_kinds(runs_of if keep_space else runs_in_split_rules)[codes]
    edge = np.zeros(len(codes) + 1, bool)
    edge[bounds] = True
    edge = edge[:-1]
    before = np.concatenate([[OTHER], kind[:-1]]).astype(np.uint8)
    start = (kind != before) | edge
    if keep_space:
        blank_before = np.concatenate([[False], codes[:-1] == 32]) & ~edge
        last_space = np.concatenate([(kind[1:] != SPACE) & ~edge[1:], [False]])
        start = np.where(kind == SPACE, start | last_space, start & ~blank_before)
    else:
        start |= kind == NUMBER
    stops = set(bounds.tolist())
    for i in np.flatnonzero((codes == 39) & start).tolist():
        for ending in ENDINGS:
            after = i + 1 + len(ending)
            if text.startswith(ending, i + 1) and not any(k in stops for k in range(i + 1, after)):
                start[i + 1:after] = False
                if after < len(codes):
                    start[after] |= kind[after] == LETTER
                break
    return start, kind


@dataclass
class Encoded:
    """Values of all words of several texts: text d has values[first[d]:first[d + 1]]."""

    values: np.ndarray
    first: np.ndarray


class _Growing:
    """An array with room to append."""

    def __init__(self, kind: type):
        self.data, self.used = np.zeros(1 << 12, kind), 0

    def extend(self, more: np.ndarray) -> None:
        if self.used + len(more) > len(self.data):
            self.data = np.concatenate([self.data[:self.used], np.zeros(self.used + 2 * len(more), self.data.dtype)])
        self.data[self.used:self.used + len(more)] = more
        self.used += len(more)


class WordCache:
    """Encodes texts by their words and remembers the values of up to `MOST_WORDS` words.

    `encode_new` gets distinct words and returns a list of numbers for each. Strings
    of `special` stand for the number given there and split the text around them.
    `prepare` changes the text between them before it is split. Words are
    remembered by 64-bit hashes.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[list[int]]], special: dict[str, int] | None = None,
                 prepare: Callable[[str], str] = str, keep_space: bool = True):
        self.encode_new, self.prepare, self.keep_space = encode_new, prepare, keep_space
        self.special = special or {}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the known words, and each one's place in the lists below. Arrays take a
        # fraction of a dictionary's memory and give it back when they are replaced.
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.length, self.values = _Growing(np.int64), _Growing(np.int64), _Growing(np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = list(self.encode_new(words))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.first.extend(self.values.used + np.cumsum(lengths) - lengths)
        self.length.extend(lengths)
        self.values.extend(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())))
        at, known = np.searchsorted(self.keys, keys), len(self.keys)
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, np.arange(known, known + len(keys)))

    def _segments(self, texts: list[str]) -> tuple[list[str], np.ndarray, dict[int, int]]:
        """Prepared parts of the texts, the first part of each text, and the parts that are special strings."""
        parts: list[str] = []
        first, fixed = [0], {}
        for text in texts:
            if self.cut is None or not any(s in text for s in self.special):
                parts.append(self.prepare(text))
            else:
                for part in self.cut.split(text):
                    if part in self.special:
                        fixed[len(parts)] = self.special[part]
                        parts.append("\x00")  # a stand-in of one word
                    else:
                        parts.append(self.prepare(part))
            first.append(len(parts))
        return parts, np.array(first), fixed

    def encode(self, texts: list[str]) -> Encoded:
        if len(self.keys) > MOST_WORDS:
            self._forget()
        parts, part_of, fixed = self._segments(texts)
        text = "".join(parts)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        if not len(codes):
            return Encoded(np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64))
        start, kind = word_starts(codes, bounds, text, self.keep_space)
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(codes))
        if not self.keep_space:
            solid = kind[starts] != SPACE
            starts, ends = starts[solid], ends[solid]
        hashes, at, back = np.unique(sequence_hashes(codes.astype(np.uint64), starts, ends),
                                     return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(hashes, self.keys, assume_unique=True))
        if len(new):
            self._learn(hashes[new], [text[starts[n]:ends[n]] for n in at[new]])
        place = self.places[np.searchsorted(self.keys, hashes)][back]
        lengths = self.length.data[place]
        total = np.concatenate([[0], np.cumsum(lengths)])
        values = self.values.data[np.arange(total[-1]) + np.repeat(self.first.data[place] - total[:-1], lengths)]
        word_of = np.searchsorted(starts, bounds)
        first = total[word_of[part_of]]
        if fixed:
            stand_in = {n: (total[word_of[n]], total[word_of[n] + 1]) for n in fixed}
            drop = np.zeros(len(values), bool)
            for n, (a, b) in stand_in.items():
                values[a], drop[a + 1:b] = fixed[n], True
            first = first - np.concatenate([[0], np.cumsum(drop)])[first]
            values = values[~drop]
        return Encoded(values, first)


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}
