"""Word and word-window hashes of many texts at once, computed on their UTF-8 bytes with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8 that occur
in no other character, so words can be found in the bytes. Hashes have 64 bits
and do not depend on the machine or the run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    h = h + np.uint64(seed)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        n = max(size, 1 << 19)
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of several texts: text d has the words first[d] to first[d + 1] - 1."""

    data: np.ndarray      # all bytes of the texts, one after the other
    bounds: np.ndarray    # byte range of text d: bounds[d] to bounds[d + 1]
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and byte ranges, without a copy. `texts` is a large_string array without nulls."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of 64-bit codes; equal codes have equal hashes wherever they stand."""
    up, down = _power_table(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of bytes."""
    return sequence_hashes(BYTE_CODES[data], starts, ends)


def find_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words and their hashes; `lower` folds the letters A to Z before hashing."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    solid = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    first = np.searchsorted(starts, bounds)
    return Words(data, bounds, starts, ends, first, range_hashes(data, starts, ends))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and for each text the first of its runs (with one more at the end)."""
    h, n = words.hashes, len(words.hashes)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(len(words.first), np.int64)
    out = h[:n - width + 1].copy()
    for k in range(1, width):
        out *= WINDOW_BASE
        out += h[k:n - width + 1 + k]
    inside = np.ones(len(out), bool)
    for k in range(1, width):  # a run that begins k words before a text's end would leave the text
        at = words.first[1:] - k
        inside[at[(at >= words.first[:-1]) & (at < len(out))]] = False
    kept = np.maximum(words.counts - width + 1, 0)
    return mix(out[inside]), np.concatenate([[0], np.cumsum(kept)])


def shingle_sets(words: Words, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct runs of `width` words as sorted hashes; a shorter text is one run; without words, none."""
    runs, first = window_hashes(words, width)
    out = []
    for d, count in enumerate(words.counts):
        if count >= width:
            own = np.sort(runs[first[d]:first[d + 1]])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif count:
            h = np.uint64(count)
            with np.errstate(over="ignore"):
                for w in words.hashes[words.first[d]:words.first[d + 1]]:
                    h = h * WINDOW_BASE + w
            out.append(mix(np.array([h], np.uint64), 1))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
