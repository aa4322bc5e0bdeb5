"""Hashes of all words of a column of texts, computed on whole buffers with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with the letters A-Z lower-cased. UTF-8 never uses these bytes inside a
longer character, so bytes and characters give the same words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 19  # bytes hashed at once; bounds memory whatever the length of a text

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# A random 64-bit value for each byte, so that similar words do not get related hashes.
_CASED = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE = _CASED[LOWER]
# Kinds of bytes: 0 separates words, 1 belongs to them.
WORDS = (~_SPACE).astype(np.uint8)
# The same with ASCII punctuation as words of their own.
PUNCTUATED = WORDS.copy()
PUNCTUATED[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins (n + 1 offsets); nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _hashes(data: np.ndarray, breaks: np.ndarray, kinds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in one piece; ``breaks``: where a word must begin anew."""
    kind = kinds[data]
    turn = np.empty(len(data) + 1, bool)
    turn[0] = turn[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=turn[1:-1])
    turn[breaks] = True
    cuts = np.flatnonzero(turn)
    word = kind[cuts[:-1]] > 0
    start, end = cuts[:-1][word], cuts[1:][word]
    size = max(PIECE, 1 << int(len(data)).bit_length())
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(values[data] * _powers(_BASE, size)[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * _powers(_INVERSE, size)[start]), start


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word and its first byte, in order, for texts given as ``buffers`` gives them."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not _SPACE[data[end]]:  # a piece ends where a word does
            step = np.flatnonzero(_SPACE[data[end : end + 4096]])
            end = end + int(step[0]) if len(step) else min(end + 4096, len(data))
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        h, s = _hashes(data[at:end], inside, kinds, _CASED if cased else _VALUE)
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole word sequence as one shingle; without words the set is empty.
    """
    data, offsets = buffers(texts)
    hashes, starts = word_hashes(data, offsets)
    cuts = np.searchsorted(starts, offsets)
    with np.errstate(over="ignore"):
        runs = hashes.copy()
        for k in range(1, width):
            runs[:-k] = runs[:-k] * np.uint64(_BASE) + hashes[k:]
        runs = mixed(runs)
        sets = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a >= width:
                x = np.sort(runs[a : b - width + 1])
                sets.append(x[np.append(True, x[1:] != x[:-1])])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = whole * np.uint64(_BASE) + h
                sets.append(mixed(np.array([whole])))
            else:
                sets.append(np.empty(0, np.uint64))
    return sets


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """A list column with one array per row."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
