"""Words and word shingles of whole batches of texts as 64-bit hashes, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emporium.llm.arrow import text_bytes

_PRIME = np.uint64(0x100000001B3)
# Bytes that belong to words: ASCII letters and digits, and all of non-ASCII text.
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every lower-case word of all texts on end, and where each text's
    words begin and end.  Punctuation and white space only part words."""
    data, ends = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.zeros(len(data), np.int64)
    place[starts[0]:] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.full(int(place.max()) + 1, _PRIME)
    powers[0] = 1
    values = np.where(inside, data + np.uint64(1), np.uint64(0)) * np.multiply.accumulate(powers)[place]
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, ends)


def shingles(words: np.ndarray, cuts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and where each text's runs begin and end.
    A text of fewer words, but at least one, has one run: all its words."""
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    sizes = np.diff(cuts)
    counts = np.where(sizes > 0, np.maximum(sizes - k + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(ends[-1]) + np.repeat(cuts[:-1] - ends[:-1], counts)
    left = np.repeat(cuts[1:], counts) - at
    out = np.zeros(len(at), np.uint64)
    for i in range(k):
        out = out * _PRIME + np.where(left > i, padded[at + i], np.uint64(0))
    return mix(out), ends


def numbered(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Hashes that also tell repeats apart: the second occurrence of a value in a
    text differs from the first, but equals the second one in another text."""
    if not len(values):
        return values
    text = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint64), np.diff(cuts))
    order = np.argsort(values ^ mix(text + np.uint64(1)), kind="stable")
    v, t = values[order], text[order]
    fresh = np.append(True, (v[1:] != v[:-1]) | (t[1:] != t[:-1]))
    begin = np.flatnonzero(fresh)
    nth = np.empty(len(values), np.uint64)
    nth[order] = np.arange(len(values)) - np.repeat(begin, np.diff(np.append(begin, len(values))))
    return np.where(nth > 0, mix(values + nth * np.uint64(0x9E3779B97F4A7C15)), values)
