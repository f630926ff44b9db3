"""Repeated strings within a few megabytes of text, by a suffix array in numpy.

The array is built by induced sorting: suffixes are classed as smaller or larger
than their successor, the leftmost smaller ones are sorted, and two scans over the
character buckets place all others.  A scan handles a whole bucket at once."""

from __future__ import annotations

import numpy as np

from emporium.llm.arrow import ranges


class _Buckets:
    """Suffixes waiting for their turn, by first character, in order of arrival."""

    def __init__(self, text: np.ndarray):
        self.text, self.waiting = text, [[] for _ in range(256)]

    def add(self, suffixes: np.ndarray) -> None:
        if len(suffixes):
            first = self.text[suffixes]
            order = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[order])) + 1
            for part in np.split(suffixes[order], cuts):
                self.waiting[self.text[part[0]]].append(part)

    def take(self, character: int) -> np.ndarray:
        parts, self.waiting[character] = self.waiting[character], []
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    seeds, larger = _Buckets(text), _Buckets(text)
    seeds.add(leftmost)
    placed = [[np.zeros(0, np.int32)] for _ in range(256)]

    def scan(found: np.ndarray, queue: _Buckets, character: int, kind: bool) -> np.ndarray:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        here = text[before] == character
        queue.add(before[~here])
        return before[here]

    for c in range(256):  # larger suffixes, from small to large
        wave = larger.take(c)
        while len(wave):
            placed[c].append(wave)
            wave = scan(wave, larger, c, False)
        scan(seeds.take(c), larger, c, False)
    queue, order = _Buckets(text), []
    for c in range(255, -1, -1):  # smaller suffixes, from large to small
        wave = queue.take(c)
        while len(wave):
            order.append(wave)
            wave = scan(wave, queue, c, True)
        own = np.concatenate(placed[c])[::-1]
        order.append(own)
        scan(own, queue, c, True)
    order.append(np.array([len(text) - 1], np.int32))  # the mark at the end comes first
    return np.concatenate(order)[::-1]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, correct to ``depth``
    characters.  The last character must be 0 and occur nowhere else."""
    change = np.diff(text.astype(np.int16), append=-1)
    change[-1] = 1
    at = np.where(change != 0, np.arange(len(text)), len(text))
    smaller = change[np.minimum.accumulate(at[::-1])[::-1]] > 0
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    # Name the strings from one leftmost smaller suffix to the next by rank.
    order = _induced(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    place = np.empty(len(text), np.int32)
    place[leftmost] = np.arange(len(leftmost))
    length = np.diff(leftmost, append=len(text) - 1) + 1
    own = length[place[order]]
    equal = own[1:] == own[:-1]
    a, b, n = order[:-1][equal], order[1:][equal], own[1:][equal]
    if len(n):
        same = text[ranges(a, n)] == text[ranges(b, n)]
        equal[equal] = np.logical_and.reduceat(same, np.cumsum(n) - n)
    names = np.empty(len(leftmost), np.int64)
    names[place[order]] = np.concatenate([[0], np.cumsum(~equal)])
    # Pairs of neighbours' names get names again, which doubles what they cover.
    reach = 1
    ends = np.append(leftmost, np.full(1, len(text)))
    while reach < len(names) and names.max() + 1 < len(names):
        if np.min(ends[reach:-1] - ends[:-1 - reach], initial=depth) >= depth:
            break
        after = np.concatenate([names[reach:] + 1, np.zeros(reach, np.int64)])
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        reach *= 2
    return _induced(text, smaller, leftmost[np.argsort(names, kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the one before it in suffix order (-1 for the first), and
    how many characters the two share.

    Where both partners move on by one, the shared part shrinks by one; only the
    starts of such runs are compared, eight characters at a time."""
    partner = np.full(len(text), -1, np.int64)
    partner[order[1:]] = order[:-1]
    at = np.arange(len(text))
    moved = (partner[1:] == partner[:-1] + 1) & (partner[:-1] >= 0) & (text[:-1] == text[np.maximum(partner[:-1], 0)])
    starts = at[np.append(True, ~moved)]
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded.view(), (len(text), 8), (1, 1))
    shared, open_ = np.zeros(len(starts), np.int64), np.flatnonzero(partner[starts] >= 0)
    while len(open_):
        i, j = starts[open_] + shared[open_], partner[starts[open_]] + shared[open_]
        inside = np.maximum(i, j) < len(text)
        open_, i, j = open_[inside], i[inside], j[inside]
        differs = words[i] != words[j]
        step = np.where(differs.any(axis=1), differs.argmax(axis=1), 8)
        shared[open_] += step
        open_ = open_[step == 8]
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(text))))
    return partner, np.maximum(shared[run] - (at - starts[run]), 0)


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each UTF-8 piece, whether each of its ``length``-byte strings also starts
    at another place of any piece."""
    # No UTF-8 byte is above 244, which leaves room for the marks between pieces.
    text = np.concatenate([np.frombuffer(p + b"\xff", np.uint8) for p in pieces] + [np.array([254], np.uint8)]) + np.uint8(2)
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes + 1) - sizes - 1
    whole = np.zeros(len(text), bool)
    whole[ranges(begin, np.maximum(sizes - length + 1, 0))] = True
    partner, shared = common_prefixes(text, suffix_order(text, length))
    own = np.flatnonzero((shared >= length) & whole)
    again = np.zeros(len(text), bool)
    again[own] = again[partner[own]] = True
    return [again[a:a + max(n - length + 1, 0)] for a, n in zip(begin, sizes)]
