"""An open-addressed hash table for the n-grams of a batch, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

# The five primes of the 64-bit xxHash.
_P1, _P2, _P3, _P4, _P5 = map(np.uint64, (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


class Strings:
    """Byte strings that are slices of one buffer."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.data, self.starts, self.sizes = data, starts, sizes
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))  # eight bytes from each place

    def hashes(self) -> np.ndarray:
        """The xxHash of every string."""
        at, size = self.starts, self.sizes
        out = np.full(len(at), _P5) + size.astype(np.uint64)
        for i in range(3):
            on = np.flatnonzero(size >= 8 * (i + 1))
            out[on] = _turn(out[on] ^ _turn(self._eight[at[on] + 8 * i] * _P2, 31) * _P1, 27) * _P1 + _P4
        done = size & ~7
        on = np.flatnonzero(size & 4)
        four = self._eight[at[on] + done[on]] & np.uint64(0xFFFFFFFF)
        out[on] = _turn(out[on] ^ four * _P1, 23) * _P2 + _P3
        done = size & ~3
        for i in range(3):
            on = np.flatnonzero(size - done > i)
            out[on] = _turn(out[on] ^ self.data[at[on] + done[on] + i] * _P5, 11) * _P1
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
        out ^= out >> np.uint64(32)
        for i in np.flatnonzero(size >= 32):  # long strings are rare, and hashed by other rules
            out[i] = xxhash.xxh64_intdigest(self[i])
        return out

    def __getitem__(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.starts[i] + self.sizes[i]].tobytes()

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether strings ``a`` hold the same bytes as strings ``b``."""
        equal = self.sizes[a] == self.sizes[b]
        open_, done = np.flatnonzero(equal), 0
        while len(open_):
            left = self.sizes[a[open_]] - done
            open_, left = open_[left > 0], left[left > 0]
            differ = self._eight[self.starts[a[open_]] + done] ^ self._eight[self.starts[b[open_]] + done]
            wrong = differ << (8 * np.maximum(8 - left, 0)).astype(np.uint64) != 0
            equal[open_[wrong]] = False
            open_, done = open_[~wrong], done + 8
        return equal


def intern(strings: Strings) -> tuple[np.ndarray, np.ndarray]:
    """A slot for each string, equal strings sharing theirs, and for each slot of the
    table a string that holds it, or -1.

    A string takes the first free slot from the one its hash names on.  Meeting a taken
    slot, it stays if the bytes are equal, and goes one further otherwise."""
    hashes = strings.hashes()
    size = 1 << max(4, (2 * len(hashes)).bit_length())
    holder = np.full(size, -1)
    slots = (hashes & np.uint64(size - 1)).astype(np.int64)
    open_ = np.arange(len(hashes))
    while len(open_):
        wanted = slots[open_]
        free = holder[wanted] < 0
        holder[wanted[free]] = open_[free]  # one of several claimants gets the slot
        met = holder[wanted]
        alike = hashes[met] == hashes[open_]
        alike[alike] = strings.same(met[alike], open_[alike])
        open_ = open_[~alike]
        slots[open_] = (slots[open_] + 1) & (size - 1)
    return slots, holder
