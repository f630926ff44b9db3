"""Rewrite documents so that a model learns to fill in their middle.

A text is cut in three at two places drawn from a hash of its id.  The middle moves
to the end, behind marks, so that a model sees what lies on both sides before it.

The places are counted in characters, so each text's characters must be counted and
found among its bytes.  Texts are parted into chunks where a rolling hash of their bytes
says so, which parts copied passages alike.  What is known of a chunk is kept and found
again by its content; the chunks' counts then lead to the one that holds a place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow import bounded, text_bytes
from emporium.llm.common import text_of
from emporium.llm.rolling import rolling
from emporium.llm.words import mix

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class Chunk(NamedTuple):
    chars: int  # characters that begin in it
    marked: bool  # whether a mark lies in it
    head: bytes  # its edges, where half a mark could lie
    tail: bytes


def chunk_ends(data: np.ndarray, ends: np.ndarray, window: int = 16, bits: int = 9) -> np.ndarray:
    """Where chunks end: at the texts' own ``ends``, and after each ``window`` of bytes
    whose rolling hash has ``bits`` zeros in front, but never within 4 bytes of another
    such place.  Chunks have some 500 bytes."""
    cut = np.flatnonzero(rolling(_BYTES[data], window) >> np.uint64(64 - bits) == 0) + window
    text = np.searchsorted(ends, cut, side="right") - 1
    cut = cut[cut - ends[text] >= window]
    cut = cut[np.diff(cut, prepend=-4) >= 4]
    return np.union1d(cut, ends)


def _char_starts(text: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)


class ChunkCache:
    """Summaries of chunks, found by content.  Beyond ``max_bytes`` of content it starts
    afresh, which only costs time."""

    def __init__(self, max_bytes: int = 32 << 20):
        self.max_bytes, self.size, self.known = max_bytes, 0, {}

    def __getitem__(self, content: bytes) -> Chunk:
        found = self.known.get(content)
        if found is None:
            found = Chunk(len(_char_starts(content)), any(m.encode() in content for m in MARKS), content[:2], content[-2:])
            self.size += len(content) + 200
            if self.size > self.max_bytes:
                self.known, self.size = {}, len(content) + 200
            self.known[content] = found
        return found


class ChunkedText:
    """One text as chunks: its number of characters, whether it holds a mark, and where
    its characters begin."""

    def __init__(self, parts: list[bytes], cache: ChunkCache):
        self.parts, found = parts, [cache[p] for p in parts]
        self.before = list(accumulate((c.chars for c in found), initial=0))
        self.bytes_before = list(accumulate(map(len, parts), initial=0))
        self.chars = self.before[-1]
        self.marked = any(c.marked for c in found) or any(
            m.encode() in a.tail + b.head for a, b in pairwise(found) for m in MARKS)

    def byte_of(self, char: int) -> int:
        """Where the character begins, or the end of the text."""
        if char == self.chars:
            return self.bytes_before[-1]
        i = int(np.searchsorted(self.before, char, side="right")) - 1
        return self.bytes_before[i] + int(_char_starts(self.parts[i])[char - self.before[i]])


def draws(doc_id: str, seed: int) -> Column:
    """Four whole numbers below 2^32 that follow from seed and id."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _moved(text: ChunkedText, whole: bytes, drawn: list[int], percent: int, suffix_first: int) -> tuple:
    """Form, lengths of prefix and middle, and output."""
    one, other, share, order = drawn
    if not text.chars or text.marked or share % 100 >= percent:
        return "plain", None, None, whole
    low, high = sorted((one % (text.chars + 1), other % (text.chars + 1)))
    x, y = text.byte_of(low), text.byte_of(high)
    prefix, middle, suffix = (m.encode() + part for m, part in zip((PREFIX, MIDDLE, SUFFIX), (whole[:x], whole[x:y], whole[y:])))
    if order % 100 < suffix_first:
        return "spm", low, high - low, suffix + prefix + middle
    return "psm", low, high - low, prefix + suffix + middle


def move_middles(docs: DataFrame, *, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``doc_id``, ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for
    each row of ``docs``.

    ``percent`` of the texts are cut; of these, ``suffix_first`` per cent put the suffix
    first (``spm``), the others the prefix (``psm``).  Empty and null texts, and texts that
    hold a mark themselves, stay ``plain``, as do those not drawn; they have no lengths.
    Rows with equal ids are cut at places drawn alike."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        for batch in bounded(batches, "text", 1 << 20):
            data, ends = text_bytes(batch.column("text"))
            edges, raw = chunk_ends(data, ends), data.tobytes()
            rows = []
            for a, b, drawn in zip(ends, ends[1:], batch.column("draws").to_pylist()):
                own = edges[np.searchsorted(edges, a):np.searchsorted(edges, b) + 1].tolist()
                text = ChunkedText([raw[x:y] for x, y in pairwise(own)], cache)
                rows.append((text.chars, *_moved(text, raw[a:b], drawn, percent, suffix_first)))
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()
            found = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found[:-1], found[-1].cast(pa.string())], names)

    names = ["doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "output"]
    texts = docs.select("doc_id", text_of().alias("text"), draws("doc_id", seed).alias("draws"))
    return texts.mapInArrow(cut, f"doc_id {dict(texts.dtypes)['doc_id']}, n_chars long, form string, "
                                 "prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from."""
    part = F.split(output, "<[PSM]>")
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))
