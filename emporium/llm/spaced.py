"""The words of whole batches of texts as bytes, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emporium.llm.arrow import text_bytes

# Whether a byte belongs to a word.  All bytes of non-ASCII characters do.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def spaced_words(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words on end, one space after each; where each word begins, and
    the end; and where each text's words begin and end.  Null texts have no words.

    A run of words joined by single spaces thus lies in one piece, whatever parts its
    words in the text."""
    line, none = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    data, ends = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), none, line))
    inside = in_word[data]
    closing = ~inside
    closing[1:] &= inside[:-1]
    closing[:1] = False
    kept = inside | closing
    spaced = np.where(inside, data, np.uint8(32))[kept]
    starts = np.concatenate([[0], np.flatnonzero(closing[kept]) + 1])
    return spaced, starts, np.searchsorted(np.flatnonzero(closing), ends)
