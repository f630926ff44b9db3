"""Fast tokenising with a word-local tokenizer.

Meant for tokenizers that lower the case, drop white space, never join across
it, and split letters and digits from the punctuation after them.  A text's ids
are then the ids of its parts, one after another.  Parts repeat, so a batch only
passes distinct new ones to the tokenizer, and workers remember them."""

from __future__ import annotations

import os
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from emporium.llm.arrow import ranges

# Spark gives every core a task of its own; threads of the tokenizer would only add memory.
os.environ["TOKENIZERS_PARALLELISM"] = "false"

REMEMBERED = 1_000_000  # parts; the memory is emptied beyond it, which only costs time


class WordTokenizer:
    """Ids of whole texts, equal to encoding each text at once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def _ids(self, parts: list[str]) -> list[bytes]:
        new = [p for p in parts if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, parts
        for some in batched(new, 10_000):  # encodings are much larger than their ids
            found = self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)
            self.known.update((p, array("I", e.ids).tobytes()) for p, e in zip(some, found))
        return [self.known[p] for p in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids on end, and the number of ids of each text; null is empty."""
        texts = pc.fill_null(texts, "")
        # Special tokens such as <|name|> are looked up in the raw text, so a text
        # that may hold one stays in one piece.
        whole = pc.match_substring(texts, "<|")
        spaced = pc.replace_substring_regex(
            pc.replace_substring(pc.ascii_lower(texts), "\n", " "), r"([\pL\pN])([.,!#$%&*])", r"\1 \2")
        parts = pc.split_pattern(pc.if_else(whole, "", spaced), " ")
        if pc.any(whole).as_py():
            own = pc.if_else(whole, texts, None).to_pylist()
            parts = pa.array([p if t is None else [t] for t, p in zip(own, parts.to_pylist())],
                             pa.list_(pa.string()))
        coded = parts.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        at = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[at]
        starts = (np.cumsum(sizes) - sizes)[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
        return flat[ranges(starts, lengths)], np.diff(before[bounds])
