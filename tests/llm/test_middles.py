"""Moved middles against plain Python.  Texts are made up."""

import hashlib
import random

import numpy as np

from emporium.llm.middles import ChunkCache, chunk_ends, move_middles, restored


def plain(doc_id, text, percent, suffix_first, seed):
    text = text or ""
    digits = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return doc_id, len(text), "plain", None, None, text
    x, y = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    p, m, s = text[:x], text[x:y], text[y:]
    if h[3] % 100 < suffix_first:
        return doc_id, len(text), "spm", x, y - x, f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(text), "psm", x, y - x, f"<P>{p}<S>{s}<M>{m}"


def test_outputs_and_restored_texts(spark):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choices("abcdefg hé日😀<>\n", k=n))
    passage = prose(4000)
    texts = [None, "", "a", "é", "😀", "a <P> b", "<S", "x" * 9000, "日" * 9000, "half <\x00P>", " "]
    texts += [prose(rng.randint(1, 3000)) + passage[rng.randint(0, 900):] + prose(rng.randint(0, 3000)) for _ in range(60)]
    texts += [t + "<M>" + u for t, u in zip(texts[-30:], texts[-40:])]
    rows = [*enumerate(texts), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, form string, draws int").repartition(3)
    for percent, suffix_first in ((90, 20), (100, 50), (0, 0)):
        got = move_middles(docs, percent=percent, suffix_first=suffix_first, seed=3)
        want = sorted((plain(i, t, percent, suffix_first, 3) for i, t in rows), key=str)
        assert sorted(map(tuple, got.collect()), key=str) == want
        assert sorted(map(tuple, got.select("doc_id", restored()).collect())) == sorted((i, t or "") for i, t in rows)
    assert move_middles(docs.limit(0)).count() == 0
    assert move_middles(spark.createDataFrame([(None, "no id")], "doc_id long, text string")).first().n_chars == 5


def test_copied_passages_share_chunks():
    rng = random.Random(2)
    passage = rng.randbytes(20_000)
    data = [rng.randbytes(777) + passage, rng.randbytes(3000) + passage + rng.randbytes(50)]
    chunks = []
    for d in data:
        edges = chunk_ends(np.frombuffer(d, np.uint8), np.array([0, len(d)])).tolist()
        assert edges[0] == 0 and edges[-1] == len(d)
        chunks.append([d[a:b] for a, b in zip(edges, edges[1:])])
    shared = set(chunks[0]) & set(chunks[1])
    assert sum(map(len, shared)) > 15_000


def test_full_cache_starts_afresh():
    cache = ChunkCache(max_bytes=1000)
    for i in range(100):
        text = f"{i} é <P>"
        assert (cache[text.encode()].chars, cache[text.encode()].marked) == (len(text), True)
    assert len(cache.known) < 10
