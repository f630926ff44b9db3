import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from emporium.llm.token_files import BLOCK, pack, tokenized, unpack
from emporium.llm.tokenize import WordTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up for the test, with what a word-wise tokenizer might get wrong.
TEXTS = ["", " ", "Plain words, plain Words!", None, "it's THEY'LL 's'", "a.b,c!!d 3.14 x-y_z", "\n\n tab\tone\r\ntwo\x0b",
         "<|endoftext|> and <|ENDOFTEXT|>x", "İstanbul ΣΑΣ ß é e ́", "日本語  nbsp em \x1csep \x85next",
         "word " * 3000, "x" * 5000, "10% off & $5 *new* #tag a|b <| x|>"]


def test_numbers_round_trip():
    n = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for k in range(len(n) + 1):
        control, data = pack(n[:k])
        assert len(control) == -(-k // 4)
        assert list(unpack(control, data, k)) == list(n[:k])


def test_many_numbers_round_trip():
    n = np.random.default_rng(1).integers(0, 2**32, 2 * BLOCK + 3, np.uint32) >> np.arange(2 * BLOCK + 3, dtype=np.uint32) % 32
    assert np.array_equal(unpack(*pack(n), len(n)), n)


def test_parts_encode_like_whole_texts():
    ids, counts = WordTokenizer(open(FILE).read()).encode(pa.array(TEXTS))
    want = [Tokenizer.from_file(FILE).encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert list(counts) == list(map(len, want))
    assert list(ids) == [i for w in want for i in w]


def test_files_hold_every_document_in_order(spark):
    rows = [(i * 3 - 5, t, "clash") for i, t in enumerate(TEXTS * 4)] + [(None, "no key", "x"), (4, "again", "y"), (4, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    tokenizer = Tokenizer.from_file(FILE)
    want = sorted((d is not None, d or 0, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for d, t, _ in rows)
    got = sorted(tokenized(docs, FILE).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [d if known else None for known, d, _ in want]
    start = 0
    for r in got:
        assert r.start == start
        start += r.n_tokens
    assert sorted(zlib.crc32(r.ids) for r in got) == sorted(
        zlib.crc32(np.array(i, "<u4").tobytes()) for _, _, i in want)


def test_empty_table(spark):
    assert tokenized(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
