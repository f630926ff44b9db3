"""Write a corpus as compact token files, and read them back.

Ids are replaced by their rank in corpus frequency, so common tokens are small
numbers, and each rank takes one to four whole bytes.  The byte counts lie
apart, four two-bit codes to a control byte, which lets numpy decode a file by
table lookup without a loop.  Documents lie in ascending ``doc_id`` order over
the files' names; ``ranks`` holds the id of each rank.

Layout of a file, little-endian: the 8 bytes ``RANKSVB1``; numbers of documents,
ids and data bytes (3 x int64); per document its ``doc_id`` (int64), whether that
is known (uint8) and its number of ids (int64); control bytes; data bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.arrow import bounded
from emporium.llm.common import new_folder, staged
from emporium.llm.tokenize import WordTokenizer

MAGIC = b"RANKSVB1"
# Byte counts of the four numbers that each control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
BLOCK = 1 << 18  # numbers worked on at once, a multiple of 4
_TOKENIZERS: dict[str, WordTokenizer] = {}


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    controls, parts = [np.zeros(0, np.uint8)], [np.zeros(0, np.uint8)]
    for at in range(0, len(numbers), BLOCK):
        n = numbers[at:at + BLOCK].astype("<u4")
        length = 1 + (n > 0xFF).astype(np.uint8) + (n > 0xFFFF) + (n > 0xFFFFFF)
        codes = np.zeros((-(-len(n) // 4), 4), np.uint8)
        codes.ravel()[:len(n)] = length - 1
        controls.append(codes @ np.array([1, 4, 16, 64], np.uint8))
        parts.append(n.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]])
    return np.concatenate(controls), np.concatenate(parts)


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The numbers behind ``pack``."""
    out, read = np.zeros((count, 4), np.uint8), 0
    for at in range(0, count, BLOCK):
        part = out[at:at + BLOCK]
        length = LENGTHS[control[at // 4:(at + BLOCK) // 4]].ravel()[:len(part)]
        size = int(length.sum())
        part[np.arange(4) < length[:, None]] = data[read:read + size]
        read += size
    return out.view("<u4").ravel()


def token_table(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id`` and the ids of each whole text, ``end_id`` last, as 16-bit
    numbers where the vocabulary allows it.  A null text has the end id alone."""
    key = str(hash(definition))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    width = "<u2" if _vocabulary(definition, end_id) <= 0x10000 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _TOKENIZERS:
            _TOKENIZERS[key] = WordTokenizer(shared.value)
        for batch in bounded(batches, "text"):
            ids, counts = _TOKENIZERS[key].encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype(width)
            offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * ids.itemsize
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.Array.from_buffers(
                pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])],
                ["doc_id", "ids"])

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(encode, "doc_id long, ids binary")


def _vocabulary(definition: str, end_id: int) -> int:
    tokenizer = WordTokenizer(definition).tokenizer
    return max(end_id, *tokenizer.get_vocab(with_added_tokens=True).values()) + 1


def ranked_ids(tokens: DataFrame, width: str, vocabulary: int) -> np.ndarray:
    """Ids by falling number of uses over the whole corpus, then by id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for value in batch.column("ids"):
                total += np.bincount(np.frombuffer(value.as_buffer(), width), minlength=vocabulary)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    uses = np.zeros(vocabulary, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        uses[row.id] = row.n
    return np.argsort(-uses, kind="stable").astype("<u4")


def write_token_files(docs: DataFrame, definition: str, folder: str, *, end_id: int,
                      file_ids: int = 1 << 23) -> dict[str, int]:
    """Write ``docs`` to ``folder`` and return the first position of each file.

    Files end at the document with which they reach ``file_ids`` ids.  A task that
    runs again writes the same files anew: each is finished under a name of its
    attempt and then moved into place.  Rows that share a ``doc_id`` are all kept,
    ordered by their ids; a null ``doc_id`` comes first."""
    vocabulary = _vocabulary(definition, end_id)
    width = "<u2" if vocabulary <= 0x10000 else "<u4"
    tokens = staged(token_table(docs, definition, end_id), "token-ids")
    by_rank = ranked_ids(tokens, width, vocabulary)
    rank = np.empty(vocabulary, "<u4")
    rank[by_rank] = np.arange(vocabulary)
    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/ranks") as out:
        out.write(by_rank.tobytes())
    shared = docs.sparkSession.sparkContext.broadcast(rank)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        task, number, held, size = TaskContext.get(), 0, [], 0

        def finish() -> pa.RecordBatch:
            name = f"part-{task.partitionId():06d}-{number:05d}.ids"
            ranks = shared.value[np.concatenate([x for _, x in held])]
            control, data = pack(ranks)
            keys = [k for k, _ in held]
            draft = f"{root}/_{name}.{task.taskAttemptId()}"
            with store.open_output_stream(draft) as out:
                out.write(MAGIC + np.array([len(held), size, len(data)], "<i8").tobytes())
                out.write(np.array([k or 0 for k in keys], "<i8").tobytes())
                out.write(np.array([k is not None for k in keys], np.uint8).tobytes())
                out.write(np.array([len(x) for _, x in held], "<i8").tobytes())
                out.write(control.tobytes())
                out.write(data.tobytes())
            store.move(draft, f"{root}/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size], pa.int64())], ["file", "n"])

        for batch in batches:
            for key, value in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                held.append((key, np.frombuffer(value.as_buffer(), width)))
                size += len(held[-1][1])
                if size >= file_ids:
                    yield finish()
                    number, held, size = number + 1, [], 0
        if held:
            yield finish()

    written = (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
               .mapInArrow(write, "file string, n long").collect())
    start, starts = 0, {}
    for row in sorted(written):
        starts[row.file] = start
        start += row.n
    return starts


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def read_token_files(spark: SparkSession, folder: str, starts: dict[str, int]) -> DataFrame:
    """One row per document from the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` as 32-bit little-endian bytes."""
    if not starts:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    content = spark.read.format("binaryFile").load(f"{folder}/ranks").select("content").first()[0]
    shared = spark.sparkContext.broadcast((np.frombuffer(content, "<u4"), starts))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank, first = shared.value
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                raw = np.frombuffer(content.as_buffer(), np.uint8)
                if raw[:8].tobytes() != MAGIC:
                    raise ValueError(f"not a token file: {path}")
                docs, ids, data = (int(x) for x in raw[8:32].view("<i8"))
                cuts = np.cumsum([32, 8 * docs, docs, 8 * docs, -(-ids // 4), data])
                keys, known, counts, control, coded = (raw[a:b] for a, b in zip(cuts, cuts[1:]))
                values = by_rank[unpack(control, coded, ids)]
                counts = np.frombuffer(counts.tobytes(), "<i8")
                ends = np.cumsum(counts)
                yield from _documents(
                    pa.array(np.frombuffer(keys.tobytes(), "<i8"), mask=known == 0),
                    first[path.rpartition("/")[2]] + ends - counts, counts, values, ends)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*.ids").load(folder)
            .select("path", "content").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def _documents(keys, starts, counts, values, ends, step: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows of a decoded file, a bounded number at a time."""
    for a in range(0, len(counts), step):
        b = min(a + step, len(counts))
        low = ends[a] - counts[a]
        offsets = np.concatenate([[0], ends[a:b] - low]) * 4
        ids = pa.Array.from_buffers(pa.binary(), b - a, [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values[low:ends[b - 1]]))])
        yield pa.RecordBatch.from_arrays([keys[a:b], pa.array(starts[a:b]), pa.array(counts[a:b]), ids],
                                         ["doc_id", "start", "n_tokens", "ids"])


def tokenized(docs: DataFrame, tokenizer_file: str, *, end_id: int = 1) -> DataFrame:
    """Write the corpus as token files in a new folder under the shared one and
    return what the files hold, per document."""
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    folder = new_folder(docs.sparkSession, "token-files")
    return read_token_files(docs.sparkSession, folder, write_token_files(docs, definition, folder, end_id=end_id))
