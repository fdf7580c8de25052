"""A corpus as token ids in compact binary files, and back.

Ids are stored in blocks of 1024. Each block keeps its smallest id and packs the
distances from it at a width that nearly all of them fit; the few larger ones
have their upper bits in a list of exceptions. A file ends with its documents and
the place of every block, so any part of it can be read by itself:

    blocks      smallest id (4 bytes), width (1), unused (1), number of exceptions (2),
                packed distances (128 x width), exceptions' places (2 each) and upper bits (4 each)
    documents   ids (8 bytes each), and the number of tokens up to their end (8 each)
    index       where each block starts, and where the last one ends (8 bytes each)
    trailer     number of documents, of tokens and of blocks, and MAGIC (8 bytes each)

All numbers are little-endian.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.storage import stored
from tillsight.llm.vocabularies import byte_level_encoder
from tillsight.sources.tables import fresh_store_path, read_table

BLOCK = 1024
MAGIC = int.from_bytes(b"TOKENIDS", "little")
HEADER = np.dtype([("smallest", "<u4"), ("width", "u1"), ("unused", "u1"), ("exceptions", "<u2")])
FITTING = 98  # percentage of a block's distances that fit its width
FILE_TOKENS = 1 << 25  # a file is closed at the first document that ends beyond this
NO_ID = np.iinfo(np.int64).min  # stands for a document id that is NULL


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of `ids`, the last one filled up with its own last id."""
    filled = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    smallest = filled.min(axis=1)
    far = filled - smallest[:, None]
    bits = np.frexp(far.astype(np.float64))[1]
    widths = np.percentile(bits, FITTING, axis=1, method="higher").astype(np.int64)
    blocks = [b""] * len(filled)
    for width in np.unique(widths):
        alike = np.flatnonzero(widths == width)
        each = np.unpackbits(far[alike].astype("<u4").view(np.uint8).reshape(len(alike), BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(each[:, :, :width].reshape(len(alike), -1), axis=1, bitorder="little")
        for i, row in zip(alike, packed):
            large = np.flatnonzero(bits[i] > width)
            header = np.array([(smallest[i], width, 0, len(large))], HEADER)
            upper = (far[i, large].astype(np.uint64) >> np.uint64(width)).astype("<u4")
            blocks[i] = b"".join((header.tobytes(), row.tobytes(), large.astype("<u2").tobytes(), upper.tobytes()))
    return blocks


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at `starts` in `data`."""
    raw = np.frombuffer(data, np.uint8)
    headers = raw[starts[:, None] + np.arange(HEADER.itemsize)].copy().view(HEADER)[:, 0]
    ids = np.zeros((len(starts), BLOCK), np.uint64)
    for width in np.unique(headers["width"]).tolist():
        alike = np.flatnonzero(headers["width"] == width)
        if width:
            packed = raw[starts[alike, None] + HEADER.itemsize + np.arange(BLOCK // 8 * width)]
            each = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(alike), BLOCK, width)
            room = np.zeros((len(alike), BLOCK, 32), np.uint8)
            room[:, :, :width] = each
            ids[alike] = np.packbits(room, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for i in np.flatnonzero(headers["exceptions"]):
        n, width = int(headers["exceptions"][i]), int(headers["width"][i])
        at = int(starts[i]) + HEADER.itemsize + BLOCK // 8 * width
        places = np.frombuffer(data, "<u2", n, at)
        ids[i, places] += np.frombuffer(data, "<u4", n, at + 2 * n).astype(np.uint64) << np.uint64(width)
    return (ids + headers["smallest"][:, None]).astype("<u4").ravel()


class TokenFile:
    """Writes one file under a temporary name, which `close` makes the real one.
    A task that is tried again thus replaces the file as a whole."""

    def __init__(self, path: str, attempt: int):
        self._fs, self.path = fs.FileSystem.from_uri(path)
        self._fs.create_dir(os.path.dirname(self.path))
        self._draft = f"{self.path}.{attempt}"
        self._out = self._fs.open_output_stream(self._draft)
        self._waiting: list[bytes] = []
        self._size = 0
        self.documents: list[int] = []
        self.ends: list[int] = []
        self.starts = [0]
        self.tokens = 0

    def add(self, document: int, ids: bytes) -> None:
        self._waiting.append(ids)
        self._size += len(ids)
        self.tokens += len(ids) // 4
        self.documents.append(document)
        self.ends.append(self.tokens)
        if self._size >= 1 << 21:
            self._write(self._size // (4 * BLOCK) * BLOCK)

    def _write(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self._waiting), "<u4")
        # In steps, as packing takes some fifty bytes for each id of a long document.
        for i in range(0, n, 256 * BLOCK):
            for block in pack_blocks(ids[i : min(n, i + 256 * BLOCK)]):
                self._out.write(block)
                self.starts.append(self.starts[-1] + len(block))
        self._waiting, self._size = [ids[n:].tobytes()], 4 * (len(ids) - n)

    def close(self) -> None:
        self._write(self._size // 4)
        for numbers in (self.documents, self.ends, self.starts,
                        [len(self.documents), self.tokens, len(self.starts) - 1, MAGIC]):
            self._out.write(np.array(numbers, "<i8").tobytes())
        self._out.close()
        self._fs.move(self._draft, self.path)


def read_token_file(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Documents of a file in order: id, tokens before it in the file, token
    ids. A stretch of blocks is read at a time."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        size = file.size()
        documents, tokens, blocks, magic = np.frombuffer(file.read_at(32, size - 32), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of token ids")
        tail = np.frombuffer(file.read_at(8 * (2 * documents + blocks + 1), size - 32 - 8 * (2 * documents + blocks + 1)), "<i8")
        ids, ends, starts = np.split(tail, [documents, 2 * documents])
        begins = [0, *ends[:-1].tolist()]
        doc, parts = 0, []
        for first in range(0, blocks, 256):
            last = min(first + 256, blocks)
            data = file.read_at(int(starts[last] - starts[first]), int(starts[first]))
            found = unpack_blocks(data, starts[first:last] - starts[first]).tobytes()
            at = first * BLOCK  # tokens before this stretch
            here = at
            upto = min(last * BLOCK, tokens)
            while doc < documents and ends[doc] <= upto:
                parts.append(found[4 * (here - at) : 4 * (int(ends[doc]) - at)])
                yield int(ids[doc]), begins[doc], b"".join(parts)
                here, parts, doc = int(ends[doc]), [], doc + 1
            parts.append(found[4 * (here - at) : 4 * (upto - at)])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Writes the token ids of all texts, in the order of doc_id, as files in
    `folder`, which every executor must reach, and returns the table of files:
    file, documents, tokens, and `start`, the tokens in all files before it.

    `end_id` follows every document. A NULL text counts as empty. Documents of
    the same or no doc_id are all kept, those without one first. Other columns are
    ignored, and an empty table gives no files. `tokenizer` is a vocabulary file
    that every executor can read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, encode, files, file = TaskContext.get(), byte_level_encoder(tokenizer), [], None
        for batch in batches:
            for document, text in zip(batch["doc_id"], batch["text"]):
                if file is None:
                    file = TokenFile(f"{folder}/{task.partitionId():06d}-{len(files):06d}.ids", task.taskAttemptId())
                    files.append(file)
                ids = np.array(encode(text), "<u4")
                file.add(document, ids.tobytes() + end)
                if file.tokens >= FILE_TOKENS:
                    file.close()
                    file = None
        if file:
            file.close()
        yield pd.DataFrame({
            "file": [os.path.basename(f.path) for f in files], "documents": [len(f.documents) for f in files],
            "tokens": [f.tokens for f in files]})

    ordered = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInPandas(write, "file string, documents long, tokens long"), "token_files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Reads the documents of `files` (see `write_token_files`) back: doc_id,
    start (the tokens of all documents before it) and ids (32-bit, little-endian)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                rows, size = [], 0
                for document, before, ids in read_token_file(f"{folder}/{name}"):
                    rows.append((None if document == NO_ID else document, start + before, ids))
                    size += len(ids)
                    if size > 1 << 23:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})

    each = files.select("file", "start").repartitionByRange(max(1, files.count()), "file")
    return each.mapInPandas(read, "doc_id long, start long, ids binary")


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores all documents as token ids of the byte-level vocabulary
    byte_bpe_50k.json in TOKENIZER_DIR, each ended by id 2, and tells from the
    files where each document lies and the checksum of its ids."""
    folder = fresh_store_path(spark, "llm", "token_ids")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, tables_dir, "documents"), vocabulary, folder, end_id=2)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
