"""Token-id files that can be read document by document.

A file holds one independent Zstandard frame per document (its ids as
little-endian unsigned 32-bit integers), a skippable frame with the document
ids, and last a seek table in the layout of the Zstandard seekable format:
compressed size, decompressed size and checksum (low half of XXH64) of each
frame.  A reader fetches the tables from the end of the file and then only the
frames it wants; any Zstandard tool can also decompress the whole file.
"""

from __future__ import annotations

import json
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm.bpe import WORDS, ChunkCache, pieces, shown_bytes
from txnrisk.llm.texts import slices
from txnrisk.session import new_work_dir

END_ID = 0
_SKIPPABLE, _SEEK_TABLE, _SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
# Documents that one reading task takes from a file at once.
READ_DOCUMENTS = 20_000


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_file(path: str, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (document id, id bytes) pairs; returns the number of documents and of ids."""
    system, name = fs.FileSystem.from_uri(path)
    compressor, entries, ids, total = zstandard.ZstdCompressor(level=1), [], [], 0
    with system.open_output_stream(name, compression=None) as out:
        for doc_id, data in documents:
            frame = compressor.compress(data)
            out.write(frame)
            entries.append((len(frame), len(data), _checksum(data)))
            ids.append(doc_id)
            total += len(data) // 4
        index = np.array(ids, "<i8").tobytes()
        out.write(struct.pack("<II", _SKIPPABLE, len(index)) + index)
        table = np.array(entries, _ENTRY).tobytes() + struct.pack("<IBI", len(ids), 0x80, _SEEK_MAGIC)
        out.write(struct.pack("<II", _SEEK_TABLE, len(table)) + table)
    return len(ids), total


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        count, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEK_MAGIC or flags != 0x80:
            raise ValueError(f"no seek table at the end of {path}")
        table = size - 9 - count * _ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(count * _ENTRY.itemsize, table), _ENTRY)
        self.doc_ids = np.frombuffer(self.file.read_at(8 * count, table - 8 - 8 * count), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])

    def read(self, first: int, last: int) -> Iterator[tuple[int, bytes]]:
        """Documents at positions [first, last), each checked against its checksum."""
        decompressor = zstandard.ZstdDecompressor()
        for i in range(first, last):
            entry = self.entries[i]
            frame = self.file.read_at(int(entry["packed"]), int(self.starts[i]))
            data = decompressor.decompress(frame, max_output_size=int(entry["plain"]))
            if _checksum(data) != entry["checksum"]:
                raise ValueError(f"damaged frame of document {self.doc_ids[i]}")
            yield int(self.doc_ids[i]), data

    def find(self, doc_id: int) -> Iterator[tuple[int, bytes]]:
        """Every document stored under ``doc_id``; no other frame is read."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return self.read(int(first), int(last))


class LibraryEncoder:
    """Ids from the tokenizers library, asked once for each distinct chunk of text.

    Only byte-level BPE files whose split pattern is the usual one are taken
    apart like this; it never crosses a chunk boundary.  With any other file,
    and for texts with one of its added tokens, the library gets whole texts.
    """

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        steps = json.loads(content)
        splits = steps.get("pre_tokenizer") or {}
        self.separable = (steps.get("normalizer") is None and splits.get("type") == "ByteLevel"
                          and splits.get("use_regex", True) and not splits.get("add_prefix_space"))
        self.model, self.shown = self.tokenizer.model, shown_bytes()
        self.space = self.shown[ord(" ")]
        self.chunks = ChunkCache(self.chunk)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def as_shown(self, piece: str) -> str:
        """A piece as the vocabulary spells it; of an ASCII word, only the space before it differs."""
        if piece.isascii() and piece.removeprefix(" ").isalpha():
            return piece.replace(" ", self.space)
        return piece.encode().decode("latin-1").translate(self.shown)

    def chunk(self, text: str) -> bytes:
        return array("I", [t.id for p in pieces(text) for t in self.model.tokenize(self.as_shown(p))]).tobytes()

    def __call__(self, text: str) -> bytes:
        if not self.separable or any(token in text for token in self.added):
            return self.whole(text)
        return b"".join(map(self.chunks.__getitem__, WORDS.findall(text)))


@lru_cache(maxsize=2)
def _shared_library(content: bytes) -> LibraryEncoder:
    return LibraryEncoder(content)


def write_token_files(texts: DataFrame, tokenizer: str, folder: str, id_column: str = "doc_id",
                      text_column: str = "text", files: int | None = None) -> DataFrame:
    """Tokenize a text column into files under ``folder``, in ascending order of id.

    Returns the stored list of files: path, documents, ids, and the number of
    ids in the files before.  A null text is empty; every document ends with
    ``END_ID``.  Rows that share an id are ordered by text.  A task that is run
    again writes a new file, and only files of finished tasks are listed.
    """
    spark = texts.sparkSession
    with open(tokenizer, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    end = struct.pack("<I", END_ID)

    def write(batches):
        encode = _shared_library(content.value)
        number = TaskContext.get().partitionId()
        documents = ((doc_id, encode(text or "") + end) for part in slices(batches)
                     for doc_id, text in zip(*(c.to_pylist() for c in part.columns)))
        first = next(documents, None)
        if first is not None:
            path = f"{folder}/ids-{number:06d}-{uuid.uuid4().hex}.zst"
            count, total = write_file(path, (d for some in ([first], documents) for d in some))
            yield pa.RecordBatch.from_pydict({"part": pa.array([number], pa.int32()), "path": [path],
                                              "n_documents": [count], "n_ids": [total]})

    parts = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange(parts, "id").sortWithinPartitions("id", "text"))
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name)
    listing = f"{folder}/files.parquet"
    ordered.mapInArrow(write, "part int, path string, n_documents long, n_ids long") \
        .write.parquet(listing)
    # One row per file: small enough for the Spark driver, which adds the running total.
    rows = spark.read.parquet(listing).orderBy("part").collect()
    before = [0, *accumulate(r["n_ids"] for r in rows)]
    return spark.createDataFrame(
        [(r["path"], r["n_documents"], r["n_ids"], b) for r, b in zip(rows, before)],
        "path string, n_documents long, n_ids long, ids_before long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Document id, start (ids of all documents before it) and id bytes of every document."""
    def read(batches):
        for part in slices(batches, 1):
            path, first, last, start = (c[0].as_py() for c in part.columns)
            file = TokenFile(path)
            start += int(file.entries["plain"][:first].sum(dtype=np.int64)) // 4
            rows = []
            for doc_id, data in file.read(first, last):
                rows.append((doc_id, start, data))
                start += len(data) // 4
                if len(rows) == 512:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    step = F.lit(READ_DOCUMENTS)
    ranges = files.select("path", "n_documents", "ids_before", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("n_documents") - 1, step.cast("long"))).alias("first"))
    ranges = ranges.select("path", "first", F.least(F.col("first") + step, "n_documents"), "ids_before")
    return ranges.repartition(max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))) \
        .mapInArrow(read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    ids, starts, data = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(data, pa.binary())], ["doc_id", "start", "ids"])


def new_folder(spark: SparkSession) -> str:
    return new_work_dir(spark, "token-files")
