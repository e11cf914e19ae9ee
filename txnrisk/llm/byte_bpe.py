"""Encode a text column to byte-level BPE ids and decode ids back to text."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.bpe import WORDS, ChunkCache, read_ranks, shared_encoder
from txnrisk.llm.texts import kept, map_rows, slices


def _chunk_ids(content: bytes) -> ChunkCache:
    """Ids of a chunk as native 32-bit integers, which join and move to Arrow without a copy each."""
    encoder = shared_encoder(content)
    return kept("chunk ids", content, lambda: ChunkCache(lambda chunk: array("i", encoder.chunk(chunk)).tobytes()))


def _token_bytes(content: bytes) -> pa.Array:
    """The bytes of every token, placed by id."""
    def build():
        token_of = {i: token for token, i in read_ranks(content).items()}
        return pa.array([token_of.get(i) for i in range(max(token_of) + 1)], pa.binary())

    return kept("token bytes", content, build)


def encode(texts: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text",
           output: str = "token_ids") -> DataFrame:
    """Id and token ids (array of int) of every text; a null text gives an empty array.

    ``ranks`` is the path of a rank file that the Spark driver can read.  Rows
    are independent: repeated rows give repeated results.
    """
    with open(ranks, "rb") as file:
        content = texts.sparkSession.sparkContext.broadcast(file.read())

    def make():
        ids_of = _chunk_ids(content.value).__getitem__

        def apply(ids, values):
            data = [b"".join(map(ids_of, WORDS.findall(v or ""))) for v in values]
            ends = pa.array(accumulate((len(d) // 4 for d in data), initial=0), pa.int32())
            flat = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(data))])
            return ids, pa.ListArray.from_arrays(ends, flat)
        return apply

    rows = texts.select(F.col(id_column).cast("long"), F.col(text_column))
    return map_rows(rows, make, f"{id_column} long, {output} array<int>")


def decode(tokens: DataFrame, ranks: str, id_column: str = "doc_id", ids: str = "token_ids",
           output: str = "text_bytes") -> DataFrame:
    """``tokens`` with the bytes its ids stand for; null ids give null."""
    with open(ranks, "rb") as file:
        content = tokens.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _token_bytes(content.value)
        for part in slices(batches):
            keys, values = part.columns
            found = vocabulary.take(values.flatten())
            if found.null_count:
                raise KeyError("an id that stands for no token")
            # The tokens lie one after the other already; only the ends of the texts are to be found.
            ends = np.cumsum([0, *(n or 0 for n in values.value_lengths().to_pylist())])
            offsets = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(), dtype=np.int64)])[ends]
            data = pa.Array.from_buffers(pa.large_binary(), len(values), [
                None, pa.py_buffer(offsets.astype(np.int64)), found.buffers()[2] or pa.py_buffer(b"")]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([keys, values, pc.if_else(values.is_valid(), data, None)],
                                             [id_column, ids, output])

    rows = tokens.select(F.col(id_column).cast("long"), F.col(ids))
    return rows.mapInArrow(run, f"{id_column} long, {ids} array<int>, {output} binary")
