"""Remove word sequences that already occurred earlier in the corpus.

A count-min sketch (see ``repeats``) leaves only windows of words that are
possibly repeated.  These are grouped exactly, by a 96-bit hash of their words,
and the first occurrence of each is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from txnrisk.llm.repeats import (SKETCH_BITS, Windows, documents, grams, later_windows, repeat_sketch,
                                 with_first_windows)
from txnrisk.llm.texts import slices

# Second multiplier for the words of a window; half of that hash joins the first.
_SECOND = 0xC2B2AE3D27D4EB4F


def _gram(window_words: int) -> int:
    return max(1, window_words * 3 // 10)


def word_hashes(text: str) -> np.ndarray:
    """XXH64 of each word; words end at ASCII white space and are taken as they are."""
    return np.frombuffer(b"".join(map(xxh64_digest, text.encode().split())), "<u8")


def remove_repeats(texts: DataFrame, window_words: int = 20, id_column: str = "doc_id",
                   text_column: str = "text", sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Id, words, removed words and the kept words (joined by a space) of every text.

    A word is removed if a window of ``window_words`` words that covers it also
    starts earlier: in a row of smaller id, or earlier in the same text.  All
    windows are judged on the input.  Null texts have no words.  Equal rows keep
    the same words; rows that share only their id are ordered by a hash of the
    text; rows without an id come last and return a null id.
    """
    rows = documents(texts, id_column, text_column)
    gram = _gram(window_words)
    sketch = repeat_sketch(rows, word_hashes, window_words, gram, sketch_bits)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sketch.value.rows()
        for part in slices(batches):
            windows = Windows([word_hashes(t) for t in part.column(2).to_pylist()], window_words, gram)
            at = np.flatnonzero(windows.possibly_repeated(marks))
            owner = np.searchsorted(windows.offsets, at, side="right") - 1
            one = grams(windows.symbols, window_words)[at]
            two = grams(windows.symbols, window_words, _SECOND)[at]
            # Of equal windows in one text only the first can be the first of all.
            _, first = np.unique(np.stack([owner.astype(np.uint64), one], axis=1), axis=0, return_index=True) \
                if len(at) else (None, at)
            owner, at, one, two = owner[first], at[first], one[first], two[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(one.view(np.int64)), pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 part.column(0).take(pa.array(owner)), part.column(1).take(pa.array(owner)),
                 pa.array((at - windows.offsets[owner]).astype(np.int32))],
                ["one", "two", "doc", "version", "start"])

    firsts = rows.mapInArrow(occurrences, "one long, two int, doc long, version int, start int") \
        .groupBy("one", "two").agg(F.min(F.struct("doc", "version", "start")).alias("first")) \
        .select("first.*", (F.col("first.start") + 1).alias("stop"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sketch.value.rows()
        for part in slices(batches):
            values = part.column(1).to_pylist()
            windows = Windows([word_hashes(t) for t in values], window_words, gram)
            known = [None if x.as_py() is None else np.array(x.values) for x in part.column(2)]
            gone = windows.covered(later_windows(windows, marks, known))
            kept, removed = [], []
            for text, start, stop in zip(values, windows.offsets.tolist(), windows.offsets[1:].tolist()):
                words, mask = text.encode().split(), gone[start:stop]
                removed.append(int(mask.sum()))
                if removed[-1]:
                    words = [words[i] for i in np.flatnonzero(~mask).tolist()]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(windows.sizes), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc", "n_words", "n_removed", "kept"])

    return with_first_windows(rows, firsts).mapInArrow(
        keep, "doc long, n_words long, n_removed long, kept string") \
        .select(F.nullif("doc", F.lit((1 << 63) - 1)).alias(id_column), "n_words", "n_removed", "kept")
