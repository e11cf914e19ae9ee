"""Remove byte sequences that already occurred earlier in the corpus, by suffix order.

The longest previous factor of a position is the longest string starting there
that also starts earlier.  In suffix order its source is one of two
neighbours: the nearest suffix before or after it with a smaller position.

One suffix array over a corpus would need one machine.  Here the sketch of
``repeats`` first leaves only stretches of text that are possibly repeated.
Equal strings have the same anchor, so stretches are dealt out by anchor, and
each task orders the suffixes of its own stretches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from txnrisk.llm.repeats import (SKETCH_BITS, Windows, anchor_hashes, documents, grams, later_windows,
                                 repeat_sketch, with_first_windows)
from txnrisk.llm.texts import slices

# Bytes whose suffixes are ordered together, and occurrences of one anchor beyond
# which each string is dealt out on its own.
BUFFER_BYTES, GROUP_ROWS = 1 << 20, 100_000


def _gram(length: int) -> int:
    return max(1, length // 4)


def byte_hashes(text: str) -> np.ndarray:
    """A well-mixed 64-bit value for each UTF-8 byte."""
    return _BYTE_VALUES[np.frombuffer(text.encode(), np.uint8)]


_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` bytes; ends sort before any byte.

    The first seven bytes fit one integer.  After that, the rank for a doubled
    width comes from the pair of ranks at its two halves.
    """
    n, width = len(data), min(7, length)
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(width, np.int64)])
    rank = np.zeros(n, np.int64)
    for i in range(width):
        rank = rank << 9 | padded[i:i + n]
    rank = np.unique(rank, return_inverse=True)[1] + 1
    while width < length:
        step = min(width, length - width)
        later = np.concatenate([rank[step:], np.zeros(min(step, n), np.int64)])
        rank = np.unique(rank * (n + 2) + later, return_inverse=True)[1] + 1
        width += step
    return rank


def previous_equal(rank: np.ndarray) -> np.ndarray:
    """Nearest earlier position of the same rank, or -1.

    In suffix order, with equal prefixes ordered by position, this is the
    neighbour before: the next smaller position after it has another prefix.
    """
    order = np.argsort(rank, kind="stable")
    out = np.full(len(rank), -1)
    same = rank[order[1:]] == rank[order[:-1]]
    out[order[1:][same]] = order[:-1][same]
    return out


def longest_previous_factors(data: bytes, most: int) -> np.ndarray:
    """Length of each position's longest previous factor, counted up to ``most``."""
    values = np.frombuffer(data, np.uint8)
    order = np.argsort(prefix_ranks(values, most), kind="stable").tolist()
    before, after, stack = {}, {}, []
    for position in order:  # nearest smaller positions on both sides, as for a skyline
        while stack and stack[-1] > position:
            after[stack.pop()] = position
        if stack:
            before[position] = stack[-1]
        stack.append(position)

    def common(i: int, j: int | None) -> int:
        n = 0
        while j is not None and n < most and i + n < len(data) and data[i + n] == data[j + n]:
            n += 1
        return n

    return np.array([max(common(i, before.get(i)), common(i, after.get(i))) for i in range(len(data))], int)


def remove_repeats(texts: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text",
                   sketch_bits: int = SKETCH_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Id, bytes, removed bytes, removed runs and the bytes left of every text.

    A byte is removed if a string of ``length`` bytes that covers it also starts
    earlier: in a row of smaller id, or earlier in the same text.  All strings
    are judged on the input.  Null texts are empty.  Equal rows keep the same
    bytes; rows that share only their id are ordered by a hash of the text; rows
    without an id come last and return a null id.
    """
    rows = documents(texts, id_column, text_column)
    gram = _gram(length)
    sketch = repeat_sketch(rows, byte_hashes, length, gram, sketch_bits, group_rows)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of possibly repeated strings with one anchor, with the text they span.

        Of equal stretches only the first can hold anything new, so a task gives
        each once, or again where it meets an earlier place.  Strings with a
        crowded anchor go each on its own, under its own hash.
        """
        marks, seen = sketch.value.rows(), {}
        for part in slices(batches):
            data = [t.encode() for t in part.column(2).to_pylist()]
            windows = Windows([_BYTE_VALUES[np.frombuffer(d, np.uint8)] for d in data], length, gram)
            found = windows.possibly_repeated(marks)
            alone = found & sketch.value.is_crowded(windows.anchors)
            anchors = np.where(alone, grams(windows.symbols, length)[:len(alone)], windows.anchors)
            goes_on = np.concatenate([[False], found[1:] & found[:-1] & ~alone[1:] & ~alone[:-1]
                                      & (anchors[1:] == anchors[:-1])])[:len(found)]
            first = np.flatnonzero(found & ~goes_on)
            last = np.flatnonzero(found & ~np.concatenate([goes_on[1:], [False]])[:len(found)])
            owner = np.searchsorted(windows.offsets, first, side="right") - 1
            start, stop = first - windows.offsets[owner], last - windows.offsets[owner] + 1
            docs, versions = part.column(0).to_pylist(), part.column(1).to_pylist()
            out = []
            for o, a, b, anchor in zip(owner.tolist(), start.tolist(), stop.tolist(),
                                       anchors[first].view(np.int64).tolist()):
                piece, at = data[o][a:b + length - 1], (docs[o], versions[o], a)
                key = xxh3_128_digest(piece)
                if key not in seen or at < seen[key]:
                    seen[key] = at
                    out.append((anchor, piece, *at))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.int64(), pa.int32(),
                                                                pa.int32()))],
                    ["anchor", "bytes", "doc", "version", "start"])

    def new_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of strings without an earlier occurrence among the stretches of their anchor."""
        held: list[tuple] = []
        size = 0
        for part in slices(batches):
            for row in zip(*(c.to_pylist() for c in part.columns)):
                if size >= BUFFER_BYTES and row[0] != held[-1][0]:
                    yield _new_ranges(held, length)
                    held, size = [], 0
                held.append(row)
                size += len(row[1])
        if held:
            yield _new_ranges(held, length)

    firsts = rows.mapInArrow(stretches, "anchor long, bytes binary, doc long, version int, start int") \
        .repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(new_strings, "doc long, version int, start int, stop int")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sketch.value.rows()
        for part in slices(batches):
            data = [np.frombuffer(t.encode(), np.uint8) for t in part.column(1).to_pylist()]
            windows = Windows([_BYTE_VALUES[d] for d in data], length, gram)
            known = [None if x.as_py() is None else np.array(x.values) for x in part.column(2)]
            gone = windows.covered(later_windows(windows, marks, known))
            masks = [gone[a:b] for a, b in zip(windows.offsets.tolist(), windows.offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(windows.sizes), pa.array([int(m.sum()) for m in masks], pa.int64()),
                 pa.array([int((np.diff(m.astype(np.int8), prepend=0) > 0).sum()) for m in masks], pa.int64()),
                 pa.array([d[~m].tobytes() for d, m in zip(data, masks)], pa.binary())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_first_windows(rows, firsts).mapInArrow(
        keep, "doc long, n_bytes long, n_removed long, n_spans long, kept binary") \
        .select(F.nullif("doc", F.lit((1 << 63) - 1)).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")


def _new_ranges(held: list[tuple], length: int) -> pa.RecordBatch:
    """Strings that occur nowhere earlier in some stretches (anchor, bytes, doc, version, start).

    The stretches are laid out by their place in the corpus, so that an earlier
    position in the buffer is an earlier place.  Copies of a stretch hold nothing
    new.  A stretch whose anchor occurs at one place only has no equal strings,
    and needs no order.
    """
    held.sort(key=lambda row: row[2:])
    distinct: dict[bytes, tuple] = {}
    for row in held:
        distinct.setdefault(row[1], row)
    held = list(distinct.values())
    places = _anchor_places(held, _gram(length))
    total = Counter()
    for row, n in zip(held, places):
        total[row[0]] += n
    out = [(*row[2:], row[4] + len(row[1]) - length + 1) for row in held if total[row[0]] <= 1]
    held = [row for row in held if total[row[0]] > 1]
    if held:
        data = np.frombuffer(b"".join(row[1] for row in held), np.uint8)
        sizes = np.array([len(row[1]) for row in held])
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(held)), sizes)
        whole = np.arange(len(data)) + length <= ends[owner]  # strings that don't run into the next stretch
        rank = np.where(whole, prefix_ranks(data, length), -np.arange(len(data)))
        new = whole & (previous_equal(rank) < 0)
        same = np.concatenate([[False], new[1:] & new[:-1] & (owner[1:] == owner[:-1])])
        first, last = np.flatnonzero(new & ~same), np.flatnonzero(new & ~np.concatenate([same[1:], [False]]))
        for row, a, b in zip(owner[first].tolist(), first.tolist(), last.tolist()):
            _, _, doc, version, start = held[row]
            shift = start - int(ends[row] - sizes[row])
            out.append((doc, version, shift + a, shift + b + 1))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
        ["doc", "version", "start", "stop"])


def _anchor_places(held: list[tuple], gram: int) -> list[int]:
    """At how many places of each stretch its anchor occurs, but one at least."""
    sizes = np.array([len(row[1]) for row in held])
    data = np.frombuffer(b"".join(row[1] for row in held), np.uint8)
    hashes = anchor_hashes(_BYTE_VALUES[data], gram)
    anchors = np.repeat(np.array([row[0] for row in held], np.int64).view(np.uint64), sizes)[:len(hashes)]
    starts = np.cumsum(sizes) - sizes
    counts = np.add.reduceat(np.append(hashes == anchors, np.zeros(gram, bool)), starts, dtype=np.int64)
    return np.maximum(counts, 1).tolist()
