"""Windows of symbols that occur more than once in a corpus: shared parts of two operators.

A window is a run of ``length`` symbols (bytes or words) within one text.  Its
anchor is the smallest hash among its runs of ``gram`` symbols, so equal
windows have equal anchors, and one anchor serves many neighbouring windows.

Anchors are counted in a count-min sketch.  Every partition makes its own
counters, Spark adds them up, and a window is *possibly repeated* when all
counters of its anchor have reached two.  Counters can only be too high, so no
repeated window is missed; what is possibly repeated is then grouped exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.texts import slices

# Odd multipliers: one to combine neighbouring hashes, one for each row of the sketch.
_COMBINE = 0x9E3779B97F4A7C1B
_ROWS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
# Counters per row as a power of two.  More texts fill the sketch and let more
# unrepeated windows through to the exact grouping; they never lose any.
SKETCH_BITS = 27
_BITMAP = 32768  # bits in one of Spark's bitmap buckets

Symbols = Callable[[str], np.ndarray]


def grams(symbols: np.ndarray, size: int, multiplier: int = _COMBINE) -> np.ndarray:
    """Hashes of all runs of ``size`` symbols, built from runs of half the size."""
    if size == 1:
        return symbols
    with np.errstate(over="ignore"):
        half = grams(symbols, size // 2, multiplier)
        pairs = half[:len(half) - size // 2] \
            + half[size // 2:] * np.uint64(pow(multiplier, size // 2, 1 << 64))
        if size % 2:
            pairs = pairs[:-1] + symbols[size - 1:] * np.uint64(pow(multiplier, size - 1, 1 << 64))
    return pairs


def anchor_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Well-mixed hashes of all runs of ``size`` symbols, of which anchors are the smallest."""
    mixed = grams(symbols, size)
    return mixed ^ mixed >> np.uint64(29)


def sliding(values: np.ndarray, width: int, smaller: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = smaller(values[:len(values) - size], values[size:]), 2 * size
    rest = width - size
    return smaller(values[:len(values) - rest], values[rest:]) if rest else values


class Windows:
    """The windows of several texts, side by side in arrays over the first symbol of each."""

    def __init__(self, texts: list[np.ndarray], length: int, gram: int):
        self.length = length
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.symbols = np.concatenate([*texts, np.zeros(length, np.uint64)])
        ends = np.repeat(self.offsets[1:], self.sizes)
        self.valid = np.arange(len(ends)) + length <= ends
        self.grams = anchor_hashes(self.symbols, gram)
        self.width = length - gram + 1
        self.anchors = sliding(self.grams, self.width, np.minimum)[:len(ends)]

    def selected(self) -> np.ndarray:
        """Hash of every place that is an anchor of some window; each place counts once."""
        used = np.where(self.valid, self.anchors, np.uint64(0))
        most = sliding(np.concatenate([np.zeros(self.width - 1, np.uint64), used]), self.width, np.maximum)
        chosen = self.grams[:len(used)]
        return chosen[(most == chosen) & (chosen > 0)]

    def possibly_repeated(self, sketch: list[np.ndarray]) -> np.ndarray:
        found = self.valid.copy()
        for row, bits in enumerate(sketch):
            at = np.flatnonzero(found)
            cells = sketch_cells(self.anchors[at], row, bits.size.bit_length() + 2)
            found[at] = bits[cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8) & 1
        return found | (self.valid & (self.anchors == 0))

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """Symbols inside any of the marked windows."""
        change = np.zeros(len(repeated) + self.length + 1, np.int32)
        starts = np.flatnonzero(repeated)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.length, -1)
        return np.cumsum(change)[:len(repeated)] > 0


def sketch_cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (hashes * np.uint64(_ROWS[row]) >> np.uint64(64 - bits)).astype(np.uint32)


def repeat_sketch(texts: DataFrame, symbols: Symbols, length: int, gram: int,
                  sketch_bits: int = SKETCH_BITS, crowd: int = 1 << 40) -> Broadcast[Sketch]:
    """Count anchors in all texts; keep which counters reached two, and which passed ``crowd``.

    ``texts`` has the columns doc, version and text.  The bitmaps have a fixed
    size of 2 ** sketch_bits bits each (15 bits at least), whatever the corpus;
    the crowded counters of the first row are at most anchors / crowd.
    """
    assert 15 <= sketch_bits <= 32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes = Windows([symbols(t or "") for t in part.column(0).to_pylist()], length, gram).selected()
            for row in range(len(_ROWS)):
                cells, n = np.unique(sketch_cells(hashes, row, sketch_bits), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.astype(np.int64) + (row << sketch_bits)),
                     pa.array(n.astype(np.int32))], ["cell", "n"])

    counters = texts.select("text").mapInArrow(count, "cell long, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    place = F.col("cell") + 1  # Spark's bitmap buckets count from one
    position = F.bitmap_bit_position(place)
    bitmaps = counters.filter("n >= 2").groupBy(F.bitmap_bucket_number(place).alias("bucket")) \
        .agg(F.bitmap_construct_agg(position), F.collect_list(F.when(F.col("n") > crowd, F.col("cell")))) \
        .toLocalIterator()
    rows, crowded = [bytearray((1 << sketch_bits) // 8) for _ in _ROWS], []
    for bucket, bits, large in bitmaps:
        row, start = divmod((bucket - 1) * _BITMAP // 8, (1 << sketch_bits) // 8)
        rows[row][start:start + len(bits)] = bits
        crowded += large if row == 0 else []
    return texts.sparkSession.sparkContext.broadcast(Sketch([bytes(row) for row in rows], sorted(crowded)))


@dataclass
class Sketch:
    """Bitmaps of counters of two or more, and the crowded counters of the first row."""

    bitmaps: list[bytes]
    crowded: list[int]

    def rows(self) -> list[np.ndarray]:
        return [np.frombuffer(row, np.uint8) for row in self.bitmaps]

    def is_crowded(self, anchors: np.ndarray) -> np.ndarray:
        if not self.crowded:
            return np.zeros(len(anchors), bool)
        return np.isin(sketch_cells(anchors, 0, len(self.bitmaps[0]).bit_length() + 2), self.crowded)


def documents(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns doc, version and text.

    ``version`` tells apart rows that share an id but not their text; it is zero
    where no id is shared, which spares four bytes in every shuffled row.  Rows
    without an id come after all others.
    """
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("doc")
    text = F.coalesce(F.col(text_column), F.lit(""))
    unique = texts.select(doc).groupBy("doc").count().filter("count > 1").isEmpty()
    return texts.select(doc, (F.lit(0) if unique else F.hash(text)).alias("version"), text.alias("text"))


def with_first_windows(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """``texts`` with the array of window ranges (start, stop) that occur nowhere earlier."""
    ranges = firsts.groupBy("doc", "version").agg(
        F.collect_list(F.col("start").cast("long") * (1 << 32) + F.col("stop")).alias("firsts"))
    return texts.join(ranges, ["doc", "version"], "left").select("doc", "text", "firsts")


def later_windows(windows: Windows, sketch: list[np.ndarray], firsts: list[np.ndarray | None]) -> np.ndarray:
    """Windows that also start earlier: possibly repeated ones without their first occurrences."""
    repeated = windows.possibly_repeated(sketch)
    change = np.zeros(len(repeated) + 1, np.int32)
    for offset, packed in zip(windows.offsets.tolist(), firsts):
        if packed is not None and len(packed):
            np.add.at(change, offset + (packed >> 32), 1)
            np.add.at(change, offset + (packed & 0xFFFFFFFF), -1)
    return repeated & (np.cumsum(change[:-1]) == 0)
