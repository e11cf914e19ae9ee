"""Score texts with an n-gram language model smoothed by deleted interpolation.

The probability of a word mixes maximum-likelihood estimates of rising order:
its share of all words, its share after the word before, and so on, above an
equal share for every word and one unseen word.  How far an estimate is
trusted depends on how often its context occurred: contexts are put in buckets
by frequency, and each bucket has a weight.  The weights are found by
expectation-maximisation on held-out counts, which are those of single
documents with the document's own counts deleted from the totals.

Texts are cut into slices of many tokens, stored as numbers.  A slice sends
the hashes of its distinct n-grams, sorted and packed by hash range, to the
tasks that add up the counts of a range, and gets back one count each.  Counts
of the whole corpus are thus never in one place.  Slices are stored in buckets
and stay where they are; only n-grams and their counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import compress, decompress

from txnrisk.llm.texts import slices
from txnrisk.session import new_work_dir

SLICE_TOKENS = 1 << 18
# N-grams that the task of one hash range adds up.
RANGE_KEYS = 1 << 21
# The documents of every such slice of a task serve as held-out ones.
HELD_OUT_SLICES = 8
# Bits of an n-gram's hash beyond those that number all n-grams: about one in a million shares its hash.
SPARE_BITS = 20
_START, _END = np.uint64(0x5157A27B00000001), np.uint64(0xE4D0F7E800000001)
_BUCKETS = 64
# Estimates are grouped for the search of weights in steps of half a power of two.
_STEPS, _MIDDLE = 2, 60


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, else one more than the power of two below the count."""
    return np.frexp(counts)[1]


def pack(values: np.ndarray) -> bytes:
    """First all lowest bytes, then all second ones and so on, which leaves little of small numbers."""
    return compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


@dataclass
class Grams:
    """The tokens of a slice with a start sign before each document, and its distinct n-grams.

    ``at[k]`` is the place in ``keys`` of the (k + 1)-gram that ends at each token.
    Keys are hashes of ``bits`` bits, of which only single words have the last one set.
    """

    keys: np.ndarray
    at: list[np.ndarray]
    doc: np.ndarray
    real: np.ndarray
    learn: np.ndarray
    bits: int

    @classmethod
    def of(cls, row: dict, order: int, bits: int) -> Grams:
        sizes = np.array(row["sizes"], np.int64)
        known = np.array([_END, *map(xxh64_intdigest, decompress(row["words"]).split())], np.uint64)
        words = known[unpack(row["tokens"], "<u4")]
        starts = np.cumsum(sizes) - sizes
        hashes = np.insert(words, starts, _START)
        real = np.insert(np.ones(len(words), bool), starts, False)
        levels = [hashes]
        with np.errstate(over="ignore"):
            for level in range(1, order):
                before = np.roll(levels[-1], 1)
                both = (before ^ before >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + hashes + np.uint64(level)
                both = (both ^ both >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                levels.append(np.where(real, both ^ both >> np.uint64(32), _START))
        last, single = np.uint64(1), np.concatenate([np.ones(len(real), bool), *[~real] * (order - 1)])
        short = np.concatenate(levels) >> np.uint64(64 - bits)
        keys, at = np.unique(np.where(single, short | last, short & ~last), return_inverse=True)
        return cls(keys, np.split(at, order), np.repeat(np.arange(len(sizes)), sizes + 1), real,
                   np.array(row["learn"], bool), bits)

    def counts(self) -> np.ndarray:
        """Occurrences of each key in the documents learned from."""
        learned = self.learn[self.doc]
        used = [self.at[0][learned], *(at[learned & self.real] for at in self.at[1:])]
        return np.bincount(np.concatenate(used), minlength=len(self.keys))

    def edges(self, ranges: int) -> np.ndarray:
        """Where each hash range begins and the last one ends."""
        bounds = np.array([(i << self.bits) // ranges for i in range(1, ranges)], np.uint64)
        return np.array([0, *np.searchsorted(self.keys, bounds), len(self.keys)])


def _to_slices(texts: DataFrame) -> DataFrame:
    """Texts (id, learn, text) as slices of about SLICE_TOKENS tokens: distinct words, and their numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, learn, sizes, words = TaskContext.get().partitionId() << 32, [], [], [], []

        def give() -> pa.RecordBatch:
            # Number zero is the end of a text.
            place = {word: i for i, word in enumerate(dict.fromkeys([None, *words]))}
            return pa.RecordBatch.from_pydict({
                "slice": pa.array([number]), "ids": pa.array([ids], pa.list_(pa.int64())), "learn": pa.array([learn]),
                "sizes": pa.array([sizes], pa.list_(pa.int32())), "words": [compress(b" ".join(list(place)[1:]))],
                "tokens": [pack(np.fromiter(map(place.__getitem__, words), "<u4", len(words)))]})

        for part in slices(batches, 64):
            for row_id, learned, text in zip(*(c.to_pylist() for c in part.columns)):
                found = (text or "").encode().lower().split()
                ids.append(row_id)
                learn.append(bool(learned))
                sizes.append(len(found) + 1)
                words += found
                words.append(None)
                if len(words) >= SLICE_TOKENS:
                    yield give()
                    number, ids, learn, sizes, words = number + 1, [], [], [], []
        if ids:
            yield give()

    return texts.mapInArrow(run, "slice long, ids array<long>, learn array<boolean>, sizes array<int>, "
                                 "words binary, tokens binary")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for part in slices(batches, 1):
        yield part.to_pylist()[0]


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the greatest needs, compressed."""
    return compress(counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes())


def _wide(counts: bytes, length: int) -> np.ndarray:
    plain = decompress(counts)
    return np.frombuffer(plain, f"<u{len(plain) // length}").astype(np.int64)


def _in_buckets(sliced: DataFrame, path: str) -> DataFrame:
    """``sliced`` stored at ``path`` in buckets, so that a join by slice only moves the other side."""
    spark, name = sliced.sparkSession, path.rsplit("/", 1)[1].replace("-", "_")
    buckets = min(100_000, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sliced.write.option("path", path).bucketBy(buckets, "slice").saveAsTable(name)
    return spark.table(name)


def _count(sliced: DataFrame, order: int, bits: int, ranges: int) -> DataFrame:
    """For each slice and hash range, the count of every n-gram in all texts learned from.

    ``vocabulary`` adds up to the number of distinct words learned.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            grams = Grams.of(row, order, bits)
            counts, edges = grams.counts(), grams.edges(ranges)
            full = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(full), "slice": pa.array([row["slice"]] * len(full), pa.int64()),
                "keys": [pack(np.diff(grams.keys[edges[r]:edges[r + 1]], prepend=np.uint64(0))) for r in full],
                "counts": [_narrow(counts[edges[r]:edges[r + 1]]) for r in full]})

    def add_up(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k, "<u8"), dtype=np.uint64) for k in group["keys"].to_pylist()]
        counts = [_wide(c, len(k)) for c, k in zip(group["counts"].to_pylist(), keys)]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, at, np.concatenate(counts))
        words = np.count_nonzero((distinct & np.uint64(1) == 1) & (totals > 0)
                                 & (distinct != _START >> np.uint64(64 - bits) | np.uint64(1)))
        answers = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"slice": group["slice"], "range": group["range"], "counts": [_narrow(a) for a in answers],
                         "vocabulary": pa.array([words] + [0] * (len(keys) - 1), pa.int64())})

    sent = sliced.mapInArrow(send, "range long, slice long, keys binary, counts binary")
    return sent.groupBy("range").applyInArrow(add_up, "slice long, range long, counts binary, vocabulary long")


@dataclass
class Estimates:
    """Per token: the maximum-likelihood estimate and the context's bucket at each order."""

    likelihoods: list[np.ndarray]
    buckets: list[np.ndarray]

    @classmethod
    def of(cls, grams: Grams, counts: list[np.ndarray], tokens: np.ndarray | int) -> Estimates:
        """``counts`` has the count of the n-gram that ends at each place, for each order."""
        real = np.flatnonzero(grams.real)
        contexts = [np.broadcast_to(tokens, len(real)), *(c[real - 1] for c in counts[:-1])]
        return cls([c[real] / np.maximum(1, before) for c, before in zip(counts, contexts)],
                   [np.ones(len(real), int), *map(context_bucket, contexts[1:])])

    def mixed(self, weights: np.ndarray, least: float) -> np.ndarray:
        chance = np.full(len(self.buckets[0]), least)
        for likelihood, bucket, weight in zip(self.likelihoods, self.buckets, weights):
            chance = (1 - weight[bucket]) * chance + weight[bucket] * likelihood
        return chance


def _held_out(grams: Grams, found: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (bucket, estimate) combinations of documents learned from, without their own counts."""
    own = []
    for at in grams.at:
        _, pair, times = np.unique(grams.doc * len(grams.keys) + at, return_inverse=True, return_counts=True)
        own.append(found[at] - times[pair])
    doc = grams.doc[grams.real]
    size = np.bincount(doc, minlength=len(grams.learn))
    seen = Estimates.of(grams, [np.maximum(0, c) for c in own], np.maximum(1, tokens - size[doc]))
    cells = np.zeros(len(doc), np.int64)
    for likelihood, bucket in zip(seen.likelihoods, seen.buckets):
        with np.errstate(divide="ignore"):
            step = np.rint(_STEPS * np.log2(likelihood * (words + 1)))
        step = np.where(likelihood > 0, np.clip(step + _MIDDLE, 1, 255), 0).astype(np.int64)
        cells = cells << 14 | bucket.astype(np.int64) << 8 | step
    return np.unique(cells[grams.learn[doc]], return_counts=True)


def fit_weights(cells: np.ndarray, times: np.ndarray, order: int, steps: int = 60) -> np.ndarray:
    """Weight of each order and context bucket by expectation-maximisation.

    Each bucket counts one more word that its estimate did not foresee, so that
    no weight reaches one.  Buckets without held-out words take the weight
    between those of their neighbours.
    """
    levels = [cells >> 14 * (order - 1 - k) & 0x3FFF for k in range(order)]
    buckets = [level >> 8 for level in levels]
    gains = [np.where(level & 255, 2.0 ** (((level & 255) - _MIDDLE) / _STEPS), 0) for level in levels]
    weights = np.full((order, _BUCKETS), 0.5)
    for _ in range(steps):
        chances = [np.ones(len(cells))]
        for bucket, gain, weight in zip(buckets, gains, weights):
            chances.append((1 - weight[bucket]) * chances[-1] + weight[bucket] * gain)
        left = times.astype(float)
        for k in reversed(range(order)):
            taken = left * weights[k][buckets[k]] * gains[k] / chances[k + 1]
            reached = np.bincount(buckets[k], left, _BUCKETS)
            weights[k] = np.bincount(buckets[k], taken, _BUCKETS) / (reached + 1)
            left = left - taken
    for weight, bucket in zip(weights, buckets):
        known = np.unique(bucket[bucket > 0])
        weight[:] = np.interp(np.arange(_BUCKETS), known, weight[known]) if len(known) else 0
        weight[0] = 0
    return weights


def score_texts(texts: DataFrame, learn: Column, order: int = 2, id_column: str = "doc_id",
                column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``learn`` is true.

    Tokens are words between ASCII white space, with A-Z as a-z, and an end
    after the last; a null text has the end only.  ``n_known`` counts the
    tokens learned, ``train_tokens`` all tokens learned from, and
    ``base_score`` is the score by word frequency alone.  Rows are scored one
    by one, also where they repeat an id; with nothing to learn from, every
    score is zero.  N-grams are told apart by hashes that lengthen with the
    corpus.
    """
    spark = texts.sparkSession
    sliced = _in_buckets(_to_slices(texts.select(F.col(id_column).cast("long"), learn, F.col(column))),
                         new_work_dir(spark, "text-slices"))
    total = lambda only: F.coalesce(F.sum(F.aggregate(only, F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))
    learned = F.zip_with("sizes", "learn", lambda size, used: F.when(used, size).otherwise(0))
    every, tokens = sliced.agg(total(F.col("sizes")), total(learned)).first()
    ranges = 1 + every * order // RANGE_KEYS
    bits = min(64, SPARE_BITS + (every * order).bit_length())

    stored = new_work_dir(spark, "gram-counts")
    _count(sliced, order, bits, ranges).write.parquet(stored)
    counted = spark.read.parquet(stored)
    words = counted.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]
    answers = counted.groupBy("slice").agg(F.collect_list(F.struct("range", "counts")).alias("answers"))

    def with_counts(row: dict) -> tuple[Grams, np.ndarray]:
        grams = Grams.of(row, order, bits)
        edges, found = grams.edges(ranges), np.zeros(len(grams.keys), np.int64)
        for answer in row["answers"]:
            a, b = edges[answer["range"]:answer["range"] + 2]
            found[a:b] = _wide(answer["counts"], b - a)
        return grams, found

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _held_out(*with_counts(row), tokens, words))), ["cell", "n"])

    chosen = F.pmod(F.col("slice"), F.lit(HELD_OUT_SLICES)) == 0
    cells = sliced.filter(chosen).join(answers.filter(chosen), "slice").mapInArrow(held_out, "cell long, n long") \
        .groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = fit_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            grams, found = with_counts(row)
            doc, count = grams.doc[grams.real], found[grams.at[0]][grams.real]
            chance = Estimates.of(grams, [found[at] for at in grams.at], tokens).mixed(weights, 1 / (words + 1))
            add = lambda values: np.bincount(doc, values, len(row["ids"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["sizes"], pa.int64()),
                 pa.array(add(count > 0).astype(np.int64)), pa.array([tokens] * len(row["ids"]), pa.int64()),
                 pa.array(add(np.log10((count + 0.5) / (tokens + 0.5 * (words + 1))))), pa.array(add(np.log10(chance)))],
                [id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return sliced.join(answers, "slice").mapInArrow(
        score, f"{id_column} long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
