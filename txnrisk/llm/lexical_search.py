"""Rank documents for benchmark items by scanning the texts, without a document index.

The terms of all items form one Aho-Corasick automaton.  Each term stands
between two separators, so that the automaton only stops at whole words and
gives the term frequencies of a text in one pass.  Every term leads on to the
items that hold it, where the scores of a document add up.

Scores use whole numbers but for the weight of a term, so they are the same on
every machine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.texts import map_rows, slices
from txnrisk.session import new_work_dir

# UTF-8 bytes of a text with only A-Z in lower case, and a space for every other ASCII sign.
_FOLD = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
# Text of the items whose automaton is broadcast at once; more items take further passes.
ITEM_BYTES = 16 << 20
# Scores held at once while a task adds them up.
_SCORES = 1 << 21
_NO_ID = (1 << 63) - 1


def folded(text: str | None) -> bytes:
    return (text or "").encode().translate(_FOLD)


@dataclass
class Items:
    """A block of items: their distinct terms, and for each term the items that hold it."""

    ids: list[int | None]
    terms: list[bytes]
    holders: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int | None, list[str]]]) -> Items:
        words = [sorted({w for text in texts for w in folded(text).split()}) for _, texts in rows]
        place = {w: i for i, w in enumerate(sorted({w for own in words for w in own}))}
        pairs = sorted((place[w], i) for i, own in enumerate(words) for w in own)
        terms = np.array([t for t, _ in pairs], np.int64)
        return cls([i for i, _ in rows], list(place), np.array([i for _, i in pairs], np.int64),
                   np.searchsorted(terms, np.arange(len(place) + 1)))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found


def _item_blocks(items: DataFrame, item_column: str, column: str) -> Iterator[Items]:
    """Items in blocks of about ITEM_BYTES of text; at least one, which may be empty."""
    rows = items.select(F.col(item_column).cast("long").alias("id"), F.coalesce(column, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    for block in range(blocks):
        mine = rows.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        yield Items.of(sorted(map(tuple, mine.groupBy("id").agg(F.collect_set("text")).collect()),
                              key=lambda row: (row[0] is None, row[0] or 0)))


def _count_terms(texts: DataFrame, block, id_column: str, column: str) -> DataFrame:
    """Per text: all its terms, and the item terms in it with their frequencies."""
    def make():
        automaton = block.value.automaton()

        def apply(ids, values):
            sizes, terms, counts = [], [], []
            for value in values:
                text = folded(value)
                sizes.append(len(text.split()))
                found = Counter(map(itemgetter(1), automaton.iter(f" {text.decode('latin-1')} "))) \
                    if len(automaton) else {}
                terms.append(list(found))
                counts.append(list(found.values()))
            return ids, sizes, terms, counts
        return apply

    return map_rows(texts.select(F.col(id_column).cast("long"), F.col(column)), make,
                    "doc long, n long, terms array<int>, tf array<long>", rows=128)


class _Best:
    """The k best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.held = np.empty((3, 0), np.int64)

    def add(self, items: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        able = scores >= self.least[items]
        self.held = np.hstack([self.held, np.stack([items[able], scores[able], docs[able]])])
        if self.held.shape[1] > 4 * self.k * len(self.least) + 1024:
            self.settle()

    def settle(self) -> np.ndarray:
        items, scores, docs = self.held
        order = np.lexsort((docs, -scores, items))
        first = np.searchsorted(items[order], np.arange(len(self.least)))
        place = np.arange(len(order)) - first[items[order]]
        self.held = self.held[:, order[place < self.k]]
        last = order[place == self.k - 1]
        self.least[items[last]] = scores[last]
        return self.held


def _rank(counted: DataFrame, block, weights, total: int, words: int, k: int) -> DataFrame:
    """The k best documents of each item within each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = block.value, weights.value
        best = _Best(len(items.ids), k)
        rows = max(1, min(512, _SCORES // max(1, len(items.ids))))
        for part in slices(batches, rows):
            doc, n, terms, tf = part.columns
            docs = doc.fill_null(_NO_ID).to_numpy()
            length = np.array([10 + 90 * size * total // words for size in n.to_pylist()], np.int64)
            owner = np.repeat(np.arange(len(docs)), terms.value_lengths().to_numpy())
            term, times = terms.flatten().to_numpy(), tf.flatten().to_numpy()
            gain = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[owner]))
            # Each term found in a document counts for every item that holds it.
            spread = items.starts[term + 1] - items.starts[term]
            edges = np.searchsorted(np.cumsum(spread), np.arange(_SCORES, spread.sum() + _SCORES, _SCORES))
            scores = np.zeros(len(docs) * len(items.ids), np.int64)
            for a, b in zip([0, *edges[:-1]], [*edges[:-1], len(term)]):
                size = spread[a:b]
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                holder = items.holders[np.repeat(items.starts[term[a:b]], size) + within]
                np.add.at(scores, np.repeat(owner[a:b], size) * len(items.ids) + holder, np.repeat(gain[a:b], size))
            hit = np.flatnonzero(scores)
            best.add(hit % len(items.ids), scores[hit], docs[hit // len(items.ids)])
        found, scores, docs = best.settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array([items.ids[i] for i in found], pa.int64()), pa.array(docs, mask=docs == _NO_ID),
             pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.filter(F.size("terms") > 0).mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(texts: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of the k best documents of each item with a score above zero.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A-Z count as a-z.  A term's weight falls with the number of
    documents that hold it, and its gain levels off as it is repeated, the
    later the longer the document.  Equal scores rank by id, rows without an
    id last.  Every row of ``texts`` is a document of its own, also where it
    repeats another.  Rows of ``items`` that share an id are one item with all
    their terms.  Null and empty texts hold no term and are never returned.

    Only the terms of a block of items are broadcast.  Term counts are stored
    in the checkpoint folder, so that the texts are read once for each block.
    """
    spark = texts.sparkSession
    context, results = spark.sparkContext, None
    for found in _item_blocks(items, item_column, item_text_column):
        block, stored = context.broadcast(found), new_work_dir(spark, "term-counts")
        _count_terms(texts, block, id_column, column).write.parquet(stored)
        counted = spark.read.parquet(stored)
        total, words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        seen = np.zeros(len(found.terms), np.int64)
        for term, documents in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            seen[term] = documents
        weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in seen.tolist()], np.int64)
        part = _rank(counted, block, context.broadcast(weight), total, words, k)
        results = part if results is None else results.union(part)
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return results.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")
