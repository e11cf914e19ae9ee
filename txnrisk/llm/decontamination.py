"""Find benchmark items inside training texts.

The items are indexed as documents of a BM25 inverted index.  Every passage of
every text is a query that asks for all items above a threshold, which is a
share of the score an item gets for its own words.  Items lie in blocks; the
largest impact of a word within a block bounds what a passage can score there,
so that nearly all (passage, block) pairs are ruled out by a running sum.  In
the blocks left, WAND moves through the posting lists from pivot to pivot.
Items found are verified: both the question and the answer must be there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txnrisk.llm.texts import map_rows, text_column

WORDS = re.compile(r"\w+")
K1, B = 1.2, 0.75
# Share of an item's own score that a passage must reach to be looked at.
SCORE_SHARE = 0.6
SHINGLE_WORDS, OVERLAP = 5, 0.8
BLOCKS = 32
# Items of one index; more items take further passes over the texts.
INDEX_ITEMS = 20_000
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item stored as one text: the last sentence is the answer."""
    parts = [p for p in _SENTENCE_END.split(text) if WORDS.search(p)]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    width = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


@dataclass
class Statistics:
    """Number of items with words, items of each word, and mean and greatest number of words."""

    count: int
    seen: Counter
    mean: float
    longest: int


def statistics(items: Iterable[tuple[int, str, str]]) -> Statistics:
    seen, sizes = Counter(), Counter()
    for _, question, answer in items:
        if words := WORDS.findall(f"{question} {answer}".lower()):
            seen.update(set(words))
            sizes[len(words)] += 1
    count = sizes.total()
    return Statistics(count, seen, sum(n * k for n, k in sizes.items()) / max(1, count), max(sizes, default=1))


class ItemIndex:
    """Posting lists with block maxima; impacts are scaled so that 1.0 is each item's threshold.

    An index of some of the items takes the statistics of all, so that results
    don't depend on which items share an index.
    """

    def __init__(self, items: list[tuple[int, str, str]], every: Statistics | None = None):
        every = every or statistics(items)
        words = [WORDS.findall(f"{q} {a}".lower()) for _, q, a in items]
        kept = [i for i, w in enumerate(words) if w]
        self.ids = [items[i][0] for i in kept]
        self.parts = [[shingles(WORDS.findall(part.lower())) for part in items[i][1:]] for i in kept]
        words = [words[i] for i in kept]
        count, seen, mean, self.longest = every.count, every.seen, every.mean, every.longest
        self.block_size = max(1, -(-len(kept) // BLOCKS))
        # By block and word: items and impacts, in the order of the items.
        self.postings: list[dict[str, list[tuple[int, float]]]] = [defaultdict(list) for _ in range(BLOCKS)]
        for i, item in enumerate(words):
            impact = {w: np.log1p((count - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (K1 + 1)
                      / (n + K1 * (1 - B + B * len(item) / mean)) for w, n in Counter(item).items()}
            threshold = SCORE_SHARE * sum(impact.values())
            for w, value in impact.items():
                self.postings[i // self.block_size][w].append((i, value / threshold))
        self.vocabulary = [frozenset(block) for block in self.postings]
        self.place = {w: n for n, w in enumerate(sorted(set().union(*words)))}
        self.block_max = np.zeros((len(self.place) + 1, BLOCKS), np.float32)
        for block, lists in enumerate(self.postings):
            for w, found in lists.items():
                self.block_max[self.place[w], block] = max(value for _, value in found)

    def above_threshold(self, words: set[str], block: int) -> list[tuple[int, float]]:
        """WAND within one block: all items whose score for the distinct words reaches 1."""
        found = self.postings[block]
        lists = [[0, found[w], max(value for _, value in found[w])] for w in words & self.vocabulary[block]]
        out = []
        while True:
            lists = [x for x in lists if x[0] < len(x[1])]
            lists.sort(key=lambda x: x[1][x[0]][0])
            bound, pivot = 0.0, None
            for at, found, most in lists:
                bound += most
                if bound >= 1 - 1e-6:
                    pivot = found[at][0]
                    break
            if pivot is None:
                return out
            score = 0.0
            for x in lists:
                while x[0] < len(x[1]) and x[1][x[0]][0] < pivot:
                    x[0] += 1
                if x[0] < len(x[1]) and x[1][x[0]][0] == pivot:
                    score += x[1][x[0]][1]
                    x[0] += 1
            if score >= 1 - 1e-6:
                out.append((pivot, score))

    def search(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Verified items of a text: score, question overlap and answer overlap."""
        words = WORDS.findall(text.lower())
        if not words or not self.place:
            return {}
        get, none = self.place.get, len(self.place)
        hits = np.array([get(w, none) for w in words])
        known = np.flatnonzero(hits < none)
        sums = np.vstack([np.zeros(BLOCKS), np.cumsum(self.block_max[hits[known]], axis=0, dtype=np.float64)])
        # Passages overlap by half, so that every item fits whole into one of them.
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        edges = np.searchsorted(known, np.stack([starts, starts + 2 * self.longest]))
        found: dict[int, tuple[float, float, float]] = {}
        for passage in np.flatnonzero((sums[edges[1]] - sums[edges[0]] >= 1 - 1e-3).any(axis=1)).tolist():
            # The running sum counts repeated words each time; now each counts once.
            distinct = np.unique(hits[known[edges[0][passage]:edges[1][passage]]])
            blocks = np.flatnonzero(self.block_max[distinct].sum(axis=0) >= 1 - 1e-3).tolist()
            inside = words[starts[passage]:starts[passage] + 2 * self.longest]
            for item, score in (x for block in blocks for x in self.above_threshold(set(inside), block)):
                shares = []
                for part in self.parts[item]:
                    width = len(next(iter(part), ()))
                    there = {tuple(inside[i:i + width]) for i in range(len(inside) - width + 1)}
                    shares.append(len(part & there) / len(part) if part else 1.0)
                if min(shares) >= OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score * SCORE_SHARE, *shares))
        return found


def find_leaks(texts: DataFrame, items: DataFrame, id_column: str = "doc_id", column: str = "text",
               item_column: str = "item_id", question_column: str = "question",
               answer_column: str = "answer") -> DataFrame:
    """(text id, item id) of every benchmark item found in a text, with score and overlaps.

    ``score`` is the BM25 score as a share of the item's score for its own
    words; the overlaps are the shares of the item's five-word shingles (or
    whole parts, where shorter) in the passage, and must reach 0.8.  Items
    without words match nothing, and null texts hold nothing.  An item without
    an answer is judged by its question alone.  Repeated rows give repeated results.
    """
    rows = texts.select(F.col(id_column).cast("long"), F.col(column))
    schema = f"{id_column} long, {item_column} long, score double, question_overlap double, answer_overlap double"
    results = None
    for index in _indexes(items.select(item_column, question_column, answer_column)):
        def make(index=index):
            def apply(ids, values):
                found = [(doc, index.value.ids[item], *measures) for doc, text in zip(ids, values)
                         for item, measures in index.value.search(text or "").items()]
                return list(zip(*found)) or [[]] * 5
            return apply
        more = map_rows(rows, make, schema)
        results = more if results is None else results.union(more)
    return results


def _indexes(items: DataFrame) -> Iterator[Broadcast[ItemIndex]]:
    """Broadcast indexes of at most INDEX_ITEMS items each; at least one, which may be empty."""
    every = statistics(map(_clean, items.toLocalIterator()))
    context, rows, first = items.sparkSession.sparkContext, items.toLocalIterator(), True
    while (part := list(islice(rows, INDEX_ITEMS))) or first:
        first = False
        yield context.broadcast(ItemIndex([_clean(item) for item in part], every))


def _clean(item: Row) -> tuple[int, str, str]:
    return item[0], item[1] or "", item[2] or ""


def items_from_texts(items: DataFrame, item_column: str = "item_id", column: str = "text") -> DataFrame:
    """Items stored as one text each, with question and answer apart."""
    def make():
        return lambda ids, values: (ids, *zip(*(split_item(v or "") for v in values)))
    return map_rows(items.select(F.col(item_column).cast("long"), F.col(column)), make,
                    f"{item_column} long, question string, answer string")


def drop_leaking(texts: DataFrame, items: DataFrame, column: str = "text") -> DataFrame:
    """``texts`` without the rows whose text holds a benchmark item."""
    for index in _indexes(items.select("item_id", "question", "answer")):
        def make(index=index):
            return lambda text: bool(text) and bool(index.value.search(text))
        texts = texts.filter(~text_column(F.col(column), make, "boolean"))
    return texts
