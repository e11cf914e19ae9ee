"""Exact top-k inner-product search by reading sorted lists only.

Every dimension is a list of the candidates, sorted by the size of their value.
A query reads all lists from the top, each as far as its entries can add or
take away a given amount, and then lowers that amount step by step.  What has
been read gives each candidate a lower and an upper bound of its score.
Reading stops when so few candidates can still be among the best that their
scores are resolved directly.  The result is exact: a candidate is dropped only
when its upper bound is below the k-th highest lower bound, or below the k-th
best score that earlier blocks gave.

Candidates and queries lie in blocks of bounded size and meet in a grid, so
that neither side is ever read whole by one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.texts import slices
from txnrisk.session import new_work_dir

CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 256
# Candidate blocks that a cell of the grid holds on average; bounds carry over from one to the next.
CELL_BLOCKS = 4
# Candidates a query may have left for their scores to be resolved directly.
RESOLVE = 64


class SortedLists:
    """A block of candidates as one list per dimension, largest values (of either sign) first.

    Candidates and queries hold integers as float64, whose products and sums
    are exact below 2**53.
    """

    def __init__(self, candidates: np.ndarray):
        order = np.argsort(-np.abs(candidates), axis=0, kind="stable")
        self.count = len(candidates)
        self.places = np.ascontiguousarray(order.T)
        self.values = np.ascontiguousarray(np.take_along_axis(candidates, order, axis=0).T)
        self.falling = -np.abs(self.values)
        self.entries_read = 0

    def contenders(self, query: np.ndarray, k: int, own: int = -1, floor: float = -np.inf) -> np.ndarray:
        """Places of all candidates that may be among the query's k best and score ``floor`` or more.

        ``own`` is the query's place among the candidates, or -1.
        """
        n = self.count
        lists = np.flatnonzero(query)
        if n <= RESOLVE + k or not len(lists):
            return np.delete(np.arange(n), own) if own >= 0 else np.arange(n)
        weights, strength = query[lists], np.abs(query[lists])
        score, unread, depths = np.zeros(n), np.full(n, len(lists)), [0] * len(lists)
        # Entries that can change a score by ``level`` or more are read; the first step takes the top of the lists.
        level = 1 + (-self.falling[lists, 0] * strength).max() // 32
        while True:
            smallest = np.ceil(level / strength)
            new = [int(self.falling[j].searchsorted(-x, "right")) for j, x in zip(lists, smallest)]
            steps = [(j, w, a, b) for j, w, a, b in zip(lists, weights, depths, new) if a < b]
            depths = new
            if steps:
                places = np.concatenate([self.places[j, a:b] for j, _, a, b in steps])
                score += np.bincount(places, np.concatenate([self.values[j, a:b] * w for j, w, a, b in steps]), n)
                unread -= np.bincount(places, minlength=n)
                self.entries_read += len(places)
            # Changes are integers, so an unread entry makes one of at most level - 1.
            slack = unread * (level - 1)
            lower, upper = score - slack, score + slack
            if own >= 0:
                lower[own] = upper[own] = -np.inf
            left = np.flatnonzero(upper >= max(floor, np.partition(lower, n - k)[n - k]))
            if len(left) <= RESOLVE + k or level == 1:
                return left
            level = max(1, level * 2 // 3)


def _blocks(vectors: DataFrame, scale: float, every: int) -> DataFrame:
    """Vectors as integer matrices of at most CANDIDATE_BLOCK rows of one width, with their number of queries."""
    def run(batches):
        held: dict[int, list[tuple[int, np.ndarray]]] = {}
        number = TaskContext.get().partitionId() << 32

        def give(width: int):
            nonlocal number
            ids, rows = zip(*held.pop(width))
            number += 1
            return pa.RecordBatch.from_pydict({
                "block": [number], "width": pa.array([width], pa.int32()), "asking": [sum(i % every == 0 for i in ids)],
                "ids": [np.array(ids, "<i8").tobytes()],
                "matrix": [np.concatenate(rows).astype("<f8").tobytes() if width else b""]})

        for part in slices(batches):
            for vec_id, values in zip(*(c.to_pylist() for c in part.columns)):
                row = np.floor(scale * np.array(values, np.float64))
                held.setdefault(len(row), []).append((vec_id, row))
                if len(held[len(row)]) == CANDIDATE_BLOCK:
                    yield give(len(row))
        for width in list(held):
            yield give(width)

    return vectors.mapInArrow(run, "block long, width int, asking long, ids binary, matrix binary")


def _queries(blocks: DataFrame, every: int) -> DataFrame:
    """One row per query: its place (block, position), id and vector."""
    def run(batches):
        for part in slices(batches, 1):
            block, width, _, ids, matrix = (c[0].as_py() for c in part.columns)
            ids = np.frombuffer(ids, "<i8")
            rows = np.frombuffer(matrix, "<f8").reshape(len(ids), width)
            at = np.flatnonzero(ids % every == 0)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block] * len(at), pa.int64()), "position": pa.array(at, pa.int32()),
                "width": pa.array([width] * len(at), pa.int32()), "query_id": pa.array(ids[at]),
                "vector": pa.array([rows[i].tobytes() for i in at], pa.binary())})

    return blocks.mapInArrow(run, "block long, position int, width int, query_id long, vector binary")


def top_k(vectors: DataFrame, every: int, k: int, scale: float = 256.0, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The k best inner products of each query with all other rows, ties to the smaller id.

    Components are ``floor(scale * x)``.  Queries are the rows whose id is
    divisible by ``every``.  A row with a null id, or whose vector is null or
    holds a null or non-finite component, takes no part.  Vectors of different
    lengths are not compared.  Every row counts on its own: a repeated row is a
    candidate for its twin, and a repeated query id gives results for each row.
    """
    spark = vectors.sparkSession
    x = F.col(vector_column).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = vectors.filter(F.col(id_column).isNotNull() & x.isNotNull() & sound) \
        .select(F.col(id_column).cast("long"), x)
    stored = new_work_dir(spark, "vector-blocks")
    _blocks(rows, scale, every).write.parquet(stored)
    blocks = spark.read.parquet(stored)

    # The grid: queries in parts, candidate blocks in slabs, and a cell for every part and slab.
    asking, count = blocks.agg(F.coalesce(F.sum("asking"), F.lit(0)), F.count("block")).first()
    parts, slabs = 1 + asking // QUERY_BLOCK, 1 + count // CELL_BLOCKS
    number = lambda n, *place: F.pmod(F.xxhash64(*place), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["part", "slab", "width"]
    queries = _queries(blocks, every).withColumn("part", number(parts, "block", "position")) \
        .groupBy("part", "width").agg(F.collect_list(F.struct("block", "position", "query_id", "vector")).alias("queries")) \
        .withColumn("slab", all_of(slabs)).repartition(parts * slabs, *cell)
    pairs = blocks.withColumn("slab", number(slabs, "block")).withColumn("part", all_of(parts)) \
        .repartition(parts * slabs, *cell).join(queries, cell) \
        .select(*cell, "block", "ids", "matrix", "queries")

    def search(batches):
        bests: dict[tuple, np.ndarray] = {}  # the k best scores so far of each query in a cell
        for one in slices(batches, 1):
            *place, block, ids, matrix, asked = (c[0].as_py() for c in one.columns)
            ids = np.frombuffer(ids, "<i8")
            rows = np.frombuffer(matrix, "<f8").reshape(len(ids), place[-1])
            best = bests.setdefault(tuple(place), np.full((len(asked), k), -np.inf))
            lists, out = SortedLists(rows), []
            for held, query in zip(best, asked):
                vector = np.frombuffer(query["vector"], "<f8")
                own = query["position"] if query["block"] == block else -1
                left = lists.contenders(vector, k, own, held.min())
                scores = rows[left] @ vector
                first = np.lexsort((ids[left], -scores))[:k]
                held[:] = np.sort(np.concatenate([held, scores[first]]))[-k:]
                out += [(query["block"], query["position"], query["query_id"], int(ids[left[i]]), int(scores[i]))
                        for i in first]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    schema = "block long, position int, query_id long, vec_id long, score long"
    names = ["block", "position", "query_id", "vec_id", "score"]
    best = pairs.mapInArrow(search, schema.replace("position int", "position long"))
    place = Window.partitionBy("block", "position").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
