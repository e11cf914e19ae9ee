"""Mine hard negatives: rows of another label that score nearly as high as an anchor's own.

Anchors that point the same way form a group.  For a group, the candidates are
sorted once by an upper bound of their score with any of its members: their
length times the cosine of the smallest angle that a member can have to them.
Every member walks down this shared list and stops as soon as the bound proves
that no candidate further down can still be among its results.

Candidates lie in blocks of bounded size, each with its own list.  Groups and
blocks meet in a grid, so that neither side is ever held whole by one task.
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
GROUP_SIZE = 256
# Anchors that the directions of the groups are learned from.
SAMPLE_ANCHORS = 4096
# Candidates read from a shared list between two looks at the bound.
STEP = 256
# Cells of the grid that one task works through.
CELLS_A_TASK = 4
_PLACE = "block long, position long"


def unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def directions(rows: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """Unit vectors that the rows gather around (k-means by angle)."""
    rows = unit(rows)
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(steps):
        sums = np.zeros_like(centres)
        np.add.at(sums, (rows @ centres.T).argmax(axis=1), rows)
        centres = np.where(np.any(sums != 0, axis=1, keepdims=True), unit(sums), centres)
    return centres


class SharedList:
    """Candidates in the order of their upper bound for all members of an anchor group."""

    def __init__(self, candidates: np.ndarray, anchors: np.ndarray):
        centre = unit(unit(anchors).sum(axis=0, keepdims=True))[0]
        spread = np.arccos(np.clip(unit(anchors) @ centre, -1, 1)).max()
        away = np.arccos(np.clip(unit(candidates) @ centre, -1, 1))
        bound = np.linalg.norm(candidates, axis=1) * np.cos(np.maximum(0, away - spread))
        self.order = np.argsort(-bound, kind="stable")
        # Bounds are for anchors of length one; the margin covers rounding.
        self.bound = np.append(bound[self.order], -np.inf)
        self.margin = 1e-6 * (1 + np.linalg.norm(candidates, axis=1).max(initial=0))

    def walk(self, candidates: np.ndarray, anchors: np.ndarray, take, settled) -> int:
        """Give scores to ``take`` step by step until each anchor is ``settled``; returns the scores made.

        ``take(members, places, scores)`` gets the scores of a step.
        ``settled(member, highest)`` says whether scores of at most ``highest``
        can no longer change the member's result.
        """
        lengths, made = np.linalg.norm(anchors, axis=1), 0
        active = np.arange(len(anchors))
        for start in range(0, len(self.order), STEP):
            places = self.order[start:start + STEP]
            take(active, places, candidates[places] @ anchors[active].T)
            made += len(active) * len(places)
            highest = (self.bound[min(start + STEP, len(self.order))] + self.margin) * lengths[active]
            active = active[[not settled(m, h) for m, h in zip(active.tolist(), highest.tolist())]]
            if not len(active):
                break
        return made


def first_of(held: tuple[np.ndarray, np.ndarray], scores: np.ndarray, places: np.ndarray, ids: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, places), ties to the smaller id, of those held and new ones."""
    scores, places = np.concatenate([held[0], scores]), np.concatenate([held[1], places])
    if len(scores) > k:
        order = np.lexsort((places, ids[places], -scores))[:k]
        scores, places = scores[order], places[order]
    return scores, places


_NONE = (np.empty(0), np.empty(0, np.int64))


def best_of_label(candidates: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
                  own: np.ndarray, anchor_labels: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each anchor, its k best candidates of the same label; ``own`` is its own place or -1."""
    best = [_NONE] * len(anchors)

    def take(members, places, scores):
        fits = (labels[places][:, None] == anchor_labels[members]) & (places[:, None] != own[members])
        for column, member in enumerate(members.tolist()):
            at = np.flatnonzero(fits[:, column])
            best[member] = first_of(best[member], scores[at, column], places[at], ids, k)

    SharedList(candidates, anchors).walk(
        candidates, anchors, take, lambda m, highest: len(best[m][0]) == k and best[m][0].min() > highest)
    return best


def best_in_band(candidates: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
                 anchor_labels: np.ndarray, positives: list[list[int]], band: tuple[int, int],
                 k: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each anchor and positive score, the k best candidates of other labels within the band."""
    best = [[_NONE] * len(scores) for scores in positives]

    def take(members, places, scores):
        others = labels[places][:, None] != anchor_labels[members]
        for column, member in enumerate(members.tolist()):
            score = scores[:, column]
            for i, positive in enumerate(positives[member]):
                at = np.flatnonzero(others[:, column] & (100 * score >= band[0] * positive)
                                    & (100 * score <= band[1] * positive))
                best[member][i] = first_of(best[member][i], score[at], places[at], ids, k)

    def settled(member, highest):
        return all(100 * highest < band[0] * positive or len(held[0]) == k and held[0].min() > highest
                   for positive, held in zip(positives[member], best[member]))

    SharedList(candidates, anchors).walk(candidates, anchors, take, settled)
    return best


def _blocks(rows: DataFrame, scale: float) -> DataFrame:
    """Rows (id, label, vector) as integer matrices of at most CANDIDATE_BLOCK rows of one width."""
    def run(batches):
        held: dict[int, list] = {}
        number = TaskContext.get().partitionId() << 32

        def give(width: int):
            nonlocal number
            ids, labels, vectors = zip(*held.pop(width))
            number += 1
            return pa.RecordBatch.from_pydict({
                "block": pa.array([number]), "width": pa.array([width], pa.int32()), "ids": pa.array([list(ids)]),
                "labels": pa.array([list(labels)]), "matrix": [np.concatenate(vectors).astype("<f8").tobytes()]})

        for part in slices(batches):
            for row_id, label, values in zip(*(c.to_pylist() for c in part.columns)):
                vector = np.floor(scale * np.array(values, np.float64))
                held.setdefault(len(vector), []).append((row_id, label, vector))
                if len(held[len(vector)]) == CANDIDATE_BLOCK:
                    yield give(len(vector))
        for width in list(held):
            yield give(width)

    return rows.mapInArrow(run, "block long, width int, ids array<long>, labels array<long>, matrix binary")


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = np.array(row["ids"], np.int64), np.array(row["labels"], np.int64)
    return ids, labels, np.frombuffer(row["matrix"], "<f8").reshape(len(ids), row["width"])


def _anchors(blocks: DataFrame, every: int) -> DataFrame:
    """One row per anchor with its place (block, position)."""
    def run(batches):
        for part in slices(batches, 1):
            row = part.to_pylist()[0]
            ids, labels, matrix = _unpack(row)
            at = np.flatnonzero(ids % every == 0)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]] * len(at), pa.int64()), "position": pa.array(at),
                "width": pa.array([row["width"]] * len(at), pa.int32()), "anchor_id": pa.array(ids[at]),
                "label": pa.array(labels[at]), "vector": pa.array([matrix[i].tobytes() for i in at], pa.binary())})

    return blocks.mapInArrow(run, f"{_PLACE}, width int, anchor_id long, label long, vector binary")


def _with_direction(anchors: DataFrame) -> DataFrame:
    """Adds the number of the direction an anchor is closest to, per width of vectors."""
    count = anchors.count()
    sample = anchors.select("width", "vector").orderBy(F.xxhash64("block", "position")).limit(SAMPLE_ANCHORS).collect()
    centres = {}
    for width in {r["width"] for r in sample}:
        rows = np.array([np.frombuffer(r["vector"], "<f8") for r in sample if r["width"] == width])
        centres[width] = directions(rows, min(64, 1 + count // GROUP_SIZE))
    shared = anchors.sparkSession.sparkContext.broadcast(centres)

    def run(batches):
        for part in slices(batches):
            near = [int((shared.value[w] @ np.frombuffer(v, "<f8")).argmax()) if w in shared.value else 0
                    for w, v in zip(part["width"].to_pylist(), part["vector"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(near, pa.int32())], [*part.schema.names, "direction"])

    return anchors.mapInArrow(run, f"{_PLACE}, width int, anchor_id long, label long, vector binary, direction int")


def _on_grid(blocks: DataFrame, anchors: DataFrame, members, search, schema: str) -> DataFrame:
    """Run ``search`` on every pair of an anchor group and a candidate block of the same width.

    Directions with many anchors are split into groups of about GROUP_SIZE.
    Each cell of the grid is a key of its own, so that the work spreads evenly.
    """
    sizes = anchors.groupBy("width", "direction").count()
    groups = anchors.join(F.broadcast(sizes), ["width", "direction"]) \
        .withColumn("part", F.pmod(F.xxhash64("block", "position"), F.ceil(F.col("count") / GROUP_SIZE))) \
        .groupBy("width", "direction", "part").agg(F.collect_list(F.struct(*members)).alias("members"))
    groups = groups.withColumn("group", F.struct("direction", "part"))
    stored = new_work_dir(blocks.sparkSession, "anchor-groups")
    groups.select("width", "group", "members").write.parquet(stored)
    groups = blocks.sparkSession.read.parquet(stored)
    cells = groups.select("width", "group").join(blocks.select("width", "block"), "width")
    tasks = max(1, cells.count() // CELLS_A_TASK)
    pairs = cells.repartition(tasks, "group", "block").join(groups, ["width", "group"]).join(blocks, ["width", "block"]) \
        .select("block", "width", "ids", "labels", "matrix", "members").repartition(tasks)

    def run(batches):
        for part in slices(batches, 1):
            row = part.to_pylist()[0]
            anchors = np.frombuffer(b"".join(m["vector"] for m in row["members"]), "<f8") \
                .reshape(len(row["members"]), row["width"])
            found = list(search(row["block"], *_unpack(row), row["members"], anchors))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 [column.split()[0] for column in schema.split(", ")])

    return pairs.mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, every: int, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90), scale: float = 256.0, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Hard negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id, scores).

    Anchors are the rows whose id is divisible by ``every``.  Their positives
    are the other rows of the same label with the highest inner product; the
    negatives are the best rows of other labels whose score is within ``band``
    per cent of the positive's.  Ties go to the smaller id.  Components are
    ``floor(scale * x)``, whose scores are exact up to 2**53.

    Rows without an id, label or vector, or with a null or non-finite
    component, take no part.  Only vectors of one length are compared.  Every
    row counts on its own, also where it repeats another.
    """
    spark = vectors.sparkSession
    x = F.col(vector_column).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_column).cast("long"), F.col(label_column).cast("long"), x) \
        .filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & x.isNotNull() & sound)
    stored = new_work_dir(spark, "vector-blocks")
    _blocks(rows, scale).write.parquet(stored)
    blocks = spark.read.parquet(stored)
    stored = new_work_dir(spark, "anchors")
    _with_direction(_anchors(blocks, every)).write.parquet(stored)
    anchors = spark.read.parquet(stored)

    def find_positives(block, ids, labels, candidates, members, wanted):
        own = np.array([m["position"] if m["block"] == block else -1 for m in members])
        same = np.array([m["label"] for m in members])
        for m, best in zip(members, best_of_label(candidates, ids, labels, wanted, own, same, positives)):
            for score, place in zip(*best):
                yield m["block"], m["position"], int(ids[place]), block, int(place), int(score)

    found = _on_grid(blocks, anchors, ["block", "position", "label", "vector"], find_positives,
                     f"{_PLACE}, positive_id long, at_block long, at_position long, positive_score long")
    best = Window.partitionBy("block", "position").orderBy(F.desc("positive_score"), "positive_id", "at_block", "at_position")
    chosen = found.withColumn("number", F.row_number().over(best)).filter(F.col("number") <= positives)
    stored = new_work_dir(spark, "positives")
    chosen.groupBy("block", "position").agg(F.sort_array(F.collect_list(
        F.struct("number", "positive_id", "positive_score"))).alias("positives")).write.parquet(stored)
    with_positives = anchors.join(spark.read.parquet(stored), ["block", "position"])

    def find_negatives(block, ids, labels, candidates, members, wanted):
        own = np.array([m["label"] for m in members])
        scores = [[p["positive_score"] for p in m["positives"]] for m in members]
        for m, bests in zip(members, best_in_band(candidates, ids, labels, wanted, own, scores, band, negatives)):
            for p, best in zip(m["positives"], bests):
                for score, place in zip(*best):
                    yield (m["block"], m["position"], p["number"], m["anchor_id"], p["positive_id"], int(ids[place]),
                           p["positive_score"], int(score), block, int(place))

    found = _on_grid(blocks, with_positives, ["block", "position", "anchor_id", "label", "vector", "positives"],
                     find_negatives, f"{_PLACE}, number long, anchor_id long, positive_id long, negative_id long, "
                                     "positive_score long, negative_score long, at_block long, at_position long")
    best = Window.partitionBy("block", "position", "number") \
        .orderBy(F.desc("negative_score"), "negative_id", "at_block", "at_position")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
