"""A current-state table that takes in batches of versioned rows by appending them.

A table has one or more key columns and a version column.  A merge appends the
newest row that the batch holds for each key, and reading keeps the row with
the greatest version.
A merge therefore costs as much as its batch, however large the table is, and
stored rows are never rewritten: a job may stop at any point without losing
any, a replayed batch only adds copies that reading drops, and an older version
never replaces a newer one.

Superseded rows pile up until ``compact`` writes the current rows into a new
generation of the table.  A generation counts once it is complete; older ones
stay until the owner of the folder deletes them.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import complete_folders
from txnrisk.sources.tables import newest_versions

FIRST_GENERATION = "000000"


class CurrentStateTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ("txn_id",),
                 version: str = "ingested_at"):
        self.spark, self.path, self.keys, self.version = spark, path, keys, version

    def _generation(self) -> str:
        return max(complete_folders(self.spark, self.path), default=FIRST_GENERATION)

    def exists(self) -> bool:
        return bool(complete_folders(self.spark, self.path))

    def read(self) -> DataFrame:
        """One row per key: its newest version."""
        return newest_versions(self.spark.read.parquet(f"{self.path}/{self._generation()}"), self.keys, self.version)

    def merge(self, batch: DataFrame) -> None:
        newest_versions(batch, self.keys, self.version) \
            .write.mode("append").parquet(f"{self.path}/{self._generation()}")

    def compact(self) -> None:
        """Start a generation that holds the current rows only."""
        number = int(self._generation()[:len(FIRST_GENERATION)]) + 1
        self.read().write.parquet(f"{self.path}/{number:06d}-{uuid.uuid4().hex}")


def merge_in_batches(table: CurrentStateTable, log: DataFrame, batch_of) -> DataFrame:
    """Merge ``log`` into ``table`` one batch at a time, batches ordered by ``batch_of``.

    ``batch_of`` is a column expression naming each row's batch (for
    example the ingest month).  Only the batch labels and their version
    ranges reach the Spark driver.
    """
    labelled = log.withColumn("_batch", batch_of)
    version = F.col(table.version)
    bounds = labelled.groupBy("_batch").agg(F.min(version).alias("lo"), F.max(version).alias("hi")).orderBy("_batch")
    for r in bounds.collect():
        # The version range is pushed to the scan, so a batch skips row groups outside it.
        rows = labelled.filter(version.between(F.lit(r["lo"]), F.lit(r["hi"])) & (F.col("_batch") == F.lit(r["_batch"])))
        table.merge(rows.drop("_batch"))
    return table.read()


class LatestScores:
    """The latest score of every transaction and model, with the number of rows delivered for the pair.

    A delivery is a set of score rows that is always merged whole.  The state
    keeps each delivery's count beside its latest score, so merging a delivery
    again changes neither, and deliveries may come in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.state = CurrentStateTable(spark, path, ["txn_id", "model_id", "delivery"], "scored_at")

    def merge(self, scores: DataFrame, delivery: Column) -> None:
        """Take in whole deliveries; ``delivery`` names the one that each row belongs to."""
        self.state.merge(score_summary(scores.withColumn("delivery", delivery), F.count(F.lit(1)), "delivery"))

    def read(self) -> DataFrame:
        """Columns txn_id, model_id, score (as stored, null and NaN included), scored_at and n_rows."""
        return score_summary(self.state.read(), F.sum("n_rows"))


def score_summary(rows: DataFrame, n_rows: Column, *more_keys: str) -> DataFrame:
    return rows.groupBy("txn_id", "model_id", *more_keys).agg(
        F.max_by("score", "scored_at").alias("score"), F.max("scored_at").alias("scored_at"), n_rows.alias("n_rows"))
