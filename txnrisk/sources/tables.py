"""Readers for the stored tables and the current-version view of the ingest log.

The ingest log keeps every stored version of a transaction.  Most jobs work
on *current rows*: per ``txn_id`` the version with the latest ``ingested_at``
(rows tied there are exact copies).  The resolution is one hash-partitioned
aggregate on ``txn_id`` with map-side partial aggregation, so resends are
collapsed before the shuffle and a hot card never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType, LongType, TimestampNTZType, TimestampType

from txnrisk import schema

FIXED_WIDTH = (DateType, DecimalType, DoubleType, IntegerType, LongType, TimestampNTZType, TimestampType)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def card_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txn")


def txn_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_scores")


def txn_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_csv_lines")


def fp_cost_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fp_cost_scenarios")


def newest_versions(rows: DataFrame, keys: Sequence[str], version: str,
                    columns: Iterable[str] | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``version``.

    ``columns`` limits the carried columns (keys and version are always kept),
    so the scan reads only what the caller needs.  Output columns keep their
    order.

    Values of fixed width are taken one by one, which lets Spark aggregate by
    hash; a text among them makes it sort, and then one struct is compared.
    """
    always = {*keys, version}
    wanted = always.union(rows.columns if columns is None else columns)
    order = [c for c in rows.columns if c in wanted]
    keep = [c for c in order if c not in always]
    if all(isinstance(rows.schema[c].dataType, FIXED_WIDTH) for c in keep):
        return rows.groupBy(*keys).agg(
            F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in keep]).select(*order)
    packed = F.struct(F.col(version), *[F.col(c) for c in keep])
    latest = rows.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in order])


def current_transactions(log: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per txn_id: its version with the greatest ingested_at, with all columns of the log or some."""
    return newest_versions(log, ["txn_id"], "ingested_at", schema.CARD_TXN_COLUMNS if columns is None else columns)


def latest_scores(scores: DataFrame, model_id: str | None = None) -> DataFrame:
    """One row per (txn_id, model_id): the score row with the latest scored_at.

    Null and NaN scores are kept as stored; callers decide what is usable.
    ``max_by`` keeps a fixed-width buffer, so this is a hash aggregate.
    """
    if model_id is not None:
        scores = scores.filter(F.col("model_id") == F.lit(model_id))
    return scores.groupBy("txn_id", "model_id").agg(
        F.max_by("score", "scored_at").alias("score"),
        F.max("scored_at").alias("scored_at"),
    )


def usable_score(c: str = "score"):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def scored_test_set(log: DataFrame, scores: DataFrame, model_id: str = schema.CHAMPION_MODEL,
                    extra_columns: Iterable[str] = ()) -> DataFrame:
    """Labelled current test-split rows joined to the model's latest usable score.

    Columns: txn_id, trans_date_trans_time, amt, is_fraud, score plus any extra
    columns.  Both inputs are hash-partitioned on txn_id by their aggregates,
    so the join adds no further exchange.
    """
    cols = ["trans_date_trans_time", "amt", "is_fraud", *extra_columns]
    cur = current_transactions(log, cols)
    test = cur.filter(schema.is_test() & F.col("is_fraud").isNotNull())
    latest = latest_scores(scores, model_id).select("txn_id", "score")
    joined = test.join(latest, "txn_id").filter(usable_score())
    return joined.select("txn_id", *cols, "score")


def scored_rows(log: DataFrame, scores: DataFrame, model_id: str = schema.CHAMPION_MODEL,
                extra_columns: Iterable[str] = ()) -> DataFrame:
    """Labelled current rows of any period with the model's latest usable score."""
    cols = ["trans_date_trans_time", "amt", "is_fraud", *extra_columns]
    cur = current_transactions(log, cols).filter(F.col("is_fraud").isNotNull())
    latest = latest_scores(scores, model_id).select("txn_id", "score")
    return cur.join(latest, "txn_id").filter(usable_score()).select("txn_id", *cols, "score")


def labelled_train(log: DataFrame, columns: Iterable[str]) -> DataFrame:
    cur = current_transactions(log, ["trans_date_trans_time", "is_fraud", *columns])
    return cur.filter(schema.is_train() & F.col("is_fraud").isNotNull())
