"""Profiling and data-quality jobs over the transaction ingest log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import features as feat
from txnrisk.operators import profiles as P
from txnrisk.session import new_work_dir
from txnrisk.sources import tables as T
from txnrisk.streaming.state_table import LatestScores


def _log(spark, base_dir):
    return T.card_txn(spark, base_dir)


def _current(spark, base_dir, cols):
    return T.current_transactions(_log(spark, base_dir), cols)


def _train(spark, base_dir, cols):
    """Labelled current train-split rows."""
    return T.labelled_train(_log(spark, base_dir), cols)


def _labelled(spark, base_dir, cols):
    cur = _current(spark, base_dir, ["is_fraud", *cols])
    return cur.filter(F.col("is_fraud").isNotNull())


def class_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.class_balance(_train(spark, base_dir, []))


def amount_by_class_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.amount_by_class(_train(spark, base_dir, ["amt"]))


def fraud_rate_by_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.fraud_rate_by_hour(_train(spark, base_dir, []))


def fraud_rate_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.fraud_rate_by_category(_train(spark, base_dir, ["category"]))


def distance_by_class_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.distance_by_class(_train(spark, base_dir, ["lat", "long", "merch_lat", "merch_long"]))


def split_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.split_summary(_current(spark, base_dir, ["trans_date_trans_time", "is_fraud"]))


def monthly_fraud_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.monthly_fraud_trend(_current(spark, base_dir, ["trans_date_trans_time", "amt", "is_fraud"]))


def fraud_rate_by_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.rate_and_loss_by(_labelled(spark, base_dir, ["state", "amt"]), F.col("state"), "state") \
        .orderBy("state")


def fraud_rate_by_age_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = _labelled(spark, base_dir, ["trans_date_trans_time", "dob"])
    return P.rate_and_loss_by(lab, P.age_band(feat.age_years()), "age_band", with_amount=False) \
        .orderBy("age_band")


def fraud_rate_by_amount_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = _labelled(spark, base_dir, ["amt"])
    return P.rate_and_loss_by(lab, P.amount_band(F.col("amt")), "amount_band").orderBy("amount_band")


def fraud_rate_by_hour_weekday_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.fraud_rate_by_hour_weekday(_labelled(spark, base_dir, ["trans_date_trans_time"]))


def merchant_fraud_loss_top_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.merchant_fraud_loss_top(_labelled(spark, base_dir, ["merchant", "amt"]))


def card_activity_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _current(spark, base_dir, ["trans_date_trans_time", "cc_num", "merchant", "amt", "is_fraud"])
    return P.card_activity_summary(cur)


def category_split_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.category_split_coverage(_current(spark, base_dir, ["trans_date_trans_time", "category"]))


def category_vocabulary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _current(spark, base_dir, ["trans_date_trans_time", "category"])
    return P.category_vocabulary(cur.filter(schema.is_train())).orderBy("position")


def null_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.null_profile(_log(spark, base_dir))


def holder_profile_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _current(spark, base_dir, ["cc_num", *schema.HOLDER_PROFILE_COLUMNS])
    return P.holder_profile_conflicts(cur)


def label_corrections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.label_corrections(_log(spark, base_dir).select("txn_id", "ingested_at", "is_fraud"))


def late_arrival_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.late_arrival_report(_log(spark, base_dir).select(
        "txn_id", "ingested_at", "trans_date_trans_time"))


def orphan_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.orphan_scores(T.txn_scores(spark, base_dir), _log(spark, base_dir)).orderBy("model_id")


def score_latest_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the monthly score deliveries into a table of latest scores and return it."""
    table = LatestScores(spark, new_work_dir(spark, "latest-scores"))
    table.merge(T.txn_scores(spark, base_dir), F.date_format("scored_at", "yyyy-MM"))
    return table.read()


def approx_amount_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_amount_quantiles(_current(spark, base_dir, ["category", "amt"]))


def approx_distinct_cards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_distinct_cards(_log(spark, base_dir).select("trans_date_trans_time", "cc_num"))


def approx_merchant_heavy_hitters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_merchant_heavy_hitters(_log(spark, base_dir).select("merchant"))


def eda_profiling_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five training-split profiles in one job, as (profile, key, metric, value) rows.

    The labelled training rows are resolved once and stored, so that the five
    profiles share one scan and dedup of the log.
    """
    path = new_work_dir(spark, "training-rows")
    _train(spark, base_dir, ["category", "amt", "lat", "long", "merch_lat", "merch_long"]).write.parquet(path)
    train = spark.read.parquet(path)

    def melt(profile, rows, key, metrics):
        pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
        return rows.select(F.lit(profile).alias("profile"), F.expr(f"CAST({key} AS STRING)").alias("key"),
                           F.expr(f"stack({len(metrics)}, {pairs}) AS (metric, value)"))

    return reduce(DataFrame.unionByName, [
        melt("class_balance", P.class_balance(train), "NULL", ["n_txn", "n_fraud", "fraud_pct"]),
        melt("amount_by_class", P.amount_by_class(train), "is_fraud", ["mean_amt", "median_amt", "p95_amt"]),
        melt("fraud_rate_by_hour", P.fraud_rate_by_hour(train), "hr", ["n", "fraud_pct"]),
        melt("fraud_rate_by_category", P.fraud_rate_by_category(train), "category", ["n", "fraud_pct"]),
        melt("distance_by_class", P.distance_by_class(train), "is_fraud", ["avg_dist_deg"])])
