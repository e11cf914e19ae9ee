"""Jobs on the history of cards and merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.operators import card_history as H
from txnrisk.operators import merchants
from txnrisk.plans.decisions import ALERT_THRESHOLD
from txnrisk.plans.modeling import VELOCITY_WINDOWS, current_rows
from txnrisk.sources import tables as T


def card_velocity_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Other transactions of the same card in the trailing hour, day and week."""
    cur = current_rows(spark, base_dir, ["trans_date_trans_time", "cc_num"])
    out = H.trailing_counts(cur, VELOCITY_WINDOWS)
    return out.select("txn_id", "cc_num", *[F.col(c).cast("bigint") for c in VELOCITY_WINDOWS])


def card_amount_zscore_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each amount lies from the card's earlier spending, in standard deviations."""
    cur = current_rows(spark, base_dir, ["trans_date_trans_time", "cc_num", "amt"])
    return H.prior_amount_stats(cur).select("txn_id", "n_prior", "prior_mean", "prior_std", "z")


def card_new_merchant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_rows(spark, base_dir, ["trans_date_trans_time", "cc_num", "merchant"])
    return H.first_seen_flags(cur).select("txn_id", "is_new_merchant")


def fraud_burst_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_rows(spark, base_dir, ["trans_date_trans_time", "cc_num", "amt", "is_fraud"])
    return H.burst_sessions(cur.filter(F.col("is_fraud") == 1)).orderBy("cc_num", "burst_start")


def burst_detection_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each fraud burst of the test period, the first alert and what was lost before it."""
    cur = current_rows(spark, base_dir, ["trans_date_trans_time", "cc_num", "amt", "is_fraud"])
    alerts = T.latest_scores(T.txn_scores(spark, base_dir), schema.CHAMPION_MODEL).filter(
        T.usable_score() & (F.col("score") >= ALERT_THRESHOLD)).select("txn_id", F.lit(True).alias("_alert"))
    frauds = cur.filter(F.col("is_fraud") == 1).join(alerts, "txn_id", "left") \
        .withColumn("alerted", F.coalesce("_alert", F.lit(False)))
    return H.burst_detection(frauds).filter(schema.is_test("burst_start"))


def known_merchant_fraud_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merchant's fraud rate as it was known when the payment was made."""
    return merchants.known_merchant_rate(T.card_txn(spark, base_dir))


def common_purchase_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants where many cards had paid shortly before their first fraud."""
    return merchants.common_purchase_points(
        current_rows(spark, base_dir, ["trans_date_trans_time", "cc_num", "merchant", "is_fraud"]))
