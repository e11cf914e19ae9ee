"""Streaming jobs against a batch computation over the same rows, across deliveries and a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.money import MONEY
from txnrisk.operators.card_history import DAY, trailing_counts
from txnrisk.sources.tables import current_transactions
from txnrisk.streaming import jobs as J

T0 = dt.datetime(2020, 3, 1, 22, 0, 0)
U0 = dt.datetime(2020, 3, 1, 23, 0, 0, tzinfo=dt.timezone.utc)


def txn(tid, card, hours, amt, fraud, ingest_hours):
    """One made-up ingest-log row; holder fields are placeholders."""
    return (tid, T0 + dt.timedelta(hours=hours), card, "m1", "misc_pos", amt, "A", "B", "F", "1 St",
            "Town", "TX", 75080, 30.0, -90.0, 1000, "Nurse", dt.date(1980, 1, 1), f"n{tid}", 0,
            30.1, -90.1, fraud, U0 + dt.timedelta(hours=ingest_hours))


# Three deliveries: a late payment (tid 5 paid before tid 4 but stored later), a label
# correction (tid 2 becomes fraud), an exact resend (tid 3) and a lower-amount version (tid 1).
DELIVERIES = [
    [txn(1, 11, 0, 20.0, 0, 0), txn(2, 11, 2, 35.5, 0, 1), txn(3, 22, 3, 10.0, None, 2)],
    [txn(4, 11, 30, 5.0, 0, 30), txn(3, 22, 3, 10.0, None, 2), txn(1, 11, 0, 15.0, 0, 31)],
    [txn(2, 11, 2, 35.5, 1, 200), txn(5, 11, 10, 7.25, 1, 210)],
]
EXTRA = [[txn(6, 11, 12, 3.0, 0, 300), txn(5, 11, 10, 7.25, 0, 310)]]


def stage(spark, rows_per_batch, folder, start=0):
    for i, rows in enumerate(rows_per_batch, start):
        spark.createDataFrame(rows, J.CARD_TXN_SCHEMA).coalesce(1).write.parquet(f"{folder}/{i:04d}")


def truth(spark, batches):
    log = spark.createDataFrame([r for b in batches for r in b], J.CARD_TXN_SCHEMA)
    return current_transactions(log)


def test_hourly_monitor_matches_batch_counts_after_restart(spark, tmp_path):
    src, work = str(tmp_path / "feed"), str(tmp_path / "job")
    stage(spark, DELIVERIES, src)
    got = J.run_hourly_fraud_monitor(spark, src, work).drop("day")
    expected = J.hourly_counts(truth(spark, DELIVERIES).withColumn("day", J.day_of())).drop("day")
    assert sorted(got.collect()) == sorted(expected.collect())
    stage(spark, EXTRA, src, start=len(DELIVERIES))
    again = J.run_hourly_fraud_monitor(spark, src, work).drop("day")
    expected = J.hourly_counts(truth(spark, DELIVERIES + EXTRA).withColumn("day", J.day_of())).drop("day")
    assert sorted(again.collect()) == sorted(expected.collect())


def test_card_velocity_counts_late_rows_in_the_rows_they_precede(spark, tmp_path):
    src, work = str(tmp_path / "feed"), str(tmp_path / "job")
    stage(spark, DELIVERIES + EXTRA, src)
    got = J.run_card_velocity(spark, src, work)
    cur = truth(spark, DELIVERIES + EXTRA)
    expected = trailing_counts(cur.select(*J.VELOCITY_COLUMNS), {"n_prev_24h": DAY},
                               sums={"amt_prev_24h": ("amt", DAY)}).select(
        "txn_id", "cc_num", "trans_date_trans_time", F.col("n_prev_24h").cast("bigint"),
        F.col("amt_prev_24h").cast(MONEY))
    rows = {r["txn_id"]: r for r in got.select(*expected.columns).collect()}
    assert rows == {r["txn_id"]: r for r in expected.collect()}
    # tid 5 arrived last but was paid 10 hours after tid 1 and 8 after tid 2.
    assert rows[5]["n_prev_24h"] == 2 and float(rows[5]["amt_prev_24h"]) == 50.5
    # tid 4 (hour 30) counts the late tid 5 (hour 10) and tid 6 (hour 12), not tids 1 and 2.
    assert rows[4]["n_prev_24h"] == 2


@pytest.mark.parametrize("run, columns", [(J.run_card_velocity, J.VELOCITY_COLUMNS), (J.run_hourly_fraud_monitor, J.HOURLY_COLUMNS)])
def test_a_batch_carries_only_the_columns_that_are_counted(spark, tmp_path, monkeypatch, run, columns):
    src, seen, whole = str(tmp_path / "feed"), [], J.PaymentDays.merge

    def merge(self, batch, batch_id):
        seen.append(batch.columns)
        return whole(self, batch, batch_id)

    monkeypatch.setattr(J.PaymentDays, "merge", merge)
    stage(spark, DELIVERIES[:1], src)
    run(spark, src, str(tmp_path / "job"))
    assert seen == [[*columns, "ingested_at"]]


class Stopped(Exception):
    """Stands for a lost Spark driver."""


@pytest.mark.parametrize("step", ["PaymentDays.read", "replace_days"])
def test_a_stop_between_two_steps_loses_no_payment(spark, tmp_path, monkeypatch, step):
    src, work = str(tmp_path / "feed"), str(tmp_path / "job")
    stage(spark, DELIVERIES, src)
    owner, name = (J.PaymentDays, "read") if "." in step else (J, step)
    whole, calls = getattr(owner, name), []

    def stops_in_second_batch(*args):
        calls.append(1)
        if len(calls) == 2:
            raise Stopped
        return whole(*args)

    monkeypatch.setattr(owner, name, stops_in_second_batch)
    with pytest.raises(Exception, match="Stopped"):
        J.run_hourly_fraud_monitor(spark, src, work)
    got = J.run_hourly_fraud_monitor(spark, src, work)
    expected = J.hourly_counts(truth(spark, DELIVERIES).withColumn("day", J.day_of())).drop("day")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_a_payment_moved_to_another_day_leaves_its_old_one(spark, tmp_path):
    src, work = str(tmp_path / "feed"), str(tmp_path / "job")
    moves = [[txn(1, 11, 0, 20.0, 0, 0)], [txn(1, 11, 48, 20.0, 0, 5)], [txn(1, 11, 0, 20.0, 0, 0)]]
    stage(spark, moves, src)
    rows = J.run_hourly_fraud_monitor(spark, src, work).collect()
    assert [(r["hour_start"], r["n_txn"]) for r in rows] == [(T0 + dt.timedelta(hours=48), 1)]


def test_alerts_wait_for_their_payment_and_survive_rescores_and_a_restart(spark, tmp_path):
    src, work = str(tmp_path / "feed"), str(tmp_path / "job")

    def score(tid, value, hour, model="lr_balanced_v3"):
        return (tid, model, value, U0 + dt.timedelta(hours=hour))

    def deliver(i, rows):
        spark.createDataFrame(rows, J.TXN_SCORES_SCHEMA).coalesce(1).write.parquet(f"{src}/{i}")

    log = spark.createDataFrame([txn(1, 11, 0, 20.0, 0, 0), txn(1, 11, 0, 15.0, 0, 9)], J.CARD_TXN_SCHEMA)
    deliver(0, [score(1, 0.9, 1), score(1, 0.95, 1), score(2, 0.99, 1), score(3, 0.5, 1), score(1, 1.0, 0, "other")])
    alerts = J.run_alert_feed(spark, src, log, work).collect()
    assert [(r["txn_id"], r["score"], r["amt"]) for r in alerts] == [(1, 0.95, 15.0)]
    deliver(1, [score(1, 0.99, 5), score(2, 0.86, 7), score(4, float("nan"), 1), score(4, None, 2)])
    log = log.union(spark.createDataFrame([txn(2, 22, 3, 8.0, 1, 20)], J.CARD_TXN_SCHEMA))
    alerts = J.run_alert_feed(spark, src, log, work).collect()
    assert sorted((r["txn_id"], r["score"]) for r in alerts) == [(1, 0.95), (2, 0.99)]
