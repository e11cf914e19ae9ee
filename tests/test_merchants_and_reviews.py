"""Merchant knowledge, bursts across chunk edges, and reviews of the fitted model."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from txnrisk.operators import card_history as H
from txnrisk.operators import costs, merchants

UTC = dt.timezone.utc
START = dt.datetime(2020, 1, 1)


def test_bursts_go_on_across_chunk_edges(spark):
    """Made-up frauds of two cards, many in the same second, with gaps around the limit."""
    rng = random.Random(3)
    rows, t = [], START
    for _ in range(300):
        t += dt.timedelta(hours=rng.choice([0, 0, 5, 71, 72, 73, 400]))
        rows.append((rng.choice([1, 1, 2]), t, 1.0, rng.random() < 0.2))
    expected = []
    for card in (1, 2):
        times = sorted(r[1] for r in rows if r[0] == card)
        bursts = [[times[0]]]
        for a, b in zip(times, times[1:]):
            bursts.append([b]) if b - a > dt.timedelta(hours=72) else bursts[-1].append(b)
        for burst in bursts:
            alert = min((r[1] for r in rows if r[0] == card and r[3] and burst[0] <= r[1] <= burst[-1]), default=None)
            expected.append((card, burst[0], len(burst), alert, sum(alert is None or x < alert for x in burst)))
    df = spark.createDataFrame(rows, "cc_num long, trans_date_trans_time timestamp_ntz, amt double, alerted boolean")
    got = [(r["cc_num"], r["burst_start"], r["n_txn"], r["first_alert"], r["n_before"]) for r in H.burst_detection(df).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_known_rate_leaves_the_payment_itself_and_later_versions_out(spark):
    """Made-up versions, some stored before their own payment time, some moving to another merchant."""
    rng = random.Random(4)
    log = []
    for txn in range(60):
        paid = START + dt.timedelta(hours=rng.randint(0, 200))
        for _ in range(rng.randint(1, 3)):
            stored = paid + dt.timedelta(hours=rng.randint(-50, 100))
            if all(v[0] != txn or v[4] != stored.replace(tzinfo=UTC) for v in log):
                log.append((txn, rng.choice("ab"), paid, rng.choice([0, 1, None]), stored.replace(tzinfo=UTC)))
    versions = defaultdict(list)
    for v in log:
        versions[v[0]].append(v)
    expected = {}
    for txn, own in versions.items():
        _, merchant, paid, _, _ = max(own, key=lambda v: v[4])
        known = [max(before, key=lambda v: v[4]) for other, vs in versions.items() if other != txn
                 if (before := [v for v in vs if v[4] < paid.replace(tzinfo=UTC)])]
        labels = [v[3] for v in known if v[1] == merchant and v[3] is not None]
        expected[txn] = (merchant, len(labels), sum(labels))
    df = spark.createDataFrame(log + log[:10], "txn_id long, merchant string, trans_date_trans_time timestamp_ntz, "
                                               "is_fraud int, ingested_at timestamp")
    got = {r["txn_id"]: (r["merchant"], r["n_known"], r["n_known_fraud"]) for r in merchants.known_merchant_rate(df).collect()}
    assert got == expected


def test_sweep_takes_the_callers_thresholds(spark):
    scored = spark.createDataFrame([(10.0, 1, 0.29), (1.0, 0, 0.3), (4.0, 1, 0.1)], "amt double, is_fraud int, score double")
    rows = costs.threshold_sweep(scored, 2.0, thresholds=[0.3, 0.29]).orderBy("threshold").collect()
    assert [(r["threshold"], r["frauds_caught"], r["false_positives"], r["total_cost_usd"]) for r in rows] == [
        (0.29, 1, 1, 6.0), (0.3, 0, 1, 16.0)]
