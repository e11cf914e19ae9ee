"""Per-card history operators against brute-force definitions, including a hot card and ties."""

import datetime as dt
import random
import re
import statistics

import pytest

from txnrisk.operators import card_history as H


def make_rows(seed=5, n=400):
    rng = random.Random(seed)
    start = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        card = 1 if rng.random() < 0.4 else rng.randint(2, 12)     # card 1 is the hot card
        t = start + dt.timedelta(seconds=rng.randint(0, 40 * 86400))
        if i % 37 == 0 and rows:                                   # exact time ties on a card
            card, t = rows[-1][1], rows[-1][2]
        if i % 53 == 0 and rows:                                   # exactly one hour / one day apart
            card, t = rows[-1][1], rows[-1][2] + dt.timedelta(hours=rng.choice([1, 24]))
        rows.append((i + 1, card, t, round(rng.uniform(0, 300), 2), rng.choice(["m1", "m2", "m3", "m4"])))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "txn_id long, cc_num long, trans_date_trans_time timestamp_ntz, amt double, merchant string")


def test_trailing_counts_match_brute_force(spark):
    rows = make_rows()
    windows = {"n_1h": H.HOUR, "n_24h": H.DAY, "n_7d": H.WEEK}
    got = {r["txn_id"]: r for r in H.trailing_counts(frame(spark, rows), windows,
                                                       sums={"amt_24h": ("amt", H.DAY)}).collect()}
    assert len(got) == len(rows)
    for tid, card, t, amt, _ in rows:
        for name, w in windows.items():
            expect = sum(1 for _, c2, t2, _, _ in rows
                         if c2 == card and t - dt.timedelta(seconds=w) <= t2 < t)
            assert got[tid][name] == expect, (tid, name)
        spend = sum(a2 for _, c2, t2, a2, _ in rows if c2 == card and t - dt.timedelta(days=1) <= t2 < t)
        assert float(got[tid]["amt_24h"]) == pytest.approx(spend, abs=1e-6)


def test_trailing_counts_independent_of_chunk_size(spark):
    rows = make_rows(9)
    a = H.trailing_counts(frame(spark, rows), {"n": H.DAY}, chunk_seconds=H.DAY).collect()
    b = H.trailing_counts(frame(spark, rows), {"n": H.DAY}, chunk_seconds=30 * H.DAY).collect()
    assert sorted((r["txn_id"], r["n"]) for r in a) == sorted((r["txn_id"], r["n"]) for r in b)


def test_trailing_counts_of_a_busy_card_come_from_running_sums(spark):
    """A frame that slides along with the row would add up its whole window again for every payment."""
    start = dt.datetime(2020, 1, 1)
    rows = [(i, 1, start + dt.timedelta(seconds=300 * i), 0.25, "m") for i in range(4000)]
    rows += [(4000, None, start, 1.0, "m"), (4001, None, start + dt.timedelta(seconds=9), 1.0, "m"), (4002, 1, None, 1.0, "m")]
    out = H.trailing_counts(frame(spark, rows), {"n": H.WEEK}, sums={"spent": ("amt", H.DAY)})
    assert {r["txn_id"]: (r["n"], float(r["spent"])) for r in out.collect()} == {
        i: (min(i, 2016), min(i, 288) / 4) if i < 4000 else (0, 0.0) for i in range(4003)}
    frames = re.findall(r"specifiedwindowframe\((.*?), (.*?),", out._jdf.queryExecution().analyzed().toString())
    assert frames and {begin for _, begin in frames} == {"unboundedpreceding$()"}


def test_prior_amount_stats_match_brute_force(spark):
    rows = make_rows(13)
    got = {r["txn_id"]: r for r in H.prior_amount_stats(frame(spark, rows), chunk_seconds=3 * H.DAY).collect()}
    for tid, card, t, amt, _ in rows:
        prior = [a2 for _, c2, t2, a2, _ in rows if c2 == card and t2 < t]
        r = got[tid]
        assert r["n_prior"] == len(prior)
        if not prior:
            assert r["prior_mean"] is None and r["prior_std"] is None and r["z"] is None
            continue
        assert r["prior_mean"] == pytest.approx(statistics.fmean(prior), rel=1e-12)
        if len(prior) < 2:
            assert r["prior_std"] is None
        else:
            sd = statistics.pstdev(prior)
            assert r["prior_std"] == pytest.approx(sd, rel=1e-9, abs=1e-12)
            if sd > 0:
                assert r["z"] == pytest.approx((amt - statistics.fmean(prior)) / sd, rel=1e-9)


def test_first_seen_merchant_flags(spark):
    rows = make_rows(17)
    got = {r["txn_id"]: r["is_new_merchant"] for r in H.first_seen_flags(frame(spark, rows)).collect()}
    for tid, card, t, _, m in rows:
        earlier = any(c2 == card and m2 == m and t2 < t for _, c2, t2, _, m2 in rows)
        assert got[tid] == (0 if earlier else 1)


def test_bursts_split_on_gaps_over_72_hours(spark):
    base = dt.datetime(2020, 3, 1)
    rows = [(1, 7, base, 10.0, "m"), (2, 7, base + dt.timedelta(hours=72), 20.0, "m"),
            (3, 7, base + dt.timedelta(hours=144, seconds=1), 30.0, "m"), (4, 8, base, 5.0, "m")]
    got = sorted((r["cc_num"], r["burst_start"], r["n_txn"], float(r["total_amt"]))
                 for r in H.burst_sessions(frame(spark, rows)).collect())
    assert got == [(7, base, 2, 30.0), (7, base + dt.timedelta(hours=144, seconds=1), 1, 30.0), (8, base, 1, 5.0)]
