"""Feature expressions on edge cases, vocabulary alignment, and the model fit against a Newton solve."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.functions import features as feat


def test_time_features_edges(spark):
    times = ["2024-01-01 21:59:59", "2024-01-01 22:00:00", "2024-01-07 04:59:59", "2024-01-07 05:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "s string").select(
        F.col("s").cast("timestamp_ntz").alias("trans_date_trans_time"))
    rows = df.select(feat.is_night().alias("n"), feat.day_of_week().alias("d")).collect()
    assert [r["n"] for r in rows] == [0, 1, 1, 0]
    assert [r["d"] for r in rows] == [0, 0, 6, 6]


def test_wall_clock_hour_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-03-10 02:30:00",)], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("trans_date_trans_time"))
        assert df.select(feat.hour_of_day()).collect()[0][0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_distance_age_and_logs(spark):
    pts = [(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 90.0, 0.0), (0.0, 0.0, 0.0, 180.0),
           (0.0, 179.5, 0.0, -179.5), (None, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(pts, "lat double, long double, merch_lat double, merch_long double")
    d = [r[0] for r in df.select(feat.haversine_km()).collect()]
    assert d[0] == 0.0
    assert d[1] == pytest.approx(111.194927, abs=1e-6)
    assert d[2] == pytest.approx(10007.543398, abs=1e-6)
    assert d[3] == pytest.approx(20015.086796, abs=1e-6)
    assert d[4] == pytest.approx(111.194927, abs=1e-6)
    assert d[5] is None
    a = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 59, 59), dt.date(2000, 1, 1), 0.0, None)],
                              "trans_date_trans_time timestamp_ntz, dob date, amt double, city_pop long")
    r = a.select(feat.age_years().alias("age"), feat.log_amount().alias("la"),
                 feat.log_city_population().alias("lp")).collect()[0]
    assert r["age"] == 20.0 and r["la"] == 0.0 and r["lp"] is None


def newton(Z, y, w, iters=100):
    A = np.hstack([Z, np.ones((len(y), 1))])
    beta = np.zeros(A.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ beta))
        g = A.T @ (w * (p - y))
        g[:-1] += beta[:-1]
        H = (A * (w * p * (1 - p))[:, None]).T @ A
        H[np.arange(len(beta) - 1), np.arange(len(beta) - 1)] += 1
        step = np.linalg.solve(H, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta
