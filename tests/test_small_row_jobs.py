"""Jobs and helpers on a few rows whose results are worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.money import ratio_round_half_away
from txnrisk.operators.bootstrap import bootstrap_cost_interval, poisson_draws
from txnrisk.plans.decisions import cost_threshold_report
from txnrisk.plans.modeling import out_of_time
from txnrisk.sources import csv_files
from txnrisk.sources.tables import current_transactions


def test_means_of_large_totals_are_exact(spark):
    rows = [(48 * 10**15 + 3, 6), (48 * 10**15 + 2, 6), (-(10**17 + 35), 70), (7, 2), (5, 0)]
    df = spark.createDataFrame(rows, "total long, n long")
    got = [r[0] for r in df.select(ratio_round_half_away(F.col("total"), F.col("n"), 0)).collect()]
    exact = [(1 if t > 0 else -1) * ((2 * abs(t) + n) // (2 * n)) if n else None for t, n in rows]
    assert got == exact


def test_current_rows_of_fixed_width_are_aggregated_by_hash(spark):
    log = spark.range(9).selectExpr("id % 3 txn_id", "if(id > 5, null, cast(id as double)) amt",
                                    "timestamp_seconds(id) ingested_at", "'x' merchant")
    current = current_transactions(log, ["amt"])
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
    assert [r["amt"] for r in current.collect()] == [None] * 3
    by_struct = current_transactions(log, ["amt", "merchant"]).drop("merchant")
    assert sorted(by_struct.drop("amt").collect()) == sorted(current.drop("amt").collect())


@pytest.mark.parametrize("n", [1, 1000])
def test_poisson_draws_have_equal_mean_and_variance(spark, n):
    draws = spark.range(2000).select("id", F.posexplode(poisson_draws(F.lit(n), F.col("id"), 100, seed=1)))
    mean, variance = draws.agg(F.avg("col"), F.var_pop("col")).first()
    assert mean / n == pytest.approx(1, abs=0.02) and variance / n == pytest.approx(1, abs=0.03)
    moved = spark.range(2000).repartition(3).select("id", F.posexplode(poisson_draws(F.lit(n), F.col("id"), 100, seed=1)))
    assert draws.exceptAll(moved).isEmpty()


def test_bootstrap_interval_agrees_with_drawing_every_row(spark):
    rng = np.random.default_rng(6)
    fraud = rng.random(3000) < 0.1
    score = np.clip(rng.normal(np.where(fraud, 0.65, 0.3), 0.2), 0, 1)
    amt = rng.integers(10, 60, 3000) * 5.0
    scored = spark.createDataFrame([(i, float(a), int(f), float(s)) for i, (a, f, s) in enumerate(zip(amt, fraud, score))],
                                   "txn_id long, amt double, is_fraud int, score double")
    got = bootstrap_cost_interval(scored, replicates=1000, fp_cost=20.0).first()
    flagged = score[:, None] >= np.arange(1, 20) / 20
    cost_of_row = np.where(fraud[:, None], ~flagged * amt[:, None], flagged * 20.0)
    costs = rng.poisson(1, (1000, 3000)) @ cost_of_row
    low, median, high = np.quantile(costs.min(axis=1), [0.025, 0.5, 0.975])
    assert got["replicates"] == 1000
    assert got["cost_median"] == pytest.approx(median, rel=0.01)
    assert got["cost_high"] - got["cost_low"] == pytest.approx(high - low, rel=0.15)
    saving = 100 * (costs[:, 9] - costs.min(axis=1)) / costs[:, 9]
    assert got["saving_pct_median"] == pytest.approx(np.median(saving), abs=1)


def test_bootstrap_refuses_a_baseline_between_grid_thresholds(spark):
    scored = spark.createDataFrame([(1, 10.0, 1, 0.7)], "txn_id long, amt double, is_fraud int, score double")
    with pytest.raises(ValueError):
        bootstrap_cost_interval(scored, baseline=0.52)


def test_cost_report_prices_a_handed_off_score_table(spark, tmp_path):
    scores = [(100.0, 1, 0.9), (40.0, 1, 0.3), (5.0, 0, 0.6), (5.0, 0, 0.1)]
    csv_files.write_score_table(spark.createDataFrame(scores, "amt double, is_fraud int, score double"),
                                str(tmp_path / "scores"))
    scenarios = spark.createDataFrame([("base", 15.0, True, "")],
                                      "scenario string, fp_cost_usd double, is_default boolean, note string")
    table, summary, _ = cost_threshold_report(spark, csv_files.read_score_table(spark, str(tmp_path / "scores")),
                                              scenarios, str(tmp_path / "report"))
    costs = {r["threshold"]: r["total_cost_usd"] for r in table.collect()}
    assert len(costs) == 19
    # At 0.2 both frauds are caught for one false alarm; at 0.7 the fraud of 40 dollars is missed.
    assert (costs[0.2], costs[0.7], costs[0.95]) == (15, 40, 140)
    lines = [r[0] for r in spark.read.text(str(tmp_path / "report" / "threshold_table")).collect()]
    assert len(lines) == 20 and "_$" in lines[0]
    assert [float(line.split(",")[0]) for line in lines[1:]] == sorted(costs)


def test_out_of_time_evaluation_of_the_callers_frames(spark):
    def payment(i, fraud):
        """A made-up payment; frauds are the large ones."""
        return (dt.datetime(2020, 1, 1 + i % 20, i % 24), "home" if i % 2 else "HOME", 900.0 + i if fraud else 5.0 + i % 9,
                30.0, -90.0, 30.1, -90.1 + i % 5 / 10, dt.date(1980, 1, 1), 1000 + i, int(fraud))

    frame = spark.createDataFrame([payment(i, i % 10 == 0) for i in range(200)],
                                  "trans_date_trans_time timestamp_ntz, category string, amt double, lat double, "
                                  "long double, merch_lat double, merch_long double, dob date, city_pop long, is_fraud int")
    row = out_of_time(frame, frame.limit(100)).first()
    assert (row["n_test"], row["pr_auc"], row["roc_auc"], row["optimal_cost"]) == (100, 1.0, 1.0, 0)
