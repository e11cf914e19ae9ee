"""Decision and ranking operators on hand-built score tables, against brute-force definitions."""

import itertools
import math
import random

import pytest

from txnrisk.operators import costs, profiles
from txnrisk.operators.selection import values_at_ranks

TIED = [  # amt, is_fraud, score: ties and values exactly on grid points
    (100.0, 1, 0.9), (20.0, 0, 0.85), (50.5, 1, 0.85), (10.0, 0, 0.5),
    (2.5, 1, 0.15), (5.0, 0, 0.15), (7.0, 0, 0.01),
]


def frame(spark, rows):
    data = [(i + 1, a, y, s) for i, (a, y, s) in enumerate(rows)]
    return spark.createDataFrame(data, "txn_id long, amt double, is_fraud int, score double")


def brute_cost(rows, t, c):
    missed = sum(a for a, y, s in rows if y == 1 and not s >= t)
    fp = sum(1 for a, y, s in rows if y == 0 and s >= t)
    return missed + c * fp, missed, fp


def brute_ap(rows):
    pos = sum(y for _, y, _ in rows)
    total = 0.0
    for s in sorted({s for _, _, s in rows}, reverse=True):
        p = sum(1 for _, y, x in rows if y == 1 and x == s)
        tp = sum(1 for _, y, x in rows if y == 1 and x >= s)
        fp = sum(1 for _, y, x in rows if y == 0 and x >= s)
        total += p / pos * tp / (tp + fp)
    return total


def brute_roc(rows):
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_tied_scores_sweep_and_optimum(spark):
    sweep = {r["threshold"]: r for r in costs.threshold_sweep(frame(spark, TIED)).collect()}
    assert sorted(sweep) == [i / 20 for i in range(1, 20)]
    assert sweep[0.05]["total_cost_usd"] == 45 and sweep[0.15]["frauds_caught"] == 3
    assert sweep[0.2]["total_cost_usd"] == 32          # 32.5 rounds half to even
    assert sweep[0.55]["total_cost_usd"] == 18         # 17.5 rounds half to even
    assert sweep[0.9]["total_cost_usd"] == 53 and sweep[0.95]["total_cost_usd"] == 153
    best = costs.optimal_threshold(costs.threshold_sweep(frame(spark, TIED))).collect()[0]
    assert best["threshold"] == 0.55
    red = costs.cost_reduction(frame(spark, TIED)).collect()[0]
    assert red["baseline_cost"] == 32.5 and red["optimal_cost"] == 18.0
    assert red["reduction_pct"] == 44.6


def test_empty_scores_give_nineteen_zero_rows(spark):
    empty = frame(spark, [])
    rows = costs.threshold_sweep(empty).collect()
    assert len(rows) == 19 and all(r["total_cost_usd"] == 0 and r["frauds_caught"] == 0 for r in rows)
    red = costs.cost_reduction(empty).collect()[0]
    assert red["reduction_pct"] is None and red["optimal_threshold"] == 0.05


def test_nothing_flagged_confusion_and_report(spark):
    rows = [(10.0, 1, 0.1), (20.0, 0, 0.2), (30.0, 0, 0.3)]
    cm = {(r["actual"], r["predicted"]): r["n"] for r in costs.confusion_matrix(frame(spark, rows)).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    rep = {r["label"]: r for r in costs.classification_report(frame(spark, rows)).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["recall"] == 0.0 and rep["1"]["f1"] == 0.0
    assert rep["accuracy"]["precision"] == round(2 / 3, 3) and rep["accuracy"]["support"] == 3


def test_cost_range_matches_dense_scan(spark):
    rng = random.Random(3)
    rows = [(round(rng.uniform(1, 900), 2), int(rng.random() < 0.3), rng.random()) for _ in range(300)]
    ranges = costs.optimal_threshold_cost_range(frame(spark, rows)).collect()
    grid = [i / 20 for i in range(1, 20)]
    for c in [x * 0.37 for x in range(0, 400)]:
        totals = [brute_cost(rows, t, c)[0] for t in grid]
        best = grid[min(range(19), key=lambda k: (totals[k], k))]
        owners = [r for r in ranges if r["c_low"] <= c and (r["c_high"] is None or c <= r["c_high"])]
        assert best in [r["threshold"] for r in owners], (c, best, ranges)


@pytest.mark.parametrize("spread", [1, 10**12])
def test_values_at_ranks_equal_sorting(spark, spread):
    rng = random.Random(spread)
    groups = {g: [rng.randrange(-50 * spread, 5000 * spread) for _ in range(n)] for g, n in ((0, 500), (1, 1), (None, 7))}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v long")
    ranks = {g: {0, len(values) // 2, len(values) - 1} for g, values in groups.items()}
    found = values_at_ranks(df, "g", "v", {g: (min(v), max(v)) for g, v in groups.items()}, ranks)
    assert found == {(g, r): sorted(values)[r] for g, values in groups.items() for r in ranks[g]}


def test_amounts_by_class_are_exact(spark):
    df = spark.createDataFrame([(0.01, 0), (0.02, 0), (100.0, 1), (None, 0)], "amt double, is_fraud int")
    assert [tuple(r) for r in profiles.amount_by_class(df).collect()] == [(0, 0.02, 0.02, 0.02), (1, 100.0, 100.0, 100.0)]
    assert profiles.amount_by_class(df.limit(0)).count() == 0
