"""Top-k search against scoring every pair."""

import numpy as np
import pytest

from txnrisk.llm import exact_topk


def brute(rows, every, k):
    whole = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows]
    out = []
    for at, (query, q) in enumerate(whole):
        if query % every == 0:
            scores = sorted((-int(q @ v), i) for n, (i, v) in enumerate(whole)
                            if n != at and len(v) == len(q))[:k]
            out += [(query, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(exact_topk, "RESOLVE", 8)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=12) * spread).round(2).tolist()) for i in range(600)]
    rows += [rows[10], rows[10], (700, rows[3][1]), (701, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, rank string")
    found = sorted(map(tuple, exact_topk.top_k(df, 10, 5).collect()))
    assert found == brute(rows, 10, 5)


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([(0, [1.0]), (50, None), (1, [nan]), (2, [None]), (3, [inf]), (4, [-1.0]),
                                (None, [1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in exact_topk.top_k(df, 50, 5).collect()] == [(0, 1, 4, -65536)]
    assert exact_topk.top_k(df.limit(0), 50, 5).count() == 0


def test_equal_candidates_are_all_contenders():
    candidates = np.concatenate([np.tile([3.0, -2.0], (500, 1)), np.zeros((100, 2))])
    left = exact_topk.SortedLists(candidates).contenders(np.array([3.0, -2.0]), 5, own=7)
    assert left.tolist() == [i for i in range(500) if i != 7]


def test_blocks_meet_in_a_grid(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "QUERY_BLOCK", 8)
    monkeypatch.setattr(exact_topk, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(exact_topk, "CELL_BLOCKS", 2)
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=6).round(2).tolist()) for i in range(1000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, exact_topk.top_k(df, 20, 5).collect())) == brute(rows, 20, 5)
