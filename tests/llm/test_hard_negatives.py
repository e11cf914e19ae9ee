"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from txnrisk.llm import hard_negatives as hn


def brute(rows, every, positives, negatives):
    whole = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows]
    out = []
    for at, (anchor, q, label) in enumerate(whole):
        if anchor % every:
            continue
        scored = sorted((-int(q @ v), i, n, own) for n, (i, v, own) in enumerate(whole) if n != at and len(v) == len(q))
        for ps, positive, _, _ in [s for s in scored if s[3] == label][:positives]:
            fits = [(i, -s) for s, i, _, own in scored if own != label and -30 * ps <= -100 * s <= -90 * ps]
            out += [(anchor, positive, r + 1, i, -ps, s) for r, (i, s) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("gathered", [False, True])
def test_equals_brute_force(spark, monkeypatch, gathered):
    monkeypatch.setattr(hn, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(hn, "GROUP_SIZE", 7)
    monkeypatch.setattr(hn, "STEP", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6)) * 2
    rows = [(i, (rng.normal(size=6) * (0.2 if gathered else 1) + gathered * centres[i % 4]).round(2).tolist(), i % 3)
            for i in range(400)]
    rows += [rows[10], rows[10], rows[11], (800, [0.0] * 6, 1), (801, [1.0, 2.0], 1), (810, [1.0, 2.0], 1),
             (802, [1.0, 1.0], 2), (820, rows[3][1], 0)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, block string")
    assert sorted(map(tuple, hn.hard_negatives(df.repartition(3), 10, 3, 4).collect())) == brute(rows, 10, 3, 4)


def test_rows_that_take_no_part(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (3, [0.5], None), (4, None, 2), (5, [nan], 2), (6, [None], 2),
         (None, [0.5], 2)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in hn.hard_negatives(df, 100).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hn.hard_negatives(df.limit(0), 100).count() == 0


def test_walks_end_before_the_list_does():
    rng = np.random.default_rng(2)
    anchors = np.floor(256 * (np.array([5.0, 0, 0]) + rng.normal(size=(10, 3)) * 0.1))
    candidates = np.floor(256 * rng.normal(size=(4000, 3)) * rng.exponential(size=(4000, 1)))
    best = [-np.inf] * len(anchors)

    def take(members, places, scores):
        for column, member in enumerate(members.tolist()):
            best[member] = max(best[member], scores[:, column].max())

    made = hn.SharedList(candidates, anchors).walk(candidates, anchors, take, lambda m, highest: best[m] > highest)
    assert best == (candidates @ anchors.T).max(axis=0).tolist()
    assert made < candidates.shape[0] * len(anchors) / 4
