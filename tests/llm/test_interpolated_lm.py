"""Language-model scores against plain counting, and on texts the model has not seen."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import interpolated_lm as lm

SCHEMA = "doc_id long, text string, slice int"


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def brute(rows, order, weights):
    """Base and model score of each text, by dictionaries of n-grams."""
    counts = Counter()
    pad = lambda text: ["start"] * (order - 1) + tokens(text)
    for i, text, _ in rows:
        if i % 5 != 1:
            words = pad(text)
            for at in range(order - 1, len(words)):
                counts.update(tuple(words[at - k:at + 1]) for k in range(order))
                counts.update(("context", *words[at - k:at]) for k in range(order))
    total, vocabulary = counts["context",], len({g for g in counts if len(g) == 1}) - 1
    out = []
    for i, text, _ in rows:
        words, base, score = pad(text), 0.0, 0.0
        for at in range(order - 1, len(words)):
            base += math.log10((counts[(words[at],)] + 0.5) / (total + 0.5 * (vocabulary + 1)))
            chance = 1 / (vocabulary + 1)
            for k in range(order):
                seen = counts[("context", *words[at - k:at])]
                weight = weights[k][1 if k == 0 else seen.bit_length()]
                chance = (1 - weight) * chance + weight * counts[tuple(words[at - k:at + 1])] / max(1, seen)
            score += math.log10(chance)
        out.append((i, len(tokens(text)), sum(counts[(w,)] > 0 for w in tokens(text)), total, base, score))
    return sorted(out)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counting(spark, monkeypatch, order):
    draw = random.Random(order)
    words = ["The", "the", "cat", "sat", "été", "on", "mat x", "\x1cz"]
    rows = [(i, draw.choice([" ", "\n"]).join(draw.choices(words, k=draw.randrange(12))), 0) for i in range(60)]
    rows += [(61, None, 0), (62, "", 0), (7, rows[7][1], 0), (66, "never seen before", 0), (68, "cat " * 3000, 0)]
    fitted = []
    keep = lm.fit_weights
    monkeypatch.setattr(lm, "fit_weights", lambda *given: fitted.append(keep(*given)) or fitted[-1])
    monkeypatch.setattr(lm, "SLICE_TOKENS", 40)
    monkeypatch.setattr(lm, "RANGE_KEYS", 3000)
    found = lm.score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id") % 5 != 1, order)
    found = sorted(map(tuple, found.collect()))
    expected = brute(rows, order, fitted[0])
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert np.allclose([r[4:] for r in found], [r[4:] for r in expected])


def test_held_out_texts_are_likelier_than_by_word_frequency(spark):
    draw = random.Random(8)
    after = {w: draw.choices(range(200), k=3) for w in range(200)}
    rows = []
    for i in range(300):
        words = [draw.randrange(200)]
        while len(words) < 50:
            words.append(draw.choice(after[words[-1]]) if draw.random() < 0.9 else draw.randrange(200))
        rows.append((i, " ".join(map(str, words)), 0))
    found = lm.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 != 1).collect()
    unseen = [r for r in found if r["doc_id"] % 5 == 1]
    assert all(r["score"] > 0.8 * r["base_score"] for r in unseen)


def test_nothing_to_learn_from(spark):
    texts = spark.createDataFrame([(1, "a b", 0), (None, None, 0)], SCHEMA)
    found = lm.score_texts(texts, F.lit(False)).collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["score"]) for r in found} == {(1, 3, 0, 0.0), (None, 1, 0, 0.0)}
    assert lm.score_texts(texts.limit(0), F.lit(True)).count() == 0
