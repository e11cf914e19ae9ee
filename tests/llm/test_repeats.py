"""Removal of repeated word and byte sequences against their definition. All texts are made up."""

import random

import pytest

from txnrisk.llm import substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, start string, doc string"


def prose(n, seed, words=("la", "ti", "mo", "ré", "xx", "o,", "ku", "zem", "A", "b")):
    return " ".join(random.Random(seed).choices(words, k=n))


def brute(rows, split, length):
    """Symbols left per row: windows of earlier (id, start) mark what they cover."""
    seen, covered = set(), {}
    for i, symbols in sorted(((i, split(t or "")) for i, t in rows), key=lambda r: r[0]):
        gone = [False] * len(symbols)
        for s in range(len(symbols) - length + 1):
            window = tuple(symbols[s:s + length])
            if window in seen:
                gone[s:s + length] = [True] * length
            seen.add(window)
        covered[i] = (symbols, gone)
    return covered


@pytest.fixture(scope="module")
def corpus():
    shared = prose(40, 1)
    rows = [(i, prose(random.Random(i).randrange(0, 120), 100 + i)) for i in range(10, 40)]
    rows += [(1, shared), (2, f"{prose(30, 2)} {shared} {prose(9, 3)}"), (3, f"x{shared}\n\n{shared}"), (4, None),
             (5, ""), (6, "a " * 400), (7, "a " * 30 + "b"), (8, shared), (9, " ".join(shared.split()[3:30])),
             (50, "é" * 300), (51, "é" * 149), (-5, prose(2500, 77)), (60, prose(2500, 77)[200:9000] + " end")]
    return rows


@pytest.mark.parametrize("bits", [27, 15])  # a sketch that tells windows apart, and a full one
def test_words_equal_brute_force(spark, corpus, bits):
    df = spark.createDataFrame([(*r, "", "") for r in random.Random(0).sample(corpus, len(corpus))], SCHEMA)
    expected = brute(corpus, lambda t: t.encode().split(), 20)
    found = substring_dedup.remove_repeats(df, 20, sketch_bits=bits).collect()
    assert len(found) == len(corpus)
    for row in found:
        words, gone = expected[row["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (len(words), sum(gone)), row["doc_id"]
        assert row["kept"].encode() == b" ".join(w for w, g in zip(words, gone) if not g)


def test_repeated_and_missing_ids(spark):
    text = prose(30, 5)
    df = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (2, text, "", ""), (None, text, "", "")], SCHEMA)
    found = sorted((r["doc_id"] or 99, r["n_removed"]) for r in substring_dedup.remove_repeats(df, 20).collect())
    assert found == [(1, 0), (1, 0), (2, 30), (99, 30)]
    assert substring_dedup.remove_repeats(df.limit(0), 20).count() == 0


@pytest.mark.parametrize("bits, group", [(27, 100_000), (15, 100_000), (27, 3)])
def test_bytes_equal_brute_force(spark, corpus, bits, group):
    df = spark.createDataFrame([(*r, "", "") for r in random.Random(0).sample(corpus, len(corpus))], SCHEMA)
    expected = brute(corpus, str.encode, 100)
    found = suffix_dedup.remove_repeats(df, 100, sketch_bits=bits, group_rows=group).collect()
    assert len(found) == len(corpus)
    for row in found:
        data, gone = expected[row["doc_id"]]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(data), sum(gone), spans), row["doc_id"]
        assert bytes(row["kept"]) == bytes(b for b, g in zip(data, gone) if not g)


def test_longest_previous_factors_equal_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        data = bytes(rng.choices(b"ab", k=rng.randrange(1, 90)))
        found = suffix_dedup.longest_previous_factors(data, 12).tolist()
        for i, value in enumerate(found):
            best = max((n for j in range(i) for n in range(13) if data[j:j + n] == data[i:i + n] and i + n <= len(data)),
                       default=0)
            assert value == best, (data, i)


def test_bytes_of_repeated_and_missing_ids(spark):
    text = prose(60, 5)
    df = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (2, text, "", ""), (None, text, "", "")], SCHEMA)
    size = len(text.encode())
    found = sorted((r["doc_id"] or 99, r["n_removed"]) for r in suffix_dedup.remove_repeats(df, 100).collect())
    assert found == [(1, 0), (1, 0), (2, size), (99, size)]
    assert suffix_dedup.remove_repeats(df.limit(0), 100).count() == 0
