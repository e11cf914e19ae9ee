"""Language, near-duplicate and benchmark operators on small made-up rows."""

import itertools
import random
from math import inf

import numpy as np
import pytest
import xxhash

from txnrisk.llm import components, decontamination, fingerprints, language_id, simhash

ODD = "doc_id long, text string, lang string, fingerprint string"


def vocabulary(seed, letters):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(400)]


EN, XX = vocabulary(1, "etaoinshr"), vocabulary(2, "aeiouñklp")


def prose(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(w, 60, i), lang, "") for i, (w, lang) in enumerate([(EN, "en"), (XX, "xx")] * 20)]
    return language_id.fit(spark.createDataFrame([*rows, (99, None, "en", ""), (98, "abc", None, "")], ODD))


def test_languages_of_new_and_mixed_texts(spark, model):
    mixed = prose(EN, 30, 901) + " " + prose(XX, 60, 902)
    rows = [(1, prose(EN, 40, 900)), (2, prose(XX, 40, 903)), (3, mixed), (4, None), (5, "12 !? ½ ² Ⅷ ①"), (6, ""),
            (7, "Ж" * 30_000), (1, prose(EN, 40, 900))]
    df = spark.createDataFrame([(*r, "zz", "") for r in rows], ODD)
    found = {(r["doc_id"], r["lang_pred"]): r for r in language_id.identify(df, model).collect()}
    assert {k for k in found if k[0] != 7} == {(1, "en"), (2, "xx"), (3, "xx"), (4, "und"), (5, "und"), (6, "und")}
    spans = found[3, "xx"]["spans"]
    assert [s["lang"] for s in spans] == ["en", "xx"]
    assert abs(spans[1]["start"] - len(prose(EN, 30, 901))) < 12
    assert all(0 <= r["score"] <= 1 for r in found.values())
    kept = language_id.keep_identified(df, model)
    assert kept.columns == df.columns and kept.count() == 5
    assert language_id.identify(df.limit(0), model).count() == 0


def test_rare_languages_keep_their_trigrams(spark):
    rows = [(i, prose(EN, 200, i), "en", "") for i in range(20)] + [(50, prose(XX, 20, 50), "xx", "")]
    model = language_id.fit(spark.createDataFrame(rows, ODD))
    assert model.languages == ["en", "xx"]
    for i, language in enumerate(model.languages):
        own = {g for _, text, lang, _ in rows if lang == language for word in text.split() for g in language_id.trigrams(word)}
        assert {g for g, scores in model.grams.items() if scores[i] > model.unseen[i]} == own


def test_copies_are_sampled_like_other_rows(spark):
    """Each language has one text in many copies; half of the rows must still hold every language."""
    rows = [(i, prose(EN, 9, i % 12), f"l{i % 12:02d}", "") for i in range(600)]
    model = language_id.fit(spark.createDataFrame(rows, ODD), max_rows=300)
    assert model.languages == sorted({r[2] for r in rows})


def test_path_is_the_best_of_all_paths(model):
    rng = np.random.default_rng(0)
    labeller = language_id.Labeller(model, penalty=2.0)
    for _ in range(300):
        scores = rng.normal(size=(6, 3)) * 1.5
        value = lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(map(value, itertools.product(range(3), repeat=6)))
        assert value(labeller.path(scores).tolist()) == pytest.approx(best)


def by_definition(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0D]+", lowered) if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    base = prose(EN, 300, 7)
    texts = [base, base, base.upper(), base.replace(base.split()[5], "zz", 1), None, "", "one", "One two",
             "İ one\x1ctwo\x0bthree four", prose(XX, 50, 1), prose(XX, 5000, 2)]
    texts += [" ".join(w if i != n else "new" for i, w in enumerate(base.split())) for n in range(0, 300, 9)]
    rows = [(100 - i, t, "", "") for i, t in enumerate(texts)] + [(100, base, "", ""), (None, "lone", "", "")]
    prints = [by_definition(t) for _, t, *_ in rows]
    reach = {i: {i} for i in range(len(rows))}
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and reach[a] is not reach[b]:
            reach[a] |= reach[b]
            for i in reach[a]:
                reach[i] = reach[a]
    ids = [r[0] if r[0] is not None else inf for r in rows]
    expected = sorted((ids[i], f"{prints[i]:016x}", min(ids[j] for j in reach[i])) for i in range(len(rows)))
    df = spark.createDataFrame(rows, ODD)
    found = sorted(tuple(inf if v is None else v for v in r) for r in simhash.near_duplicates(df).collect())
    assert found == expected
    kept = simhash.keep_one(df)
    assert kept.columns == df.columns
    assert sorted(inf if r["doc_id"] is None else r["doc_id"] for r in kept.collect()) \
        == sorted({x[2] for x in expected})
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_every_close_pair_shares_a_subgrid():
    rng = random.Random(2)
    masks = simhash.subgrid_masks(3)
    unary = lambda x: (x | x >> 1) & simhash._EVEN_BITS | (x & x >> 1 & simhash._EVEN_BITS) << 1
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a
        for _ in range(3):
            b ^= 1 << rng.randrange(64)
        assert (unary(a) ^ unary(b)).bit_count() <= (a ^ b).bit_count()
        assert any((unary(a) ^ unary(b)) & m & (1 << 64) - 1 == 0 for m in masks)


def test_long_texts_are_counted_in_parts(monkeypatch):
    texts = [prose(EN, 90, 1), "", prose(XX, 200, 2), "a"]
    whole = fingerprints.fingerprints(texts, 3)
    monkeypatch.setattr(fingerprints, "_CHUNK", 7)
    assert fingerprints.fingerprints(texts, 3).tolist() == whole.tolist() == [by_definition(t) for t in texts]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(200, 200), (7, 3), (130, 100)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 131), 100)}


def test_leaks_need_question_and_answer(spark, monkeypatch):
    questions = [(i, prose(EN, 20, 50 + i), prose(XX, 5, 50 + i)) for i in range(70)]
    items = spark.createDataFrame([*questions, (90, None, None), (91, "", "")],
                                  "item_id long, question string, answer string")
    _, question, answer = questions[3]
    edited = question.split()
    edited[0] = "changed"
    rows = [(1, f"{prose(EN, 200, 1)} {question} {answer} {prose(EN, 90, 2)}"), (2, question), (3, answer),
            (4, prose(EN, 5000, 3)), (5, None), (6, ""), (7, f"{' '.join(edited)}\n{answer.upper()}"),
            (7, f"{' '.join(edited)}\n{answer.upper()}"), (None, f"{question}. {answer}!")]
    df = spark.createDataFrame([(*r, "", "") for r in rows], ODD)
    for size in (20_000, 25):  # one index, and several
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        found = [tuple(r)[:2] for r in decontamination.find_leaks(df, items).collect()]
        assert sorted(found, key=str) == [(1, 3), (7, 3), (7, 3), (None, 3)]
        clean = decontamination.drop_leaking(df, items)
        assert [r["doc_id"] for r in clean.collect()] == [2, 3, 4, 5, 6] and clean.columns == df.columns
    assert decontamination.find_leaks(df, items.limit(0)).count() == 0


def test_scores_do_not_depend_on_how_items_are_split(spark, monkeypatch):
    questions = [(i, prose(EN[:20 + 5 * i], 20 + i, i), prose(XX, 5, i)) for i in range(30)]
    items = spark.createDataFrame(questions, "item_id long, question string, answer string")
    rows = [(i, f"new {q.split(' ', 1)[1]} {a} {prose(EN, 60, i)}") for i, q, a in questions]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for size in (20_000, 7):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        leaks = decontamination.find_leaks(df, items).collect()
        found.append(sorted((*r[:2], *(round(x, 9) for x in r[2:])) for r in leaks))
    assert found[0] == found[1] and len(found[0]) >= 30


def test_wand_finds_all_above_the_threshold():
    rng = random.Random(8)
    index = decontamination.ItemIndex([(i, prose(EN[:60], 12, i), "") for i in range(100)])
    for _ in range(200):
        words = set(rng.choices(EN[:60], k=30))
        scores = {}
        for block in index.postings:
            for w in words & block.keys():
                for i, value in block[w]:
                    scores[i] = scores.get(i, 0) + value
        found = [x for b in range(decontamination.BLOCKS) for x in index.above_threshold(words, b)]
        assert {i for i, _ in found} == {i for i, s in scores.items() if s >= 1 - 1e-6}


def test_stored_items_are_split_at_their_last_sentence():
    assert decontamination.split_item("What is it? Two words.\nA thing.") == ("What is it? Two words.", "A thing.")
    assert decontamination.split_item("only one") == ("only one", "")
