"""Ranked search against counting every term of every document."""

import math
import random
import re
from collections import Counter

from txnrisk.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    total = sum(1 for _, c in counted if c)
    words = sum(c.total() for _, c in counted)
    seen = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * total // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * seen[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                found.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    vocabulary = ["One", "two", "THREE", "été", "ÉTÉ", "x1", "straße", "漢字", "on", "ones", "İ", "a"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", "-", "\n", ", ", "\x00", "_"]) for _ in range(n))
    docs = [(i, text(draw.randrange(30))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "one " * 5000), (203, "...!"), (204, docs[7][1]), (7, docs[7][1])]
    items = [(i, text(draw.randrange(1, 6))) for i in range(9)] + [(20, None), (21, "unseen"), (22, "?")]
    texts = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    expected = brute(docs, items, 4)
    assert sorted(map(tuple, lexical_search.rank_documents(texts, asked, k=4).collect())) == expected
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 40)
    monkeypatch.setattr(lexical_search, "_SCORES", 16)
    assert sorted(map(tuple, lexical_search.rank_documents(texts, asked, k=4).collect())) == expected


def test_empty_tables_and_rows_without_an_id(spark):
    texts = spark.createDataFrame([(None, "red fox"), (3, "red fox"), (4, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "fox red"), (None, "blue")], "item_id long, text string")
    found = lexical_search.rank_documents(texts, items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in sorted(found, key=lambda r: (r[0] or 0, r[1]))] \
        == [(None, 1, 4), (1, 1, 3), (1, 2, None)]
    assert lexical_search.rank_documents(texts.limit(0), items).count() == 0
    assert lexical_search.rank_documents(texts, items.limit(0)).count() == 0
