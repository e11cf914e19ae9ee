"""Personal data: plain spans against the plain patterns, disguises, and offsets. All data is made up."""

import random
import re

import pytest

from txnrisk.llm import pii


def by_definition(text):
    """The patterns as stated, on the whole text."""
    found = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in re.sub("[ -]", "", m[0])]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_plain_spans_equal_the_stated_patterns():
    rng = random.Random(3)
    pieces = ["@", "@@", ".", "..", "a", "b-c", "x@y.z", "+", "+49", "0", "12", "255", "256", "1.2.3", " ", "-",
              "4111 1111 1111 1111", "5500005555555559", "(0)", "é", "%", "_"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert pii.find_plain(text) == by_definition(text), repr(text)


@pytest.mark.parametrize("text, kind, found", [
    ("write to jane.doe (at) mail [dot] example [dot] org now", "email",
     "jane.doe (at) mail [dot] example [dot] org"),
    ("ask bob at example dot com today", "email", "bob at example dot com"),
    ("mail jаne＠example．com, please", "email", "jаne＠example．com"),
    ("host 10 dot 0 dot 0 dot 17 is up", "ip", "10 dot 0 dot 0 dot 17"),
    ("ring plus four nine one five one two three four five six now", "phone",
     "plus four nine one five one two three four five six"),
    ("card ４１１１ 1111 1111 1111.", "card", "４１１１ 1111 1111 1111"),
    ("card four one one one one one one one one one one one one one one one", "card",
     "four one one one one one one one one one one one one one one one"),
    ("a jo​e@example.com", "email", "jo​e@example.com"),
    ("ring plus one 415 555 0100 now", "phone", "plus one 415 555 0100"),
    ("ring plus two two two two two two two two two now", "phone", "plus two two two two two two two two two"),
    ("ask jane at mail dot\ncom today", "email", "jane at mail dot\ncom"),
    ("ring plus fıve FİVE one one one one one one one now", "phone", "plus fıve FİVE one one one one one one one"),
    ("Tel. plus vier neun eins fünf eins zwei drei null sechs sieben acht, danke", "phone",
     "plus vier neun eins fünf eins zwei drei null sechs sieben acht"),
    ("au plus trois trois six un deux quatre cinq sept huit neuf zéro merci", "phone",
     "plus trois trois six un deux quatre cinq sept huit neuf zéro"),
    ("llama al más tres cuatro seis uno dos cinco siete ocho nueve cero hoy", "phone",
     "más tres cuatro seis uno dos cinco siete ocho nueve cero"),
    ("plus vier neun eins fu\u0308nf eins zwei drei vier acht", "phone",
     "plus vier neun eins fu\u0308nf eins zwei drei vier acht"),
])
def test_disguised_spans_map_to_source(text, kind, found):
    start = text.index(found)
    plain, every = pii.find_all(text)
    added = [s for s in every if s not in plain]
    if plain:  # a part is plain: it stays, and nothing is laid over it
        assert set(plain) <= set(every)
    else:
        assert added == [(kind, start, start + len(found))]


def test_quick_check_skips_no_disguise(monkeypatch):
    rng = random.Random(5)
    pieces = ["plus", "one", "Two", "NİNE", "fıve", "oh", "uno", "FÜNF", "ze\u0301ro", "más", "415", "555 0100",
              "at", "jane", "mail", "dot", "Punkt", "com", "(at)", "[ dot ]", "{.}", "<@>", "4", ","]
    texts = ["".join(p + rng.choice([" ", " ", "\n", "\t", "-", ", ", "\xa0"]) for p in rng.choices(pieces, k=12))
             for _ in range(20_000)]
    quick = [pii.find_all(text) for text in texts]
    monkeypatch.setattr(pii, "_may_hide", lambda text: True)
    assert quick == [pii.find_all(text) for text in texts]
    assert sum(plain != every for plain, every in quick) > 100


def test_digit_words_of_each_language():
    for words in ("zero one two three four five six seven eight nine",
                  "null eins zwei drei vier fünf sechs sieben acht neun",
                  "zéro un deux trois quatre cinq six sept huit neuf",
                  "cero uno dos tres cuatro cinco seis siete ocho nueve"):
        assert pii.rewrite(words)[0] == "0123456789"


@pytest.mark.parametrize("text", [
    "We met at noon and looked at the dot in the sky.", "One or two of the three came at four.",
    "Le point est là, été à la forêt.", "f(x) at (3.5) [.] 1 2 3", "", "x" * 50_000, "1" * 50_000, "@" * 20_000,
])
def test_clean_text_stays_clean(text):
    assert pii.find_all(text) == ([], [])
    assert pii.redact(text) == text


def test_columns_and_odd_rows(spark):
    text = "a@b.co, +49 151 2345678 and 10.0.0.1"
    df = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, None, None), (2, "", "y")],
                               "doc_id long, text string, spans string")
    rows = pii.personal_data(df).collect()
    assert sorted(len(r["spans"]) for r in rows) == [0, 0, 3, 3]
    cleaned = {r["text"] for r in pii.redact_column(df).collect()}
    assert cleaned == {"[email], [phone] and [ip]", None, ""}
    assert pii.redact_column(df).columns == df.columns
    assert pii.personal_data(df.limit(0)).count() == 0


def test_address_parts_may_have_any_number_of_zeros():
    """Made-up addresses with very long parts."""
    zeros = "0" * 5000
    assert pii.find_plain(f"1.2.3.{zeros}") == [("ip", 0, 5006)]
    assert pii.find_plain(f"1.2.3.{zeros}255") == [("ip", 0, 5009)]
    assert pii.find_plain(f"1.2.3.{zeros}256") == []
