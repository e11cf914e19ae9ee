"""Find personal data in texts, also where it is written in disguise.

Plainly written identifiers are found by pattern.  For disguised ones a
transducer rewrites the text (look-alike characters, spelled-out digits,
"(at)" and "dot") and keeps, for each character it writes, the source span it
came from.  The same patterns then run on the rewritten text, and their
matches are mapped back to source offsets.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.texts import map_rows, text_column

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# The domain part; the local part is the longest run before it (see _emails).
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?:at|arroba)"
_DOT = r"(?:dot|punto|punkt|point)"
# Last parts of a domain that make a bare "at ... dot ..." an address and not a sentence.
_DOMAIN_ENDS = r"(?:com|org|net|edu|gov|info|biz|io|co|de|fr|uk|eu|ch|nl|pl|br|mx|ar|jp|cn|ca|au)"
# English, German, French and Spanish, with the spellings used where accents are missing.
_DIGIT_WORDS = {word: str(digit) for digit, words in enumerate((
    "zero oh null zéro cero", "one eins un uno", "two zwei zwo deux dos", "three drei trois tres",
    "four vier quatre cuatro", "five fünf fuenf funf cinq cinco", "six sechs seis", "seven sieben sept siete",
    "eight acht huit ocho", "nine neun neuf nueve")) for word in words.split()}
# An accent may be a character of its own.
_WORD = f"(?:{'|'.join(_DIGIT_WORDS)}|ze\u0301ro|fu\u0308nf)"
_PLUS = "(?:plus|más|mas|ma\u0301s)"
# Rules of the transducer, tried in this order at each place.
_RULES = re.compile(
    rf"(?P<number>\b(?:{_PLUS}[\s-]+)?{_WORD}(?:[\s,-]+(?:{_DOT}[\s-]+)?(?:{_WORD}|[0-9]+)\b){{3,}})"
    rf"|(?P<at>\s*[\[({{<]\s*(?:{_AT}|@)\s*[\])}}>]\s*"
    rf"|(?<=[a-z0-9])\s+{_AT}\s+"
    rf"(?=[a-z0-9-]+(?:\s+{_DOT}\s+[a-z0-9-]+)*\s+{_DOT}\s+{_DOMAIN_ENDS}\b))"
    rf"|(?P<dot>\s*[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*|(?<=[a-z0-9])\s+{_DOT}\s+(?=[a-z0-9]))",
    re.IGNORECASE)
_NUMBER_PARTS = re.compile(rf"\b(?:{_WORD}|(?P<dot>{_DOT})|(?P<plus>{_PLUS}))\b|[0-9]", re.IGNORECASE)
# One of these is in every folded text that a rule matches, and each is quick to search for.
_HINTS = [re.compile(rf"{_WORD}(?:[\s,-]+(?:{_DOT}[\s-]+)?(?:{_WORD}|[0-9]+)\b){{2}}"),
          re.compile(rf"{_DOT}\s"), re.compile(rf"[\[({{<]\s*(?:{_AT}|{_DOT}|[@.])\s*[\])}}>]")]
_SIGNS = {"dot": ".", "plus": "+"}
# Cyrillic and Greek letters that look like the Latin letter beside them.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвАВЕКМНОРСТХІЅЈοαρνΟΑΒΕΗΙΚΜΝΡΤΧΖ",
                       "aeopcyxijsdhkmtbABEKMHOPCTXISJoapvOABEHIKMNPTXZ", strict=True))


@lru_cache(maxsize=4096)
def plain_character(c: str) -> str:
    """The ASCII character that ``c`` imitates, nothing for invisible ones, else ``c``."""
    if c in _LOOKALIKES:
        return _LOOKALIKES[c]
    if unicodedata.category(c) == "Cf":
        return ""
    digit = unicodedata.decimal(c, None)
    folded = str(digit) if digit is not None else unicodedata.normalize("NFKC", c)
    return folded if len(folded) == 1 and folded.isascii() else c


def _folded(text: str) -> str:
    """Lower case with composed accents, and Turkish letters that match an i when case is ignored as i."""
    low = text.lower()
    return low if low.isascii() else unicodedata.normalize("NFC", low).replace("i\u0307", "i").replace("ı", "i")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    taken = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > taken and _LOCAL_END.match(text, start - 1):
            start -= 1
        if start < match.start():
            taken = match.end()
            yield start, taken


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Spans written plainly, leftmost and non-overlapping per kind, by kind then start."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(value := part.lstrip("0")) <= 3 and int(value or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def rewrite(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """Text without disguises, each character's source start and end, and where it differs."""
    changes = {c: p for c in set(text) if not c.isascii() and (p := plain_character(c)) != c}
    lowered = "".join(changes.get(c, c) for c in text) if changes else text
    kept = [i for i, c in enumerate(text) if changes.get(c, c)] if changes else range(len(text))
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    changed: list[int] = []

    def copy(first: int, last: int) -> None:
        for i in range(first, last):
            if text[kept[i]] != lowered[i] or i and kept[i] - kept[i - 1] > 1:
                changed.append(len(out))
            out.append(lowered[i])
            starts.append(kept[i])
            ends.append(kept[i] + 1)

    done = 0
    for match in _RULES.finditer(lowered):
        copy(done, match.start())
        if match["number"]:
            written = [(_SIGNS.get(p.lastgroup) or _DIGIT_WORDS.get(_folded(p[0]), p[0]), *p.span())
                       for p in _NUMBER_PARTS.finditer(lowered, *match.span())]
        else:
            written = [("@" if match["at"] else ".", *match.span())]
        for c, a, b in written:
            changed.append(len(out))
            out.append(c)
            starts.append(kept[a])
            ends.append(kept[b - 1] + 1)
        done = match.end()
    copy(done, len(lowered))
    return "".join(out), starts, ends, changed


def _may_hide(text: str) -> bool:
    """Whether the transducer would change anything."""
    if not text.isascii() and any(not c.isascii() and plain_character(c) != c for c in set(text)):
        return True
    low = _folded(text)
    return any(hint.search(low) for hint in _HINTS) and _RULES.search(text) is not None


def find_all(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: plain ones and disguised ones that overlap none of their kind."""
    plain = find_plain(text)
    if not _may_hide(text):
        return plain, plain
    clear, starts, ends, changed = rewrite(text)
    disguised, at = set(changed), []
    for kind, first, last in find_plain(clear) if disguised else ():
        span = (kind, starts[first], ends[last - 1])
        if not disguised.isdisjoint(range(first, last)) and not any(
                k == kind and a < span[2] and span[1] < b for k, a, b in plain):
            at.append(span)
    return plain, sorted(plain + at, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans merge."""
    out, done = [], 0
    for kind, start, end in sorted(find_all(text)[1], key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def personal_data(texts: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """Id, plainly written spans and all spans of every text, as arrays of (kind, start, end).

    Offsets are code points, ends exclusive.  A null text counts as empty.
    Rows are independent; other columns are ignored.
    """
    def make():
        def apply(ids, values):
            plain, every = zip(*(find_all(v or "") for v in values))
            to_rows = lambda found: [[dict(zip(("kind", "start", "end"), s)) for s in f] for f in found]
            return ids, to_rows(plain), to_rows(every)
        return apply

    span = "array<struct<kind: string, start: int, end: int>>"
    rows = texts.select(F.col(id_column).cast("long"), F.col(column))
    return map_rows(rows, make, f"{id_column} long, plain_spans {span}, spans {span}")


def redact_column(texts: DataFrame, column: str = "text") -> DataFrame:
    """``texts`` with personal data in one column replaced; null stays null, other columns as they are."""
    clean = text_column(F.col(column), lambda: lambda text: None if text is None else redact(text), "string")
    return texts.withColumn(column, clean)
