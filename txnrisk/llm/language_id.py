"""Language of texts and of the spans in mixed ones.

The script of a word (by code point ranges) narrows the languages it can be
in.  Each word gets a log-likelihood per language from its character trigrams.
The labels of a text are the path of highest total score when changing the
language between two words costs a penalty (Viterbi).
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.texts import map_rows, text_column

UNDETERMINED = "und"
WORDS = regex.compile(r"\p{L}+")
# First code point and name of each script range; a range ends where the next begins.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
           (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
           (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
           (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"),
           (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other")]
_STARTS = [start for start, _ in SCRIPTS]
# Share of a language's letters that a script needs to count as one of its scripts.
SCRIPT_SHARE = 0.01
# Distinct words whose scores a worker keeps.
KNOWN_WORDS = 500_000


def script(character: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(character)) - 1][1]


def trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


@dataclass
class Model:
    """Trigram log-probabilities per language, and the scripts each is written in."""

    languages: list[str]
    grams: dict[str, list[float]]
    unseen: list[float]
    scripts: dict[str, list[bool]]


def fit(labelled: DataFrame, max_rows: int = 20_000, column: str = "text",
        language_column: str = "lang", id_column: str = "doc_id") -> Model:
    """Count trigrams on a bounded sample of labelled texts.

    The sample is chosen by a hash of id and text, so that copies of a text are
    sampled like other rows, and has about ``max_rows`` rows.  Rows whose text or
    language is null are not used.
    """
    rows = labelled.select(F.col(column).alias("text"), F.col(language_column).alias("lang"),
                           F.xxhash64(id_column, column).alias("hash"))
    share = min(1.0, max_rows / max(1, rows.filter("lang is not null").count()))
    sample = rows.dropna().filter(F.pmod("hash", F.lit(1_000_000)) < int(1_000_000 * share)) \
        .select("text", "lang")

    def make():
        def apply(texts, languages):
            counts: dict[str, Counter] = defaultdict(Counter)
            for text, language in zip(texts, languages):
                counts[language].update(WORDS.findall(text.lower()))
            out: Counter = Counter()
            for language, words in counts.items():
                for word, n in words.items():
                    for gram in trigrams(word):
                        out[language, gram] += n
            keys = list(out)
            return [k[0] for k in keys], [k[1] for k in keys], [out[k] for k in keys]
        return apply

    counted = map_rows(sample, make, "lang string, gram string, n long").groupBy("gram", "lang") \
        .agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in counted})
    place = {language: i for i, language in enumerate(languages)}
    totals, letters = np.zeros(len(languages)), defaultdict(lambda: np.zeros(len(languages)))
    table = defaultdict(lambda: np.zeros(len(languages)))
    for r in counted:
        table[r["gram"]][place[r["lang"]]] += r["n"]
        totals[place[r["lang"]]] += r["n"]
        letters[script(r["gram"][1])][place[r["lang"]]] += r["n"]
    size = totals + 0.5 * (len(table) + 1)
    return Model(languages, {g: np.log((c + 0.5) / size).tolist() for g, c in table.items()},
                 np.log(0.5 / size).tolist(),
                 {s: (c >= SCRIPT_SHARE * totals).tolist() for s, c in letters.items()})


class Labeller:
    """Labels the words of texts with the languages of a model."""

    def __init__(self, model: Model, penalty: float):
        self.model, self.penalty = model, penalty
        self.known: dict[str, int] = {}
        self.scores = np.empty((KNOWN_WORDS, len(model.languages)))

    def word_scores(self, word: str) -> list[float]:
        grams, unseen = self.model.grams, self.model.unseen
        totals = [sum(scores) for scores in zip(*[grams.get(g, unseen) for g in trigrams(word)])]
        allowed = self.model.scripts.get(script(word[0]))
        if allowed is None or not any(allowed):
            return [0.0] * len(unseen)  # a script that no language uses says nothing
        least = min(totals) - 2 * self.penalty
        return [total if fits else least for total, fits in zip(totals, allowed)]

    def matrix(self, words: list[str]) -> np.ndarray:
        known = self.known
        new = {w for w in words if w not in known}
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = set(words)
            if len(new) > KNOWN_WORDS:
                return np.array([self.word_scores(w) for w in words])
        for word in new:
            self.scores[len(known)] = self.word_scores(word)
            known[word] = len(known)
        return self.scores[[known[w] for w in words]]

    def path(self, scores: np.ndarray) -> np.ndarray:
        """Best language of each word.

        If no run of words favours another language over the text's best one by
        more than half the penalty, no change can pay, and the best language
        alone is the best path.
        """
        totals = scores.sum(axis=0)
        best = int(totals.argmax())
        ahead = np.vstack([np.zeros(len(totals)), np.cumsum(scores - scores[:, [best]], axis=0)])
        if (ahead - np.minimum.accumulate(ahead, axis=0)).max() <= self.penalty / 2:
            return np.full(len(scores), best)
        return self.viterbi(scores)

    def viterbi(self, scores: np.ndarray) -> np.ndarray:
        width, rows = scores.shape[1], scores.tolist()
        reach, came = rows[0], []
        for row in rows[1:]:
            top = max(reach)
            switch, leader = top - self.penalty, reach.index(top)
            came.append([i if reach[i] >= switch else leader for i in range(width)])
            reach = [(r if r >= switch else switch) + s for r, s in zip(reach, row)]
        at = reach.index(max(reach))
        labels = [at]
        for step in reversed(came):
            at = step[at]
            labels.append(at)
        return np.array(labels[::-1])

    def label(self, text: str) -> tuple[str, float, list[dict]]:
        """Main language, its share of the letters, and the spans of each language."""
        lowered = text.lower()
        words = WORDS.findall(lowered)
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0, []
        labels, names = self.path(self.matrix(words)), self.model.languages
        changes = np.flatnonzero(np.diff(labels)) + 1
        if not len(changes):
            return names[labels[0]], 1.0, [{"start": 0, "end": len(text), "lang": names[labels[0]]}]
        letters = np.bincount(labels, [len(w) for w in words], len(names))
        # Lower-casing can change a text's length, so spans are found in the text itself.
        starts = [m.start() for m in WORDS.finditer(text)]
        edges = [0, *(starts[c] if c < len(starts) else len(text) for c in changes.tolist()), len(text)]
        spans = [{"start": a, "end": b, "lang": names[labels[i]]}
                 for a, b, i in zip(edges, edges[1:], [0, *changes.tolist()])]
        return names[int(letters.argmax())], float(letters.max() / letters.sum()), spans


def identify(texts: DataFrame, model: Model, penalty: float = 30.0, id_column: str = "doc_id",
             column: str = "text") -> DataFrame:
    """Id, main language, score (its share of the letters, 0 to 1) and language spans of every text.

    A text that is null or has no letter is ``und`` with score 0.  Span offsets
    are code points.  Rows are independent; other columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def make():
        labeller = Labeller(shared.value, penalty)
        return lambda ids, values: (ids, *zip(*(labeller.label(v or "") for v in values)))

    rows = texts.select(F.col(id_column).cast("long"), F.col(column))
    return map_rows(rows, make, f"{id_column} long, lang_pred string, score double, "
                                "spans array<struct<start: int, end: int, lang: string>>")


def keep_identified(texts: DataFrame, model: Model, penalty: float = 30.0, column: str = "text",
                    language_column: str = "lang") -> DataFrame:
    """``texts`` without rows whose language can't be told; a missing label is filled in."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def make():
        labeller = Labeller(shared.value, penalty)
        return lambda text: labeller.label(text or "")[0]

    found = texts.withColumn("_found", text_column(F.col(column), make, "string"))
    return found.filter(F.col("_found") != UNDETERMINED) \
        .withColumn(language_column, F.coalesce(language_column, "_found")).drop("_found")
