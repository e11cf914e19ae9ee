"""Exact token counts of texts, for budgets and truncation."""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.bpe import CHUNKS, ChunkCache, PrefixEncoder, TextPrefixes, longest_within, prefix_counts, shared_encoder
from txnrisk.llm.texts import kept, map_rows


class SpecialAwareCounter:
    """Counts like a tokenizer file's library: its added tokens count one wherever they occur."""

    def __init__(self, content: bytes):
        self.encoder: PrefixEncoder = shared_encoder(content)
        added = [t["content"] for t in json.loads(content).get("added_tokens", [])] \
            if content.lstrip().startswith(b"{") else []
        self.added = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") \
            if added else None
        self.chunks = ChunkCache(lambda chunk: len(self.encoder.chunk(chunk)))

    def count(self, text: str, budget: int | None = None) -> tuple[int, int]:
        """Tokens of a text, and the length of its longest prefix within ``budget`` tokens."""
        parts = self.added.split(text) if self.added else [text]
        total = kept = 0
        for i, part in enumerate(parts):
            if i % 2:
                counts, chunks = [1], [part]
            else:
                chunks = CHUNKS.findall(part)
                counts = list(map(self.chunks.__getitem__, chunks))
            more = sum(counts)
            if budget is None or total + more <= budget:
                kept += len(part)
            elif total <= budget:
                totals = list(accumulate(counts, initial=total))
                at = bisect_right(totals, budget) - 1
                kept += sum(map(len, chunks[:at]))
                kept += 0 if i % 2 else longest_within(prefix_counts(self.encoder, chunks[at]), budget - totals[at])
                budget = -1
            total += more
        return total, kept

    def prefixes(self, text: str) -> TextPrefixes:
        """Table that answers prefix counts and truncation of a text without added tokens."""
        return TextPrefixes(self.encoder, text)


def shared_counter(content: bytes) -> SpecialAwareCounter:
    return kept("counter", content, lambda: SpecialAwareCounter(content))


def token_counts(texts: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text", budget: int = 1024) -> DataFrame:
    """Per row: id, UTF-8 bytes, tokens, whether they exceed ``budget``, and where to cut.

    ``tokenizer`` is the path of a byte-level BPE file (JSON or ranks) that the
    Spark driver can read.  ``keep_chars`` is the length in characters of the
    longest prefix within the budget.  A null text counts as empty.  Rows are
    independent: repeated rows give repeated results, other columns are ignored.
    """
    with open(tokenizer, "rb") as file:
        content = texts.sparkSession.sparkContext.broadcast(file.read())

    def make():
        counter = shared_counter(content.value)

        def apply(ids, values):
            values = [v or "" for v in values]
            tokens, kept = zip(*(counter.count(v, budget) for v in values))
            return ids, [len(v.encode()) for v in values], tokens, [n > budget for n in tokens], kept
        return apply

    rows = texts.select(F.col(id_column).cast("long"), F.col(text_column))
    return map_rows(rows, make, f"{id_column} long, n_bytes long, n_tokens long, "
                                "over_limit boolean, keep_chars long")
