"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one valid last token: the token
its BPE encoding ends with.  A token may follow another only if encoding the
two together gives the same two tokens back.  Storing the last token and the
token count of each prefix gives the encoding of the whole piece, the count of
any prefix, and exact appends that never look at earlier bytes again.

A text is first cut into chunks (a run of white space and the run of other
characters after it).  The split pattern never matches across a chunk
boundary, and never looks past one, so that chunks are encoded independently
and repeated chunks only once.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left

import numpy as np
import regex

from txnrisk.llm.texts import kept

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Unicode's White_Space characters, which \s means in the pattern above.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{_WHITE}").replace(r"\s", f"[{_WHITE}]")
                       .replace(r"\S", f"[^{_WHITE}]"))
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{_WHITE}]", c))
CHUNKS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
# The same, but a word of ASCII letters ends its chunk: it is one piece, whatever punctuation comes after it.
WORDS = re.compile(f" ?[A-Za-z]++(?![^\\x00-\\x7F])|{CHUNKS.pattern}")
# Entries a cache may hold: bounds a worker's memory.
CACHE_ENTRIES = 500_000


def pieces(text: str) -> list[str]:
    """Matches of the split pattern; a lone ASCII word, by far the most frequent text, needs no search."""
    return [text] if text.isascii() and text.removeprefix(" ").isalpha() else PIECES.findall(text)


def shown_bytes() -> dict[int, str]:
    """How JSON files show each byte: printable ones as themselves, the rest in order from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ids from the content of a rank file or a tokenizer's JSON file."""
    if not content.lstrip().startswith(b"{"):
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in content.splitlines() if line)}
    vocabulary = json.loads(content)["model"]["vocab"]
    to_byte = {c: b for b, c in shown_bytes().items()}
    return {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items()
            if all(c in to_byte for c in token)}


class Cache(dict):
    """Remember a function's results for up to a number of keys, mostly the frequent ones.

    When half the places are taken, these entries become the old ones, and the
    former old ones go, but for those asked for in the meantime.
    """

    def __init__(self, function, entries: int):
        super().__init__()
        self.function, self.half, self.old = function, entries // 2, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= self.half:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class PrefixTable:
    """Last token and token count of every byte prefix of one piece."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data = encoder, b""
        self.last: list[int] = [-1]
        self.count: list[int] = [0]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the piece; entries of earlier prefixes stay as they are."""
        start = len(self.data)
        data = self.data = self.data + more
        last, count, follows = self.last, self.count, self.encoder.follows
        rank, longest = self.encoder.ranks.get, self.encoder.longest
        for end in range(start + 1, len(data) + 1):
            for begin in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = rank(data[begin:end])
                if token is not None and follows[last[begin] << 32 | token]:
                    last.append(token)
                    count.append(count[begin] + 1)
                    break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Edit bytes [start, end): encode from there on until the old table fits again.

        An entry follows from the bytes and entries of one token's length before
        it.  Once that many new entries equal the old ones, so do all later ones.
        """
        last, count, tail = self.last, self.count, self.data[end:]
        self.data, self.last, self.count = self.data[:start], last[:start + 1], count[:start + 1]
        self.append(new)
        width = self.encoder.longest
        for done in range(width, len(tail) + width, width):
            self.append(tail[done - width:done])
            old = slice(end + done - width + 1, end + done + 1)
            more = {n - o for n, o in zip(self.count[-width:], count[old])}
            if done < len(tail) and len(more) == 1 and self.last[-width:] == last[old]:
                self.data += tail[done:]
                self.last += last[old.stop:]
                self.count += [n + min(more) for n in count[old.stop:]]
                break

    def ids(self) -> list[int]:
        out, end, length = [], len(self.data), self.encoder.length
        while end:
            out.append(self.last[end])
            end -= length[self.last[end]]
        return out[::-1]


def _follows(ranks: dict[bytes, int], token_of: dict[int, bytes]) -> Cache:
    """``left << 32 | right`` -> whether BPE keeps the two tokens side by side (left -1: none)."""
    token_of = {-1: b""} | token_of

    def stay(pair: int) -> bool:
        left, right = token_of[pair >> 32], token_of[pair & 0xFFFFFFFF]
        return merge(ranks, left + right) == ([left, right] if left else [right])

    return Cache(stay, 2 * CACHE_ENTRIES)


def merge(ranks: dict[bytes, int], data: bytes) -> list[bytes]:
    """BPE by its definition: join the neighbours of lowest rank until none can be joined."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > 1:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        lowest = min(joined)
        if lowest == len(ranks):
            break
        i = joined.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class PrefixEncoder:
    """Encode, count and decode texts with the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.token_of = {i: token for token, i in ranks.items()}
        self.length = {i: len(token) for token, i in ranks.items()}
        self.follows = _follows(ranks, self.token_of)

    def chunk(self, text: str) -> list[int]:
        """Ids of a chunk: each match of the split pattern is encoded on its own."""
        ids: list[int] = []
        for piece in pieces(text):
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is None:
                ids += PrefixTable(self, data).ids()
            else:
                ids.append(whole)
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for c in WORDS.findall(text) for i in self.chunk(c)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_of.__getitem__, ids))


class ChunkCache(Cache):
    """Remember a function's result for distinct chunks; long ones, which seldom recur, are worked out each time."""

    def __init__(self, function, entries: int | None = None):
        super().__init__(function, entries or CACHE_ENTRIES)

    def __missing__(self, chunk: str):
        return super().__missing__(chunk) if len(chunk) <= 64 else self.function(chunk)


def shared_encoder(content: bytes) -> PrefixEncoder:
    """One encoder per vocabulary and worker, so that tasks after the first find its caches full."""
    return kept("encoder", content, lambda: PrefixEncoder(read_ranks(content)))


def prefix_counts(encoder: PrefixEncoder, chunk: str) -> np.ndarray:
    """Tokens of every prefix of a chunk, from one character to all, each as if it stood alone.

    A prefix of a piece is one piece too, so its count stands in the piece's
    table.  There are two exceptions: white space at the end of a text is a
    single piece, and a contraction that is cut is none.
    """
    white = len(chunk) - len(chunk.lstrip(WHITE_SPACE))
    counts = [_character_counts(encoder, chunk[:white])]
    start = total = 0
    for piece in PIECES.findall(chunk):
        if piece[0] == "'" and piece[1:2].isalpha():
            own = np.array([len(encoder.chunk(piece[:n])) for n in range(1, len(piece) + 1)])
        else:
            own = _character_counts(encoder, piece)
        counts.append(total + own[max(0, white - start):])
        start, total = start + len(piece), total + int(own[-1])
    return np.concatenate(counts)


def _character_counts(encoder: PrefixEncoder, piece: str) -> np.ndarray:
    ends = np.cumsum([len(c.encode()) for c in piece], dtype=np.int64)
    return np.array(PrefixTable(encoder, piece.encode()).count)[ends]


def longest_within(counts: np.ndarray, budget: int) -> int:
    """Number of the last entry of at most ``budget``, counted from one; 0 if there is none.

    A longer prefix can take fewer tokens, hence the least of all later counts.
    """
    return int(np.minimum.accumulate(counts[::-1])[::-1].searchsorted(budget, "right"))


class TextPrefixes:
    """The exact token count of every prefix of a text, kept through appends and edits.

    Questions are answered from the stored counts; nothing is encoded for them.
    """

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.ends, self.counts = [0], np.zeros(1, np.int64)
        self.append(text)

    def append(self, more: str) -> None:
        """Add text at the end; only the last chunk, which may grow, is encoded again."""
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of ``text[start:end]``.

        Chunks are encoded again from the one before the edit until one ends
        where an old one did; from there on the old counts are shifted.
        """
        text = self.text[:start] + new + self.text[end:]
        moved = len(text) - len(self.text)
        first = max(0, bisect_left(self.ends, start) - 1)
        total, fits = int(self.counts[self.ends[first]]), len(self.ends) - 1
        ends, counts = self.ends[:first + 1], [self.counts[:self.ends[first] + 1]]
        for chunk in CHUNKS.finditer(text, self.ends[first]):
            counts.append(total + prefix_counts(self.encoder, chunk[0]))
            total = int(counts[-1][-1])
            ends.append(chunk.end())
            if chunk.end() >= start + len(new):
                old = bisect_left(self.ends, chunk.end() - moved)
                if self.ends[old] == chunk.end() - moved:
                    fits = old
                    break
        at = self.ends[fits]
        self.counts = np.concatenate([*counts, self.counts[at + 1:] + (total - self.counts[at])])
        self.ends = ends + [e + moved for e in self.ends[fits + 1:]]
        self.text = text

    def count(self, length: int | None = None) -> int:
        """Tokens of ``text[:length]``, as if that prefix were encoded on its own."""
        return int(self.counts[-1 if length is None else min(length, len(self.text))])

    def truncate(self, budget: int) -> str:
        """The longest prefix of at most ``budget`` tokens."""
        return self.text[:longest_within(self.counts[1:], budget)]
