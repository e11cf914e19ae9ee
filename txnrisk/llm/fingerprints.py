"""SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from xxhash import xxh64_digest

SEED = 42
# Hashes whose bits are counted at once; bounds the memory for long texts.
_CHUNK = 1 << 16


def shingle_hashes(text: str, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words, or of all words where there are fewer.

    A-Z count as a-z; words end at ASCII white space.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, "<u8")
    line = b" ".join(words)
    width = min(length, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingles = map(line.__getitem__, map(slice, starts[:len(words) - width + 1].tolist(),
                                         ends[width - 1:].tolist()))
    return np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), ">u8").astype("<u8")


def fingerprints(texts: list[str], length: int) -> np.ndarray:
    """One 64-bit fingerprint per text: bits set in over half of its hashes; 0 without words."""
    hashes = [shingle_hashes(text, length) for text in texts]
    sizes = np.array([len(h) for h in hashes], np.int64)
    ones = np.zeros((len(texts), 64), np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    joined = np.concatenate([np.empty(0, "<u8"), *hashes])
    for start in range(0, len(joined), _CHUNK):
        part, rows = joined[start:start + _CHUNK], owner[start:start + _CHUNK]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[rows[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
