"""Hashed word and character n-gram features of a text, computed with numpy."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Powers of BASE by position inside a word; longer words reuse them in turn.
POWERS = np.cumprod(np.full(64, BASE, np.uint64))
#: Characters handled at once, which bounds the memory one long text takes.
PIECE = 1 << 18


def code_points(text: str) -> np.ndarray:
    """The text's code points as unsigned 64-bit numbers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def buckets(text: str | None, bits: int, sizes: tuple[int, ...] = (3, 4, 5)) -> Iterator[np.ndarray]:
    """Feature buckets (0 to 2**bits - 1) of the whole text, in several arrays.

    Features are the words, the character n-grams of each word with its
    boundary marks, and the pairs of neighbouring words.  A pair is hashed by
    the difference of its two words, so all immediate repetitions share one
    bucket.  An empty or null text has no features.
    """
    text = text or ""
    shift = np.uint64(64 - bits)
    for start in range(0, len(text), PIECE):
        codes = np.concatenate(([np.uint64(32)], code_points(text[start : start + PIECE]), [np.uint64(32)]))
        blank = codes <= 32
        codes[blank] = 32
        blanks = np.cumsum(blank)
        rolled = codes[:-1] * BASE + codes[1:]
        for n in range(3, max(sizes) + 1):
            rolled = rolled[:-1] * BASE + codes[n - 1 :]
            if n in sizes:
                inside = blanks[n - 2 : -1] == blanks[: -n + 1]
                yield (rolled[inside] * MIX) >> shift
        edges = np.flatnonzero(np.diff(blank))
        first, last = edges[::2] + 1, edges[1::2] + 1
        if len(first):
            place = np.arange(len(codes)) - np.repeat(np.append(0, first), np.diff(np.concatenate(([0], first, [len(codes)]))))
            weighted = np.where(blank, np.uint64(0), codes * POWERS[place & 63])
            words = np.add.reduceat(weighted, first)
            yield (words * MIX) >> shift
            yield ((words[1:] - words[:-1] + np.uint64(1)) * MIX) >> shift


def counted(text: str | None, bits: int, sizes: tuple[int, ...] = (3, 4, 5)) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of a text and how often each occurs."""
    parts = list(buckets(text, bits, sizes))
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    found, times = np.unique(np.concatenate(parts), return_counts=True)
    return found.astype(np.int64), times.astype(np.float32)


def packed(found: np.ndarray, times: np.ndarray) -> bytes:
    """Buckets as steps from one to the next, then their counts, compressed to a quarter of their size."""
    return zlib.compress(np.concatenate((np.diff(found, prepend=0), times)).astype(np.int32).tobytes(), 1)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, times = np.frombuffer(zlib.decompress(data), np.int32).reshape(2, -1)
    return np.cumsum(steps, dtype=np.int32), times.astype(np.float32)
