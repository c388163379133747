"""Vectorised splitting and hashing of white-space separated words inside Arrow batches.

White space is the six ASCII characters ``[\\x20\\x09-\\x0D]``. Nothing here loops over
words in Python: a batch of texts is one byte buffer, and words are pairs of positions in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE_REGEX = r"[\x20\x09-\x0D]"
WORD_REGEX = r"[^\x20\x09-\x0D]+"

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_STEP = np.uint64(0xD1342543DE82EF95)
#: Words longer than this many bytes are hashed one by one.
_LONG = 64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """Words of a run of texts: byte positions, and ``first[i]:first[i+1]`` for text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` folds A-Z to a-z."""
    if lower:
        data = _LOWER[data]
    inside = ~SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[:-1][np.diff(offsets) > 0]
    starts[edge] = inside[edge]
    edge = offsets[1:][np.diff(offsets) > 0] - 1
    ends[edge] = inside[edge]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    length = words.end - words.start
    order = np.argsort(-np.minimum(length, _LONG + 1).astype(np.int8), kind="stable")
    start, size = words.start[order], length[order]
    h = np.zeros(len(order), np.uint64)
    n_long = int(np.searchsorted(-size.clip(max=_LONG + 1), -_LONG, side="left"))
    reach = np.searchsorted(-size[n_long:], -np.arange(1, _LONG + 1), side="right") + n_long
    for j, n in enumerate(reach):
        if n == n_long:
            break
        part = slice(n_long, n)
        h[part] = h[part] * _STEP + _BYTE_CODE[words.data[start[part] + j]]
    for i in range(n_long):
        h[i] = xxhash.xxh3_64_intdigest(words.data[start[i]:start[i] + size[i]].tobytes())
    out = np.empty_like(h)
    out[order] = mix(h)
    return out


def hash_windows(hashes: np.ndarray, width: int, step: np.uint64 = _WINDOW_STEP) -> np.ndarray:
    """The hash of each run of ``width`` consecutive word hashes, by the run's first word."""
    n = max(len(hashes) - width + 1, 0)
    h = np.zeros(n, np.uint64)
    for j in range(width):
        h *= step
        h += hashes[j:j + n]
    return mix(h)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Which words begin a window of ``width`` words that ends inside the same text."""
    n = max(int(first[-1]) - width + 1, 0)
    ok = np.ones(n + 1, np.int32)
    counts = np.diff(first)
    # The last width - 1 words of a text begin no window.
    lo = np.maximum(first[1:] - (width - 1), first[:-1])
    change = np.zeros(int(first[-1]) + 1, np.int32)
    np.add.at(change, lo[counts > 0], 1)
    np.add.at(change, first[1:][counts > 0], -1)
    ok[:n] = np.cumsum(change)[:n] == 0
    return ok[:n].astype(bool)


def text_runs(offsets: np.ndarray, limit: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes, to bound working memory."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi
        lo = hi
