"""Moving compact blocks between text chunks and hash slices.

Corpus-wide look-ups (is this window repeated anywhere, how often does this word occur) would
cost a shuffled row per word. Instead, texts are dealt into chunks of a few megabytes; each
chunk sends one packed block of sorted keys to every slice of the key space, each slice answers
every chunk with one packed block, and the chunk meets its answers in a co-group. Nothing is
broadcast and no task holds more than one chunk or one slice, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.session import provide_library

#: Bytes of text in a chunk, on average, and bytes of text whose keys share a slice.
CHUNK_BYTES = 8_000_000
SLICE_BYTES = 16_000_000

BLOCK_SCHEMA = "slice long, chunk long, block binary"


def in_chunks(docs: DataFrame, id_col: str, text_col: str, *more: str,
              chunk_bytes: int = CHUNK_BYTES, slice_bytes: int = SLICE_BYTES
              ) -> tuple[DataFrame, int]:
    """(documents with their ``chunk``, number of slices), both in proportion to the text."""
    provide_library(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks, slices = (int(total // size) + 1 for size in (chunk_bytes, slice_bytes))
    chunk = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(chunks))
    return docs.select(chunk.alias("chunk"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"), *more), slices


def pack(**arrays: np.ndarray) -> bytes:
    """Numbers as one block. An ascending unsigned array named ``keys`` is stored as gaps; the
    bytes of each array are grouped by significance, which lets zstandard drop the zero ones."""
    parts = []
    for name, a in arrays.items():
        if name == "keys" and len(a):
            a = np.concatenate([a[:1], np.diff(a)])
        raw = np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()
        kind = a.dtype.str[1:] + ("+" if name == "keys" else "")
        parts.append(np.array([len(a)], "<i8").tobytes() + kind.encode().ljust(4) + raw)
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpack(block: bytes) -> list[np.ndarray]:
    """The arrays of :func:`pack`, in order."""
    raw, at, out = zstandard.ZstdDecompressor().decompress(block), 0, []
    while at < len(raw):
        n = int(np.frombuffer(raw, "<i8", 1, at)[0])
        kind = raw[at + 8:at + 12].decode().strip()
        dtype = np.dtype("<" + kind.rstrip("+"))
        at += 12
        planes = np.frombuffer(raw, np.uint8, n * dtype.itemsize, at).reshape(dtype.itemsize, n)
        a = np.ascontiguousarray(planes.T).reshape(-1).view(dtype)
        out.append(np.cumsum(a, dtype=dtype) if kind.endswith("+") else a)
        at += n * dtype.itemsize
    return out


def slice_edges(keys: np.ndarray, slices: int, bits: int = 64) -> np.ndarray:
    """Where each of ``slices`` equal ranges of the ``bits``-bit key space begins in sorted keys."""
    width = (1 << bits) // slices + 1
    cuts = np.array([i * width for i in range(slices)], np.uint64)
    return np.append(np.searchsorted(keys, cuts), len(keys))


def blocks_table(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    cols = list(zip(*rows)) if rows else [[], [], []]
    return pa.table({"slice": pa.array(cols[0], pa.int64()), "chunk": pa.array(cols[1], pa.int64()),
                     "block": pa.array(cols[2], pa.binary())})


def blocks_of(table: pa.Table) -> list[tuple[int, int, list[np.ndarray]]]:
    """(slice, chunk, arrays) of the blocks of one slice or one chunk, in that order."""
    columns = [table.column(c).to_pylist() for c in ("slice", "chunk", "block")]
    return [(s, c, unpack(b)) for s, c, b in sorted(zip(*columns))]


def found(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return sorted_keys[at] == keys
