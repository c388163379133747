"""Removal of passages that an earlier document, or an earlier part of the same one, contains.

A passage is a window of consecutive words. Partition sketches count the windows of each chunk
of texts; merged, they overestimate how often a window occurs and never underestimate it. Only
windows that may be repeated are then grouped exactly. The sketch is one very wide row of a
count-min sketch of which only the non-zero counters are kept: it has at least 64 counters for
every byte of text, so few windows share one.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.exchange import (BLOCK_SCHEMA, CHUNK_BYTES, SLICE_BYTES, blocks_of,
                                    blocks_table, found, in_chunks, pack, slice_edges)
from grouprisk.llm.tables import read_table
from grouprisk.llm.words import (Words, hash_windows, hash_words, split_words, text_buffer,
                                 window_starts)

_SECOND_STEP = np.uint64(0xA0761D6478BD642F)


class _Windows:
    """The windows of a chunk's texts, in ascending order of document id and position."""

    def __init__(self, table: pa.Table, width: int):
        self.table = table.sort_by("id")
        self.words: Words = split_words(*text_buffer(self.table.column("text")))
        self._hashes = hash_words(self.words)
        self.width = width
        self.start = np.flatnonzero(window_starts(self.words.first, width))
        self.keys = hash_windows(self._hashes, width)[self.start]

    def check(self, at: np.ndarray) -> np.ndarray:
        """32 more hash bits of the windows ``at``."""
        return (hash_windows(self._hashes, self.width, _SECOND_STEP)[self.start[at]]
                >> np.uint64(32)).astype(np.uint32)

    def ids(self, at: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self.words.first, self.start[at], side="right") - 1
        return self.table.column("id").to_numpy()[rows]


def _sketch(width: int, slices: int, bits: int):
    """A chunk's counters, one block for each slice of the sketch."""
    def run(table: pa.Table) -> pa.Table:
        cells, counts = np.unique(_Windows(table, width).keys >> np.uint64(64 - bits),
                                  return_counts=True)
        edges, chunk = slice_edges(cells, slices, bits), table.column("chunk")[0].as_py()
        return blocks_table([(s, chunk, pack(keys=cells[a:b], counts=counts[a:b].clip(max=2).astype(np.uint8)))
                             for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a])
    return run


def _merge_sketches(table: pa.Table) -> pa.Table:
    """Add the counters of all chunks; tell each chunk which of its own exceed one."""
    blocks = blocks_of(table)
    cells = np.sort(np.concatenate([x for _, _, (keys, counts) in blocks
                                    for x in (keys, keys[counts > 1])]))
    repeated = np.unique(cells[1:][cells[1:] == cells[:-1]])
    return blocks_table([(s, c, pack(mask=found(repeated, keys).view(np.uint8)))
                         for s, c, (keys, _) in blocks])


def _candidates(width: int, slices: int, bits: int):
    """A chunk's windows that may be repeated, each with its first document in the chunk."""
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not (len(table) and len(replies)):
            return blocks_table([])
        windows = _Windows(table, width)
        cells, inverse = np.unique(windows.keys >> np.uint64(64 - bits), return_inverse=True)
        mask = np.concatenate([m for _, _, (m,) in blocks_of(replies)]).astype(bool)
        maybe = np.flatnonzero(mask[inverse])
        keys, first = np.unique(windows.keys[maybe], return_index=True)
        first = maybe[first]
        check, ids, edges = windows.check(first), windows.ids(first), slice_edges(keys, slices)
        chunk = table.column("chunk")[0].as_py()
        return blocks_table([(s, chunk, pack(keys=keys[a:b], check=check[a:b], ids=ids[a:b]))
                             for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a])
    return run


def _group_exactly(table: pa.Table) -> pa.Table:
    """Tell each chunk which of its windows an earlier document of another chunk contains."""
    blocks = blocks_of(table)
    keys, check, ids = (np.concatenate([b[2][i] for b in blocks]) for i in range(3))
    order = np.lexsort((ids, check, keys))
    keys, check = keys[order], check[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (check[1:] != check[:-1])
    later = np.empty(len(keys), bool)
    later[order] = ~new
    ends = np.cumsum([0] + [len(b[2][0]) for b in blocks])
    return blocks_table([(s, c, pack(keys=own[later[a:b]]))
                         for (s, c, (own, _, _)), a, b in zip(blocks, ends, ends[1:])])


def _remove(width: int):
    """Take the covered words out of a chunk's texts."""
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        windows = _Windows(table, width)
        keys, words = windows.keys, windows.words
        repeated = np.ones(len(keys), bool)
        repeated[np.unique(keys, return_index=True)[1]] = False
        elsewhere = [b[0] for _, _, b in blocks_of(replies)]
        if elsewhere:
            repeated |= found(np.concatenate(elsewhere), keys)
        edge = np.zeros(len(words.start) + 1, np.int32)
        np.add.at(edge, windows.start[repeated], 1)
        np.add.at(edge, windows.start[repeated] + width, -1)
        keep = np.cumsum(edge[:-1]) == 0
        texts = []
        for text, a, b in zip(windows.table.column("text"), words.first, words.first[1:]):
            own = (text.as_py() or "").encode().split()
            texts.append(b" ".join(compress(own, keep[a:b]) if not keep[a:b].all() else own).decode())
        kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
        return pa.table({"id": windows.table.column("id"), "n_words": words.counts,
                         "n_removed": words.counts - np.diff(kept), "text": pa.array(texts, pa.string())})
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 20, chunk_bytes: int = CHUNK_BYTES,
                             slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document; windows
    are judged on the input. One row per document: id, n_words, n_removed, text (the kept words,
    joined by one space). Null and empty texts have no words. Ids are integers; rows that share
    an id are taken in the order in which they are read.
    """
    chunks, slices = in_chunks(docs, id_col, text_col, chunk_bytes=chunk_bytes,
                               slice_bytes=slice_bytes)
    chunks = chunks.withColumn("id", F.col("id").cast("long"))
    bits = min((slices * slice_bytes).bit_length() + 6, 60)
    by_chunk = chunks.groupBy("chunk")
    sketches = by_chunk.applyInArrow(_sketch(width, slices, bits), BLOCK_SCHEMA)
    repeated = sketches.groupBy("slice").applyInArrow(_merge_sketches, BLOCK_SCHEMA)
    candidates = by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(
        _candidates(width, slices, bits), BLOCK_SCHEMA)
    earlier = candidates.groupBy("slice").applyInArrow(_group_exactly, BLOCK_SCHEMA)
    return by_chunk.cogroup(earlier.groupBy("chunk")).applyInArrow(
        _remove(width), "id long, n_words long, n_removed long, text string")


def repeated_passage_report(spark, source_dir: str) -> DataFrame:
    """Words that repeated passages of 20 words take from each document."""
    return (remove_repeated_passages(read_table(spark, source_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                    F.sha2("text", 256).alias("kept_sha256")))
