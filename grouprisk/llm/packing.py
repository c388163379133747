"""Best-fit packing of tokenised documents into training sequences.

Pieces of equal length are interchangeable, so the packing is planned on the histogram of
lengths: at most one entry per length, however many documents there are. The plan then tells
each piece its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouprisk.llm.encoding import encoded, tokenizer_path
from grouprisk.llm.tables import read_table, stored
from grouprisk.session import provide_library

PIECES = ("id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds: tokens, documents, and attention cost (the sum of squared
    document lengths). By default only the tokens bind. ``rule`` picks the sequence for a
    document: "norm" leaves the smallest weighted residual, "dot" prefers the residual that
    points most in the document's direction."""

    tokens: int = 1024
    documents: int | None = None
    cost: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens,
                         self.cost or self.tokens ** 2], float)


def plan_packing(counts: dict[int, int], capacity: Capacity) -> list[tuple]:
    """Pack ``counts[length]`` pieces of each length, longest first.

    Sequences with the same contents are one entry with a count. Returns rows (length,
    first_rank, last_rank, sequence, offset): the pieces of these ranks go, one each, to
    consecutive sequences from ``sequence`` on, at ``offset``.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    free = np.empty((0, 3))            # residual capacities of each entry
    spans = np.empty((0, 2), np.int64)  # first sequence and number of sequences of each entry
    rows, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need, rank, left = np.array([length, 1, length * length], float), 0, counts[length]
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                if capacity.rule == "dot":
                    score = -(free[fits] / limits * (need / limits) * weights).sum(axis=1)
                else:
                    score = ((((free[fits] - need) / limits) ** 2) * weights).sum(axis=1)
                at = fits[np.argmin(score)]
            else:
                per = int((limits // need).min())
                free = np.vstack([free, limits])
                spans = np.vstack([spans, [sequences, -(-left // per)]])
                sequences += int(spans[-1, 1])
                at = len(free) - 1
            per, (first, n) = int((free[at] // need).min()), spans[at]
            # Full rounds give each sequence `per` pieces; a remainder fills one sequence.
            n_used, per = (min(n, left // per), per) if left >= per else (1, left)
            offset = capacity.tokens - int(free[at, 0])
            for i in range(per):
                rows.append((length, rank, rank + int(n_used) - 1, int(first), offset + i * length))
                rank += int(n_used)
            left -= int(n_used) * per
            rest = free[at] - per * need
            if n_used < n:
                free, spans = np.vstack([free, free[at]]), np.vstack([spans, [first + n_used, n - n_used]])
            free[at], spans[at] = rest, (first, n_used)
        open_ = free[:, 0] > 0
        free, spans = free[open_], spans[open_]
    return rows


def cut(ids: bytes, most: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, crc32) of the pieces of a document; only the first may be shorter."""
    n = len(ids) // 4
    start, length = 0, (n - 1) % most + 1
    while start < n:
        yield start, length, zlib.crc32(ids[4 * start:4 * (start + length)])
        start, length = start + length, most


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int,
                 most: int) -> DataFrame:
    """Tokenise whole texts and cut what is longer than ``most``; one row per piece.

    ``nth`` counts the task's earlier pieces of the same length, which later gives every piece
    a rank without sorting.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(most + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            keys, rows = batch.column(0).to_pylist(), []
            for row, ids in encoded(batch, tokenizer, end_id):
                for i, (start, length, crc) in enumerate(cut(ids, most)):
                    rows.append((keys[row], i, start, length, crc, task, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                        pa.int64()))],
                    ["id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    provide_library(docs.sparkSession)
    return stored(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(pieces, PIECES),
                  "token-pieces")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None, end_id: int = 2,
                   capacity: Capacity = Capacity()) -> DataFrame:
    """Pack all documents into sequences; one row per piece, with its sequence and offset.

    A null or empty text is a document of the end id alone; rows that share an id are packed as
    separate documents.
    """
    pieces = token_pieces(docs, id_col, text_col, tokenizer or tokenizer_path("byte_bpe_50k.json"),
                          end_id, capacity.tokens)
    held = pieces.groupBy("length", "task").count()
    earlier = (Window.partitionBy("length").orderBy("task")
               .rowsBetween(Window.unboundedPreceding, -1))
    ranks = held.select(F.col("length").alias("_length"), F.col("task").alias("_task"),
                        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # One row per length: at most capacity.tokens rows.
    counts = {r["length"]: r["n"] for r in
              held.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        plan_packing(counts, capacity),
        "at_length long, first_rank long, last_rank long, sequence long, offset long")
    rank = F.col("before") + F.col("nth")
    return (pieces.join(ranks, (F.col("length") == F.col("_length")) & (F.col("task") == F.col("_task")))
            .withColumn("rank", rank)
            .join(F.broadcast(places), (F.col("length") == F.col("at_length"))
                  & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                    "offset"))


def packed_sequences(spark, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")
