"""Token-id files in patched frame-of-reference blocks.

A segment holds the ids of consecutive whole documents. Its ids are cut into blocks of 128:
each block stores its minimum and the differences from it, packed at the bit width that a chosen
share of them needs; the few larger ones keep their upper bits in an exception list. An index of
block starts lets a reader decode one document without the rest.

Segments are rows of a Parquet folder, so Spark commits them atomically, retries a lost task and
reaches any file system. Shards are in ascending id order, and so are the documents inside.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouprisk.llm.encoding import encoded, tokenizer_path
from grouprisk.llm.tables import read_table
from grouprisk.session import provide_library
from grouprisk.plans.common import run_folder

BLOCK = 128
#: Ids after which a segment is closed, and bytes of text in a shard.
SEGMENT_IDS = 250_000
SHARD_BYTES = 16_000_000
#: Share of a block's differences that its bit width must hold.
PACKED_SHARE = 0.9

SEGMENTS = "shard int, start_in_shard long, n_ids long, doc_ids binary, lengths binary, segment binary"


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 numbers below 2**width as rows of 2 * width 64-bit words."""
    lanes = np.ascontiguousarray(values.T.astype(np.uint64))
    words = np.zeros((2 * width, values.shape[0]), np.uint64)
    for i, lane in enumerate(lanes):
        word, bit = divmod(i * width, 64)
        words[word] |= lane << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= lane >> np.uint64(64 - bit)
    return words.T


def _unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.ascontiguousarray(words.T)
    out, mask = np.empty((BLOCK, words.shape[0]), np.uint32), np.uint64((1 << width) - 1)
    for i in range(BLOCK):
        word, bit = divmod(i * width, 64)
        v = lanes[word] >> np.uint64(bit)
        if bit + width > 64:
            v |= lanes[word + 1] << np.uint64(64 - bit)
        out[i] = v & mask
    return out.T


def encode_segment(ids: np.ndarray, packed_share: float = PACKED_SHARE) -> bytes:
    """Ids (unsigned 32-bit) as one segment."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    x = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - n)]).reshape(blocks, BLOCK)
    low = x.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = x - low[:, None]
    at = min(int(packed_share * BLOCK), BLOCK - 1)
    typical = np.partition(rest, at, axis=1)[:, at]
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    upper = rest >> width[:, None].astype(np.uint32)
    where = np.flatnonzero(upper)
    start = np.concatenate([[0], np.cumsum(2 * width.astype(np.int64))]).astype("<u4")
    data = np.zeros(int(start[-1]), np.uint64)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        kept = rest[rows] & np.uint32((1 << int(w)) - 1)
        data[start[rows][:, None] + np.arange(2 * int(w))] = _pack_bits(kept, int(w))
    header = np.array([n, blocks, len(where), 0], "<u4")
    return b"".join([header.tobytes(), low.astype("<u4").tobytes(), start.tobytes(),
                     where.astype("<u4").tobytes(), upper.ravel()[where].astype("<u4").tobytes(),
                     width.tobytes(), data.astype("<u8").tobytes()])


def decode_segment(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first`` up to ``last`` (exclusive); only the blocks that hold them are read."""
    n, blocks, patches, _ = np.frombuffer(segment, "<u4", 4).tolist()
    last = n if last is None else min(last, n)
    b0, b1 = first // BLOCK, -(-last // BLOCK)
    if b1 <= b0:
        return np.zeros(0, np.uint32)
    at = 16
    low = np.frombuffer(segment, "<u4", blocks, at)[b0:b1]
    start = np.frombuffer(segment, "<u4", blocks + 1, at + 4 * blocks)
    at += 8 * blocks + 4
    where = np.frombuffer(segment, "<u4", patches, at)
    upper = np.frombuffer(segment, "<u4", patches, at + 4 * patches)
    at += 8 * patches
    width = np.frombuffer(segment, np.uint8, blocks, at)[b0:b1]
    data = np.frombuffer(segment, np.uint8, 8 * int(start[-1]), at + blocks).view("<u8")
    out = np.zeros((b1 - b0, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        words = data[start[b0:b1][rows].astype(np.int64)[:, None] + np.arange(2 * int(w))]
        out[rows] = _unpack_bits(words, int(w))
    lo, hi = np.searchsorted(where, [b0 * BLOCK, b1 * BLOCK])
    place = where[lo:hi].astype(np.int64) - b0 * BLOCK
    out.ravel()[place] |= upper[lo:hi] << width[place // BLOCK].astype(np.uint32)
    out += low[:, None]
    return out.ravel()[first - b0 * BLOCK:last - b0 * BLOCK]


@dataclass
class _Segment:
    """Documents gathered for the next segment of a shard."""

    shard: int
    start: int = 0

    def __post_init__(self):
        self.keys, self.ids, self.size = [], [], 0

    def add(self, key: int, ids: bytes) -> None:
        self.keys.append(key)
        self.ids.append(ids)
        self.size += len(ids) // 4

    def close(self) -> pa.RecordBatch:
        row = [self.shard, self.start, self.size, np.array(self.keys, "<i8").tobytes(),
               np.array([len(x) // 4 for x in self.ids], "<u4").tobytes(),
               encode_segment(np.frombuffer(b"".join(self.ids), "<u4"))]
        types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        names = [c.split()[0] for c in SEGMENTS.split(", ")]
        self.start += self.size
        self.__post_init__()
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending id order.

    Null texts are empty. Rows that share an id lie next to each other.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = _Segment(TaskContext.get().partitionId())
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for row, ids in encoded(batch, tokenizer, end_id):
                open_.add(keys[row], ids)
                if open_.size >= SEGMENT_IDS:
                    yield open_.close()
        if open_.size:
            yield open_.close()

    provide_library(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    (docs.select(F.col(id_col).cast("long").alias("id"), text_col)
     .repartitionByRange(int(total // SHARD_BYTES) + 1, "id").sortWithinPartitions("id")
     .mapInArrow(segments, SEGMENTS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, ids: str = "ids") -> DataFrame:
    """One row per document: id, start (ids of all documents before it), n_tokens, ids (as
    little-endian unsigned 32-bit bytes).

    ``ids`` is an expression of what to keep of the ids; they then need not be shuffled whole.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, keys, lengths, segment = (batch.column(i)[row].as_py() for i in range(1, 5))
                keys, lengths = np.frombuffer(keys, "<i8"), np.frombuffer(lengths, "<u4").astype(np.int64)
                edge = np.concatenate([[0], np.cumsum(lengths)])
                raw = decode_segment(segment).astype("<u4").tobytes()
                shard = np.full(len(keys), batch.column(0)[row].as_py(), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(keys), pa.array(first + edge[:-1]), pa.array(lengths),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(edge, edge[1:])], pa.binary())],
                    ["shard", "id", "start", "n_tokens", "ids"])

    provide_library(spark)
    table = spark.read.schema(SEGMENTS).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = (table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select(F.col("shard").alias("of"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (table.select("shard", "start_in_shard", "doc_ids", "lengths", "segment")
            .mapInArrow(documents, "shard int, id long, start long, n_tokens long, ids binary")
            .withColumn("ids", F.expr(ids))
            .join(before, F.col("shard") == F.col("of"))
            .select("id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of all documents, read the files back and report each document's place."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), path,
                      tokenizer_path("word_bpe_49k.json"), end_id=1)
    return (read_token_files(spark, path, "crc32(ids)")
            .withColumnsRenamed({"id": "doc_id", "ids": "ids_crc32"}))
