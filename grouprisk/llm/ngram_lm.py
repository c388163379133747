"""A three-word language model of the corpus, kept as tries that are spread over the cluster.

A model of a large corpus fits no executor, so it is cut into slices by the hash of a word or of a
word pair. A slice counts its words and pairs and holds a trie: pairs, and the successors of each
pair, sorted within it. Elias-Fano coded pointers lead from a pair to its successors, and
probabilities are quantised to one byte. Chunks of texts send their distinct words, pairs and
successors to the slices and score their texts with the answers. What follows one frequent word is
spread over all slices, because each of its pairs has a slice of its own.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.exchange import (BLOCK_SCHEMA, CHUNK_BYTES, SLICE_BYTES, blocks_of,
                                    blocks_table, in_chunks, pack, slice_edges)
from grouprisk.llm.tables import read_table
from grouprisk.llm.words import hash_words, mix, split_words, text_buffer

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Taken off each successor's count; its mass goes to the prediction of the next shorter context.
DISCOUNT = 0.75
#: How many occurrences a word's own frequency weighs against what follows the word before it.
PRIOR = 100.0
#: Added to each word's count, unseen words included.
ADDED = 0.1
#: A byte stores -log10 of a probability in steps of this size, down to 2e-13, which is less than a
#: successor seen once has after a word seen 10^12 times; 255 stands for no probability.
STEP = 0.05
_PAIR_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Word pairs are told apart by 48 bits; the zeros below them take no room in a packed block. The
#: lowest bit is set in words only.
_PAIR_BITS = np.uint64(0xFFFFFFFFFFFF0000)

SCORES = ("id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def quantise(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        code = np.round(-np.log10(p) / STEP)
    return np.where(p > 0, code.clip(0, 254), 255).astype(np.uint8)


_VALUE = np.append(10.0 ** (-STEP * np.arange(255)), 0.0)
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)
#: _NTH[b, k]: the place of the k-th one among the bits of byte b, lowest first.
_NTH = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.uint8)


class EliasFano:
    """An ascending sequence: low bits as they are, high bits as gaps in unary."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.low_bits = max((top // max(n, 1)).bit_length() - 1, 0)
        low = values & ((1 << self.low_bits) - 1)
        self.low = np.packbits((low[:, None] >> np.arange(self.low_bits)) & 1, bitorder="little")
        high = np.zeros((top >> self.low_bits) + n + 1, np.uint8)
        high[(values >> self.low_bits) + np.arange(n)] = 1
        self.high = np.packbits(high, bitorder="little")

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        before = np.cumsum(_ONES[self.high], dtype=np.int64)
        byte = np.searchsorted(before, i, side="right")
        rest = i - np.where(byte > 0, before[byte - 1], 0)
        out = (byte * 8 + _NTH[self.high[byte], rest] - i) << self.low_bits
        for bit in range(self.low_bits):
            at = i * self.low_bits + bit
            out |= (self.low[at >> 3].astype(np.int64) >> (at & 7) & 1) << bit
        return out


class Trie:
    """The successors of one slice: ``context`` (indexes, ascending), successor and count of each."""

    def __init__(self, n_contexts: int, context: np.ndarray, successor: np.ndarray, count: np.ndarray):
        held = np.bincount(context, minlength=n_contexts)
        total = np.bincount(context, count, n_contexts)
        self.pointers = EliasFano(np.concatenate([[0], np.cumsum(held)]))
        share = np.divide(DISCOUNT * held, total, out=np.ones(n_contexts), where=total > 0)
        self.rest = quantise(share)
        levels = successor.astype("<u4").tobytes() + quantise((count - DISCOUNT) / total[context]).tobytes()
        # The large level lies in a file that the system pages in as it is searched.
        with tempfile.TemporaryFile() as file:
            file.write(levels or b"\0")
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.successor = np.frombuffer(self._map, "<u4", len(successor))
        self.probability = np.frombuffer(self._map, np.uint8, len(successor), 4 * len(successor))

    def codes(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """The quantised probability of each pair, by binary search among its context's successors."""
        if not len(self.successor):
            return np.full(len(context), 255, np.uint8)
        low, end = self.pointers[context], self.pointers[context + 1]
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            less = open_ & (self.successor[middle.clip(max=len(self.successor) - 1)] < successor)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        at = low.clip(max=len(self.successor) - 1)
        return np.where((low < end) & (self.successor[at] == successor), self.probability[at], 255).astype(np.uint8)


class _Tokens:
    """A chunk's tokens: each text's words and an end.

    ``keys`` are the hashes of its distinct words and word pairs. ``word``, ``last``, ``pair`` and
    ``context`` give for each token the places there of itself, the token before it, the pair of
    both, and the pair before it; ends stand before a text. ``followed`` are (place of a context,
    32 hash bits of a successor), distinct and ascending, and ``step`` each token's place there.
    """

    def __init__(self, table: pa.Table):
        words = split_words(*text_buffer(table.column("text")), lower=True)
        tokens = np.insert(hash_words(words), words.first[1:], END) | np.uint64(1)
        self.counts = words.counts + 1
        self.first, n = np.cumsum(self.counts) - self.counts, len(tokens)
        # The pair of two ends, which stands before each text, comes last.
        pairs = mix(np.append(np.roll(tokens, 1), tokens[-1]) * _PAIR_STEP + np.append(tokens, tokens[-1]))
        self.keys, at = np.unique(np.concatenate([tokens, pairs & _PAIR_BITS]), return_inverse=True)
        self.word, self.pair, self.last = at[:n], at[n:-1], np.roll(at[:n], 1)
        self.context = np.roll(self.pair, 1)
        self.context[self.first] = at[-1]
        self.followed, self.step = np.unique(
            self.context.astype(np.uint64) << np.uint64(32) | tokens >> np.uint64(32), return_inverse=True)


def _count(slices: int):
    """The words, pairs and successors of a chunk with their counts in its training texts."""
    def run(table: pa.Table) -> pa.Table:
        t, chunk = _Tokens(table), table.column("chunk")[0].as_py()
        learn = np.repeat(~table.column("held_out").to_numpy(), t.counts)
        counts = sum(np.bincount(a[learn], minlength=len(t.keys)) for a in (t.word, t.pair)).astype(np.uint32)
        times = np.bincount(t.step[learn], minlength=len(t.followed)).astype(np.uint32)
        context = (t.followed >> np.uint64(32)).astype(np.int64)
        held = np.bincount(context, minlength=len(t.keys)).astype(np.uint32)
        edges, rows = slice_edges(t.keys, slices), []
        cuts = np.searchsorted(context, edges)
        for s in range(slices):  # each slice also tells each chunk its totals
            a, b, c, d = *edges[s:s + 2], *cuts[s:s + 2]
            rows.append((s, chunk, pack(keys=t.keys[a:b], counts=counts[a:b], held=held[a:b],
                                        successor=t.followed[c:d].astype(np.uint32), times=times[c:d])))
        return blocks_table(rows)
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Build a slice's trie from all chunks and look up what each of them asks for."""
    blocks = blocks_of(table)
    join = lambda i: np.concatenate([b[2][i] for b in blocks])
    keys, at = np.unique(join(0), return_inverse=True)
    counts = np.bincount(at, join(1), len(keys)).astype(np.int64)
    context, successor, times = np.repeat(at, join(2)), join(3), join(4)
    seen = times > 0
    merged, where = np.unique(context[seen].astype(np.uint64) << np.uint64(32) | successor[seen],
                              return_inverse=True)
    trie = Trie(len(keys), (merged >> np.uint64(32)).astype(np.int64), merged.astype(np.uint32),
                np.bincount(where, times[seen], len(merged)))
    words = counts[keys & np.uint64(1) == 1]
    totals, rows, a, c = np.array([(words > 0).sum(), words.sum()], np.int64), [], 0, 0
    for s, chunk, own in blocks:
        b, d = a + len(own[0]), c + len(own[3])
        rows.append((s, chunk, pack(totals=totals, counts=counts[at[a:b]], rest=trie.rest[at[a:b]],
                                    codes=trie.codes(context[c:d], successor[c:d]))))
        a, c = b, d
    return blocks_table(rows)


def _score(table: pa.Table, answers: pa.Table) -> pa.Table:
    t = _Tokens(table)
    totals, counts, rest, codes = (np.concatenate(x) for x in zip(*[b for _, _, b in blocks_of(answers)]))
    distinct, n = totals[::2].sum(), totals[1::2].sum()
    word = (counts[t.word] + ADDED) / (n + ADDED * (distinct + 1))
    p = (counts[t.pair] + PRIOR * word) / (counts[t.last] + PRIOR)
    p = _VALUE[codes][t.step] + _VALUE[rest][t.context] * p
    return pa.table({
        "id": table.column("id"), "held_out": table.column("held_out"), "n_tokens": t.counts,
        "n_known": np.add.reduceat((counts > 0)[t.word], t.first, dtype=np.int64),
        "train_tokens": np.full(len(table), n),
        "base_score": np.add.reduceat(np.log10(word), t.first),
        "score": np.add.reduceat(np.log10(p), t.first)})


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text",
                chunk_bytes: int = CHUNK_BYTES, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Log10 probabilities of all texts, by a model of those that ``held_out`` does not mark.

    Tokens are words, A-Z in lower case, and an end for each text. A token's
    probability after two others is its discounted share of what follows them, plus their rest times
    its probability after one, which is drawn towards its own smoothed frequency; ``base_score`` uses
    the latter alone. A null or empty text is an end. Rows that share an id are texts of their
    own.
    """
    chunks, slices = in_chunks(docs, id_col, text_col, held_out.alias("held_out"),
                               chunk_bytes=chunk_bytes, slice_bytes=slice_bytes)
    by_chunk = chunks.withColumn("id", F.col("id").cast("long")).groupBy("chunk")
    answers = (by_chunk.applyInArrow(_count(slices), BLOCK_SCHEMA)
               .groupBy("slice").applyInArrow(_answer, BLOCK_SCHEMA))
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(_score, SCORES)


def text_likelihoods(spark, source_dir: str) -> DataFrame:
    """Every document's log10 probability; a tenth of the documents is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return (score_texts(read_table(spark, source_dir, "documents"), held_out)
            .withColumnRenamed("id", "doc_id"))
