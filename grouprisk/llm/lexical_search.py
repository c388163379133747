"""Ranked search for items in documents by shared terms, as products of dense matrices.

A first pass over the texts keeps, for each document, its length and the terms that some item
has, too. From these come the corpus statistics. The scores are then a product of two matrices:
items by terms, holding each term's weight, and terms by documents, holding each term's impact
in a document. Both are cut into tiles of whole numbers whose sums stay below 2^53, so that
floating-point multiplication gives them exactly. Only the best documents of a tile go on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouprisk.llm.tables import read_table, stored
from grouprisk.llm.words import hash_words, split_words, text_buffer, text_runs
from grouprisk.session import provide_library

#: Letters and digits of ASCII and everything beyond it form terms.
TERM_REGEX = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Items, and bytes of their text, that are searched for at once, on average.
BLOCK_ITEMS, BLOCK_BYTES = 500, 500_000
#: Terms and documents of a tile. An impact is at most 1,000,000 and a weight below 50,000, so
#: sums over a tile stay below 2^53.
_TILE_TERMS, _TILE_DOCS = 16_384, 512

_TERM = np.arange(256, dtype=np.uint8)
_TERM[65:91] += 32
_TERM[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _terms_in(words: np.ndarray):
    """Maps texts to their number of terms and to those among ``words`` (sorted hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            data = _TERM[data]
            for lo, hi in text_runs(offsets):
                at = offsets[lo:hi + 1]
                found = split_words(data[at[0]:at[-1]], at - at[0])
                hashes = hash_words(found)
                term = np.searchsorted(words, hashes).clip(max=len(words) - 1)
                known = words[term] == hashes
                pairs, times = np.unique(found.owner()[known].astype(np.int64) * len(words) + term[known],
                                         return_counts=True)
                edges = pa.array(np.searchsorted(pairs, np.arange(hi - lo + 1) * len(words)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(found.counts.astype(np.int64)),
                     pa.ListArray.from_arrays(edges, pa.array((pairs % len(words)).astype(np.int32))),
                     pa.ListArray.from_arrays(edges, pa.array(times.astype(np.int64)))],
                    ["id", "n", "terms", "times"])
    return run


def _holders(size: int):
    """How many documents of a partition hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], ["term", "df"])
    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest positive scores and their ids, equal ones by ascending id."""
    if len(scores) > k:
        # All that tie with the k-th score stay until ids decide.
        among = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[among], ids[among]
    scores, ids = scores[scores > 0], ids[scores > 0]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(items: np.ndarray, item_terms: np.ndarray, weights: np.ndarray, documents: int, terms: int, k: int):
    """The best documents of a partition for each item. ``items`` and ``item_terms`` are pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items = int(items.max()) + 1
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n_items
        least, tiles = np.ones(n_items, np.int64), []
        for lo in range(0, len(weights), _TILE_TERMS):
            own = (item_terms >= lo) & (item_terms < lo + _TILE_TERMS)
            tile = np.zeros((n_items, min(_TILE_TERMS, len(weights) - lo)))
            tile[items[own], item_terms[own] - lo] = weights[item_terms[own]]
            tiles.append((lo, tile))
        for batch in batches:
            for start in range(0, len(batch), _TILE_DOCS):
                part = batch.slice(start, _TILE_DOCS)
                ids, n = part.column("id").to_numpy(zero_copy_only=False), part.column("n").to_numpy()
                held = np.diff(part.column("terms").offsets.to_numpy())
                doc, term = np.repeat(np.arange(len(ids)), held), part.column("terms").flatten().to_numpy()
                times = part.column("times").flatten().to_numpy()
                length = 100 - 90 + 90 * n * documents // terms
                impact = 1_000_000_000 * times // (1_000 * times + 8 * length[doc])
                scores = np.zeros((n_items, len(ids)), np.int64)
                for lo, tile in tiles:
                    own = (term >= lo) & (term < lo + tile.shape[1])
                    impacts = np.zeros((tile.shape[1], len(ids)))
                    impacts[term[own] - lo, doc[own]] = impact[own]
                    scores += (tile @ impacts).astype(np.int64)
                better = scores >= least[:, None]
                for item in np.flatnonzero(better.any(axis=1)):
                    top, top_ids = best[item]
                    new = better[item]
                    best[item] = _best(np.append(top, scores[item, new]), np.append(top_ids, ids[new]), k)
                    least[item] = best[item][0][-1] if len(best[item][0]) == k else 1
        owner = np.repeat(np.arange(n_items), [len(top) for top, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner), *(pa.array(np.concatenate([x[i] for x in best])) for i in (1, 0))],
            ["item", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """The k best documents for each item of one block, given as (item_id, term) pairs."""
    found = pairs.toArrow()
    names = found.column("item_id").dictionary_encode().combine_chunks()
    items, texts = names.indices.to_numpy(), found.column("term")
    data, offsets = text_buffer(texts)
    words, item_terms = np.unique(hash_words(split_words(data, offsets)), return_inverse=True)
    held = stored(docs.mapInArrow(_terms_in(words), "id long, n long, terms array<int>, times array<long>"),
                  "search-terms")
    documents, terms = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(words))
    counts = held.select("terms").mapInArrow(_holders(len(words)), "term long, df long").groupBy("term").agg(F.sum("df"))
    for term, df in counts.toLocalIterator():
        weights[term] = math.floor(1_000 * math.log((2 * documents + 2) / (2 * df + 1)))
    best = held.filter("size(terms) > 0").mapInArrow(
        _search(items, item_terms, weights, documents, terms, k), "item long, doc_id long, score long")
    ranked = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    best = best.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
    numbers = docs.sparkSession.createDataFrame(
        pa.table({"item": np.arange(len(names.dictionary)), "item_id": names.dictionary}))
    return best.join(F.broadcast(numbers), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The k documents that match each item best: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A term
    weighs more the fewer documents hold it, and counts for more the more often a document repeats
    it and the shorter that document is (BM25 with whole numbers). Equal scores go by ascending
    id. Items without a match, null and empty texts give no rows; rows that share an item id are
    one item. Document ids are integers; rows that share one are ranked each by itself.

    Items are searched in blocks of about ``ITEM_BYTES`` of text, each in one pass over all
    documents: what tasks are sent doesn't grow with the number of items.
    """
    provide_library(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    text = F.translate(item_text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.explode(F.regexp_extract_all(text, F.lit(TERM_REGEX), F.lit(0)))
    pairs = items.filter(F.col(item_id_col).isNotNull()).select(
        F.col(item_id_col).alias("item_id"), terms.alias("term")).distinct()
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(item_text_col)), F.lit(0))).first()
    blocks = max(count // BLOCK_ITEMS, size // BLOCK_BYTES) + 1
    pairs = stored(pairs.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))), "search-items")
    found = None
    for block in [r[0] for r in pairs.select("block").distinct().collect()]:
        own = _search_block(docs, pairs.filter(F.col("block") == block).select("item_id", "term"), k)
        found = own if found is None else found.union(own)
    if found is None:
        return pairs.select("item_id", *(F.lit(0).cast(t).alias(c) for c, t in
                                         (("rank", "int"), ("doc_id", "long"), ("score", "long"))))
    return found


def benchmark_matches(spark, source_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
