"""Near-duplicates by similarity sketches, banding and exact verification.

The sketch places the hashed shingles of a text in bins, one placement per round, and keeps the
smallest value of each bin; later rounds only fill bins that are still empty, and the last ones
are bound to fixed bins, so every coordinate is filled. Coordinates of two sketches agree with
the probability of the texts' similarity. Texts that share a band of coordinates are compared,
first by sketch, then by their full sets of shingles.

Groups of copies of any size are handled without listing their pairs: each comparison task
returns the links that connect its texts and no more. Large groups are cut into blocks that share
a few texts, the hubs. Texts that are linked to the same hub are connected already, so only those
that are not meet the other blocks, and a group of near copies costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.components import connected_components
from grouprisk.llm.tables import read_table, stored
from grouprisk.llm.words import (hash_windows, hash_words, mix, split_words, text_buffer,
                                 text_runs)
from grouprisk.session import provide_library

#: 32 bands of 5 coordinates: texts of similarity 0.8 share none with probability 3e-6.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: How far below the limit a sketch's estimate may lie (4.7 standard deviations at 0.8).
MARGIN = 0.15
_BLOCK, _BLOCK_SHINGLES = 1_000, 400_000
#: Texts of a large group that all its blocks hold.
HUBS = 3
#: Rows that a slice of tasks gets, on average, when blocks meet.
_SLICE_SKETCHES, _SLICE_TEXTS = 50_000, 2_000

#: Links have no ``whole``; other rows name a text of a large group and the hub it is linked to.
LINKS = "a long, b long, whole long"

FEATURES = "id long, n_shingles long, content binary, sketch binary, bands array<long>"


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, a run of texts at a time. A text with
    fewer words than ``width`` has its whole word sequence as one shingle."""
    data, offsets = text_buffer(texts)
    for lo, hi in text_runs(offsets):
        at = offsets[lo:hi + 1] - offsets[lo]
        words = split_words(data[offsets[lo]:offsets[hi]], at, lower=True)
        hashes, first = hash_words(words), words.first
        shingles = hash_windows(hashes, width)
        sets = []
        for a, b in zip(first, first[1:]):
            if b - a >= width:
                sets.append(np.unique(shingles[a:b - width + 1]))
            else:
                sets.append(hash_windows(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
        yield sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS coordinates per set; rows of empty sets mean nothing."""
    sizes = np.array([len(s) for s in sets])
    out = np.full((len(sets), BINS), np.iinfo(np.uint64).max, np.uint64)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * BINS):
        h = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        if turn < BINS:
            at = ((h >> np.uint64(40)) * np.uint64(BINS) >> np.uint64(24)).astype(np.int64)
        else:
            at = np.full(len(h), turn - BINS)
        ranked = np.uint64(turn << 40) | (h & np.uint64((1 << 40) - 1))
        np.minimum.at(out.reshape(-1), owner * BINS + at, ranked)
        open_ = (out == np.iinfo(np.uint64).max).any(axis=1)
        going = open_[owner]
        if not going.any():
            break
        values, owner = values[going], owner[going]
    return out


def _features(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = (np.uint64(0x9E3779B97F4A7C15) * np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column(1), width):
                coordinates = sketches(sets)
                bands = np.tile(steps, (len(sets), 1))
                for i in range(ROWS):
                    bands = mix(bands ^ coordinates[:, i::ROWS])
                content = [np.array([mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)]).tobytes()
                           if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(content, pa.binary()),
                     pa.array([c.tobytes() for c in coordinates.astype(np.uint8)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                              pa.array(bands.reshape(-1).view(np.int64)))],
                    ["id", "n_shingles", "content", "sketch", "bands"])
                at += len(sets)
    return run


def _hub_keys() -> list:
    return [F.xxhash64("id", F.lit(i)) for i in range(HUBS)]


def _hubs():
    """An aggregate that marks the hubs of a group: its smallest hashes of ids."""
    return F.array(*[F.min(k) for k in _hub_keys()]).alias("hubs")


def _in_blocks(members: DataFrame, slices: int) -> DataFrame:
    """Deal the members of each ``whole`` into ``blocks``, and its hubs into all of them.

    ``task`` names the block; ``slice`` gathers many small tasks.
    """
    several = F.col("blocks") > 1
    hub = several & F.exists(F.arrays_zip(F.array(*_hub_keys()).alias("x"), F.col("hubs").alias("y")),
                             lambda p: p["x"] == p["y"])
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (members.withColumn("hub", hub)
            .withColumn("block", F.explode(F.when(F.col("hub"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                                           .otherwise(F.array(own))))
            .withColumn("task", F.xxhash64("whole", "block")).withColumn("slice", F.pmod("task", F.lit(slices)))
            .withColumn("whole", F.when(several, F.col("whole"))).withColumn("settled", F.lit(False))
            .drop("blocks", "hubs", "block"))


def _between_blocks(members: DataFrame, groups: DataFrame, found: DataFrame, slice_rows: int) -> DataFrame | None:
    """Deal the texts that are not linked to the main hub of their ``whole`` so that they meet all
    others of it; None if there are none. Texts linked to that hub are ``settled``: they need
    not meet each other."""
    side = found.filter("whole is not null").groupBy("whole", F.col("a").alias("id")).agg(F.min("b").alias("near"))
    main = (side.filter("near is not null").groupBy("whole", "near").count()
            .groupBy("whole").agg(F.max_by("near", "count").alias("main")))
    side = side.join(main, "whole").withColumn("settled", F.coalesce(F.col("near") == F.col("main"), F.lit(False)))
    side = stored(side.select("whole", "id", "settled"), "near-sides")
    share = lambda n: F.ceil(F.col("blocks") * F.col(n) / (F.col("loose") + F.col("rest"))).cast("long")
    sizes = (groups.select("whole", "blocks")
             .join(side.groupBy("whole").agg(F.count_if(~F.col("settled")).alias("loose"),
                                             F.count_if("settled").alias("rest")).filter("loose > 0"), "whole")
             .select("whole", "loose", "rest", share("loose").alias("l"), share("rest").alias("m")))
    sizes = stored(sizes, "near-sizes")
    dealt = sizes.agg(F.sum(F.expr("loose * (l + m) + rest * l"))).first()[0]
    if not dealt:
        return None
    # Blocks 0 to l - 1 hold the loose texts and meet all blocks; the m others meet only those.
    own = F.when(F.col("settled"), F.col("l") + F.pmod(F.xxhash64("id"), F.col("m"))).otherwise(F.pmod(F.xxhash64("id"), F.col("l")))
    last = F.when(F.col("settled"), F.col("l")).otherwise(F.col("l") + F.col("m")) - 1
    return (members.drop("blocks", "hubs").join(side, ["whole", "id"]).join(sizes.select("whole", "l", "m"), "whole")
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("task", F.xxhash64("whole", F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("slice", F.pmod("task", F.lit(int(dealt // slice_rows) + 1)))
            .withColumn("whole", F.lit(None).cast("long")).withColumn("hub", F.lit(False))
            .drop("l", "m", "own", "other"))


def _linked(members: DataFrame, groups: DataFrame, compare, slices: int, slice_rows: int) -> DataFrame:
    """Links that connect all similar members of each ``whole``. ``groups`` has its ``blocks`` and
    ``hubs``; ``members`` has them too, with the id and what ``compare`` reads."""
    run = lambda dealt: dealt.groupBy("slice").applyInArrow(compare, LINKS)
    found = stored(run(_in_blocks(members, slices)), "near-links")
    links = found.filter("whole is null").select("a", "b")
    if found.filter("whole is not null").isEmpty():
        return links
    rest = _between_blocks(members, groups, found, slice_rows)
    return links if rest is None else links.union(run(rest).select("a", "b"))


def _labels(task: np.ndarray, table: pa.Table) -> np.ndarray:
    """A component for each row; the settled rows of a task share one."""
    labels, settled = np.arange(len(task)), np.flatnonzero(table.column("settled").to_numpy())
    _, first, where = np.unique(task[settled], return_index=True, return_inverse=True)
    labels[settled] = settled[first][where]
    return labels


def _connect(labels: np.ndarray, run: slice, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Join the components of linked rows; returns the links that were needed."""
    used = []
    for i, j in zip(a.tolist(), b.tolist()):
        if labels[i] != labels[j]:
            own = labels[run]
            own[own == labels[j]] = labels[i]
            used.append((i, j))
    return used


def _links(table: pa.Table, labels: np.ndarray, used: list[tuple[int, int]]) -> pa.Table:
    """The links, and for each text of a large group the smallest hub in its component."""
    ids, at = table.column("id").to_numpy(), np.array(used, np.int64).reshape(-1, 2)
    none = np.iinfo(np.int64).max
    hubs, nearest = np.flatnonzero(table.column("hub").to_numpy()), np.full(len(ids), none)
    np.minimum.at(nearest, labels[hubs], ids[hubs])
    member = np.flatnonzero(table.column("whole").is_valid().to_numpy())
    near = nearest[labels[member]]
    return pa.table({
        "a": np.concatenate([ids[at[:, 0]], ids[member]]),
        "b": pa.array(np.concatenate([ids[at[:, 1]], near]), mask=np.concatenate([np.zeros(len(at), bool), near == none])),
        "whole": pa.concat_arrays([pa.nulls(len(at), pa.int64()),
                                   table.column("whole").combine_chunks().cast(pa.int64()).take(pa.array(member))])})


def _compare_sketches(least: float):
    """Links between the texts of each bucket whose sketches agree in at least that share."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("task", "ascending"), ("id", "ascending")])
        ids, task = table.column("id").to_numpy(), table.column("task").to_numpy()
        rows = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
        first, last = (np.searchsorted(task, task, side=s) for s in ("left", "right"))
        labels, used, left = _labels(task, table), [], np.arange(len(ids))
        for step in range(1, len(ids)):
            left = left[left + step < last[left]]
            if not len(left):
                break
            apart = left[labels[left] != labels[left + step]]
            for part in np.array_split(apart, len(apart) // 100_000 + 1):
                near = part[(rows[part] == rows[part + step]).mean(axis=1) >= least]
                for i in near:
                    used += _connect(labels, slice(first[i], last[i]), np.array([i]), np.array([i + step]))
        return _links(table, labels, used)
    return run


def _compare_sets(width: int, percent: int):
    """Links between the texts of each cluster whose shingle sets are similar enough."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("task", "ascending"), ("id", "ascending")])
        task = table.column("task").to_numpy()
        sets = [s for run_ in shingle_sets(table.column("text"), width) for s in run_]
        labels, used = _labels(task, table), []
        edges = np.append(np.flatnonzero(np.diff(task, prepend=task[0] - 1 if len(task) else 0)), len(task))
        for lo, hi in zip(edges, edges[1:]):
            own = sets[lo:hi]
            sizes = np.array([len(s) for s in own])
            every, number = np.unique(np.concatenate(own), return_inverse=True)
            start = np.concatenate([[0], np.cumsum(sizes)])
            for i in range(hi - lo - 1):
                others = np.arange(i + 1, hi - lo)
                big, small = np.maximum(sizes[others], sizes[i]), np.minimum(sizes[others], sizes[i])
                others = others[(labels[lo + others] != labels[lo + i]) & (100 * small >= percent * big)]
                if not len(others):
                    continue
                mark = np.zeros(len(every), bool)
                mark[number[start[i]:start[i + 1]]] = True
                if len(others) > 20:
                    common = np.add.reduceat(mark[number], start[:-1], dtype=np.int64)[others]
                else:
                    common = np.array([mark[number[start[j]:start[j + 1]]].sum() for j in others])
                same = others[100 * common >= percent * (sizes[others] + sizes[i] - common)]
                used += _connect(labels, slice(lo, hi), np.full(len(same), lo + i), lo + same)
        return _links(table, labels, used)
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts that are linked by a Jaccard similarity of at least ``percent`` %.

    Sets are the distinct shingles of the lower-cased (A-Z) words. One row per document: id,
    n_shingles, component_id (its smallest id), kept (whether it is that document). Texts without
    words, null ones included, are linked with nothing. Ids are integers; rows that share one are
    one node.
    """
    provide_library(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    features = stored(docs.mapInArrow(_features(shingle_words), FEATURES), "near-features")
    slices = features.count() // 2_000 + 1
    classes = features.filter("n_shingles > 0").groupBy("content").agg(F.min("id").alias("first"))
    firsts = features.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    buckets = firsts.select("id", F.explode("bands").alias("whole"))
    shared = (buckets.groupBy("whole").agg(F.count("id").alias("n"), _hubs()).filter("n > 1")
              .select("whole", F.ceil(F.col("n") / _BLOCK).cast("long").alias("blocks"), "hubs"))
    shared = stored(shared, "near-buckets")
    members = buckets.join(shared, "whole").join(firsts.select("id", "sketch"), "id")
    likely = _linked(members, shared, _compare_sketches(percent / 100 - MARGIN), slices, _SLICE_SKETCHES)
    clusters = stored(connected_components(likely).toDF("id", "whole"), "near-clusters")

    sized = clusters.join(features.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id")
    weight = sized.groupBy("whole").agg(F.greatest(
        F.ceil(F.count("id") / _BLOCK), F.ceil(F.sum("n_shingles") / _BLOCK_SHINGLES)).cast("long").alias("blocks"), _hubs())
    weight = stored(weight, "near-weights")
    # Both passes over the clusters read these texts, so all others are dealt out only once.
    texts = stored(docs.join(clusters.join(weight, "whole"), "id"), "near-texts")
    links = _linked(texts, weight, _compare_sets(shingle_words, percent), slices, _SLICE_TEXTS)
    components = connected_components(links).toDF("first", "component")

    named = classes.join(components, "first", "left").select(
        "content", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return (features.select("id", "n_shingles", "content").join(named, "content", "left")
            .select("id", "n_shingles", component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, with its columns unchanged."""
    dropped = (near_duplicates(docs, id_col, text_col, shingle_words, percent)
               .filter("not kept").select(F.col("id").alias("_dropped")))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def near_duplicate_report(spark, source_dir: str) -> DataFrame:
    """The component of every document, by shingles of four words."""
    return (near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=4)
            .withColumnRenamed("id", "doc_id"))
