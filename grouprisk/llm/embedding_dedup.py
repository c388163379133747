"""Near-duplicate embeddings by p-stable hashing and exact cosine checks.

A vector is scaled to length one and projected on random normal directions; each projection is
cut into steps of a fixed width, and the steps of several directions together name its bucket.
Vectors at a small angle share a bucket in at least one of many such tables with a probability
close to one. Inside a bucket every pair is compared by its exact cosine, a block at a time.

Equal vectors are compared once. A pair that meets in several tables counts in the first one, so
links are counted without being listed; only the few that connect a bucket's vectors leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from grouprisk.llm.components import connected_components
from grouprisk.llm.tables import read_table, stored
from grouprisk.llm.vector_search import usable
from grouprisk.llm.words import mix
from grouprisk.session import provide_library

#: Vectors with a cosine of 0.93 share a projection's step with probability 0.88, a bucket with
#: 0.41, and none of the 14 with 0.0006; unrelated ones share a bucket with 0.02.
TABLES, DIRECTIONS, STEP = 14, 7, 2.5
#: Vectors of a bucket that are compared in one piece, and rows that a task gets on average.
_BLOCK, _SLICE_ROWS = 4_096, 50_000
_STRIP = 256

#: Either how many more vectors ``a`` is linked with, or a link that connects two of them.
LINKS = "a long, b long, n long"


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of length one; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    out = np.zeros((len(vectors), max(lengths.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scaled by the largest component first: squares of extreme values would overflow or vanish.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out ** 2).sum(axis=1, keepdims=True))


def bucket_keys(units: np.ndarray) -> np.ndarray:
    """The bucket of each row in every table, as 32-bit numbers."""
    rng = np.random.default_rng(20250311)
    shifts = rng.uniform(0, STEP, TABLES * DIRECTIONS)
    # Row by row, so that a direction starts alike for vectors of any length.
    directions = rng.standard_normal((units.shape[1], TABLES * DIRECTIONS))
    steps = np.floor((units @ directions + shifts) / STEP).astype(np.int64).astype(np.uint64)
    keys = np.zeros((len(units), TABLES), np.uint64)
    for i in range(DIRECTIONS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + steps[:, i::DIRECTIONS] + np.uint64(i + 1))
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = bucket_keys(unit_rows(batch.column("vector")))
        edges = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * TABLES)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(edges, pa.array(keys.reshape(-1)))],
            [*batch.schema.names, "keys"])


def _bucket_links(units: np.ndarray, sizes: np.ndarray, keys: np.ndarray, own: np.ndarray,
                  least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """(linked vectors of each row, links that connect them). ``keys`` are those of earlier
    tables: pairs that share one were counted there. With two blocks, only pairs across count."""
    labels, counts, links = np.arange(len(units)), np.zeros(len(units)), []
    across = own[0] != own[-1]
    for lo in range(0, len(units), _STRIP):
        i, j = np.nonzero(np.triu(units[lo:lo + _STRIP] @ units[lo:].T >= least, 1))
        i, j = i + lo, j + lo
        new = own[i] != own[j] if across else np.ones(len(i), bool)
        for table in keys.T:
            new &= table[i] != table[j]
        i, j = i[new], j[new]
        counts += np.bincount(i, sizes[j], len(units)) + np.bincount(j, sizes[i], len(units))
        rows, first = np.unique(i, return_index=True)
        for row, near in zip(rows, np.split(j, first[1:])):
            others, at = np.unique(labels[near], return_index=True)
            joined = others != labels[row]
            if joined.any():
                links += [(row, k) for k in near[at[joined]]]
                labels[np.isin(labels, others)] = labels[row]
    return counts, links


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("task", "ascending"), ("own", "ascending"), ("id", "ascending")])
        ids, task, own, sizes, turn = (table.column(c).to_numpy() for c in ("id", "task", "own", "size", "turn"))
        keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        units = unit_rows(table.column("vector"))
        counts, links = np.zeros(len(ids)), []
        edges = np.append(np.flatnonzero(np.diff(task, prepend=task[0] - 1)), len(task))
        for lo, hi in zip(edges, edges[1:]):
            if hi - lo > 1:
                counts[lo:hi], own_links = _bucket_links(units[lo:hi], sizes[lo:hi], keys[lo:hi, :turn[lo]],
                                                         own[lo:hi], least)
                links += [(lo + i, lo + j) for i, j in own_links]
        linked, pairs = np.flatnonzero(counts), np.array(links, np.int64).reshape(-1, 2)
        return pa.table({
            "a": np.concatenate([ids[linked], ids[pairs[:, 0]]]),
            "b": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(ids[pairs[:, 1]])]),
            "n": np.concatenate([counts[linked].astype(np.int64), np.zeros(len(pairs), np.int64)])})
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Components of vectors that share a label and are linked by a cosine of at least ``least``.

    One row per vector: id, n_links (other vectors that it is linked with directly), component_id
    (the smallest id that links reach, its own included), kept (whether that is its own). Vectors
    without a label, null or zero ones and those that hold a null or non-finite component are
    linked with nothing. Shorter vectors count as filled up with zeros. Ids are integers; rows
    that share one are one node. The number of links found below 100 % is set by ``TABLES``; at
    higher cosines than ``least`` it nears 100 % quickly. No pair below ``least`` is linked.
    """
    provide_library(vectors.sparkSession)
    vector = F.col(vector_col)
    taking_part = F.col(label_col).isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0)
    content = F.struct(*[F.xxhash64(F.lit(i), F.col(label_col), vector).alias(f"h{i}") for i in (1, 2)])
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(taking_part, content).alias("content"),
                          F.xxhash64(label_col).alias("label"), vector.alias("vector"))
    classes = rows.filter("content is not null").groupBy("content").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("size"), F.any_value("label").alias("label"),
        F.any_value("vector").alias("vector"))
    schema = StructType([*classes.schema.fields, StructField("keys", ArrayType(IntegerType()))])
    classes = stored(classes.mapInArrow(_with_keys, schema), "vector-classes")

    bucket = ["turn", "label", "key"]
    large = stored(classes.select("label", F.posexplode("keys").alias("turn", "key")).groupBy(*bucket)
                   .agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"), F.count(F.lit(1)).alias("n"))
                   .filter("blocks > 1"), "vector-buckets")
    dealt = classes.count() * TABLES + (large.agg(F.sum(F.expr("n * (blocks - 1)"))).first()[0] or 0)
    blocks = F.coalesce("blocks", F.lit(1))
    members = (classes.drop("content").select("*", F.posexplode("keys").alias("turn", "key")).join(large.drop("n"), bucket, "left")
               .withColumn("own", F.pmod(F.xxhash64("id"), blocks))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
               .withColumn("task", F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")))
               .select(F.pmod("task", F.lit(int(dealt // _SLICE_ROWS) + 1)).alias("slice"),
                       "task", "own", "turn", "id", "size", "vector", "keys"))
    links = stored(members.groupBy("slice").applyInArrow(_compare(least), LINKS), "vector-links")
    components = connected_components(links.filter("b is not null").select("a", "b")).toDF("id", "component")
    linked = links.filter("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    named = (classes.join(linked, "id", "left").join(components, "id", "left")
             .select("content", (F.col("size") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (rows.select("id", "content").join(named, "content", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))


def near_duplicate_embeddings(spark, source_dir: str) -> DataFrame:
    """The component of every embedding among those with its label."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings")).withColumnRenamed("id", "vec_id")
