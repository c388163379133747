"""Exact inner-product search with a ball tree per shard of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouprisk.llm.tables import read_table
from grouprisk.session import provide_library

#: Vectors in a shard and queries in a block, on average.
SHARD_VECTORS, BLOCK_QUERIES = 20_000, 10_000
_LEAF = 200


def quantised(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(embedding, lambda x: F.floor(scale * x.cast("double")).cast("long"))


def usable(embedding: Column) -> Column:
    """Neither null nor holding a null or non-finite component."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return embedding.isNotNull() & finite


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Split a ball between two far points until it holds few enough."""
    if len(rows) <= _LEAF:
        yield rows
        return
    own = points[rows]
    a = own[np.argmax(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
    b = own[np.argmax(((own - a) ** 2).sum(axis=1))]
    order = np.argsort(own @ (b - a), kind="stable")
    yield from _leaves(points, rows[order[:len(rows) // 2]])
    yield from _leaves(points, rows[order[len(rows) // 2:]])


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of each query; places that stay empty have id -1.

    Each query visits the tree's balls from the highest bound on the inner product down, and
    stops below its current k-th score. ``least`` is the k-th score that other shards reached.
    """
    points, asked = vectors.astype(np.float64), queries.astype(np.float64)
    # Products of moderate integers are exact as floating-point numbers, and faster.
    exact = max(np.abs(points).max(), 1) * max(np.abs(asked).max(), 1) * vectors.shape[1] < 2 ** 53
    leaves = list(_leaves(points, np.arange(len(points))))
    centres = np.array([points[x].mean(axis=0) for x in leaves])
    radii = np.array([np.sqrt(((points[x] - c) ** 2).sum(axis=1).max()) for x, c in zip(leaves, centres)])
    norms = np.sqrt((asked ** 2).sum(axis=1))
    bound = asked @ centres.T + norms[:, None] * radii
    bound += 1 + 1e-9 * np.abs(bound)
    visits = np.argsort(-bound, axis=1)
    none = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), none)
    best = np.full((len(queries), k), -1, np.int64)
    for turn in range(len(leaves)):
        leaf = visits[:, turn]
        floor = np.maximum(scores[:, -1], least)
        active = np.flatnonzero(bound[np.arange(len(queries)), leaf] >= floor)
        if not len(active):
            break
        active = active[np.argsort(leaf[active], kind="stable")]
        for group in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
            rows = leaves[leaf[group[0]]]
            found = ((asked[group] @ points[rows].T).astype(np.int64) if exact
                     else queries[group] @ vectors[rows].T)
            with_ids = np.broadcast_to(ids[rows], found.shape)
            found = np.where(with_ids == own[group, None], none, found)
            found = np.hstack([scores[group], found])
            with_ids = np.where(found == none, -1, np.hstack([best[group], with_ids]))
            order = np.lexsort((with_ids, -found.astype(np.float64) if exact else ~found), axis=1)[:, :k]
            scores[group] = np.take_along_axis(found, order, axis=1)
            best[group] = np.take_along_axis(with_ids, order, axis=1)
    return scores, best


def _each(n: int) -> Column:
    """One row for every number below n."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _own_columns(df: DataFrame) -> DataFrame:
    """The same table with columns that Spark tells apart from those of the table it came from."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        rows = [pa.array([], pa.int64())] * 3
        if len(vectors) and len(queries):
            width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max())
                        for t in (vectors, queries)) or 1
            own = queries.column("id").to_numpy()
            scores, best = search_shard(
                _matrix(vectors.column("vector"), width), vectors.column("id").to_numpy(),
                _matrix(queries.column("vector"), width), own, queries.column("least").to_numpy(), k)
            at, place = np.nonzero(best >= 0)
            rows = [own[at], best[at, place], scores[at, place]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), rows)))
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` marks, the k other rows with the highest inner product.

    Components are quantised to integers, so scores are exact; ties go to the smaller id. Every
    query first searches the shard that it lies in. Its k-th score there is the bound with which
    the other shards are searched. Vectors that are null or hold a null or non-finite component
    take no part; shorter vectors count as filled up with zeros. Ids are non-negative integers.
    """
    provide_library(vectors.sparkSession)
    rows = vectors.filter(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col)).alias("vector"),
        is_query.alias("asks"))
    n, n_queries = rows.agg(F.count("id"), F.count_if("asks")).first()
    shards, blocks = n // SHARD_VECTORS + 1, n_queries // BLOCK_QUERIES + 1
    place = F.xxhash64(F.col("id"))
    rows = rows.withColumn("shard", F.pmod(place, F.lit(shards)))
    queries = (rows.filter("asks")
               .withColumn("block", F.pmod(F.shiftright(place, 32), F.lit(blocks)))
               .select("shard", "block", "id", "vector"))
    schema, keys = "query_id long, vec_id long, score long", ["shard", "block"]
    dealt = rows.withColumn("block", _each(blocks)).select("shard", "block", "id", "vector").groupBy(*keys)
    lowest = F.lit(-2 ** 63).cast("long")
    near = dealt.cogroup(_own_columns(queries.withColumn("least", lowest)).groupBy(*keys)).applyInArrow(_search(k), schema)
    reached = (near.groupBy("query_id").agg(F.count("score").alias("n"), F.min("score").alias("kth"))
               .select("query_id", F.when(F.col("n") >= k, F.col("kth")).alias("kth")))
    others = (queries.join(reached, F.col("id") == F.col("query_id"), "left")
              .withColumn("other", _each(shards))
              .filter("other <> shard")
              .select(F.col("other").alias("shard"), "block", "id", "vector",
                      F.coalesce("kth", lowest).alias("least")))
    far = dealt.cogroup(_own_columns(others).groupBy(*keys)).applyInArrow(_search(k), schema)
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (near.unionByName(far).withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, source_dir, "embeddings")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
