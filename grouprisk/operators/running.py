"""Distributed running totals.

A running sum over a whole table needs a global order. A window with no partition key would
pull every row into one task, so the rows are first cut into ordered buckets: the totals of the
buckets are small, their prefix sums become per-bucket offsets, and each bucket then computes its
own running sum in parallel and adds its offset. Every bucket must hold a contiguous range of
the order, which the two bucket functions below guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (a partition of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def quantile_buckets(df: DataFrame, order_col: str, partition_by: Sequence[str] = (),
                     n_buckets: int = 64, accuracy: int = 10_000) -> DataFrame:
    """Add ``_bucket``: the number of approximate quantile boundaries below the value.

    The boundaries are one aggregate row per partition value, joined back with a broadcast
    (its size is the number of partition values, not the number of rows). Equal values always
    land in the same bucket, and buckets are ordered like the values.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*partition_by).agg(
        F.percentile_approx(F.col(order_col), probs, accuracy).alias("_bounds"))
    joined = (null_safe_join(df, F.broadcast(bounds), list(partition_by)) if partition_by
              else df.crossJoin(F.broadcast(bounds)))
    x = F.col(order_col)
    return joined.withColumn(
        _BUCKET, F.size(F.array_distinct(F.filter("_bounds", lambda b: b < x)))
    ).drop("_bounds")


def range_buckets(df: DataFrame, order_cols: Sequence[str], n_buckets: int = 64,
                  drawn: int = 100) -> DataFrame:
    """Add ``_bucket``: the number of range boundaries below the row's sort key.

    The boundaries come from a sample of ``n_buckets * drawn`` sort keys, the lowest by hash, so
    every evaluation draws the same ones and a row's bucket depends only on its own values.
    Buckets hold about equal numbers of rows even when many share a leading key part (one large
    district, say). Works for text keys, where :func:`quantile_buckets` cannot be used.
    """
    key = F.struct(*order_cols)
    sample = df.select(key.alias("_key")).orderBy(F.xxhash64("_key"), "_key").limit(n_buckets * drawn)
    ordered = F.array_sort(F.collect_list("_key"))
    bounds = sample.agg(ordered.alias("_keys")).select(F.transform(
        F.sequence(F.lit(1), F.lit(n_buckets - 1)),
        lambda i: F.get("_keys", F.floor(i * F.size("_keys") / n_buckets).cast("int"))).alias("_bounds"))
    return df.crossJoin(F.broadcast(bounds)).withColumn(
        _BUCKET, F.size(F.filter("_bounds", lambda b: b < key))).drop("_bounds")


def running_sum(df: DataFrame, order_col: str, values: dict[str, Column],
                partition_by: Sequence[str] = (), descending: bool = False,
                inclusive: bool = True, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Running sums of ``values`` in ``order_col`` order within ``partition_by``.

    ``df`` must already carry ``_bucket`` (see :func:`quantile_buckets`,
    :func:`range_buckets`); a row whose bucket has no total stops the job. Rows tied on ``order_col`` are summed in an arbitrary order, so
    callers aggregate ties first when the result must not depend on it. ``inclusive=False``
    gives the sum of the rows strictly before each row. ``tie_breakers`` order rows that tie
    on ``order_col`` (ties always share a bucket).
    """
    parts = list(partition_by)
    staged = df.select("*", *[v.alias(f"_v_{k}") for k, v in values.items()])
    totals = staged.groupBy(*parts, _BUCKET).agg(
        *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    bucket_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    before = (Window.partitionBy(*parts).orderBy(bucket_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *parts, _BUCKET,
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}")
          for k in values])
    row_order = [F.col(c).desc() if descending else F.col(c).asc()
                 for c in (order_col, *tie_breakers)]
    upto = 0 if inclusive else -1
    within = (Window.partitionBy(*parts, _BUCKET).orderBy(*row_order)
              .rowsBetween(Window.unboundedPreceding, upto))
    out = null_safe_join(staged, offsets, [*parts, _BUCKET], "left")
    lost = F.raise_error(F.lit("a row's bucket differs between two readings of the table"))
    out = out.select(
        *[c for c in df.columns if c != _BUCKET],
        *[(F.coalesce(F.col(f"_o_{k}"), lost) + F.coalesce(F.sum(f"_v_{k}").over(within), F.lit(0))).alias(k)
          for k in values])
    return out
