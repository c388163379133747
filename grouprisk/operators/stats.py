"""Statistics over cohorts and features, as aggregations that partial-aggregate map-side.

Two-arm comparisons take a table with ``by`` columns, an ``arm`` column and a ``value``.
The rank-sum test needs global ranks within each ``by`` slice: values are counted per distinct
value first, and ranks come from a bucketed running count (see
:mod:`grouprisk.operators.running`), so no task sorts a whole slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouprisk.functions.numeric import normal_two_sided_p, sem
from grouprisk.operators.running import quantile_buckets, running_sum


def cohort_mean_sem(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """n, mean and standard error of the mean per group (sem null below two rows)."""
    return df.groupBy(*by).agg(F.count(F.col(value)).alias("n"), F.avg(value).alias("mean"),
                               sem(F.col(value)).alias("sem"))


def effect_size(df: DataFrame, by: Sequence[str], arm: str, first: str, second: str,
                value: str = "value") -> DataFrame:
    """Cohen's d between two arms and r = d / sqrt(d^2 + 4), per ``by`` with both arms.

    d = (m1 - m2) / sqrt((s1^2 + s2^2) / 2) with sample sds; null when that is 0 or undefined.
    """
    a1, a2 = F.col(arm) == first, F.col(arm) == second
    v = F.col(value)
    g = df.groupBy(*by).agg(
        F.count(F.when(a1, v)).alias("n1"), F.count(F.when(a2, v)).alias("n2"),
        F.avg(F.when(a1, v)).alias("m1"), F.avg(F.when(a2, v)).alias("m2"),
        F.var_samp(F.when(a1, v)).alias("v1"), F.var_samp(F.when(a2, v)).alias("v2"))
    g = g.filter((F.col("n1") > 0) & (F.col("n2") > 0))
    pooled = F.sqrt((F.col("v1") + F.col("v2")) / 2.0)
    d = F.when(pooled > 0, (F.col("m1") - F.col("m2")) / pooled)
    return g.select(*by, d.alias("d")).withColumn(
        "r", F.col("d") / F.sqrt(F.col("d") * F.col("d") + 4.0))


def rank_sum_test(df: DataFrame, by: Sequence[str], arm: str, first: str, second: str,
                  value: str = "value", n_buckets: int = 64) -> DataFrame:
    """Two-sided Wilcoxon rank-sum test of ``first`` against ``second``, per ``by``.

    Mid-ranks for ties; normal approximation with continuity and tie correction.
    Returns n1, n2, w (rank sum of ``first`` minus n1(n1+1)/2), z and p.
    """
    parts = list(by)
    a1 = (F.col(arm) == first).cast("long")
    a2 = (F.col(arm) == second).cast("long")
    rows = df.filter(F.col(arm).isin(first, second))
    per_value = rows.groupBy(*parts, F.col(value).alias("_x")).agg(
        F.sum(a1).alias("c1"), F.sum(a2).alias("c2"))
    per_value = per_value.withColumn("t", F.col("c1") + F.col("c2")).persist()
    bucketed = quantile_buckets(per_value, "_x", parts, n_buckets)
    ranked = running_sum(bucketed, "_x", {"below": F.col("t")}, partition_by=parts,
                         inclusive=False)
    mid = F.col("below") + (F.col("t") + 1) / 2.0
    g = ranked.groupBy(*parts).agg(
        F.sum("c1").alias("n1"), F.sum("c2").alias("n2"),
        F.sum(F.col("c1") * mid).alias("r1"),
        F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("ties"))
    g = g.filter((F.col("n1") > 0) & (F.col("n2") > 0))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    w = F.col("r1") - n1 * (n1 + 1) / 2.0
    centre = w - n1 * n2 / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * ((n + 1) - F.col("ties") / (n * (n - 1))))
    z = F.when(sigma > 0, (centre - F.lit(0.5) * F.signum(centre)) / sigma)
    out = g.select(*parts, "n1", "n2", w.alias("w"), z.alias("z"))
    return out.withColumn("p", normal_two_sided_p(F.col("z")))


def gaussian_density(df: DataFrame, by: Sequence[str], value: str, grid: Sequence[float],
                     bandwidth: float) -> DataFrame:
    """Gaussian kernel density on a fixed grid, per ``by``.

    Each value is expanded to the grid inside its task and summed straight away, so the only
    shuffle carries one partial row per (group, grid point) and task.
    """
    h = float(bandwidth)
    pts = F.array(*[F.lit(float(x)) for x in grid])
    exploded = df.select(*by, F.col(value).alias("_v"), F.explode(pts).alias("x"))
    u = (F.col("x") - F.col("_v")) / h
    phi = F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    g = exploded.groupBy(*by, "x").agg(F.sum(phi).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return g.select(*by, "x", (F.col("_s") / (F.col("_n") * h)).alias("density"))


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (a, b), a = b included, in one aggregation.

    Null when either column has zero (or undefined) variance.
    """
    cols = list(columns)
    aggs = [F.var_samp(c).alias(f"v__{c}") for c in cols]
    idx = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            name = f"r__{i}__{j}"
            idx[(a, b)] = idx[(b, a)] = name
            aggs.append(F.covar_samp(a, b).alias(name))
    wide = df.agg(*aggs)
    rows = []
    for a in cols:
        for b in cols:
            spread = F.sqrt(F.col(f"v__{a}")) * F.sqrt(F.col(f"v__{b}"))
            rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                 F.when(spread > 0, F.col(idx[(a, b)]) / spread).alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("_p")).select("_p.*")


def variance_inflation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, r2, vif): how much of each column's variance a linear fit on all others explains.

    Everything follows from the correlation of each pair, one row of aggregates; the fits are made
    on that matrix, whose size is set by the schema. ``r2`` is rounded to 9 places; ``vif`` is
    1 / (1 - r2), infinite where that rounds to 1. Both are null for a constant column.
    """
    pairs = {(r.a, r.b): r.r for r in pairwise_correlation(df, columns).collect()}
    varying = [c for c in columns if pairs[c, c] is not None]
    matrix = np.array([[pairs[a, b] for b in varying] for a in varying], float)
    rows = {c: (None, None) for c in columns}
    for i, c in enumerate(varying):
        others = np.delete(np.arange(len(varying)), i)
        # Columns that others determine leave directions without variance, which don't count.
        fit = np.linalg.pinv(matrix[np.ix_(others, others)], rcond=1e-11, hermitian=True) @ matrix[others, i]
        r2 = float(min(max(fit @ matrix[others, i], 0.0), 1.0))
        rows[c] = (round(r2, 9), math.inf if round(r2, 9) == 1 else 1 / (1 - r2))
    return df.sparkSession.createDataFrame([(c, *v) for c, v in rows.items()], "feature string, r2 double, vif double")


def placements(df: DataFrame, by: Sequence[str], score: str, label: str, out: str) -> DataFrame:
    """Add to each row the share of the other class that it is ranked rightly against: of label 0
    scoring lower for label 1, of label 1 scoring higher for label 0; ties count half.

    The mean over either class is the area under the ROC curve, and the spread gives its
    variance. Null where the other class is empty.
    """
    parts = list(by)
    one, zero = F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)
    per_score = df.groupBy(*parts, score).agg(one.alias("_p"), zero.alias("_n"))
    ranked = running_sum(quantile_buckets(per_score, score, parts), score,
                         {"_p_upto": F.col("_p"), "_n_upto": F.col("_n")}, partition_by=parts)
    totals = df.groupBy(*parts).agg(one.alias("_ones"), zero.alias("_zeros"))
    joined = df.join(ranked, [*parts, score]).join(F.broadcast(totals), parts)
    share = (F.when(F.col(label) == 1, (F.col("_n_upto") - F.col("_n") / 2) / F.nullif("_zeros", F.lit(0)))
             .otherwise((F.col("_ones") - F.col("_p_upto") + F.col("_p") / 2) / F.nullif("_ones", F.lit(0))))
    return joined.withColumn(out, share).drop("_p", "_n", "_p_upto", "_n_upto", "_ones", "_zeros")


def null_or_nan(c: Column) -> Column:
    return c.isNull() | F.isnan(c)
