"""Score evaluation: ROC curve and everything read off it, over any (score, label) table.

The curve has one point per distinct score plus a first point at an infinite cutoff. A row is
predicted positive at cutoff c when score >= c, and label 1 is the positive class. Counts come
from per-score totals and a bucketed running sum (see :mod:`grouprisk.operators.running`), so
no step orders the whole table in one task. Areas are summed from each point's own counts:
the trapezoid ending at a point spans its negatives on the FPR axis, and the previous point's TPR
is its own TPR minus its positives, so no ``lag`` over a global order is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouprisk.functions.numeric import null_divide, pos_inf
from grouprisk.operators.running import null_safe_join, quantile_buckets, running_sum

CURVE_COLUMNS = ("cutoff", "tp", "fp", "tn", "fn", "tpr", "fpr")


def roc_points(scored: DataFrame, score: str = "score", label: str = "label",
               partition_by: Sequence[str] = (), n_buckets: int = 64) -> DataFrame:
    """Curve points with their own counts: cutoff, pos, neg, tp, fp, tn, fn, tpr, fpr, P, N.

    ``pos``/``neg`` are the rows at exactly that score; ``P``/``N`` the class totals of the
    partition. The infinite-cutoff point has no rows of its own.
    """
    parts = list(partition_by)
    is_pos = (F.col(label) == 1).cast("long")
    is_neg = (F.col(label) == 0).cast("long")
    # One row per distinct score, read by four branches below: kept once instead of
    # recomputing the scored table for each.
    per_score = scored.groupBy(*parts, F.col(score).alias("cutoff")).agg(
        F.sum(is_pos).alias("pos"), F.sum(is_neg).alias("neg")).persist()
    totals = per_score.groupBy(*parts).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    bucketed = quantile_buckets(per_score, "cutoff", parts, n_buckets)
    run = running_sum(bucketed, "cutoff", {"tp": F.col("pos"), "fp": F.col("neg")},
                      partition_by=parts, descending=True)
    first = totals.select(*parts, pos_inf().alias("cutoff"), F.lit(0).cast("long").alias("pos"),
                          F.lit(0).cast("long").alias("neg"),
                          F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"))
    points = run.unionByName(first)
    with_totals = (null_safe_join(points, F.broadcast(totals), parts) if parts
                   else points.crossJoin(F.broadcast(totals)))
    return with_totals.select(
        *parts, "cutoff", "pos", "neg", "tp", "fp",
        (F.col("N") - F.col("fp")).alias("tn"),
        (F.col("P") - F.col("tp")).alias("fn"),
        null_divide(F.col("tp"), F.col("P")).alias("tpr"),
        null_divide(F.col("fp"), F.col("N")).alias("fpr"),
        "P", "N",
    )


def roc_curve(points: DataFrame) -> DataFrame:
    return points.select(*_parts(points), *CURVE_COLUMNS)


def _parts(points: DataFrame) -> list[str]:
    own = {"cutoff", "pos", "neg", "tp", "fp", "tn", "fn", "tpr", "fpr", "P", "N"}
    return [c for c in points.columns if c not in own]


def partial_roc(points: DataFrame, max_fpr: float = 0.1) -> DataFrame:
    """Points whose FPR is at most ``max_fpr``; no interpolated point is added."""
    return roc_curve(points.filter(F.col("fpr") <= F.lit(max_fpr)))


def _previous(points: DataFrame) -> tuple[Column, Column]:
    """(fpr, tpr) of the point before each point, from the point's own counts."""
    fpr_prev = null_divide(F.col("fp") - F.col("neg"), F.col("N"))
    tpr_prev = null_divide(F.col("tp") - F.col("pos"), F.col("P"))
    return fpr_prev, tpr_prev


def auc(points: DataFrame) -> DataFrame:
    """Trapezoid area under (fpr, tpr); ties count half. Null when a class is empty."""
    fpr_prev, tpr_prev = _previous(points)
    area = (F.col("fpr") - fpr_prev) * (F.col("tpr") + tpr_prev) / 2.0
    parts = _parts(points)
    return points.groupBy(*parts).agg(
        F.when((F.max("P") > 0) & (F.max("N") > 0), F.coalesce(F.sum(area), F.lit(0.0)))
        .alias("auc"))


def partial_auc(points: DataFrame, max_fpr: float = 0.5) -> DataFrame:
    """Area up to FPR ``max_fpr``, interpolated linearly at the edge, divided by ``max_fpr``."""
    fpr_prev, tpr_prev = _previous(points)
    fpr, tpr = F.col("fpr"), F.col("tpr")
    edge = F.lit(max_fpr)
    tpr_edge = tpr_prev + (tpr - tpr_prev) * (edge - fpr_prev) / (fpr - fpr_prev)
    area = (F.when(fpr <= edge, (fpr - fpr_prev) * (tpr + tpr_prev) / 2.0)
            .when(fpr_prev < edge, (edge - fpr_prev) * (tpr_prev + tpr_edge) / 2.0)
            .otherwise(F.lit(0.0)))
    parts = _parts(points)
    return points.groupBy(*parts).agg(
        F.when((F.max("P") > 0) & (F.max("N") > 0),
               F.coalesce(F.sum(area), F.lit(0.0)) / edge).alias("pauc"))


def precision_recall(points: DataFrame) -> DataFrame:
    return points.select(*_parts(points), "cutoff",
                         null_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                         F.col("tpr").alias("recall"))


def _rows(points: DataFrame) -> Column:
    return F.col("P") + F.col("N")


def accuracy_curve(points: DataFrame) -> DataFrame:
    """Accuracy per cutoff; ``best`` marks the highest cutoff among the most accurate."""
    parts = _parts(points)
    acc = points.select(*parts, "cutoff",
                        null_divide(F.col("tp") + F.col("tn"), _rows(points)).alias("accuracy"))
    best = acc.groupBy(*parts).agg(
        F.max(F.struct(F.col("accuracy"), F.col("cutoff"))).alias("_best"))
    joined = (null_safe_join(acc, F.broadcast(best), parts) if parts
              else acc.crossJoin(F.broadcast(best)))
    return joined.select(*parts, "cutoff", "accuracy",
                         (F.col("cutoff") == F.col("_best.cutoff")).alias("best"))


def _argmin_finite(points: DataFrame, value: Column, *extra: str) -> DataFrame:
    """The finite cutoff with the smallest ``value``, the highest cutoff on ties."""
    parts = _parts(points)
    finite = points.filter(F.col("cutoff") != pos_inf())
    pick = F.min(F.struct(value.alias("v"), (-F.col("cutoff")).alias("neg_cutoff"),
                          *[F.col(c) for c in ("cutoff", "tpr", "fpr", "fp", "fn", *extra)]))
    return finite.groupBy(*parts).agg(pick.alias("_pick"))


def corner_cutoff(points: DataFrame) -> DataFrame:
    """The finite cutoff closest to the (FPR 0, TPR 1) corner."""
    dist = F.pow(F.col("fpr"), 2) + F.pow(F.lit(1.0) - F.col("tpr"), 2)
    picked = _argmin_finite(points, dist)
    return picked.select(*_parts(points), F.col("_pick.cutoff").alias("cutoff"),
                         F.col("_pick.tpr").alias("sensitivity"),
                         (F.lit(1.0) - F.col("_pick.fpr")).alias("specificity"))


def misclassification_cost(cost_fp, cost_fn) -> Column:
    fp_cost = cost_fp if isinstance(cost_fp, Column) else F.lit(float(cost_fp))
    fn_cost = cost_fn if isinstance(cost_fn, Column) else F.lit(float(cost_fn))
    return (fp_cost * F.col("fp") + fn_cost * F.col("fn")) / _rows_col()


def _rows_col() -> Column:
    return F.col("P") + F.col("N")


def cost_cutoff(points: DataFrame, cost_fp=1.0, cost_fn=3.0) -> DataFrame:
    """The finite cutoff of least (cost_fp * FP + cost_fn * FN) / rows, highest on ties."""
    picked = _argmin_finite(points, misclassification_cost(cost_fp, cost_fn))
    return picked.select(*_parts(points), F.col("_pick.cutoff").alias("cutoff"),
                         F.col("_pick.v").alias("cost"), F.col("_pick.fp").alias("fp"),
                         F.col("_pick.fn").alias("fn"))


def policy_costs(base_rate: Column, bands, above) -> tuple[Column, Column]:
    """(cost_fp, cost_fn) for a training default rate, from ordered rate bands."""
    fp = F.lit(float(above[0]))
    fn = F.lit(float(above[1]))
    for bound, inclusive, c_fp, c_fn in reversed(bands):
        cond = base_rate <= bound if inclusive else base_rate < bound
        fp = F.when(cond, F.lit(float(c_fp))).otherwise(fp)
        fn = F.when(cond, F.lit(float(c_fn))).otherwise(fn)
    return fp, fn


def policy_cutoff(points: DataFrame, bands, above) -> DataFrame:
    """Least-cost finite cutoff with the cost ratio chosen by the partition's default rate."""
    base = null_divide(F.col("P"), _rows_col())
    c_fp, c_fn = policy_costs(base, bands, above)
    staged = points.withColumns({"base_rate": base, "cost_fp": c_fp, "cost_fn": c_fn})
    cost = (F.col("cost_fp") * F.col("fp") + F.col("cost_fn") * F.col("fn")) / _rows_col()
    parts = _parts(points)
    finite = staged.filter(F.col("cutoff") != pos_inf())
    picked = finite.groupBy(*parts).agg(
        F.min(F.struct(cost.alias("v"), (-F.col("cutoff")).alias("neg_cutoff"),
                       F.col("cutoff"), F.col("base_rate"), F.col("cost_fp"),
                       F.col("cost_fn"))).alias("_pick"))
    return picked.select(*parts, F.col("_pick.base_rate").alias("base_rate"),
                         F.col("_pick.cost_fp").alias("cost_fp"),
                         F.col("_pick.cost_fn").alias("cost_fn"),
                         F.col("_pick.cutoff").alias("cutoff"))


def sweep_grid(step: float = 0.05) -> list[float]:
    n = int(round(1 / step))
    return [round(k * step, 10) for k in range(1, n)]


def cutoff_sweep(scored: DataFrame, grid: Sequence[float], score: str = "score",
                 label: str = "label") -> DataFrame:
    """TPR, FPR and FNR in % at fixed cutoffs, predicted positive when score >= cutoff.

    One scan with two conditional counts per grid cutoff (partial aggregation, one output row),
    then the row is unfolded into one row per cutoff.
    """
    cuts = sorted(float(c) for c in grid)
    s, y = F.col(score), F.col(label)
    counts = scored.agg(
        F.count(F.when(y == 1, 1)).alias("P"),
        F.count(F.when(y == 0, 1)).alias("N"),
        *[F.count(F.when((s >= F.lit(c)) & (y == 1), 1)).alias(f"tp{i}")
          for i, c in enumerate(cuts)],
        *[F.count(F.when((s >= F.lit(c)) & (y == 0), 1)).alias(f"fp{i}")
          for i, c in enumerate(cuts)],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("cutoff"), F.col(f"tp{i}").alias("tp"),
                 F.col(f"fp{i}").alias("fp"))
        for i, c in enumerate(cuts)]))
    long = counts.select("P", "N", rows.alias("r"))
    P, N = F.col("P"), F.col("N")
    tp, fp = F.col("r.tp"), F.col("r.fp")
    return long.select(
        F.col("r.cutoff").alias("cutoff"),
        (null_divide(tp, P) * 100.0).alias("tpr_pct"),
        (null_divide(fp, N) * 100.0).alias("fpr_pct"),
        (null_divide(P - tp, P) * 100.0).alias("fnr_pct"),
    )


def confusion_metrics(scored: DataFrame, predicted: str = "predicted",
                      label: str = "label") -> DataFrame:
    """2x2 counts and rates of 0/1 predictions; default (1) is the positive class."""
    p, y = F.col(predicted), F.col(label)
    counts = scored.agg(
        F.count(F.when((p == 1) & (y == 1), 1)).alias("tp"),
        F.count(F.when((p == 1) & (y == 0), 1)).alias("fp"),
        F.count(F.when((p == 0) & (y == 0), 1)).alias("tn"),
        F.count(F.when((p == 0) & (y == 1), 1)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    sens = null_divide(tp, tp + fn)
    spec = null_divide(tn, tn + fp)
    acc = null_divide(tp + tn, tp + fp + tn + fn)
    return counts.select(
        "tp", "fp", "tn", "fn",
        sens.alias("sensitivity"), spec.alias("specificity"),
        (F.lit(1.0) - spec).alias("fpr"), (F.lit(1.0) - sens).alias("fnr"),
        null_divide(tp, tp + fp).alias("precision"), sens.alias("recall"),
        acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"),
    )
