"""What published risk scores are worth: as probabilities, and against repayment so far alone."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.operators.stats import placements
from grouprisk.plans.common import GROUP_KEY, load, load_risk_lists, run_folder
from grouprisk.plans.evaluation import SCORED_CTES, scored_set, trimmed_lists
from grouprisk.plans.features import client_table, group_labels


def fit_risk_curve(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The curve from score to default share that never falls and fits (score, label) rows best.

    Rows are first counted per score. None without rows.
    """
    scores = scored.groupBy("score").agg(F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    scores = scores.persist()
    curve = None if scores.isEmpty() else IsotonicRegression(
        featuresCol="score", labelCol="share", weightCol="n", predictionCol="p_calibrated").fit(scores)
    scores.unpersist()
    return curve


def calibrated_risk(spark: SparkSession, source_dir: str, curve_dir: str | None = None,
                    config: RiskConfig = DEFAULT) -> DataFrame:
    """Current-season scores as probabilities, by how often groups of earlier seasons with such
    scores really defaulted.

    The curve is saved in ``curve_dir`` and can be loaded as an ``IsotonicRegressionModel`` to
    calibrate later scores. A group that was scored several times counts with its latest run.
    """
    current = config.calendar.current_season
    latest = (trimmed_lists(load_risk_lists(spark, source_dir)).groupBy(*GROUP_KEY)
              .agg(F.max(F.struct("run_date", "p_default"))["p_default"].alias("p_default")))
    labels = group_labels(client_table(*load(spark, source_dir), config), config).filter("default is not null")
    past = latest.filter(F.col("season") < current).join(labels, list(GROUP_KEY))
    curve = fit_risk_curve(past.select(F.col("p_default").alias("score"), F.col("default").alias("label")))
    own = latest.filter(F.col("season") == current)
    if curve is None:
        return own.withColumn("p_calibrated", F.lit(None).cast("double"))
    curve.write().overwrite().save(curve_dir or run_folder(spark, "risk-curve"))
    return curve.transform(own.withColumn("score", F.col("p_default"))).drop("score")


def score_against_repayment(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """Per season, the area under the ROC curve of the published scores and of repayment so far
    alone, their difference, and the standard error of each.

    The errors come from how each group is placed among those of the other outcome, so they take
    into account that both scores rank the same groups. Seasons with fewer than two groups of
    either outcome are left out.
    """
    groups = scored_set(spark, source_dir, config).filter("label is not null").select(
        *GROUP_KEY, "label", F.col("p_default").alias("model"), (-F.col("cut_total_repaid")).alias("repaid")).persist()
    placed = groups
    for score in ("model", "repaid"):
        placed = placements(placed, ["season"], score, "label", f"at_{score}")
    placed = placed.withColumn("at_difference", F.col("at_model") - F.col("at_repaid"))
    one, zero = F.col("label") == 1, F.col("label") == 0
    error = lambda name: F.sqrt(F.var_samp(F.when(one, F.col(f"at_{name}"))) / F.count_if(one)
                                + F.var_samp(F.when(zero, F.col(f"at_{name}"))) / F.count_if(zero)).alias(f"se_{name}")
    area = lambda name: F.avg(F.when(one, F.col(f"at_{name}"))).alias(f"auc_{name}")
    out = placed.groupBy("season").agg(
        F.count_if(one).alias("n1"), F.count_if(zero).alias("n0"), area("model"), error("model"),
        area("repaid"), error("repaid"), error("difference")).filter("n1 > 1 and n0 > 1")
    difference = F.round(F.col("auc_model") - F.col("auc_repaid"), 9)
    return out.select("season", "n1", "n0", "auc_model", "se_model", "auc_repaid", "se_repaid",
                      difference.alias("difference"), "se_difference",
                      (difference / F.nullif("se_difference", F.lit(0.0))).alias("z"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): every pair of a defaulting and another group.

SCORE_AGAINST_REPAYMENT_SQL = "WITH " + SCORED_CTES + """,
g AS (SELECT row_number() OVER () AS i, season, label, p_default AS m, -cut_total_repaid AS r
      FROM scored WHERE label IS NOT NULL),
pairs AS (SELECT a.season, a.i AS i, b.i AS j,
                 (a.m > b.m)::INT + (a.m = b.m)::INT / 2 AS m, (a.r > b.r)::INT + (a.r = b.r)::INT / 2 AS r
          FROM g a JOIN g b ON a.season = b.season AND a.label = 1 AND b.label = 0),
v AS (SELECT season, i, avg(m) AS m, avg(r) AS r FROM pairs GROUP BY ALL),
w AS (SELECT season, j, avg(m) AS m, avg(r) AS r FROM pairs GROUP BY ALL),
vs AS (SELECT season, count(*) AS n1, avg(m) AS am, avg(r) AS ar, var_samp(m) AS vm, var_samp(r) AS vr,
              var_samp(m - r) AS vd FROM v GROUP BY season),
ws AS (SELECT season, count(*) AS n0, var_samp(m) AS wm, var_samp(r) AS wr, var_samp(m - r) AS wd
       FROM w GROUP BY season),
e AS (SELECT *, round(am - ar, 9) AS d, sqrt(vd / n1 + wd / n0) AS sd FROM vs JOIN ws USING (season))
SELECT season, n1, n0, am AS auc_model, sqrt(vm / n1 + wm / n0) AS se_model, ar AS auc_repaid,
       sqrt(vr / n1 + wr / n0) AS se_repaid, d AS difference, sd AS se_difference, d / nullif(sd, 0) AS z
FROM e WHERE n1 > 1 AND n0 > 1
"""
