"""Evaluation of published risk lists against the outcomes the seasons actually had.

The scored set is each group's latest row in the archived risk lists, with the group's realised
default label from the ledger. Lists that were scored again a week later keep only the later
run; groups missing from the outcome table drop. Every curve job reads the same points table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.functions.numeric import null_divide
from grouprisk.functions.text import trim_text
from grouprisk.operators import curves
from grouprisk.operators.running import range_buckets, running_sum
from grouprisk.plans.common import GROUP_KEY, load, load_risk_lists
from grouprisk.plans.features import GROUP_CTES, client_table, group_labels
from grouprisk.sources.roster import roster_keys

LIST_COLUMNS = ("run_date", "group_key", "leader_name", "best_date_in_group",
                "cut_total_repaid", "p_default", "will_default")


def trimmed_lists(risk_lists: DataFrame) -> DataFrame:
    return risk_lists.withColumns({c: trim_text(F.col(c)) for c in ("district", "site",
                                                                   "group_name")})


def latest_lists(risk_lists: DataFrame) -> DataFrame:
    """Each group's row from its latest run (a re-scored group keeps the later scores)."""
    latest = trimmed_lists(risk_lists).groupBy(*GROUP_KEY).agg(
        F.max_by(F.struct(*LIST_COLUMNS), F.col("run_date")).alias("_r"))
    return latest.select(*GROUP_KEY, *[F.col(f"_r.{c}").alias(c) for c in LIST_COLUMNS])


def scored_set(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT
               ) -> DataFrame:
    """Latest published scores joined to realised group defaults: score, label, predicted."""
    raw_roster, raw_ledger = load(spark, source_dir)
    labels = group_labels(client_table(raw_roster, raw_ledger, config), config)
    lists = latest_lists(load_risk_lists(spark, source_dir))
    return lists.join(labels, list(GROUP_KEY), "inner").select(
        *GROUP_KEY, "p_default", "will_default", "cut_total_repaid",
        F.col("p_default").alias("score"), F.col("default").alias("label"),
        F.col("will_default").alias("predicted"))


def _points(spark, source_dir, config, partition_by=()):
    return curves.roc_points(scored_set(spark, source_dir, config), "score", "label",
                             partition_by)


def roc_curve(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """ROC curve of the published scores against realised defaults, one point per score."""
    return curves.roc_curve(_points(spark, source_dir, config))


def partial_roc(spark: SparkSession, source_dir: str, max_fpr: float = 0.1,
                config: RiskConfig = DEFAULT) -> DataFrame:
    """The low false-positive part of the curve, where cutoffs are chosen."""
    return curves.partial_roc(_points(spark, source_dir, config), max_fpr)


def auc_gate(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """Area under the curve and whether it clears the acceptance floor."""
    a = curves.auc(_points(spark, source_dir, config))
    return a.select("auc", (F.col("auc") > F.lit(config.auc_floor)).alias("passed"))


def partial_auc(spark: SparkSession, source_dir: str, max_fpr: float = 0.5,
                config: RiskConfig = DEFAULT) -> DataFrame:
    """Standardised area up to an FPR of ``max_fpr``."""
    return curves.partial_auc(_points(spark, source_dir, config), max_fpr)


def precision_recall_curve(spark: SparkSession, source_dir: str,
                           config: RiskConfig = DEFAULT) -> DataFrame:
    return curves.precision_recall(_points(spark, source_dir, config))


def accuracy_cutoff(spark: SparkSession, source_dir: str,
                    config: RiskConfig = DEFAULT) -> DataFrame:
    return curves.accuracy_curve(_points(spark, source_dir, config))


def corner_cutoff(spark: SparkSession, source_dir: str,
                  config: RiskConfig = DEFAULT) -> DataFrame:
    return curves.corner_cutoff(_points(spark, source_dir, config))


def cost_cutoff(spark: SparkSession, source_dir: str, cost_fp: float = 1.0,
                cost_fn: float = 3.0, config: RiskConfig = DEFAULT) -> DataFrame:
    return curves.cost_cutoff(_points(spark, source_dir, config), cost_fp, cost_fn)


def policy_cutoffs(spark: SparkSession, source_dir: str,
                   config: RiskConfig = DEFAULT) -> DataFrame:
    """Least-cost cutoff per season and overall (season null), with the cost ratio set by
    the default rate of the rows it is chosen on."""
    scored = scored_set(spark, source_dir, config)
    both = scored.unionByName(scored.withColumn("season", F.lit(None).cast("int")))
    points = curves.roc_points(both, "score", "label", ["season"])
    return curves.policy_cutoff(points, config.costs.bands, config.costs.above).select(
        "season", "base_rate", "cost_fp", "cost_fn", "cutoff")


def cutoff_sweep(spark: SparkSession, source_dir: str,
                 config: RiskConfig = DEFAULT) -> DataFrame:
    """TPR, FPR, FNR in % at cutoffs 0.05, 0.10, ..., 0.95."""
    return curves.cutoff_sweep(scored_set(spark, source_dir, config), curves.sweep_grid(0.05))


def confusion_metrics(spark: SparkSession, source_dir: str,
                      config: RiskConfig = DEFAULT) -> DataFrame:
    """Confusion counts and rates of the published flags against realised defaults."""
    return curves.confusion_metrics(scored_set(spark, source_dir, config))


def observed_vs_predicted(spark: SparkSession, source_dir: str,
                          config: RiskConfig = DEFAULT) -> DataFrame:
    """Per season: observed default share, flagged share and mean published score."""
    s = scored_set(spark, source_dir, config)
    g = s.groupBy("season").agg(F.avg("label").alias("observed"),
                                F.avg("will_default").alias("flagged"),
                                F.avg("p_default").alias("mean_score"))
    return g.unpivot("season", ["observed", "flagged", "mean_score"], "measure", "share")


def backtest_risk_lists(spark: SparkSession, source_dir: str,
                        config: RiskConfig = DEFAULT) -> DataFrame:
    """Per season: how many defaulters each published list caught."""
    s = scored_set(spark, source_dir, config)
    flag, y = F.col("will_default") == 1, F.col("label") == 1
    g = s.groupBy("season").agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg("label").alias("realized_default_rate"),
        F.count(F.when(flag & y, 1)).alias("tp"),
        F.count(F.when(flag & ~y, 1)).alias("fp"),
        F.count(F.when(~flag & y, 1)).alias("fn"),
        F.count(F.when(~flag & ~y, 1)).alias("tn"),
    )
    return g.withColumn("caught", null_divide(F.col("tp"), F.col("tp") + F.col("fn")))


def district_first_season(raw_roster: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """First roster season of every district (one row per district)."""
    return roster_keys(raw_roster, config).groupBy("district").agg(
        F.min("season").alias("first_season"))


def flag_rate_by_route(spark: SparkSession, source_dir: str,
                       config: RiskConfig = DEFAULT) -> DataFrame:
    """Share flagged per list season, in districts new to the programme and established ones.

    A district is established for a list when it had roster rows in an earlier season.
    """
    raw_roster, _ = load(spark, source_dir)
    lists = latest_lists(load_risk_lists(spark, source_dir))
    first = district_first_season(raw_roster, config)
    routed = lists.join(first, "district", "left").withColumn(
        "route", F.when(F.col("first_season") < F.col("season"), F.lit("established"))
        .otherwise(F.lit("new")))
    return routed.groupBy("season", "route").agg(
        F.count(F.lit(1)).alias("groups"),
        F.round(F.avg("will_default"), 3).alias("flag_rate"))


def site_followup_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow-up order of flagged groups within each site, most at risk first (name on ties).

    The rank is a running count in (probability descending, name) order within each site,
    computed over sampled key ranges, so one very large site is spread over many tasks.
    """
    lists = latest_lists(load_risk_lists(spark, source_dir)).filter(F.col("will_default") == 1)
    site = ["season", "district", "site"]
    staged = lists.select(*GROUP_KEY, "p_default", (-F.col("p_default")).alias("_neg_p"))
    bucketed = range_buckets(staged, [*site, "_neg_p", "group_name"])
    ranked = running_sum(bucketed, "_neg_p", {"rank": F.lit(1)}, partition_by=site,
                         tie_breakers=("group_name",))
    return ranked.select(*GROUP_KEY, "p_default", F.col("rank").cast("int").alias("rank"))


def override_repaid(df: DataFrame, above: float = 99.5, factor: float = 0.5) -> DataFrame:
    """Groups that already repaid more than ``above`` % at the cutoff: flag cleared and
    probability scaled by ``factor``. Not idempotent: apply once per list."""
    hit = F.col("cut_total_repaid") > F.lit(above)
    return df.withColumns({
        "will_default": F.when(hit, F.lit(0)).otherwise(F.col("will_default")).cast("int"),
        "p_default": F.when(hit, F.col("p_default") * F.lit(factor))
        .otherwise(F.col("p_default")),
    })


def repaid_override(spark: SparkSession, source_dir: str,
                    config: RiskConfig = DEFAULT) -> DataFrame:
    """The repaid override applied to every archived list row."""
    lists = trimmed_lists(load_risk_lists(spark, source_dir))
    out = override_repaid(lists, config.repaid_override_above, config.repaid_override_factor)
    return out.select("run_date", "season", "district", "site", "group_name", "p_default",
                      "will_default")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

SCORED_CTES = GROUP_CTES + """,
rl AS (
  SELECT run_date, season, trim(district) AS district, trim(site) AS site,
         trim(group_name) AS group_name, p_default, will_default, cut_total_repaid
  FROM risk_lists
),
latest AS (
  SELECT * FROM rl
  QUALIFY row_number() OVER (PARTITION BY season, district, site, group_name
                             ORDER BY run_date DESC) = 1
),
scored AS (
  SELECT l.*, l.p_default AS score, g."default" AS label
  FROM latest l JOIN gf g USING (season, district, site, group_name)
),
per AS (
  SELECT score AS cutoff, sum(label) AS pos, count(*) - sum(label) AS neg
  FROM scored GROUP BY score
),
ctot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per),
run AS (
  SELECT cutoff, pos, neg, sum(pos) OVER (ORDER BY cutoff DESC) AS tp,
         sum(neg) OVER (ORDER BY cutoff DESC) AS fp
  FROM per
  UNION ALL SELECT 'inf'::DOUBLE, 0, 0, 0, 0
),
pts AS (
  SELECT cutoff, pos, neg, tp, fp, N - fp AS tn, P - tp AS fn,
         CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr,
         CASE WHEN P > 0 THEN (tp - pos) / P END AS tpr0,
         CASE WHEN N > 0 THEN (fp - neg) / N END AS fpr0,
         P, N
  FROM run, ctot
)
"""

ROC_CURVE_SQL = "WITH " + SCORED_CTES + "SELECT cutoff, tp, fp, tn, fn, tpr, fpr FROM pts"

PARTIAL_ROC_SQL = "WITH " + SCORED_CTES + """
SELECT cutoff, tp, fp, tn, fn, tpr, fpr FROM pts WHERE fpr <= 0.1
"""

AUC_GATE_SQL = "WITH " + SCORED_CTES + """,
a AS (SELECT CASE WHEN max(P) > 0 AND max(N) > 0
                  THEN coalesce(sum((fpr - fpr0) * (tpr + tpr0) / 2), 0) END AS auc FROM pts)
SELECT auc, auc > 0.7 AS passed FROM a
"""

PARTIAL_AUC_SQL = "WITH " + SCORED_CTES + """
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(
         CASE WHEN fpr <= 0.5 THEN (fpr - fpr0) * (tpr + tpr0) / 2
              WHEN fpr0 < 0.5 THEN (0.5 - fpr0)
                   * (tpr0 + tpr0 + (tpr - tpr0) * (0.5 - fpr0) / (fpr - fpr0)) / 2
              ELSE 0 END) / 0.5 END AS pauc
FROM pts
"""

PRECISION_RECALL_CURVE_SQL = "WITH " + SCORED_CTES + """
SELECT cutoff, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, tpr AS recall
FROM pts
"""

ACCURACY_CUTOFF_SQL = "WITH " + SCORED_CTES + """,
acc AS (SELECT cutoff, (tp + tn) / (P + N) AS accuracy FROM pts),
best AS (SELECT max(cutoff) AS c FROM acc WHERE accuracy = (SELECT max(accuracy) FROM acc))
SELECT cutoff, accuracy, cutoff = (SELECT c FROM best) AS best FROM acc
"""

CORNER_CUTOFF_SQL = "WITH " + SCORED_CTES + """
SELECT cutoff, tpr AS sensitivity, 1 - fpr AS specificity FROM pts
WHERE cutoff <> 'inf'::DOUBLE
ORDER BY fpr * fpr + (1 - tpr) * (1 - tpr), cutoff DESC LIMIT 1
"""

COST_CUTOFF_SQL = "WITH " + SCORED_CTES + """
SELECT cutoff, (1.0 * fp + 3.0 * fn) / (P + N) AS cost, fp, fn FROM pts
WHERE cutoff <> 'inf'::DOUBLE
ORDER BY cost, cutoff DESC LIMIT 1
"""

POLICY_CUTOFFS_SQL = "WITH " + GROUP_CTES + """,
rl AS (
  SELECT run_date, season, trim(district) AS district, trim(site) AS site,
         trim(group_name) AS group_name, p_default
  FROM risk_lists
),
latest AS (
  SELECT * FROM rl
  QUALIFY row_number() OVER (PARTITION BY season, district, site, group_name
                             ORDER BY run_date DESC) = 1
),
scored AS (
  SELECT l.season, l.p_default AS score, g."default" AS label
  FROM latest l JOIN gf g USING (season, district, site, group_name)
),
both_ AS (SELECT season, score, label FROM scored
          UNION ALL SELECT NULL, score, label FROM scored),
per AS (SELECT season, score AS cutoff, sum(label) AS pos, count(*) - sum(label) AS neg
        FROM both_ GROUP BY season, score),
tt AS (SELECT season, sum(pos) AS P, sum(neg) AS N FROM per GROUP BY season),
run AS (SELECT season, cutoff, sum(pos) OVER (PARTITION BY season ORDER BY cutoff DESC) AS tp,
               sum(neg) OVER (PARTITION BY season ORDER BY cutoff DESC) AS fp FROM per),
c AS (
  SELECT run.season, cutoff, tp, fp, P - tp AS fn, P, N, P / (P + N) AS base_rate FROM run
  JOIN tt ON run.season IS NOT DISTINCT FROM tt.season
),
w AS (
  SELECT *, CASE WHEN base_rate <= 0.1 THEN 1.0 WHEN base_rate < 0.3 THEN 1.0
                 WHEN base_rate < 0.5 THEN 1.0 ELSE 3.0 END AS cost_fp,
            CASE WHEN base_rate <= 0.1 THEN 3.0 WHEN base_rate < 0.3 THEN 1.5
                 WHEN base_rate < 0.5 THEN 1.0 ELSE 1.0 END AS cost_fn
  FROM c
)
SELECT season, base_rate, cost_fp, cost_fn, cutoff FROM w
QUALIFY row_number() OVER (PARTITION BY season
                           ORDER BY (cost_fp * fp + cost_fn * fn) / (P + N), cutoff DESC) = 1
"""

CUTOFF_SWEEP_SQL = "WITH " + SCORED_CTES + """,
grid AS (SELECT round(k * 0.05, 2) AS cutoff FROM range(1, 20) t(k)),
cnt AS (
  SELECT cutoff, count(*) FILTER (WHERE score >= cutoff AND label = 1) AS tp,
         count(*) FILTER (WHERE score >= cutoff AND label = 0) AS fp,
         count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N
  FROM grid, scored GROUP BY cutoff
)
SELECT cutoff, CASE WHEN P > 0 THEN tp / P * 100 END AS tpr_pct,
       CASE WHEN N > 0 THEN fp / N * 100 END AS fpr_pct,
       CASE WHEN P > 0 THEN (P - tp) / P * 100 END AS fnr_pct
FROM cnt
"""

CONFUSION_METRICS_SQL = "WITH " + SCORED_CTES + """,
m AS (
  SELECT count(*) FILTER (WHERE will_default = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE will_default = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE will_default = 0 AND label = 0) AS tn,
         count(*) FILTER (WHERE will_default = 0 AND label = 1) AS fn
  FROM scored
)
SELECT tp, fp, tn, fn,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
       1 - CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS fpr,
       1 - CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS fnr,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       1 - (tp + tn) / (tp + fp + tn + fn) AS error
FROM m
"""

OBSERVED_VS_PREDICTED_SQL = "WITH " + SCORED_CTES + """
SELECT season, 'observed' AS measure, avg(label) AS share FROM scored GROUP BY season
UNION ALL SELECT season, 'flagged', avg(will_default) FROM scored GROUP BY season
UNION ALL SELECT season, 'mean_score', avg(p_default) FROM scored GROUP BY season
"""

BACKTEST_RISK_LISTS_SQL = "WITH " + SCORED_CTES + """
SELECT season, count(*) AS groups, avg(label) AS realized_default_rate,
       count(*) FILTER (WHERE will_default = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE will_default = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE will_default <> 1 AND label = 1) AS fn,
       count(*) FILTER (WHERE will_default <> 1 AND label = 0) AS tn,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN (count(*) FILTER (WHERE will_default = 1 AND label = 1))
                 / (count(*) FILTER (WHERE label = 1)) END AS caught
FROM scored GROUP BY season
"""

LATEST_LIST_CTES = """
rl AS (
  SELECT run_date, season, trim(district) AS district, trim(site) AS site,
         trim(group_name) AS group_name, p_default, will_default, cut_total_repaid
  FROM risk_lists
),
latest AS (
  SELECT * FROM rl
  QUALIFY row_number() OVER (PARTITION BY season, district, site, group_name
                             ORDER BY run_date DESC) = 1
)
"""

FLAG_RATE_BY_ROUTE_SQL = "WITH " + LATEST_LIST_CTES + """,
first AS (
  SELECT trim(district) AS district,
         min(CAST(regexp_extract(season_name, '([0-9]{4})', 1) AS INTEGER)) AS first_season
  FROM roster GROUP BY 1
)
SELECT season, CASE WHEN first_season < season THEN 'established' ELSE 'new' END AS route,
       count(*) AS groups, round(avg(will_default), 3) AS flag_rate
FROM latest LEFT JOIN first USING (district)
GROUP BY ALL
"""

SITE_FOLLOWUP_RANKING_SQL = "WITH " + LATEST_LIST_CTES + """
SELECT season, district, site, group_name, p_default,
       row_number() OVER (PARTITION BY season, district, site
                          ORDER BY p_default DESC, group_name) AS rank
FROM latest WHERE will_default = 1
"""

REPAID_OVERRIDE_SQL = """
SELECT run_date, season, trim(district) AS district, trim(site) AS site,
       trim(group_name) AS group_name,
       CASE WHEN cut_total_repaid > 99.5 THEN p_default * 0.5 ELSE p_default END AS p_default,
       CASE WHEN cut_total_repaid > 99.5 THEN 0 ELSE will_default END AS will_default
FROM risk_lists
"""
