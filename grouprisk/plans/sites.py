"""Jobs that compare sites within a season: where clearly more groups default than elsewhere,
and where staff correct, move or belatedly record payments far more often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, TRANSFER_TYPE, RiskConfig
from grouprisk.functions.numeric import log_choose
from grouprisk.plans.common import load
from grouprisk.plans.features import CLIENT_CTES, client_table, group_labels
from grouprisk.sources.ledger import distinct_transactions, typed_ledger, usable
from grouprisk.sources.roster import typed_roster

SITE_KEY = ("season", "district", "site")
#: Largest share of false alarms expected among the sites marked as hotspots.
FALSE_ALARMS = 0.05


def default_hotspots(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """Sites where clearly more groups default than in the season as a whole.

    ``p`` is the chance of at least as many defaults among as many groups drawn at random from
    the season. ``hotspot`` marks the lowest of them, allowing for the number of sites compared
    (Benjamini and Hochberg). Sites with equal counts share one row until the end, so neither the
    sums nor the ranking grow with the number of sites.
    """
    groups = group_labels(client_table(*load(spark, source_dir), config), config)
    sites = groups.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(F.col("default") == 1).alias("defaults")).persist()
    season = sites.groupBy("season").agg(F.sum("groups").alias("all_groups"), F.sum("defaults").alias("all_defaults"),
                                         F.count(F.lit(1)).alias("all_sites"))
    counts = ["season", "groups", "defaults"]
    kinds = sites.groupBy(*counts).agg(F.count(F.lit(1)).alias("sites")).join(F.broadcast(season), "season")
    k, n, d, total = (F.col(c) for c in ("k", "groups", "all_defaults", "all_groups"))
    chance = F.exp(log_choose(d, k) + log_choose(total - d, n - k) - log_choose(total, n))
    tails = (kinds.withColumn("k", F.explode(F.sequence("defaults", F.least(n, d))))
             .groupBy(*counts, "sites", "all_sites").agg(F.sum(chance).alias("p"))
             .withColumn("p", F.when(F.col("defaults") == 0, 1.0).otherwise(F.least("p", F.lit(1.0)))))
    # The number of sites with a p no larger than a row's own.
    place = F.sum("sites").over(Window.partitionBy("season").orderBy("p"))
    passes = F.col("p") <= FALSE_ALARMS * place / F.col("all_sites")
    judged = tails.withColumn("passing", F.when(passes, F.col("p"))).withColumn(
        "hotspot", F.coalesce((F.col("p") <= F.max("passing").over(Window.partitionBy("season"))).cast("int"), F.lit(0)))
    return sites.join(judged.select(*counts, "p", "hotspot"), counts).select(
        *SITE_KEY, "groups", "defaults", (F.col("defaults") / F.col("groups")).alias("rate"), "p", "hotspot")


def site_ledger_audit(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """Per site, how many ledger rows are reversals, transfers or recorded after their value date,
    and how far the most unusual of these counts lies above the season's average.

    ``score`` is in standard deviations of a site of that size. A client listed at two sites counts
    at both. Rows are counted per client before they meet the roster, so a client with very many
    rows, or one on no roster, costs one row.
    """
    raw_roster, raw_ledger = load(spark, source_dir)
    rows = distinct_transactions(usable(typed_ledger(raw_ledger)).select(
        "txn_id", "season", "client_id", "txn_type", "paid_on", "recorded_at"))
    recorded_on = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86_400).cast("int"))
    clients = rows.groupBy("season", "client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("txn_type") == "Reversal").alias("reversed"),
        F.count_if(F.col("txn_type") == TRANSFER_TYPE).alias("moved"),
        F.count_if(recorded_on > F.col("paid_on")).alias("late"))
    listed = typed_roster(raw_roster, config).select(*SITE_KEY, "client_id").distinct()
    kinds = ("reversed", "moved", "late")
    sites = listed.join(clients, ["season", "client_id"]).groupBy(*SITE_KEY).agg(
        *[F.sum(c).alias(c) for c in ("rows", *kinds)]).persist()
    shares = sites.groupBy("season").agg(*[(F.sum(c) / F.sum("rows")).alias(f"q_{c}") for c in kinds])

    def deviation(kind: str):
        q, n = F.col(f"q_{kind}"), F.col("rows")
        return F.when((q > 0) & (q < 1), (F.col(kind) - n * q) / F.sqrt(n * q * (1 - q))).otherwise(0.0)

    return sites.join(F.broadcast(shares), "season").select(
        *SITE_KEY, "rows", *kinds, F.round(F.greatest(*[deviation(c) for c in kinds]), 6).alias("score"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables roster and ledger) for the jobs above.

DEFAULT_HOTSPOTS_SQL = "WITH " + CLIENT_CTES + """,
g AS (SELECT season, district, site, CASE WHEN round(avg(final_pct), 9) < 100 THEN 1 ELSE 0 END AS y
      FROM cf GROUP BY season, district, site, group_name),
s AS (SELECT season, district, site, count(*) AS n, sum(y)::BIGINT AS d FROM g GROUP BY ALL),
t AS (SELECT season, sum(n)::BIGINT AS tn, sum(d)::BIGINT AS td, count(*) AS m FROM s GROUP BY season),
u AS (SELECT DISTINCT season, n, d, tn, td, m FROM s JOIN t USING (season)),
p AS (
  SELECT season, n, d, m, CASE WHEN d = 0 THEN 1 ELSE least(1, sum(exp(
           lgamma(td + 1) - lgamma(k + 1) - lgamma(td - k + 1)
           + lgamma(tn - td + 1) - lgamma(n - k + 1) - lgamma(tn - td - n + k + 1)
           - lgamma(tn + 1) + lgamma(n + 1) + lgamma(tn - n + 1)))) END AS p
  FROM (SELECT *, unnest(range(d, least(n, td) + 1)) AS k FROM u) GROUP BY season, n, d, m
),
r AS (SELECT s.*, p, p <= 0.05 * row_number() OVER (PARTITION BY season ORDER BY p) / m AS low
      FROM s JOIN p USING (season, n, d)),
b AS (SELECT season, max(p) AS bound FROM r WHERE low GROUP BY season)
SELECT season, district, site, n AS groups, d AS defaults, d / n AS rate, p,
       CASE WHEN p <= bound THEN 1 ELSE 0 END AS hotspot
FROM r LEFT JOIN b USING (season)
"""

SITE_LEDGER_AUDIT_SQL = "WITH " + CLIENT_CTES + """,
l AS (SELECT DISTINCT season, client_id, district, site FROM ros),
c AS (
  SELECT season, district, site, count(*) AS n, count(*) FILTER (txn_type = 'Reversal') AS a,
         count(*) FILTER (txn_type = 'Transfer') AS b,
         count(*) FILTER (CAST(recorded_at AS DATE) > paid_on) AS l
  FROM led JOIN l USING (season, client_id) GROUP BY ALL
),
q AS (SELECT *, sum(n) OVER w AS t, sum(a) OVER w / t AS qa, sum(b) OVER w / t AS qb, sum(l) OVER w / t AS ql
      FROM c WINDOW w AS (PARTITION BY season))
SELECT season, district, site, n AS rows, a AS reversed, b AS moved, l AS late, round(greatest(
         CASE WHEN qa IN (0, 1) THEN 0 ELSE (a - n * qa) / sqrt(n * qa * (1 - qa)) END,
         CASE WHEN qb IN (0, 1) THEN 0 ELSE (b - n * qb) / sqrt(n * qb * (1 - qb)) END,
         CASE WHEN ql IN (0, 1) THEN 0 ELSE (l - n * ql) / sqrt(n * ql * (1 - ql)) END), 6) AS score
FROM q
"""
