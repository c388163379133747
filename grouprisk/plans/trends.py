"""Repayment pace and client trajectories across seasons.

Both jobs reduce the ledger or the client table per (season, client) first, with partial
aggregation, and only then join to the roster, so the unallocated-payment account and other
very active ids are single rows by the time they meet a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.functions.numeric import null_divide
from grouprisk.operators.ledger import horizon_rows, money_sum
from grouprisk.plans.common import load
from grouprisk.plans.features import CLIENT_CTES, LEDGER_CTES, client_table
from grouprisk.sources.ledger import typed_ledger
from grouprisk.sources.roster import roster_keys
from grouprisk.streaming.progress import member_rows

# A season opens on 1 September of the previous year; weeks are counted from that day.
SEASON_OPENS = (9, 1)


def season_week(paid_on, season):
    opens = F.make_date(season - 1, F.lit(SEASON_OPENS[0]), F.lit(SEASON_OPENS[1]))
    return F.floor(F.datediff(paid_on, opens) / 7).cast("int")


def district_weekly_repayment(spark: SparkSession, source_dir: str,
                              config: RiskConfig = DEFAULT) -> DataFrame:
    """Per season, district and week of the season: amount booked that week (all transaction
    types within the outcome horizon), the running total, and the running total as % of the
    district's credit. Only weeks with ledger rows appear.

    The running total is a window per (season, district) ordered by week; a partition holds
    at most one row per week of one season, so its size does not grow with the data.
    """
    raw_roster, raw_ledger = load(spark, source_dir)
    rows = horizon_rows(typed_ledger(raw_ledger), config)
    per_client = rows.groupBy("season", "client_id",
                              season_week(F.col("paid_on"), F.col("season")).alias("week")) \
        .agg(money_sum(F.col("amount")).alias("amount"))
    keys = roster_keys(raw_roster, config)
    districts = keys.select("season", "client_id", "district").distinct()
    credit = _district_credit(raw_roster, config)
    weekly = per_client.join(districts, ["season", "client_id"]).groupBy(
        "season", "district", "week").agg(F.sum("amount").alias("paid"))
    w = Window.partitionBy("season", "district").orderBy("week") \
        .rowsBetween(Window.unboundedPreceding, 0)
    out = weekly.withColumn("cum_paid", F.sum("paid").over(w)).join(
        credit, ["season", "district"], "left")
    return out.select("season", "district", "week", "paid", "cum_paid", "credit",
                      null_divide(F.col("cum_paid") * 100.0, F.col("credit"))
                      .alias("cum_pct"))


def _district_credit(raw_roster: DataFrame, config: RiskConfig) -> DataFrame:
    """Credit per (season, district) over distinct (client, group) roster rows."""
    return member_rows(raw_roster, config).groupBy("season", "district").agg(
        F.sum("total_credit").alias("credit"))


def client_season_transitions(spark: SparkSession, source_dir: str,
                              config: RiskConfig = DEFAULT) -> DataFrame:
    """How a client's outcome in one season relates to the next season.

    Per season (with a following season in the data) and defaulted flag: clients with client
    features that season; how many are on the next season's roster; among those with client
    features next season, their default rate; and their mean ratio of next to current credit.
    A client listed in two groups counts once: defaulted if either listing defaulted, with the
    credits added.
    """
    raw_roster, raw_ledger = load(spark, source_dir)
    clients = client_table(raw_roster, raw_ledger, config).groupBy("season", "client_id").agg(
        F.max("defaulted").alias("defaulted"), F.sum("total_credit").alias("credit")).persist()
    listed = roster_keys(raw_roster, config).select(
        (F.col("season") - 1).alias("season"), "client_id").distinct() \
        .withColumn("listed_next", F.lit(1))
    nxt = clients.select((F.col("season") - 1).alias("season"), "client_id",
                         F.col("defaulted").alias("next_defaulted"),
                         F.col("credit").alias("next_credit"))
    last = config.calendar.last_season
    joined = (clients.filter(F.col("season") < last)
              .join(listed, ["season", "client_id"], "left")
              .join(nxt, ["season", "client_id"], "left"))
    ratio = null_divide(F.col("next_credit"), F.col("credit"))
    return joined.groupBy("season", "defaulted").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.col("listed_next")).alias("returned"),
        F.avg(F.coalesce(F.col("listed_next"), F.lit(0)).cast("double")).alias("return_rate"),
        F.avg(F.col("next_defaulted").cast("double")).alias("next_default_rate"),
        F.avg(ratio).alias("mean_credit_ratio"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables roster and ledger) for the jobs above.

DISTRICT_WEEKLY_REPAYMENT_SQL = "WITH " + LEDGER_CTES + """,
mem AS (
  SELECT DISTINCT CAST(regexp_extract(season_name, '([0-9]{4})', 1) AS INTEGER) AS season,
         client_id, trim(district) AS district, trim(site) AS site,
         trim(group_name) AS group_name, total_credit
  FROM roster
),
cr AS (SELECT season, district, sum(total_credit) AS credit FROM mem GROUP BY ALL),
dis AS (SELECT DISTINCT season, client_id, district FROM mem),
wk AS (
  SELECT hz.season, dis.district,
         floor(datediff('day', make_date(hz.season - 1, 9, 1), paid_on) / 7)::INTEGER AS week,
         sum(amount) AS paid
  FROM hz JOIN dis ON hz.season = dis.season AND hz.client_id = dis.client_id
  GROUP BY ALL
)
SELECT wk.season, wk.district, week, paid,
       sum(paid) OVER (PARTITION BY wk.season, wk.district ORDER BY week) AS cum_paid, credit,
       CASE WHEN credit <> 0 THEN sum(paid) OVER (PARTITION BY wk.season, wk.district
                                                  ORDER BY week) * 100 / credit END AS cum_pct
FROM wk LEFT JOIN cr USING (season, district)
"""

CLIENT_SEASON_TRANSITIONS_SQL = "WITH " + CLIENT_CTES + """,
c AS (SELECT season, client_id, max(defaulted) AS defaulted, sum(total_credit) AS credit
      FROM cf GROUP BY season, client_id),
l AS (SELECT DISTINCT season - 1 AS season, client_id, 1 AS listed_next FROM ros)
SELECT c.season, c.defaulted, count(*) AS clients, count(l.listed_next) AS returned,
       avg(coalesce(l.listed_next, 0)) AS return_rate,
       avg(n.defaulted) AS next_default_rate,
       avg(CASE WHEN c.credit <> 0 THEN n.credit / c.credit END) AS mean_credit_ratio
FROM c
LEFT JOIN l ON l.season = c.season AND l.client_id = c.client_id
LEFT JOIN c n ON n.season = c.season + 1 AND n.client_id = c.client_id
WHERE c.season < 2017
GROUP BY c.season, c.defaulted
"""
