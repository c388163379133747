"""Point-in-time client and group features, and the outcome labels they are trained against.

Plan shape: the ledger is de-duplicated by txn_id, then aggregated once per (season, client)
with partial aggregation (so a very large client costs one partial row per map task). The
aggregate is roster-sized and joins the roster on (season, client_id); the client table is
then aggregated per group. Season-level statistics (date scaling, percentage scaling) are one
row per season and travel to the groups by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.functions.dates import epoch_days
from grouprisk.functions.numeric import below, ieee_divide, is_infinite, pos_inf, strict_mean
from grouprisk.functions.text import group_key
from grouprisk.operators.ledger import (as_of_payments, client_summary, horizon_rows,
                                        late_recorded)
from grouprisk.operators.running import range_buckets, running_sum
from grouprisk.plans.common import GROUP_KEY, load, write_by_season
from grouprisk.sources.ledger import ingest_ledger, typed_ledger
from grouprisk.sources.roster import ROSTER_KEY, ingest_roster, roster_keys, roster_members

CLIENT_FEATURE_COLUMNS = (
    "season", "client_id", "district", "site", "group_name", "final_pct", "paid", "n_payments",
    "mean_amount", "sd_amount", "transfer_share", "first_date", "last_date", "span_days",
    "repay_rate", "cutoff_pct", "defaulted",
)

GROUP_FEATURE_COLUMNS = (
    "season", "district", "site", "group_name", "size", "final_pct", "cutoff_pct", "paid",
    "n_payments", "mean_amount", "sd_amount", "transfer_share", "repay_rate", "total_credit",
    "seasons_enrolled", "new_share", "member_default_share", "best_date", "worst_date",
    "date_cohesion", "default",
)

# Group columns that are averaged over members (a null member makes the mean null).
_MEANS = ("final_pct", "cutoff_pct", "paid", "n_payments", "mean_amount", "sd_amount",
          "transfer_share", "repay_rate", "total_credit", "seasons_enrolled")


def final_pct(total, credit):
    """Ledger total as % of credit; 0 when the credit is 0. Not capped."""
    return F.when(credit == 0, F.lit(0.0)).otherwise(total / credit * 100.0)


def cutoff_pct(paid, credit):
    """Paid by the cutoff as % of credit; x/0 is infinite, 0/0 is -1."""
    pct = ieee_divide(paid * 100.0, credit)
    return F.when(F.isnan(pct), F.lit(-1.0)).otherwise(pct)


def members_with_payments(raw_roster: DataFrame, ledger: DataFrame,
                          config: RiskConfig = DEFAULT) -> DataFrame:
    """Roster members with a horizon row and a cutoff payment, with all client features.

    This is the population before the final_pct >= 0 filter: leaders are chosen from it, so a
    leader whose ledger nets negative still names the group.
    """
    summary = client_summary(typed_ledger(ledger), config).filter(F.col("n_payments") > 0)
    members = roster_members(raw_roster, config)
    joined = members.join(summary, ["season", "client_id"], "inner")
    credit = F.col("total_credit")
    return joined.select(
        "*",
        final_pct(F.col("ledger_total"), credit).alias("final_pct"),
        cutoff_pct(F.col("paid"), credit).alias("cutoff_pct"),
    ).withColumn("defaulted", below(F.col("final_pct"), config.default_threshold,
                                    config.pct_digits))


def client_table(raw_roster: DataFrame, ledger: DataFrame,
                 config: RiskConfig = DEFAULT) -> DataFrame:
    """Client features plus the member attributes group features need (internal, wide)."""
    return members_with_payments(raw_roster, ledger, config).filter(F.col("final_pct") >= 0)


def group_rollup(clients: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Means, label and date range of each group in a client table; all but date cohesion, which
    depends on every group of the season."""
    grouped = clients.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("size"),
        *[strict_mean(F.col(c)).alias(c) for c in _MEANS],
        strict_mean(F.col("is_new")).alias("new_share"),
        (F.avg("defaulted") * 100.0).alias("member_default_share"),
        F.max("last_date").alias("best_date"),
        F.min("last_date").alias("worst_date"),
    )
    return grouped.withColumns({
        "repay_rate": F.when(F.col("repay_rate") == pos_inf(), F.lit(0.0))
        .otherwise(F.col("repay_rate")),
        "cutoff_pct": F.when(~is_infinite(F.col("cutoff_pct")), F.col("cutoff_pct")),
        "default": below(F.col("final_pct"), config.default_threshold, config.pct_digits),
    })


def group_table(clients: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Roll a client table up to groups: means, label, date range and date cohesion.

    The group rows feed both the season statistics and the rows they scale, so they are
    persisted once (group-sized) rather than recomputed from the ledger for each.
    """
    grouped = group_rollup(clients, config).persist()
    return with_date_cohesion(grouped).select(*GROUP_FEATURE_COLUMNS)


def group_labels(clients: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Just the group default label: mean member final % below the threshold."""
    return clients.groupBy(*GROUP_KEY).agg(F.avg("final_pct").alias("final_pct")).select(
        *GROUP_KEY, below(F.col("final_pct"), config.default_threshold,
                          config.pct_digits).alias("default"))


def season_z(df: DataFrame, cols: dict[str, str], by: str = "season") -> DataFrame:
    """Add z-scores (x - mean) / sample sd of numeric columns within each season.

    The statistics are one row per season, broadcast back; a zero or undefined sd gives 0.
    """
    stats = df.groupBy(by).agg(
        *[F.avg(src).alias(f"_m_{src}") for src in cols.values()],
        *[F.stddev_samp(src).alias(f"_s_{src}") for src in cols.values()],
    )
    out = df.join(F.broadcast(stats), by)
    for name, src in cols.items():
        sd = F.col(f"_s_{src}")
        out = out.withColumn(name, F.when(sd.isNull() | (sd == 0), F.lit(0.0))
                             .otherwise((F.col(src) - F.col(f"_m_{src}")) / sd))
    return out.drop(*[c for c in out.columns if c.startswith(("_m_", "_s_"))])


def with_date_cohesion(groups: DataFrame) -> DataFrame:
    """date_cohesion = z(best_date) - z(worst_date), each scaled within the season."""
    staged = groups.withColumns({"_best": epoch_days(F.col("best_date")).cast("double"),
                                 "_worst": epoch_days(F.col("worst_date")).cast("double")})
    scored = season_z(staged, {"_zb": "_best", "_zw": "_worst"})
    return scored.withColumn("date_cohesion", F.col("_zb") - F.col("_zw")) \
        .drop("_best", "_worst", "_zb", "_zw")


def leaders_table(members: DataFrame) -> DataFrame:
    """Leader label per group: the facilitator with the lowest client id, else a placeholder.

    Placeholders are numbered ``Missing Name1``, ``Missing Name2`` ... per season in ascending
    key order. The numbering is a running count over leaderless groups, computed in sampled key
    ranges, so no single task sees a whole season or a whole large district.
    """
    lead = F.when(F.col("is_leader") == 1,
                  F.struct("client_id", "first_name", "last_name", "phone"))
    groups = members.groupBy(*GROUP_KEY).agg(F.min(lead).alias("_lead")).persist()
    groups = groups.withColumn("key", group_key("district", "site", "group_name"))
    label = F.concat_ws(
        " ",
        F.coalesce(F.col("_lead.first_name"), F.lit("x")),
        F.coalesce(F.col("_lead.last_name"), F.lit("x")),
        F.lit("--"),
        F.coalesce(F.col("_lead.phone"), F.lit("NA")),
        F.lit("leads"),
        F.col("key"),
    )
    led = groups.filter(F.col("_lead").isNotNull()).select(
        *GROUP_KEY, "key", label.alias("leader_name"), F.lit(1).alias("has_leader"))
    leaderless = groups.filter(F.col("_lead").isNull()).select(*GROUP_KEY, "key")
    numbered = running_sum(range_buckets(leaderless, ["season", "key"]), "key",
                           {"_i": F.lit(1)}, partition_by=["season"])
    missing = numbered.select(
        *GROUP_KEY, "key",
        F.concat(F.lit("Missing Name"), F.col("_i").cast("string")).alias("leader_name"),
        F.lit(0).alias("has_leader"))
    return led.unionByName(missing)


# ---------------------------------------------------------------------------------------------
# Jobs of (spark, source folder). Each reads the roster and ledger of the folder.


def ingest_roster_job(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      config: RiskConfig = DEFAULT) -> DataFrame:
    """Typed, validated client-season table; optionally written in one folder per season."""
    raw, _ = load(spark, source_dir)
    table = ingest_roster(raw, config)
    if output_dir:
        write_by_season(table, output_dir)
        return spark.read.parquet(output_dir)
    return table


def ingest_ledger_job(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Typed transactions, one per txn_id; rows without date or amount go to quarantine."""
    _, raw = load(spark, source_dir)
    clean, bad = ingest_ledger(raw)
    if quarantine_dir:
        bad.write.mode("overwrite").parquet(quarantine_dir)
    if output_dir:
        write_by_season(clean, output_dir)
        return spark.read.parquet(output_dir)
    return clean


def ledger_horizon_cap(spark: SparkSession, source_dir: str,
                       config: RiskConfig = DEFAULT) -> DataFrame:
    """Ledger rows that count towards each season's final outcome (all transaction types)."""
    _, raw = load(spark, source_dir)
    return horizon_rows(typed_ledger(raw), config).select(
        "txn_id", "client_id", "season", "paid_on", "amount", "txn_type")


def ledger_as_of_view(spark: SparkSession, source_dir: str,
                      config: RiskConfig = DEFAULT) -> DataFrame:
    """Payments known at each season's cutoff, as the feature builder sees them."""
    _, raw = load(spark, source_dir)
    return as_of_payments(typed_ledger(raw), config).select(
        "txn_id", "client_id", "season", "paid_on", "amount", "txn_type", "is_transfer")


def client_cutoff_payments(spark: SparkSession, source_dir: str,
                           config: RiskConfig = DEFAULT) -> DataFrame:
    """Per client and season, what had been paid by the cutoff and how (roster or not)."""
    _, raw = load(spark, source_dir)
    return client_summary(typed_ledger(raw), config).filter(F.col("n_payments") > 0).select(
        "season", "client_id", "paid", "n_payments", "mean_amount", "sd_amount",
        "transfer_share", "first_date", "last_date", "span_days", "repay_rate")


def client_final_repaid(spark: SparkSession, source_dir: str,
                        config: RiskConfig = DEFAULT) -> DataFrame:
    """Realised end-of-season repayment share per roster client, from the whole ledger."""
    raw_roster, raw_ledger = load(spark, source_dir)
    totals = client_summary(typed_ledger(raw_ledger), config).select(
        "season", "client_id", "ledger_total")
    members = roster_members(raw_roster, config)
    joined = members.join(totals, ["season", "client_id"], "inner")
    return joined.select(*ROSTER_KEY, "ledger_total",
                         final_pct(F.col("ledger_total"), F.col("total_credit"))
                         .alias("final_pct"))


def client_features(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    config: RiskConfig = DEFAULT) -> DataFrame:
    """Point-in-time repayment features and final outcome of every client of every season.

    Orphan ledger rows and clients without a cutoff payment drop out in the inner joins.
    With ``output_dir`` the table is written in one folder per season.
    """
    raw_roster, raw_ledger = load(spark, source_dir)
    table = client_table(raw_roster, raw_ledger, config).select(*CLIENT_FEATURE_COLUMNS)
    if output_dir:
        write_by_season(table, output_dir)
        return spark.read.parquet(output_dir).select(*CLIENT_FEATURE_COLUMNS)
    return table


def group_features_frame(spark: SparkSession, source_dir: str,
                         config: RiskConfig = DEFAULT) -> DataFrame:
    raw_roster, raw_ledger = load(spark, source_dir)
    return group_table(client_table(raw_roster, raw_ledger, config), config)


def group_features(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   config: RiskConfig = DEFAULT) -> DataFrame:
    """Client features rolled up to lending groups, with the group default label.

    With ``output_dir`` the table is written in one folder per season; seasons not rebuilt by
    this run are left in place.
    """
    table = group_features_frame(spark, source_dir, config)
    if output_dir:
        write_by_season(table, output_dir)
        return spark.read.parquet(output_dir).select(*GROUP_FEATURE_COLUMNS)
    return table


def group_leaders(spark: SparkSession, source_dir: str,
                  config: RiskConfig = DEFAULT) -> DataFrame:
    """Each group's leader label (name and phone), or a numbered placeholder."""
    raw_roster, raw_ledger = load(spark, source_dir)
    members = members_with_payments(raw_roster, raw_ledger, config)
    return leaders_table(members).select(*GROUP_KEY, "key", "leader_name", "has_leader")


def group_default_labels(spark: SparkSession, source_dir: str,
                         config: RiskConfig = DEFAULT) -> DataFrame:
    """Group default by the mean rule in use and by the any-member rule, side by side."""
    raw_roster, raw_ledger = load(spark, source_dir)
    clients = client_table(raw_roster, raw_ledger, config)
    g = clients.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("final_pct").alias("mean_final_pct"),
        F.max("defaulted").alias("default_any"),
    )
    return g.select(*GROUP_KEY, "members", "mean_final_pct",
                    below(F.col("mean_final_pct"), config.default_threshold,
                          config.pct_digits).alias("default_mean"),
                    F.col("default_any").cast("int").alias("default_any"))


def group_date_cohesion(spark: SparkSession, source_dir: str,
                        config: RiskConfig = DEFAULT) -> DataFrame:
    """How closely a group's members finished paying: scaled spread of last payment dates."""
    raw_roster, raw_ledger = load(spark, source_dir)
    clients = client_table(raw_roster, raw_ledger, config)
    g = clients.groupBy(*GROUP_KEY).agg(F.max("last_date").alias("best_date"),
                                        F.min("last_date").alias("worst_date"))
    return with_date_cohesion(g).select(*GROUP_KEY, "best_date", "worst_date", "date_cohesion")


def late_payment_impact(spark: SparkSession, source_dir: str,
                        config: RiskConfig = DEFAULT) -> DataFrame:
    """Clients whose cutoff features change once rows recorded after the cutoff are counted."""
    _, raw = load(spark, source_dir)
    return late_recorded(typed_ledger(raw), config).select(
        "season", "client_id", "late_rows", "late_amount", "paid_all")


def orphan_ledger_summary(spark: SparkSession, source_dir: str,
                          config: RiskConfig = DEFAULT) -> DataFrame:
    """Ledger money no roster client claims, per season and client id.

    The ledger is aggregated per (season, client) first, so the unallocated-payment account is
    one row before the anti join against the roster's keys.
    """
    raw_roster, raw_ledger = load(spark, source_dir)
    totals = horizon_rows(typed_ledger(raw_ledger), config).groupBy("season", "client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("amount").cast("decimal(18,2)")).cast("double").alias("amount"))
    known = roster_keys(raw_roster, config).select("season", "client_id").distinct()
    return totals.join(known, ["season", "client_id"], "left_anti").select(
        "season", "client_id", "rows", "amount")


def roster_ledger_reconciliation(spark: SparkSession, source_dir: str,
                                 config: RiskConfig = DEFAULT) -> DataFrame:
    """Per season, how far the roster's reported % repaid is from the ledger's figure."""
    raw_roster, raw_ledger = load(spark, source_dir)
    totals = client_summary(typed_ledger(raw_ledger), config).select(
        "season", "client_id", "ledger_total")
    members = roster_members(raw_roster, config)
    rows = members.join(totals, ["season", "client_id"], "inner").withColumn(
        "final_pct", final_pct(F.col("ledger_total"), F.col("total_credit")))
    reported = F.col("reported_pct")
    return rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("clients"),
        F.avg(reported).alias("reported_mean"),
        F.avg("final_pct").alias("ledger_mean"),
        F.avg(F.when(reported.isNotNull(), reported - F.col("final_pct")))
        .alias("mean_difference"),
        F.count(F.when(reported.isNull(), 1)).alias("reported_null"),
    )


__all__ = [
    "client_features", "group_features", "group_leaders", "ingest_roster_job",
    "ingest_ledger_job", "ledger_horizon_cap", "ledger_as_of_view", "client_cutoff_payments",
    "client_final_repaid", "group_default_labels", "group_date_cohesion",
    "late_payment_impact", "orphan_ledger_summary", "roster_ledger_reconciliation",
]


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables named roster and ledger) stating what the jobs above
# return. The test suite runs each statement and compares it with the job.

LEDGER_CTES = """
led AS (
  SELECT DISTINCT ON (txn_id) txn_id, client_id, season, repayment_date AS paid_on, amount,
         trim(txn_type) AS txn_type, recorded_at
  FROM ledger
  WHERE repayment_date IS NOT NULL AND amount IS NOT NULL
),
hz AS (
  SELECT * FROM led
  WHERE paid_on <= CASE WHEN season = 2017 THEN DATE '2017-10-01' ELSE DATE '2018-11-14' END
),
pay AS (
  SELECT *, CASE WHEN txn_type = 'Transfer' THEN 1 ELSE 0 END AS is_transfer FROM hz
  WHERE txn_type IN ('Receipt', 'Auditor', 'Transfer')
    AND CASE WHEN season = 2017 THEN paid_on <= DATE '2017-05-01'
             ELSE season < 2017 AND paid_on < make_date(season, 5, 1) END
),
tot AS (
  SELECT season, client_id, count(*) AS horizon_rows, sum(amount) AS ledger_total
  FROM hz GROUP BY season, client_id
),
cut AS (
  SELECT season, client_id, sum(amount) AS paid, count(*) AS n_payments,
         avg(amount) AS mean_amount, coalesce(stddev_samp(amount), -1) AS sd_amount,
         sum(is_transfer)::DOUBLE / count(*) AS transfer_share,
         min(paid_on) AS first_date, max(paid_on) AS last_date,
         datediff('day', min(paid_on), max(paid_on)) AS span_days
  FROM pay GROUP BY season, client_id
),
cutr AS (
  SELECT *, CASE WHEN span_days = 0 THEN
                   CASE WHEN paid > 0 THEN 'inf'::DOUBLE WHEN paid < 0 THEN '-inf'::DOUBLE
                        ELSE 0 END
                 ELSE paid / span_days END AS repay_rate
  FROM cut
)
"""

ROSTER_CTES = """
ros AS (
  SELECT DISTINCT
         CAST(regexp_extract(season_name, '([0-9]{4})', 1) AS INTEGER) AS season, client_id,
         trim(district) AS district, trim(site) AS site, trim(group_name) AS group_name,
         nullif(trim(first_name), '') AS first_name, nullif(trim(last_name), '') AS last_name,
         nullif(trim(phone), '') AS phone, total_credit, pct_repaid AS reported_pct,
         CASE trim(facilitator) WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS is_leader,
         CASE trim(new_member) WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS is_new,
         total_enrolled_seasons AS seasons_enrolled
  FROM roster
)
"""

CLIENT_CTES = LEDGER_CTES + "," + ROSTER_CTES + """,
mem AS (
  SELECT r.*, t.ledger_total, c.paid, c.n_payments, c.mean_amount, c.sd_amount,
         c.transfer_share, c.first_date, c.last_date, c.span_days, c.repay_rate,
         CASE WHEN r.total_credit = 0 THEN 0
              ELSE t.ledger_total / r.total_credit * 100 END AS final_pct,
         CASE WHEN r.total_credit = 0 THEN
                CASE WHEN c.paid > 0 THEN 'inf'::DOUBLE WHEN c.paid < 0 THEN '-inf'::DOUBLE
                     ELSE -1 END
              ELSE c.paid * 100 / r.total_credit END AS cutoff_pct
  FROM ros r JOIN tot t USING (season, client_id) JOIN cutr c USING (season, client_id)
),
cf AS (
  SELECT *, CASE WHEN round(final_pct, 9) < 100 THEN 1 ELSE 0 END AS defaulted
  FROM mem WHERE final_pct >= 0
)
"""

GROUP_CTES = CLIENT_CTES + """,
g0 AS (
  SELECT season, district, site, group_name, count(*) AS size,
         CASE WHEN count(final_pct) = count(*) THEN avg(final_pct) END AS final_pct,
         CASE WHEN count(cutoff_pct) = count(*) THEN avg(cutoff_pct) END AS cutoff_pct,
         avg(paid) AS paid, avg(n_payments) AS n_payments, avg(mean_amount) AS mean_amount,
         avg(sd_amount) AS sd_amount, avg(transfer_share) AS transfer_share,
         avg(repay_rate) AS repay_rate,
         CASE WHEN count(total_credit) = count(*) THEN avg(total_credit) END AS total_credit,
         CASE WHEN count(seasons_enrolled) = count(*) THEN avg(seasons_enrolled) END
           AS seasons_enrolled,
         CASE WHEN count(is_new) = count(*) THEN avg(is_new) END AS new_share,
         avg(defaulted) * 100 AS member_default_share,
         max(last_date) AS best_date, min(last_date) AS worst_date
  FROM cf GROUP BY season, district, site, group_name
),
g1 AS (
  SELECT *, epoch(best_date) / 86400 AS bd, epoch(worst_date) / 86400 AS wd FROM g0
),
gs AS (
  SELECT season, avg(bd) AS mb, stddev_samp(bd) AS sb, avg(wd) AS mw, stddev_samp(wd) AS sw
  FROM g1 GROUP BY season
),
gf AS (
  SELECT g1.season, district, site, group_name, size, final_pct,
         CASE WHEN isinf(cutoff_pct) THEN NULL ELSE cutoff_pct END AS cutoff_pct,
         paid, n_payments, mean_amount, sd_amount, transfer_share,
         CASE WHEN repay_rate = 'inf'::DOUBLE THEN 0 ELSE repay_rate END AS repay_rate,
         total_credit, seasons_enrolled, new_share, member_default_share, best_date,
         worst_date,
         CASE WHEN sb IS NULL OR sb = 0 THEN 0 ELSE (bd - mb) / sb END
           - CASE WHEN sw IS NULL OR sw = 0 THEN 0 ELSE (wd - mw) / sw END AS date_cohesion,
         CASE WHEN round(final_pct, 9) < 100 THEN 1 ELSE 0 END AS "default"
  FROM g1 JOIN gs USING (season)
)
"""

CLIENT_FEATURES_SQL = "WITH " + CLIENT_CTES + """
SELECT season, client_id, district, site, group_name, final_pct, paid, n_payments, mean_amount,
       sd_amount, transfer_share, first_date, last_date, span_days, repay_rate, cutoff_pct,
       defaulted
FROM cf
"""

GROUP_FEATURES_SQL = "WITH " + GROUP_CTES + "SELECT * FROM gf"

LEDGER_HORIZON_CAP_SQL = "WITH " + LEDGER_CTES + """
SELECT txn_id, client_id, season, paid_on, amount, txn_type FROM hz
"""

LEDGER_AS_OF_VIEW_SQL = "WITH " + LEDGER_CTES + """
SELECT txn_id, client_id, season, paid_on, amount, txn_type, is_transfer FROM pay
"""

CLIENT_CUTOFF_PAYMENTS_SQL = "WITH " + LEDGER_CTES + """
SELECT season, client_id, paid, n_payments, mean_amount, sd_amount, transfer_share, first_date,
       last_date, span_days, repay_rate
FROM cutr
"""

CLIENT_FINAL_REPAID_SQL = "WITH " + LEDGER_CTES + "," + ROSTER_CTES + """
SELECT season, client_id, district, site, group_name, ledger_total,
       CASE WHEN total_credit = 0 THEN 0 ELSE ledger_total / total_credit * 100 END
         AS final_pct
FROM ros JOIN tot USING (season, client_id)
"""

GROUP_LEADERS_SQL = "WITH " + CLIENT_CTES + """,
grp AS (
  SELECT season, district, site, group_name,
         district || '-' || site || '-' || group_name AS key,
         min(CASE WHEN is_leader = 1 THEN client_id END) AS leader_id
  FROM mem GROUP BY season, district, site, group_name
),
named AS (
  SELECT g.*, m.first_name, m.last_name, m.phone FROM grp g
  LEFT JOIN mem m ON m.season = g.season AND m.district = g.district AND m.site = g.site
       AND m.group_name = g.group_name AND m.client_id = g.leader_id
)
SELECT season, district, site, group_name, key,
       CASE WHEN leader_id IS NOT NULL THEN
              coalesce(first_name, 'x') || ' ' || coalesce(last_name, 'x') || ' -- '
              || coalesce(phone, 'NA') || ' leads ' || key
            ELSE 'Missing Name' || row_number() OVER (
              PARTITION BY season, leader_id IS NULL ORDER BY key) END AS leader_name,
       CASE WHEN leader_id IS NOT NULL THEN 1 ELSE 0 END AS has_leader
FROM named
"""

GROUP_DEFAULT_LABELS_SQL = "WITH " + CLIENT_CTES + """
SELECT season, district, site, group_name, count(*) AS members,
       avg(final_pct) AS mean_final_pct,
       CASE WHEN round(avg(final_pct), 9) < 100 THEN 1 ELSE 0 END AS default_mean,
       max(defaulted) AS default_any
FROM cf GROUP BY season, district, site, group_name
"""

GROUP_DATE_COHESION_SQL = "WITH " + GROUP_CTES + """
SELECT season, district, site, group_name, best_date, worst_date, date_cohesion FROM gf
"""

LATE_PAYMENT_IMPACT_SQL = "WITH " + LEDGER_CTES + """
SELECT season, client_id,
       count(*) FILTER (WHERE late) AS late_rows,
       sum(amount) FILTER (WHERE late) AS late_amount,
       sum(amount) AS paid_all
FROM (SELECT *, CASE WHEN season = 2017 THEN CAST(recorded_at AS DATE) > DATE '2017-05-01'
                     ELSE CAST(recorded_at AS DATE) >= make_date(season, 5, 1) END AS late
      FROM pay)
GROUP BY season, client_id
HAVING count(*) FILTER (WHERE late) > 0
"""

ORPHAN_LEDGER_SUMMARY_SQL = "WITH " + LEDGER_CTES + "," + ROSTER_CTES + """
SELECT season, client_id, count(*) AS rows, sum(amount) AS amount
FROM hz
WHERE NOT EXISTS (SELECT 1 FROM ros WHERE ros.season = hz.season
                  AND ros.client_id = hz.client_id)
GROUP BY season, client_id
"""

ROSTER_LEDGER_RECONCILIATION_SQL = "WITH " + LEDGER_CTES + "," + ROSTER_CTES + """,
rec AS (
  SELECT reported_pct,
         CASE WHEN total_credit = 0 THEN 0 ELSE ledger_total / total_credit * 100 END
           AS final_pct, season
  FROM ros JOIN tot USING (season, client_id)
)
SELECT season, count(*) AS clients, avg(reported_pct) AS reported_mean,
       avg(final_pct) AS ledger_mean, avg(reported_pct - final_pct) AS mean_difference,
       count(*) FILTER (WHERE reported_pct IS NULL) AS reported_null
FROM rec GROUP BY season
"""

INGEST_LEDGER_SQL = """
SELECT DISTINCT ON (txn_id) txn_id, client_id, season, repayment_date AS paid_on, amount,
       trim(txn_type) AS txn_type, recorded_at
FROM ledger WHERE repayment_date IS NOT NULL AND amount IS NOT NULL
"""
