"""Profiling jobs for the wide roster export: names, keyword columns, content rules.

They decide which columns the feature and training jobs can use in each season, and they expose
those decisions as tables so they can be reviewed before a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.functions.numeric import is_finite
from grouprisk.operators import schema as S
from grouprisk.operators.missing import missing_together
from grouprisk.plans.common import load
from grouprisk.plans.features import client_table, group_table
from grouprisk.functions.text import checked_season, trim_or_null
from grouprisk.sources.roster import (GROUP_COLUMNS, ROSTER_KEY, cycle_columns,
                                      own_season_cycle, roster_keys)


def _with_season(raw: DataFrame, config: RiskConfig) -> DataFrame:
    cal = config.calendar
    return raw.withColumn("__season", checked_season(F.col("season_name"), cal.first_season,
                                                     cal.last_season))


def sanitize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every roster column name mapped to a legal, unique name, in file order."""
    raw, _ = load(spark, source_dir)
    rows = [(i + 1, c, legal) for i, (c, legal) in enumerate(zip(raw.columns,
                                                                 S.legal_names(raw.columns)))]
    return S.names_frame(spark, rows, "position int, column string, legal_name string")


def keyword_columns(spark: SparkSession, source_dir: str,
                    config: RiskConfig = DEFAULT) -> DataFrame:
    """Product columns found by the maize, fertiliser and energy keyword rules."""
    raw, _ = load(spark, source_dir)
    return S.names_frame(spark, S.keyword_matches(raw.columns, config.keywords),
                         "rule string, column string")


def boolean_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text columns that hold only "True"/"False", judged from all values."""
    raw, _ = load(spark, source_dir)
    return S.text_value_profile(raw).select("column", "n_true", "n_false", "n_other", "n_null",
                                            "is_boolean")


def column_null_profile(spark: SparkSession, source_dir: str,
                        config: RiskConfig = DEFAULT) -> DataFrame:
    """Nulls per season and roster column, with the empty and sparse drop marks."""
    raw, _ = load(spark, source_dir)
    staged = _with_season(raw, config)
    prof = S.null_profile(staged, "__season", raw.columns, config.sparse_share)
    return prof.withColumnRenamed("__season", "season")


def mostly_zero_columns(spark: SparkSession, source_dir: str,
                        config: RiskConfig = DEFAULT) -> DataFrame:
    """Numeric roster columns that are almost always zero in a season."""
    raw, _ = load(spark, source_dir)
    cols = S.numeric_columns(raw, exclude=["client_id"])
    prof = S.zero_profile(_with_season(raw, config), "__season", cols, config.zero_share)
    return prof.withColumnRenamed("__season", "season")


def columns_missing_together(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """Per season, roster columns that are null in the same rows: the trace of a failed merge or
    of a lost part of an export."""
    raw, _ = load(spark, source_dir)
    rows = _with_season(raw.distinct(), config).withColumnRenamed("__season", "season")
    return missing_together(rows, "season", raw.columns, config.together_share)


def stacked_season_rosters(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """All seasons' rosters as one table of numbers with the base season's columns, for models that
    look beyond the group features.

    Each season is cleaned by its own contents: flags become 1/0, and text, sparse, mostly zero
    and outcome columns go. Year-specific names lose their year, so that seasons line up; what a
    season lacks of the base season's columns is null.
    """
    raw, _ = load(spark, source_dir)
    staged = _with_season(S.sanitize_names(raw.distinct()), config).withColumnRenamed("__season", "season")
    flags = [r.column for r in S.text_value_profile(staged).filter("is_boolean").collect()]
    cleaned = {}
    cal, keys = config.calendar, ("season", "client_id", *GROUP_COLUMNS)
    for season in range(cal.first_season, cal.last_season + 1):
        own = S.drop_sparse(S.parse_boolean_text(staged.filter(F.col("season") == season), flags), config.sparse_share)
        own = S.drop_mostly_zero(own, config.zero_share, protect=(*keys, *flags))
        own = S.drop_columns(S.drop_text_columns(own, keep=GROUP_COLUMNS), [c for c in S.DENIED if c not in keys])
        cleaned[season] = S.normalize_names(S.select_existing(own, (*keys, *own.columns)))
    base = cleaned.pop(config.base_season)
    return S.union_aligned(base, *cleaned.values())


def _present_normalized(raw: DataFrame, config: RiskConfig) -> DataFrame:
    present = S.present_columns(_with_season(raw, config), "__season", raw.columns)
    return present.select(F.col("__season").alias("season"), "column",
                          S.normalized_name(F.col("column")).alias("normalized"))


def season_column_names(spark: SparkSession, source_dir: str,
                        config: RiskConfig = DEFAULT) -> DataFrame:
    """Season-independent names of the columns used in each season, with clashes marked."""
    raw, _ = load(spark, source_dir)
    present = _present_normalized(raw, config)
    clashes = present.groupBy("season", "normalized").agg(F.count(F.lit(1)).alias("_n"))
    return present.join(clashes, ["season", "normalized"]).select(
        "season", "column", "normalized", (F.col("_n") > 1).cast("int").alias("collision"))


def season_schema_alignment(spark: SparkSession, source_dir: str,
                            config: RiskConfig = DEFAULT) -> DataFrame:
    """Columns a season lacks (missing) or adds (extra) relative to the base season."""
    raw, _ = load(spark, source_dir)
    present = _present_normalized(raw, config).select("season", "normalized").distinct()
    base = present.filter(F.col("season") == config.base_season).select("normalized")
    seasons = present.select("season").distinct().filter(F.col("season") != config.base_season)
    # Every (season, base column) pair: base columns are few (schema-sized), so broadcast.
    expected = seasons.crossJoin(F.broadcast(base))
    others = present.filter(F.col("season") != config.base_season)
    missing = expected.join(others, ["season", "normalized"], "left_anti") \
        .withColumn("status", F.lit("missing"))
    extra = others.join(F.broadcast(base), "normalized", "left_anti") \
        .withColumn("status", F.lit("extra"))
    return missing.unionByName(extra).select("season", F.col("normalized").alias("column"),
                                             "status")


def _district_presence(raw: DataFrame, config: RiskConfig) -> DataFrame:
    cal = config.calendar
    keys = roster_keys(raw, config)
    return keys.groupBy("district").agg(
        F.max((F.col("season") < cal.current_season).cast("int")).alias("in_training"),
        F.max((F.col("season") == cal.current_season).cast("int")).alias("in_current"))


def district_levels(spark: SparkSession, source_dir: str,
                    config: RiskConfig = DEFAULT) -> DataFrame:
    """Districts seen in training seasons and in the current season, and which are new."""
    raw, _ = load(spark, source_dir)
    d = _district_presence(raw, config)
    status = (F.when((F.col("in_current") == 1) & (F.col("in_training") == 0), F.lit("new"))
              .when((F.col("in_current") == 0) & (F.col("in_training") == 1), F.lit("retired"))
              .otherwise(F.lit("both")))
    return d.select("district", "in_training", "in_current", status.alias("status"))


def district_symmetric_difference(spark: SparkSession, source_dir: str,
                                  config: RiskConfig = DEFAULT) -> DataFrame:
    """Districts present in exactly one of the training seasons and the current season."""
    raw, _ = load(spark, source_dir)
    keys = roster_keys(raw, config)
    cal = config.calendar
    training = keys.filter(F.col("season") < cal.current_season).select("district").distinct()
    current = keys.filter(F.col("season") == cal.current_season).select("district").distinct()
    return (training.subtract(current).withColumn("side", F.lit("training"))
            .unionByName(current.subtract(training).withColumn("side", F.lit("current"))))


def model_feature_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the folder's group table feed the full and the cold-start model."""
    from grouprisk.models.features import cold_start_excluded, full_excluded

    rows = []
    for c in group_table(client_table(*load(spark, source_dir))).columns:
        full = int(c not in full_excluded())
        rows.append((c, full, int(full and c not in cold_start_excluded())))
    return S.names_frame(spark, rows, "column string, in_full int, in_cold_start int")


def product_rows(raw: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Per distinct roster row: maize and fertiliser sums, energy uptake, cycle credits and ratio.

    Fertiliser is summed over the ``fertiliser_sum`` columns only when the export has a
    ``fertiliser_gate`` column at all; the cycle ratio uses the row's own season columns and
    falls back to 0 when it is missing or not a finite number.
    """
    kw = config.keywords
    exclude = set(cycle_columns(raw.columns).values()) | {"client_id"}
    has_gate = any(S.matches_rule(c, kw.fertiliser_gate) for c in raw.columns)
    maize = S.keyword_row_sum(raw, kw.maize, exclude)
    fert = S.keyword_row_sum(raw, kw.fertiliser_sum, exclude) if has_gate else F.lit(0.0)
    energy = (S.keyword_row_sum(raw, kw.energy, exclude) > 0).cast("int")
    cal = config.calendar
    season = checked_season(F.col("season_name"), cal.first_season, cal.last_season)
    a = own_season_cycle(raw, season, "a")
    b = own_season_cycle(raw, season, "b")
    ratio = F.when(b != 0, a / b)
    rows = raw.select(
        season.alias("season"), F.col("client_id").cast("bigint").alias("client_id"),
        *[trim_or_null(F.col(c)).alias(c) for c in GROUP_COLUMNS],
        maize.alias("maize_general"), fert.alias("maize_fert"), energy.alias("energy"),
        F.when(is_finite(ratio), ratio).otherwise(F.lit(0.0)).alias("change_ab"),
        a.alias("cycle_a_credit"), b.alias("cycle_b_credit"),
    )
    return rows.dropDuplicates(list(ROSTER_KEY))


def product_features(raw: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Product uptake per distinct roster row (see :func:`product_rows`)."""
    return product_rows(raw, config).drop("cycle_a_credit", "cycle_b_credit")


def client_product_features(spark: SparkSession, source_dir: str,
                            config: RiskConfig = DEFAULT) -> DataFrame:
    """Product-uptake features of every roster row from keyword-matched columns."""
    raw, _ = load(spark, source_dir)
    return product_features(raw, config)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, table named roster) for the jobs above. The column lists are
# the export's text columns and its numeric columns other than the client id.

_SEASON = "CAST(regexp_extract(season_name, '([0-9]{4})', 1) AS INTEGER)"
_TEXT = ("season_name, district, site, group_name, first_name, last_name, phone, facilitator, "
         "new_member, insurance_enrolled")

BOOLEAN_TEXT_COLUMNS_SQL = f"""
WITH u AS (
  UNPIVOT (SELECT {_TEXT} FROM roster) ON {_TEXT} INTO NAME col VALUE v
),
a AS (SELECT col, trim(v) AS t FROM u)
SELECT col AS column,
       count(*) FILTER (WHERE t = 'True') AS n_true,
       count(*) FILTER (WHERE t = 'False') AS n_false,
       count(*) FILTER (WHERE t NOT IN ('True', 'False')) AS n_other,
       (SELECT count(*) FROM roster) - count(*) AS n_null,
       count(*) FILTER (WHERE t NOT IN ('True', 'False')) = 0
         AND count(*) FILTER (WHERE t IN ('True', 'False')) > 0 AS is_boolean
FROM a GROUP BY col
"""

COLUMN_NULL_PROFILE_SQL = f"""
WITH r AS (SELECT {_SEASON} AS season_, COLUMNS(*)::VARCHAR FROM roster),
u AS (UNPIVOT r ON COLUMNS(* EXCLUDE (season_)) INTO NAME col VALUE v),
nn AS (SELECT season_, col, count(*) AS nonnull FROM u GROUP BY season_, col),
s AS (SELECT season_, count(*) AS rows FROM r GROUP BY season_),
c AS (SELECT column_name AS col FROM (DESCRIBE roster)),
j AS (
  SELECT s.season_ AS season, c.col AS column, rows, rows - coalesce(nonnull, 0) AS nulls
  FROM s CROSS JOIN c LEFT JOIN nn ON nn.season_ = s.season_ AND nn.col = c.col
)
SELECT season, "column", rows, nulls, nulls / rows AS null_share,
       CASE WHEN nulls = rows THEN 1 ELSE 0 END AS all_null,
       CASE WHEN nulls / rows > 0.95 THEN 1 ELSE 0 END AS sparse
FROM j
"""

MOSTLY_ZERO_COLUMNS_SQL = f"""
WITH r AS (SELECT {_SEASON} AS season_,
                  COLUMNS(* EXCLUDE (client_id, {_TEXT}))::DOUBLE FROM roster),
u AS (UNPIVOT r ON COLUMNS(* EXCLUDE (season_)) INTO NAME col VALUE v),
z AS (SELECT season_, col, count(*) FILTER (WHERE v = 0) AS zeros FROM u
      GROUP BY season_, col),
s AS (SELECT season_, count(*) AS rows FROM r GROUP BY season_),
c AS (SELECT column_name AS col FROM (DESCRIBE roster)
      WHERE column_type IN ('DOUBLE', 'BIGINT', 'INTEGER') AND column_name <> 'client_id'),
j AS (
  SELECT s.season_ AS season, c.col AS column, rows, coalesce(zeros, 0) AS zeros
  FROM s CROSS JOIN c LEFT JOIN z ON z.season_ = s.season_ AND z.col = c.col
)
SELECT season, "column", rows, zeros, zeros / rows AS zero_share,
       CASE WHEN zeros / rows > 0.95 THEN 1 ELSE 0 END AS "drop"
FROM j
"""

_PRESENT_CTE = f"""
r AS (SELECT {_SEASON} AS season_, COLUMNS(*)::VARCHAR FROM roster),
u AS (UNPIVOT r ON COLUMNS(* EXCLUDE (season_)) INTO NAME col VALUE v),
p AS (SELECT DISTINCT season_ AS season, col,
             regexp_replace(col, '20..', '20xx', 'g') AS normalized FROM u)
"""

SEASON_COLUMN_NAMES_SQL = "WITH " + _PRESENT_CTE + """
SELECT season, col AS column, normalized,
       CASE WHEN count(*) OVER (PARTITION BY season, normalized) > 1 THEN 1 ELSE 0 END
         AS collision
FROM p
"""

SEASON_SCHEMA_ALIGNMENT_SQL = "WITH " + _PRESENT_CTE + """,
n AS (SELECT DISTINCT season, normalized FROM p),
base AS (SELECT normalized FROM n WHERE season = 2016),
others AS (SELECT * FROM n WHERE season <> 2016)
SELECT s.season, b.normalized AS column, 'missing' AS status
FROM (SELECT DISTINCT season FROM others) s CROSS JOIN base b
WHERE NOT EXISTS (SELECT 1 FROM others o WHERE o.season = s.season
                  AND o.normalized = b.normalized)
UNION ALL
SELECT season, normalized, 'extra' FROM others
WHERE normalized NOT IN (SELECT normalized FROM base)
"""

DISTRICT_LEVELS_SQL = f"""
WITH d AS (
  SELECT trim(district) AS district, max(CASE WHEN {_SEASON} < 2017 THEN 1 ELSE 0 END) AS tr,
         max(CASE WHEN {_SEASON} = 2017 THEN 1 ELSE 0 END) AS cu
  FROM roster GROUP BY 1
)
SELECT district, tr AS in_training, cu AS in_current,
       CASE WHEN cu = 1 AND tr = 0 THEN 'new' WHEN cu = 0 AND tr = 1 THEN 'retired'
            ELSE 'both' END AS status
FROM d
"""

DISTRICT_SYMMETRIC_DIFFERENCE_SQL = f"""
WITH t AS (SELECT DISTINCT trim(district) AS district FROM roster WHERE {_SEASON} < 2017),
c AS (SELECT DISTINCT trim(district) AS district FROM roster WHERE {_SEASON} = 2017)
SELECT district, 'training' AS side FROM (SELECT * FROM t EXCEPT SELECT * FROM c)
UNION ALL
SELECT district, 'current' FROM (SELECT * FROM c EXCEPT SELECT * FROM t)
"""

KEYWORD_COLUMNS_SQL = """
WITH c AS (SELECT column_name AS col, lower(column_name) AS l FROM (DESCRIBE roster))
SELECT 'maize' AS rule, col AS column FROM c WHERE l LIKE '%maiz%'
UNION ALL SELECT 'fertiliser_gate', col FROM c WHERE l LIKE '%fertil%' AND l LIKE '%maize%'
UNION ALL SELECT 'fertiliser_sum', col FROM c WHERE l LIKE '%fertil%' AND l LIKE '%acres%'
UNION ALL SELECT 'energy', col FROM c
  WHERE l LIKE '%solar%' OR l LIKE '%energy%' OR l LIKE '%skp%' OR l LIKE '%sun%'
     OR l LIKE '%ishyi%'
"""

CLIENT_PRODUCT_FEATURES_SQL = f"""
WITH r AS (
  SELECT DISTINCT {_SEASON} AS season, client_id, trim(district) AS district,
         trim(site) AS site, trim(group_name) AS group_name,
         coalesce(maize_hybrid_kg, 0) + coalesce(maize_opv_kg, 0)
           + coalesce(fertilizer_maize_kg, 0) AS maize_general,
         coalesce(fertilizer_acres, 0) AS maize_fert,
         CASE WHEN coalesce(solar_lamp_qty, 0) + coalesce(sun_king_home_qty, 0)
                   + coalesce(skp_boom_qty, 0) + coalesce(energy_stove_qty, 0)
                   + coalesce(ishyiga_stove_qty, 0) > 0 THEN 1 ELSE 0 END AS energy,
         CASE {_SEASON}
           WHEN 2015 THEN cycle_credit_2015a / nullif(cycle_credit_2015b, 0)
           WHEN 2016 THEN cycle_credit_2016a / nullif(cycle_credit_2016b, 0)
           WHEN 2017 THEN cycle_credit_2017a / nullif(cycle_credit_2017b, 0) END AS ratio
  FROM roster
)
SELECT season, client_id, district, site, group_name, maize_general, maize_fert, energy,
       CASE WHEN ratio IS NULL OR isnan(ratio) OR isinf(ratio) THEN 0 ELSE ratio END
         AS change_ab
FROM r
"""

INGEST_ROSTER_SQL = f"""
SELECT DISTINCT {_SEASON} AS season, client_id,
       nullif(trim(district), '') AS district, nullif(trim(site), '') AS site,
       nullif(trim(group_name), '') AS group_name, nullif(trim(first_name), '') AS first_name,
       nullif(trim(last_name), '') AS last_name, nullif(trim(phone), '') AS phone,
       total_credit, pct_repaid AS reported_pct,
       CASE trim(facilitator) WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS is_leader,
       CASE trim(new_member) WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS is_new,
       CASE trim(insurance_enrolled) WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS insured,
       total_enrolled_seasons AS seasons_enrolled,
       CASE {_SEASON} WHEN 2015 THEN cycle_credit_2015a WHEN 2016 THEN cycle_credit_2016a
                      WHEN 2017 THEN cycle_credit_2017a END AS cycle_a_credit,
       CASE {_SEASON} WHEN 2015 THEN cycle_credit_2015b WHEN 2016 THEN cycle_credit_2016b
                      WHEN 2017 THEN cycle_credit_2017b END AS cycle_b_credit,
       maize_hybrid_kg, maize_opv_kg, fertilizer_maize_kg, fertilizer_acres, solar_lamp_qty,
       sun_king_home_qty, skp_boom_qty, energy_stove_qty, ishyiga_stove_qty, beans_kg,
       avocado_trees
FROM roster
"""
