"""Descriptive statistics, cohort tests and the training tables derived from group features.

Every job here reads the client or group feature table (see :mod:`grouprisk.plans.features`)
and adds at most one more aggregation: per season, per cohort, per column or per feature pair.
Column-wise profiles are computed in one aggregation with one conditional count per column,
then unfolded into long rows, so a wide table costs a single scan. Season-level statistics are
one row per season and travel back by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.functions.numeric import is_finite, null_divide
from grouprisk.models.features import CATEGORICAL, model_inputs
from grouprisk.operators import stats
from grouprisk.operators.running import quantile_buckets, running_sum
from grouprisk.plans.common import GROUP_KEY, load, shared_dir
from grouprisk.plans.features import (CLIENT_CTES, GROUP_CTES, GROUP_FEATURE_COLUMNS,
                                      client_table, group_table)
from grouprisk.plans.profiling import product_features

ARMS = ("new", "returning")
# Group features that are numbers (keys, dates and the label excluded).
NUMERIC_FEATURES = (
    "size", "final_pct", "cutoff_pct", "paid", "n_payments", "mean_amount", "sd_amount",
    "transfer_share", "repay_rate", "total_credit", "seasons_enrolled", "new_share",
    "member_default_share", "date_cohesion",
)
# Features z-scored for the models, and those only centred.
SCALED = ("mean_amount", "sd_amount", "total_credit")
CENTRED = ("paid",)


def _frames(spark: SparkSession, source_dir: str, config: RiskConfig):
    raw_roster, raw_ledger = load(spark, source_dir)
    clients = client_table(raw_roster, raw_ledger, config)
    return raw_roster, clients


def groups_frame(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT
                 ) -> DataFrame:
    _, clients = _frames(spark, source_dir, config)
    return group_table(clients, config)


def missing(c: str, dtype: T.DataType) -> Column:
    """Null, or NaN for floating-point columns."""
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null or NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~missing(c, types[c])
    return cond


def all_finite(columns: Sequence[str], df: DataFrame) -> Column:
    """True when every numeric column is a finite number and every other column is set."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond & is_finite(F.col(c))
        else:
            cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------------------------------------
# New against returning members.


def cohort_values(clients: DataFrame) -> DataFrame:
    """(season, arm, value): finite cutoff % of new and returning members."""
    arm = F.when(F.col("is_new") == 1, F.lit("new")).when(F.col("is_new") == 0,
                                                          F.lit("returning"))
    return clients.select("season", arm.alias("arm"), F.col("cutoff_pct").alias("value")) \
        .filter(F.col("arm").isNotNull() & is_finite(F.col("value")))


def cohort_standard_error(spark: SparkSession, source_dir: str,
                          config: RiskConfig = DEFAULT) -> DataFrame:
    """Mean and standard error of the cutoff repayment share of new and returning members."""
    _, clients = _frames(spark, source_dir, config)
    return stats.cohort_mean_sem(cohort_values(clients), ["season", "arm"]).select(
        "season", "arm", "n", "mean", "sem")


def cohort_effect_size(spark: SparkSession, source_dir: str,
                       config: RiskConfig = DEFAULT) -> DataFrame:
    """Cohen's d and r between new and returning members' cutoff repayment share."""
    _, clients = _frames(spark, source_dir, config)
    return stats.effect_size(cohort_values(clients), ["season"], "arm", *ARMS)


def cohort_rank_sum_test(spark: SparkSession, source_dir: str,
                         config: RiskConfig = DEFAULT) -> DataFrame:
    """Two-sided rank-sum test of new against returning members' cutoff repayment share."""
    _, clients = _frames(spark, source_dir, config)
    return stats.rank_sum_test(cohort_values(clients), ["season"], "arm", *ARMS)


# ---------------------------------------------------------------------------------------------
# Distributions of repayment.


def repayment_density(spark: SparkSession, source_dir: str, bandwidth: float = 5.0,
                      config: RiskConfig = DEFAULT) -> DataFrame:
    """Gaussian kernel density of client cutoff % and final % on the grid 0, 1, ..., 100."""
    _, clients = _frames(spark, source_dir, config)
    long = clients.select(F.explode(F.array(
        F.struct(F.lit("cutoff_pct").alias("measure"), F.col("cutoff_pct").alias("v")),
        F.struct(F.lit("final_pct").alias("measure"), F.col("final_pct").alias("v")),
    )).alias("_m")).select("_m.*").filter(is_finite(F.col("v")))
    dens = stats.gaussian_density(long, ["measure"], "v", list(range(0, 101)), bandwidth)
    return dens.select("measure", F.col("x").cast("int").alias("x"), "density")


def binned_repayment_relation(spark: SparkSession, source_dir: str,
                              config: RiskConfig = DEFAULT) -> DataFrame:
    """Mean final % and payment span per 10-point band of the cutoff % (-1 below 0, 10 at
    or above 100)."""
    _, clients = _frames(spark, source_dir, config)
    pct = F.col("cutoff_pct")
    band = (F.when(pct < 0, F.lit(-1)).when(pct >= 100, F.lit(10))
            .otherwise(F.floor(pct / 10.0)).cast("int"))
    return clients.filter(is_finite(pct)).groupBy(band.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("final_pct").alias("mean_final_pct"),
        F.avg("span_days").alias("mean_span_days"))


# ---------------------------------------------------------------------------------------------
# Season and segment summaries.


def season_summary(spark: SparkSession, source_dir: str,
                   config: RiskConfig = DEFAULT) -> DataFrame:
    """Per season: clients, groups, group default rate, client completion rate, energy share."""
    raw_roster, clients = _frames(spark, source_dir, config)
    energy = product_features(raw_roster, config).select(
        "season", "client_id", "district", "site", "group_name", "energy")
    per_client = clients.join(energy, ["season", "client_id", "district", "site",
                                       "group_name"], "left").groupBy("season").agg(
        F.count(F.lit(1)).alias("clients"),
        F.avg((F.col("defaulted") == 0).cast("double")).alias("completion_rate"),
        F.avg((F.col("energy") == 1).cast("double")).alias("energy_share"))
    per_group = group_table(clients, config).groupBy("season").agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg("default").alias("group_default_rate"))
    return per_client.join(per_group, "season").select(
        "season", "clients", "groups", "group_default_rate", "completion_rate",
        "energy_share")


def segment_default_rates(spark: SparkSession, source_dir: str,
                          config: RiskConfig = DEFAULT) -> DataFrame:
    """Group default rate of training seasons by district, tenure and new-member share.

    One scan: each group is exploded into the (at most three) segments it belongs to, and the
    rates are one grouped average.
    """
    cal = config.calendar
    groups = groups_frame(spark, source_dir, config).filter(
        F.col("season").isin(*cal.training_seasons))

    def side(c: str, bound: float) -> Column:
        return (F.when(F.col(c) < bound, F.lit("below"))
                .when(F.col(c) > bound, F.lit("above")))

    segs = F.array(
        F.struct(F.lit("district").alias("segment_type"), F.col("district").alias("segment")),
        F.struct(F.lit("tenure").alias("segment_type"),
                 side("seasons_enrolled", 1.5).alias("segment")),
        F.struct(F.lit("newness").alias("segment_type"), side("new_share", 0.5)
                 .alias("segment")),
    )
    long = groups.select(F.explode(segs).alias("_s"), "default") \
        .select("_s.*", "default").filter(F.col("segment").isNotNull())
    return long.groupBy("segment_type", "segment").agg(
        F.count(F.lit(1)).alias("groups"), F.avg("default").alias("default_rate"))


def group_repayment_percent_report(spark: SparkSession, source_dir: str,
                                   config: RiskConfig = DEFAULT) -> DataFrame:
    """Group final % and cutoff % rounded half-even to 2 places for the officer report.

    A season whose largest final % is below 5 stores shares, so its final % is scaled by 100.
    """
    groups = groups_frame(spark, source_dir, config)
    top = groups.groupBy("season").agg(F.max("final_pct").alias("_top"))
    scaled = F.when(F.col("_top") < 5, F.col("final_pct") * 100.0).otherwise(F.col("final_pct"))
    return groups.join(F.broadcast(top), "season").select(
        *GROUP_KEY, F.bround(scaled, 2).alias("final_pct_report"),
        F.bround(F.col("cutoff_pct"), 2).alias("cutoff_pct_report"))


# ---------------------------------------------------------------------------------------------
# Missing inputs.


def complete_case_report(spark: SparkSession, source_dir: str,
                         config: RiskConfig = DEFAULT) -> DataFrame:
    """Per season: groups, groups with every feature present, their share, and a warning flag
    when the share is below the configured floor."""
    groups = groups_frame(spark, source_dir, config)
    ok = complete(groups, GROUP_FEATURE_COLUMNS)
    g = groups.groupBy("season").agg(F.count(F.lit(1)).alias("groups"),
                                     F.count(F.when(ok, 1)).alias("complete"))
    share = F.col("complete") / F.col("groups")
    return g.select("season", "groups", "complete", share.alias("share"),
                    (share < F.lit(config.complete_warn_share)).cast("int").alias("warn"))


def current_groups(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT
                   ) -> DataFrame:
    return groups_frame(spark, source_dir, config).filter(
        F.col("season") == config.calendar.current_season)


def missing_profile_table(groups: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null-or-NaN count and % of rows per column, plus an ``overall`` row of all such cells
    (its % is cells per row and can exceed 100)."""
    types = {f.name: f.dataType for f in groups.schema.fields}
    wide = groups.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count(F.when(missing(c, types[c]), 1)).alias(c) for c in columns])
    per_col = [F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in columns]
    total = sum((F.col(c) for c in columns), F.lit(0).cast("long"))
    per_col.append(F.struct(F.lit("overall").alias("column"), total.alias("nulls")))
    long = wide.select("_rows", F.explode(F.array(*per_col)).alias("_p")).select("_rows", "_p.*")
    return long.select("column", F.col("nulls").cast("long").alias("nulls"),
                       null_divide(F.col("nulls") * 100.0, F.col("_rows")).alias("share"))


def missing_profile(spark: SparkSession, source_dir: str,
                    config: RiskConfig = DEFAULT) -> DataFrame:
    """Missing values of the current season's group features, per column and overall."""
    return missing_profile_table(current_groups(spark, source_dir, config),
                                 GROUP_FEATURE_COLUMNS)


def missing_pattern_table(groups: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in groups.schema.fields}
    names = F.array_compact(F.array(*[F.when(missing(c, types[c]), F.lit(c))
                                      for c in sorted(columns)]))
    return groups.select(names.alias("_n")).groupBy(
        F.concat_ws(",", "_n").alias("pattern"),
        F.size("_n").alias("n_missing")).agg(F.count(F.lit(1)).alias("rows"))


def missing_patterns(spark: SparkSession, source_dir: str,
                     config: RiskConfig = DEFAULT) -> DataFrame:
    """How often each combination of missing group features occurs in the current season."""
    return missing_pattern_table(current_groups(spark, source_dir, config),
                                 GROUP_FEATURE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Training tables.


def training_groups(groups: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    return groups.filter(F.col("season").isin(*config.calendar.training_seasons))


def stacked_training_groups(groups: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Training seasons stacked, missing cutoff % rebuilt from payment count x mean amount,
    negative cutoff % floored at 0."""
    rebuilt = null_divide(F.col("n_payments") * F.col("mean_amount") * 100.0,
                          F.col("total_credit"))
    filled = F.coalesce(F.col("cutoff_pct"), rebuilt)
    return training_groups(groups, config).withColumn(
        "cutoff_pct", F.when(filled < 0, F.lit(0.0)).otherwise(filled))


def training_matrix_table(groups: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """The stacked training groups that have every feature: the rows models are trained on."""
    staged = stacked_training_groups(groups, config)
    return staged.filter(complete(staged, GROUP_FEATURE_COLUMNS)).select(*GROUP_FEATURE_COLUMNS)


def training_matrix(spark: SparkSession, source_dir: str,
                    config: RiskConfig = DEFAULT) -> DataFrame:
    """Three past seasons of group features in one aligned, complete training table."""
    return training_matrix_table(groups_frame(spark, source_dir, config), config)


def holdout_bucket(seed: int) -> Column:
    """A number in [0, 10000) from the group key and a seed alone (md5, so it is the same in
    every engine, run and partitioning)."""
    text = F.concat_ws("|", F.col("season").cast("string"), "district", "site", "group_name",
                       F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % 10000


def split_sides(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Add ``side``: holdout for a key-hash bucket below ``share``, else train."""
    cut = int(round(share * 10000))
    return df.withColumn("side", F.when(holdout_bucket(seed) < cut, F.lit("holdout"))
                         .otherwise(F.lit("train")))


def exact_split_sides(df: DataFrame, share: float, seed: int, n_buckets: int = 64
                      ) -> DataFrame:
    """Add ``side``: exactly round(share x rows) holdout rows, the lowest under a seeded key
    hash. Ranks come from a bucketed running count (no single-task sort of the table)."""
    n = df.count()
    k = int(round(share * n))
    staged = df.withColumn("_h", F.xxhash64(F.col("season"), "district", "site", "group_name",
                                            F.lit(seed)).cast("double"))
    ranked = running_sum(quantile_buckets(staged, "_h", (), n_buckets), "_h",
                         {"_rank": F.lit(1)}, tie_breakers=GROUP_KEY)
    return ranked.withColumn("side", F.when(F.col("_rank") <= k, F.lit("holdout"))
                             .otherwise(F.lit("train"))).drop("_h", "_rank")


def holdout_split(spark: SparkSession, source_dir: str,
                  config: RiskConfig = DEFAULT) -> DataFrame:
    """Repeatable 75/25 split of the training matrix's groups, by key hash and seed."""
    tm = training_matrix(spark, source_dir, config)
    return split_sides(tm, config.holdout_share, config.split_seed).select(*GROUP_KEY, "side")


#: Bits of a row's hash, how many of them each count of ranges tells apart, and the number of
#: rows that are few enough to be ordered.
_HASH_BITS, _LEVEL_BITS, _ORDERED_ROWS = 60, 12, 1_000


def sample_keys(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by key hash and seed alone.

    The sample is the n rows with the lowest hashes, found without sorting: counts per range of
    hashes show in which range the n-th one lies, and that range is divided again until it holds
    few rows. Only those are ordered. ``df`` is read several times and should be a stored table.
    """
    place = F.shiftrightunsigned(F.xxhash64(*GROUP_KEY, F.lit(seed)), 64 - _HASH_BITS)
    lower, left, bits = 0, n, _HASH_BITS
    while True:
        width = bits - _LEVEL_BITS
        inside = df.filter((place >= lower) & (place < lower + (1 << bits)))
        counts = inside.groupBy(F.shiftright(place - F.lit(lower), width).alias("part")).count()
        boundary = None
        for part, rows in sorted(map(tuple, counts.collect())):
            if rows > left:
                boundary, held = part, rows
                break
            left -= rows
        if boundary is None:
            return df.filter(place < lower + (1 << bits))
        lower, bits = lower + (boundary << width), width
        if held <= _ORDERED_ROWS or not bits:
            break
    last = df.filter((place >= lower) & (place < lower + (1 << bits))).orderBy(place, *GROUP_KEY)
    return df.filter(place < lower).union(last.limit(left))


def tuning_sample(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT
                  ) -> DataFrame:
    """The seeded sample of training-side groups on which forest parameters are tuned."""
    tm = training_matrix(spark, source_dir, config)
    train = split_sides(tm, config.holdout_share, config.split_seed) \
        .filter(F.col("side") == "train").select(*GROUP_KEY)
    shared_dir(spark)  # makes sure the checkpoint folder is set
    return sample_keys(train.checkpoint(), config.forest.tuning_sample, config.sample_seed)


def route_groups(current: DataFrame, trained_districts: DataFrame) -> DataFrame:
    """Add ``route``: seen when the district has training groups, else new.

    ``trained_districts`` is de-duplicated first, so the left join keeps one row per group;
    the planner broadcasts it when its measured size allows.
    """
    seen = trained_districts.select("district").distinct().withColumn("_seen", F.lit(1))
    return current.join(seen, "district", "left").withColumn(
        "route", F.when(F.col("_seen") == 1, F.lit("seen")).otherwise(F.lit("new"))
    ).drop("_seen")


def seen_district_routing(spark: SparkSession, source_dir: str,
                          config: RiskConfig = DEFAULT) -> DataFrame:
    """Route each current-season group to the full or the cold-start model."""
    groups = groups_frame(spark, source_dir, config)
    cur = groups.filter(F.col("season") == config.calendar.current_season)
    return route_groups(cur, training_groups(groups, config)).select(*GROUP_KEY, "route")


def scaler_stats(rows: DataFrame) -> DataFrame:
    """(feature, mean, sd) of the scaled features; centred-only features have a null sd and a
    zero sd is stored as null."""
    wide = rows.agg(*[F.avg(c).alias(f"m__{c}") for c in SCALED + CENTRED],
                    *[F.stddev_samp(c).alias(f"s__{c}") for c in SCALED])
    items = [F.struct(F.lit(c).alias("feature"), F.col(f"m__{c}").alias("mean"),
                      F.when(F.col(f"s__{c}") != 0, F.col(f"s__{c}")).alias("sd"))
             for c in SCALED]
    items += [F.struct(F.lit(c).alias("feature"), F.col(f"m__{c}").alias("mean"),
                       F.lit(None).cast("double").alias("sd")) for c in CENTRED]
    return wide.select(F.explode(F.array(*items)).alias("_f")).select("_f.*")


def apply_scaler(df: DataFrame, stats_rows: DataFrame) -> DataFrame:
    """Scale features with fitted statistics: (x - mean) / sd, or x - mean without an sd.

    The statistics are a handful of rows, pivoted into one row and broadcast.
    """
    wide = stats_rows.groupBy().pivot("feature", list(SCALED + CENTRED)).agg(
        F.first(F.struct("mean", "sd")))
    out = df.crossJoin(F.broadcast(wide.select(
        *[F.col(f"`{c}`").alias(f"_st_{c}") for c in SCALED + CENTRED])))
    for c in SCALED + CENTRED:
        m, s = F.col(f"_st_{c}.mean"), F.col(f"_st_{c}.sd")
        out = out.withColumn(c, F.when(s.isNull(), F.col(c) - m).otherwise((F.col(c) - m) / s))
    return out.drop(*[f"_st_{c}" for c in SCALED + CENTRED])


def scaled_cycle_ratio(df: DataFrame, cycle_a: str, cycle_b: str, stats_rows: DataFrame,
                       out: str = "change_ab", bound: float | None = 10.0) -> DataFrame:
    """Overwrite ``out`` with z(cycle A credit) / z(cycle B credit), each z from fitted
    (feature, mean, sd) rows; a missing or undefined ratio becomes 0, and with ``bound`` the
    ratio is held inside [-bound, bound] (training does this, scoring passes ``None``)."""
    wide = stats_rows.filter(F.col("feature").isin(cycle_a, cycle_b)).groupBy().pivot(
        "feature", [cycle_a, cycle_b]).agg(F.first(F.struct("mean", "sd")))
    # One row of statistics, broadcast.
    joined = df.crossJoin(F.broadcast(wide.select(F.col(f"`{cycle_a}`").alias("_za"),
                                                  F.col(f"`{cycle_b}`").alias("_zb"))))
    za = (F.col(cycle_a) - F.col("_za.mean")) / F.col("_za.sd")
    zb = (F.col(cycle_b) - F.col("_zb.mean")) / F.col("_zb.sd")
    ratio = null_divide(za, zb)
    ratio = F.when(is_finite(ratio), ratio).otherwise(F.lit(0.0))
    if bound is not None:
        ratio = F.when(ratio > bound, F.lit(bound)).when(ratio < -bound, F.lit(-bound)) \
            .otherwise(ratio)
    return joined.withColumn(out, ratio).drop("_za", "_zb")


def feature_scaler_stats(spark: SparkSession, source_dir: str,
                         config: RiskConfig = DEFAULT) -> DataFrame:
    """Scaling statistics fitted on the training rows and reused at scoring."""
    return scaler_stats(training_matrix(spark, source_dir, config))


# ---------------------------------------------------------------------------------------------
# Feature correlation.


def correlation_rows(groups: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    rows = training_groups(groups, config)
    return rows.filter(all_finite(NUMERIC_FEATURES, rows))


def feature_correlations(spark: SparkSession, source_dir: str,
                         config: RiskConfig = DEFAULT) -> DataFrame:
    """Pearson r of every ordered pair of numeric group features over the training seasons."""
    rows = correlation_rows(groups_frame(spark, source_dir, config), config)
    return stats.pairwise_correlation(rows, NUMERIC_FEATURES)


def prune_correlated(pairs: DataFrame, cutoff: float = 0.9) -> DataFrame:
    """One row per feature: mean absolute r with the others, the partner of its strongest
    correlation, and ``drop`` = 1 when, in some pair above the cutoff, it has the larger mean
    absolute r (the later name on ties).

    The input is the feature-by-feature table, so its size is bounded by the schema.
    """
    pairs = pairs.persist()
    off = pairs.filter(F.col("a") != F.col("b"))
    mean_abs = off.groupBy("a").agg(
        F.avg(F.abs("r")).alias("mean_abs_r"),
        F.max_by("b", F.abs(F.coalesce(F.col("r"), F.lit(0.0)))).alias("partner"),
        F.max(F.abs("r")).alias("max_abs_r"))
    strong = off.filter(F.abs(F.col("r")) > cutoff).filter(F.col("a") < F.col("b"))
    ma = mean_abs.select(F.col("a").alias("_f"), F.col("mean_abs_r").alias("_m"))
    picked = (strong.join(ma.withColumnsRenamed({"_f": "a", "_m": "ma"}), "a")
              .join(ma.withColumnsRenamed({"_f": "b", "_m": "mb"}), "b")
              .select(F.when(F.col("ma") > F.col("mb"), F.col("a")).otherwise(F.col("b"))
                      .alias("a")).distinct().withColumn("drop", F.lit(1)))
    return mean_abs.join(picked, "a", "left").select(
        F.col("a").alias("feature"), "mean_abs_r", "max_abs_r", "partner",
        F.coalesce(F.col("drop"), F.lit(0)).alias("drop"))


def correlated_feature_pruning(spark: SparkSession, source_dir: str,
                               config: RiskConfig = DEFAULT) -> DataFrame:
    """Which highly correlated group features to drop before training (|r| above 0.9)."""
    rows = correlation_rows(groups_frame(spark, source_dir, config), config)
    return prune_correlated(stats.pairwise_correlation(rows, NUMERIC_FEATURES),
                            config.correlation_cutoff)


def collinear_features(spark: SparkSession, source_dir: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """How far the other features determine each one: variance explained and variance inflation.

    Correlations of pairs miss a feature that only several others together make redundant.
    """
    dates = ("best_date", "worst_date")
    features = [c for c in model_inputs(GROUP_FEATURE_COLUMNS) if c not in CATEGORICAL]
    rows = training_matrix(spark, source_dir, config).withColumns({c: F.unix_date(c).cast("double") for c in dates})
    return stats.variance_inflation(rows.filter(all_finite(features, rows)), features)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables roster and ledger) for the jobs above.

_COHORT = CLIENT_CTES + """,
coh AS (
  SELECT season, CASE is_new WHEN 1 THEN 'new' WHEN 0 THEN 'returning' END AS arm,
         cutoff_pct AS value
  FROM cf WHERE is_new IN (0, 1) AND NOT isinf(cutoff_pct)
)
"""

COHORT_STANDARD_ERROR_SQL = "WITH " + _COHORT + """
SELECT season, arm, count(*) AS n, avg(value) AS mean,
       sqrt(var_samp(value) / count(*)) AS sem
FROM coh GROUP BY season, arm
"""

COHORT_EFFECT_SIZE_SQL = "WITH " + _COHORT + """,
m AS (
  SELECT season,
         avg(value) FILTER (WHERE arm = 'new') AS m1,
         avg(value) FILTER (WHERE arm = 'returning') AS m2,
         var_samp(value) FILTER (WHERE arm = 'new') AS v1,
         var_samp(value) FILTER (WHERE arm = 'returning') AS v2
  FROM coh GROUP BY season
  HAVING count(*) FILTER (WHERE arm = 'new') > 0
     AND count(*) FILTER (WHERE arm = 'returning') > 0
),
d AS (
  SELECT season, CASE WHEN sqrt((v1 + v2) / 2) > 0 THEN (m1 - m2) / sqrt((v1 + v2) / 2) END
    AS d FROM m
)
SELECT season, d, d / sqrt(d * d + 4) AS r FROM d
"""

# Two-sided normal tail from the complementary error function (Chebyshev fit, Numerical
# Recipes erfcc), written out the same way as in the library.
_ERFC_P = """
  t * exp(-x * x - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418
    + t * (-0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587
    + t * (-0.82215223 + t * 0.17087277)))))))))
"""

COHORT_RANK_SUM_TEST_SQL = "WITH " + _COHORT + """,
rk AS (
  SELECT season, arm, value,
         rank() OVER (PARTITION BY season ORDER BY value)
           + (count(*) OVER (PARTITION BY season, value) - 1) / 2.0 AS rnk
  FROM coh
),
ties AS (
  SELECT season, sum(t * t * t - t) AS tie FROM (
    SELECT season, value, count(*)::DOUBLE AS t FROM coh GROUP BY season, value)
  GROUP BY season
),
g AS (
  SELECT season, count(*) FILTER (WHERE arm = 'new') AS n1,
         count(*) FILTER (WHERE arm = 'returning') AS n2,
         sum(rnk) FILTER (WHERE arm = 'new') AS r1
  FROM rk GROUP BY season HAVING n1 > 0 AND n2 > 0
),
w AS (
  SELECT g.season, n1, n2, r1 - n1 * (n1 + 1) / 2.0 AS w, tie,
         (n1 + n2)::DOUBLE AS n
  FROM g JOIN ties USING (season)
),
z AS (
  SELECT *, sqrt(n1 * n2 / 12.0 * ((n + 1) - tie / (n * (n - 1)))) AS sigma,
         w - n1 * n2 / 2.0 AS c FROM w
),
zz AS (
  SELECT season, n1, n2, w,
         CASE WHEN sigma > 0 THEN (c - 0.5 * sign(c)) / sigma END AS z FROM z
),
tt AS (SELECT *, abs(z) / sqrt(2) AS x, 1 / (1 + 0.5 * abs(z) / sqrt(2)) AS t FROM zz)
SELECT season, n1, n2, w, z, """ + _ERFC_P + """ AS p FROM tt
"""

REPAYMENT_DENSITY_SQL = "WITH " + CLIENT_CTES + """,
v AS (
  SELECT 'cutoff_pct' AS measure, cutoff_pct AS v FROM cf WHERE NOT isinf(cutoff_pct)
  UNION ALL
  SELECT 'final_pct', final_pct FROM cf WHERE NOT isinf(final_pct)
),
grid AS (SELECT range::INTEGER AS x FROM range(0, 101))
SELECT measure, x,
       sum(exp(-0.5 * ((x - v) / 5.0) * ((x - v) / 5.0)) / sqrt(2 * pi())) / (count(*) * 5.0)
         AS density
FROM v CROSS JOIN grid GROUP BY measure, x
"""

BINNED_REPAYMENT_RELATION_SQL = "WITH " + CLIENT_CTES + """
SELECT CASE WHEN cutoff_pct < 0 THEN -1 WHEN cutoff_pct >= 100 THEN 10
            ELSE floor(cutoff_pct / 10)::INTEGER END AS bin,
       count(*) AS rows, avg(final_pct) AS mean_final_pct, avg(span_days) AS mean_span_days
FROM cf WHERE NOT isinf(cutoff_pct) GROUP BY 1
"""

_PRODUCT_ENERGY = """
en AS (
  SELECT DISTINCT CAST(regexp_extract(season_name, '([0-9]{4})', 1) AS INTEGER) AS season,
         client_id, trim(district) AS district, trim(site) AS site,
         trim(group_name) AS group_name,
         CASE WHEN coalesce(solar_lamp_qty, 0) + coalesce(sun_king_home_qty, 0)
                   + coalesce(skp_boom_qty, 0) + coalesce(energy_stove_qty, 0)
                   + coalesce(ishyiga_stove_qty, 0) > 0 THEN 1 ELSE 0 END AS energy
  FROM roster
)
"""

SEASON_SUMMARY_SQL = "WITH " + GROUP_CTES + "," + _PRODUCT_ENERGY + """,
c AS (
  SELECT cf.season, count(*) AS clients,
         avg(CASE WHEN defaulted = 0 THEN 1.0 ELSE 0.0 END) AS completion_rate,
         avg(CASE WHEN energy = 1 THEN 1.0 ELSE 0.0 END) AS energy_share
  FROM cf LEFT JOIN (SELECT season, client_id, district, site, group_name,
                            max(energy) AS energy
                     FROM en GROUP BY ALL) en
    USING (season, client_id, district, site, group_name)
  GROUP BY cf.season
),
g AS (SELECT season, count(*) AS groups, avg("default") AS group_default_rate
      FROM gf GROUP BY season)
SELECT season, clients, groups, group_default_rate, completion_rate, energy_share
FROM c JOIN g USING (season)
"""

SEGMENT_DEFAULT_RATES_SQL = "WITH " + GROUP_CTES + """,
t AS (SELECT * FROM gf WHERE season BETWEEN 2014 AND 2016)
SELECT 'district' AS segment_type, district AS segment, count(*) AS groups,
       avg("default") AS default_rate FROM t GROUP BY district
UNION ALL
SELECT 'tenure', CASE WHEN seasons_enrolled < 1.5 THEN 'below' ELSE 'above' END, count(*),
       avg("default") FROM t WHERE seasons_enrolled <> 1.5 GROUP BY 2
UNION ALL
SELECT 'newness', CASE WHEN new_share < 0.5 THEN 'below' ELSE 'above' END, count(*),
       avg("default") FROM t WHERE new_share <> 0.5 GROUP BY 2
"""

GROUP_REPAYMENT_PERCENT_REPORT_SQL = "WITH " + GROUP_CTES + """
SELECT season, district, site, group_name,
       round_even(CASE WHEN max(final_pct) OVER (PARTITION BY season) < 5
                       THEN final_pct * 100 ELSE final_pct END, 2) AS final_pct_report,
       round_even(cutoff_pct, 2) AS cutoff_pct_report
FROM gf
"""

_NUMERIC_GF = ("size", "final_pct", "cutoff_pct", "paid", "n_payments", "mean_amount",
               "sd_amount", "transfer_share", "repay_rate", "total_credit", "seasons_enrolled",
               "new_share", "member_default_share", "date_cohesion")
_DOUBLE_GF = _NUMERIC_GF[1:]
_OTHER_GF = ("season", "district", "site", "group_name", "size", "best_date", "worst_date",
             "\"default\"")
_GF_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL AND NOT isnan({c})" for c in _DOUBLE_GF]
    + [f"{c} IS NOT NULL" for c in _OTHER_GF])

COMPLETE_CASE_REPORT_SQL = "WITH " + GROUP_CTES + f"""
SELECT season, count(*) AS groups, count(*) FILTER (WHERE {_GF_COMPLETE}) AS complete,
       count(*) FILTER (WHERE {_GF_COMPLETE}) / count(*) AS share,
       CASE WHEN count(*) FILTER (WHERE {_GF_COMPLETE}) / count(*) < 0.8 THEN 1 ELSE 0 END
         AS warn
FROM gf GROUP BY season
"""

_GF_ALL = ("season", "district", "site", "group_name", "size", "final_pct", "cutoff_pct",
           "paid", "n_payments", "mean_amount", "sd_amount", "transfer_share", "repay_rate",
           "total_credit", "seasons_enrolled", "new_share", "member_default_share",
           "best_date", "worst_date", "date_cohesion", "default")


def _miss(c: str) -> str:
    q = f'"{c}"'
    return f"({q} IS NULL OR isnan({q}))" if c in _DOUBLE_GF else f"({q} IS NULL)"


MISSING_PROFILE_SQL = "WITH " + GROUP_CTES + ", cur AS (SELECT * FROM gf WHERE season = 2017)\n" \
    + "\nUNION ALL\n".join(
        [f"SELECT '{c}' AS column, count(*) FILTER (WHERE {_miss(c)}) AS nulls, "
         f"count(*) FILTER (WHERE {_miss(c)}) * 100.0 / count(*) AS share FROM cur"
         for c in _GF_ALL]
        + ["SELECT 'overall', " + " + ".join(f"count(*) FILTER (WHERE {_miss(c)})"
                                             for c in _GF_ALL)
           + ", (" + " + ".join(f"count(*) FILTER (WHERE {_miss(c)})" for c in _GF_ALL)
           + ") * 100.0 / count(*) FROM cur"])

MISSING_PATTERNS_SQL = "WITH " + GROUP_CTES + """,
cur AS (SELECT * FROM gf WHERE season = 2017),
p AS (
  SELECT list_filter([""" + ", ".join(
    f"CASE WHEN {_miss(c)} THEN '{c}' END" for c in sorted(_GF_ALL)) + """], lambda x: x IS NOT NULL)
    AS names
  FROM cur
)
SELECT array_to_string(names, ',') AS pattern, len(names)::INTEGER AS n_missing,
       count(*) AS rows
FROM p GROUP BY 1, 2
"""

_TRAINING_MATRIX_CTE = GROUP_CTES + """,
tm0 AS (
  SELECT * REPLACE (
    CASE WHEN coalesce(cutoff_pct, CASE WHEN total_credit <> 0
                         THEN n_payments * mean_amount * 100 / total_credit END) < 0 THEN 0
         ELSE coalesce(cutoff_pct, CASE WHEN total_credit <> 0
                         THEN n_payments * mean_amount * 100 / total_credit END) END
      AS cutoff_pct)
  FROM gf WHERE season BETWEEN 2014 AND 2016
),
tm AS (SELECT * FROM tm0 WHERE """ + _GF_COMPLETE + """)
"""

TRAINING_MATRIX_SQL = "WITH " + _TRAINING_MATRIX_CTE + "SELECT * FROM tm"

_HASH = """CAST(('0x' || substr(md5(concat_ws('|', season::VARCHAR, district, site, group_name,
                                            '42')), 1, 8)) AS BIGINT) % 10000"""

HOLDOUT_SPLIT_SQL = "WITH " + _TRAINING_MATRIX_CTE + f"""
SELECT season, district, site, group_name,
       CASE WHEN {_HASH} < 2500 THEN 'holdout' ELSE 'train' END AS side
FROM tm
"""

SEEN_DISTRICT_ROUTING_SQL = "WITH " + GROUP_CTES + """
SELECT season, district, site, group_name,
       CASE WHEN district IN (SELECT district FROM gf WHERE season BETWEEN 2014 AND 2016)
            THEN 'seen' ELSE 'new' END AS route
FROM gf WHERE season = 2017
"""

FEATURE_SCALER_STATS_SQL = "WITH " + _TRAINING_MATRIX_CTE + """
SELECT 'mean_amount' AS feature, avg(mean_amount) AS mean,
       nullif(stddev_samp(mean_amount), 0) AS sd FROM tm
UNION ALL SELECT 'sd_amount', avg(sd_amount), nullif(stddev_samp(sd_amount), 0) FROM tm
UNION ALL SELECT 'total_credit', avg(total_credit), nullif(stddev_samp(total_credit), 0) FROM tm
UNION ALL SELECT 'paid', avg(paid), NULL FROM tm
"""

_FINITE_NUMERIC = " AND ".join(f"{c} IS NOT NULL AND isfinite({c})" for c in _NUMERIC_GF)

FEATURE_CORRELATIONS_SQL = "WITH " + GROUP_CTES + f""",
cr AS (SELECT * FROM gf WHERE season BETWEEN 2014 AND 2016 AND {_FINITE_NUMERIC})
""" + "UNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM cr\n"
    for a in _NUMERIC_GF for b in _NUMERIC_GF)
