"""Ingest the season roster exports into one typed client-season table."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.functions.text import checked_season, text_flag, trim_or_null, trim_text

# Roster text columns that identify a client's group; trimmed, case kept.
GROUP_COLUMNS = ("district", "site", "group_name")
ROSTER_KEY = ("season", "client_id", "district", "site", "group_name")

# Columns of the export that the typed table renames, recodes or drops.
_CORE = {
    "client_id", "season_name", "district", "site", "group_name", "first_name", "last_name",
    "phone", "total_credit", "total_repaid", "pct_repaid", "facilitator", "new_member",
    "total_enrolled_seasons", "insurance_enrolled",
}

# Year-specific cycle credit columns: <prefix><4-digit year><cycle letter><suffix>.
_CYCLE = re.compile(r"^(?P<prefix>.*cycle.*?)(?P<year>20\d\d)(?P<cycle>[ab])(?P<suffix>.*)$",
                    re.IGNORECASE)

_NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType,
            T.DecimalType)


def cycle_columns(columns: list[str]) -> dict[tuple[int, str], str]:
    """Map (year, cycle "a"/"b") to the export column holding that cycle's credit."""
    out: dict[tuple[int, str], str] = {}
    for name in columns:
        m = _CYCLE.match(name)
        if m:
            out[(int(m.group("year")), m.group("cycle").lower())] = name
    return out


def product_columns(df: DataFrame) -> list[str]:
    """Numeric export columns that are neither core nor cycle credit: product quantities."""
    cycles = set(cycle_columns(df.columns).values())
    return [f.name for f in df.schema.fields
            if f.name not in _CORE and f.name not in cycles
            and isinstance(f.dataType, _NUMERIC)]


def own_season_cycle(df: DataFrame, season: Column, cycle: str) -> Column:
    """Cycle credit of the row's own season year; null when that year has no such column."""
    expr = F.lit(None).cast("double")
    for (year, c), name in sorted(cycle_columns(df.columns).items()):
        if c == cycle:
            expr = F.when(season == year, F.col(name).cast("double")).otherwise(expr)
    return expr


def typed_roster(raw: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Typed, validated client-season rows from the raw export, repeats not yet removed.

    A projection only, so later selections read just the export columns they need.

    The season is the 4-digit year in ``season_name``; the job stops on a missing year or one
    outside the configured seasons. Text is trimmed, with empty text as null. "True"/"False"
    flags become 1/0. Cycle credits are read from the columns of the row's own year, so every
    season exposes the same ``cycle_a_credit`` / ``cycle_b_credit``. Exact repeats appear once;
    a client listed in two groups of a season keeps both rows.
    """
    cal = config.calendar
    season = checked_season(F.col("season_name"), cal.first_season, cal.last_season)
    has_insurance = "insurance_enrolled" in raw.columns
    typed = raw.select(
        season.alias("season"),
        F.col("client_id").cast("bigint").alias("client_id"),
        *[trim_or_null(F.col(c)).alias(c) for c in GROUP_COLUMNS],
        *[trim_or_null(F.col(c)).alias(c) for c in ("first_name", "last_name", "phone")],
        F.col("total_credit").cast("double").alias("total_credit"),
        F.col("pct_repaid").cast("double").alias("reported_pct"),
        text_flag(F.col("facilitator")).alias("is_leader"),
        text_flag(F.col("new_member")).alias("is_new"),
        (text_flag(F.col("insurance_enrolled")) if has_insurance
         else F.lit(None).cast("int")).alias("insured"),
        F.col("total_enrolled_seasons").cast("int").alias("seasons_enrolled"),
        own_season_cycle(raw, season, "a").alias("cycle_a_credit"),
        own_season_cycle(raw, season, "b").alias("cycle_b_credit"),
        *[F.col(c).cast("double").alias(c) for c in product_columns(raw)],
    )
    return typed


def ingest_roster(raw: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """One row per distinct typed roster row (see :func:`typed_roster`)."""
    return typed_roster(raw, config).dropDuplicates()


MEMBER_COLUMNS = ("first_name", "last_name", "phone", "total_credit", "reported_pct",
                  "is_leader", "is_new", "seasons_enrolled")


def roster_members(raw: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """One row per (season, client, group) with the member attributes the feature jobs use.

    Rows sharing the key are copies of one export row, so removing identical rows leaves one
    per key (a hash aggregate; keeping "any row per key" would need a sort, as the rows hold
    text). Only the listed columns of the wide export are read. The rows are hash-partitioned
    on (season, client_id) first: that partitioning serves the de-duplication and the join to
    the per-client ledger summary alike, so a sort-merge join needs no second roster shuffle.
    Client ids are spread evenly, unlike the ledger's, so the partitioning is not skewed.
    """
    return (typed_roster(raw, config).select(*ROSTER_KEY, *MEMBER_COLUMNS)
            .repartition("season", "client_id").distinct())


def roster_keys(raw: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Light roster projection (key text trimmed, season checked) for jobs that need only
    group membership; reads a handful of columns of the wide export."""
    cal = config.calendar
    return raw.select(
        checked_season(F.col("season_name"), cal.first_season, cal.last_season).alias("season"),
        F.col("client_id").cast("bigint").alias("client_id"),
        *[trim_text(F.col(c)).alias(c) for c in GROUP_COLUMNS],
    )
