"""Keep saved client and group features up to date as ledger rows are recorded.

Only clients with newly recorded rows are computed again, from all their ledger rows, and only
the groups that list them. The rest of the saved tables is carried over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.operators.running import null_safe_join
from grouprisk.plans.common import GROUP_KEY, load, run_folder, write_by_season
from grouprisk.plans.features import (CLIENT_FEATURE_COLUMNS, GROUP_FEATURE_COLUMNS, client_table,
                                      group_rollup, with_date_cohesion)
from grouprisk.sources.roster import ROSTER_KEY, roster_members

#: Group values that differ by no more than this count as unchanged.
TOLERANCE = 1e-6


def _rolled_up(clients: DataFrame, members: DataFrame, config: RiskConfig) -> DataFrame:
    """Groups of saved client rows, which lack the roster's attributes of a member."""
    told = members.select(*ROSTER_KEY, "total_credit", "seasons_enrolled", "is_new")
    return group_rollup(null_safe_join(clients, told, ROSTER_KEY), config)


def _finish(groups: DataFrame, path: str) -> None:
    """Add date cohesion, which compares all groups of a season, and write the table."""
    groups = groups.persist()
    write_by_season(with_date_cohesion(groups).select(*GROUP_FEATURE_COLUMNS), path)
    groups.unpersist()


def save_features(spark: SparkSession, raw_roster: DataFrame, raw_ledger: DataFrame, tables_dir: str,
                  config: RiskConfig = DEFAULT) -> None:
    """Write ``clients`` and ``groups``, the client and group features of all seasons."""
    write_by_season(client_table(raw_roster, raw_ledger, config).select(*CLIENT_FEATURE_COLUMNS),
                    f"{tables_dir}/clients")
    clients = spark.read.parquet(f"{tables_dir}/clients")
    _finish(_rolled_up(clients, roster_members(raw_roster, config), config), f"{tables_dir}/groups")


def _replace(table: DataFrame, seasons: list[int], path: str) -> None:
    """Replace these seasons of a saved table, also those of which no row is left."""
    write_by_season(table, path)
    left = {r.season for r in table.select("season").distinct().collect()}
    for season in set(seasons) - left:
        table.limit(0).drop("season").write.mode("overwrite").parquet(f"{path}/season={season}")


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups whose row was added, removed or changed, with their main figures in both states."""
    values = [c for c in GROUP_FEATURE_COLUMNS if c not in (*GROUP_KEY, "date_cohesion")]
    state = lambda df, name: df.select(*GROUP_KEY, F.struct(*values).alias(name))
    both = state(before, "old").unionByName(state(after, "new"), allowMissingColumns=True).groupBy(
        *GROUP_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    floats = {f.name for f in after.schema if f.dataType.typeName() == "double"}
    differs = F.lit(False)
    for c in values:
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        near = F.coalesce(F.abs(old - new) <= TOLERANCE, F.lit(False)) if c in floats else F.lit(False)
        differs = differs | ~(old.eqNullSafe(new) | near)
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(differs, "changed"))
    return both.withColumn("change", change).filter("change is not null").select(
        *GROUP_KEY, "change", *[F.col(f"{state}.{c}").alias(f"{c}_{when}")
                                for c in ("final_pct", "cutoff_pct", "default")
                                for state, when in (("old", "before"), ("new", "after"))])


def refresh_features(spark: SparkSession, source_dir: str, tables_dir: str, recorded_since: dt.datetime,
                     config: RiskConfig = DEFAULT) -> DataFrame:
    """Bring the tables of :func:`save_features` up to date with the ledger rows recorded since.

    Returns the groups that changed. Both tables are first built beside the saved ones, and then
    replace the seasons concerned; a run that was stopped can be repeated, and repeating a finished
    one changes nothing.
    """
    raw_roster, raw_ledger = load(spark, source_dir)
    stage = run_folder(spark, "feature-refresh")

    def staged(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{stage}/{name}")
        return spark.read.schema(table.schema).parquet(f"{stage}/{name}")

    client = ["season", "client_id"]
    members = roster_members(raw_roster, config)
    recorded = raw_ledger.filter(F.col("recorded_at") >= F.lit(recorded_since)).select(*client).distinct()
    touched = staged(members.join(recorded, client, "left_semi").select(*ROSTER_KEY), "touched")
    redo, groups = touched.select(*client).distinct(), touched.select(*GROUP_KEY).distinct()
    seasons = [r.season for r in touched.select("season").distinct().collect()]

    redone = client_table(raw_roster, raw_ledger.join(redo, client, "left_semi"), config).select(
        *CLIENT_FEATURE_COLUMNS)
    saved = spark.read.schema(redone.schema).parquet(f"{tables_dir}/clients").filter(F.col("season").isin(seasons))
    clients = staged(saved.join(redo, client, "left_anti").unionByName(redone), "clients")

    again = _rolled_up(null_safe_join(clients, groups, GROUP_KEY, "left_semi"), members, config)
    schema = with_date_cohesion(again).select(*GROUP_FEATURE_COLUMNS).schema
    old = spark.read.schema(schema).parquet(f"{tables_dir}/groups").filter(F.col("season").isin(seasons))
    others = null_safe_join(old, groups, GROUP_KEY, "left_anti").drop("date_cohesion")
    _finish(others.unionByName(again), f"{stage}/groups")
    new = spark.read.schema(schema).parquet(f"{stage}/groups")
    changes = staged(_changes(*[null_safe_join(t, groups, GROUP_KEY, "left_semi") for t in (old, new)]), "changes")

    _replace(clients, seasons, f"{tables_dir}/clients")
    _replace(new, seasons, f"{tables_dir}/groups")
    return changes
