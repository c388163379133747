"""Readers for the programme's tables, with declared schemas for the columns the jobs rely on.

The roster export is wide and changes from season to season: its core columns are declared and
checked, and product columns are discovered by keyword. The ledger and the archived risk lists
have fixed schemas. Readers only build a plan; nothing is scanned until an action runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROSTER_CORE = T.StructType([
    T.StructField("client_id", T.LongType(), False),
    T.StructField("season_name", T.StringType(), False),
    T.StructField("district", T.StringType(), False),
    T.StructField("site", T.StringType(), False),
    T.StructField("group_name", T.StringType(), False),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("total_credit", T.DoubleType(), False),
    T.StructField("total_repaid", T.DoubleType()),
    T.StructField("pct_repaid", T.DoubleType()),
    T.StructField("facilitator", T.StringType()),
    T.StructField("new_member", T.StringType(), False),
    T.StructField("total_enrolled_seasons", T.IntegerType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType(), False),
    T.StructField("client_id", T.LongType(), False),
    T.StructField("season", T.IntegerType(), False),
    T.StructField("repayment_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("txn_type", T.StringType(), False),
    T.StructField("recorded_at", T.TimestampType(), False),
])

RISK_LIST_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType(), False),
    T.StructField("season", T.IntegerType(), False),
    T.StructField("group_key", T.StringType(), False),
    T.StructField("district", T.StringType(), False),
    T.StructField("site", T.StringType(), False),
    T.StructField("group_name", T.StringType(), False),
    T.StructField("leader_name", T.StringType(), False),
    T.StructField("best_date_in_group", T.DateType(), False),
    T.StructField("cut_total_repaid", T.DoubleType(), False),
    T.StructField("p_default", T.DoubleType(), False),
    T.StructField("will_default", T.IntegerType(), False),
])


class SchemaMismatch(ValueError):
    """An input lacks a declared column or stores it with another type."""


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def _check_declared(df: DataFrame, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def source_version(spark: SparkSession, source_dir: str) -> int:
    """A number that changes when a file of the roster or the ledger is added, removed or
    rewritten. Files are listed, not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(source_dir, name) for name in ("roster", "ledger")]))
    state = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return int(files.agg(F.sum(state)).first()[0] or 0)


def read_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """The season roster export: declared core columns plus whatever product columns it has."""
    df = spark.read.parquet(table_path(source_dir, "roster"))
    _check_declared(df, ROSTER_CORE, "roster")
    return df


def read_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repayment ledger, read with its declared schema (only the declared columns)."""
    df = spark.read.parquet(table_path(source_dir, "ledger"))
    _check_declared(df, LEDGER_SCHEMA, "ledger")
    return df.select(*LEDGER_SCHEMA.fieldNames())


def read_risk_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(source_dir, "risk_lists"))
    _check_declared(df, RISK_LIST_SCHEMA, "risk_lists")
    return df.select(*RISK_LIST_SCHEMA.fieldNames())
