"""Season exports: a pair of CSV files a season, read into the typed tables.

An export folder has one folder per season with ``roster.csv`` and ``ledger.csv`` (each a file or
a folder of parts with the same header). Columns are matched by name, in any order; a roster
export has only the columns that its season used. Quoted text may hold commas, doubled quotes and
line breaks. Since a part with line breaks can't be split, one task reads each part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.plans.common import run_folder, write_by_season
from grouprisk.sources.ledger import ingest_ledger
from grouprisk.sources.roster import ingest_roster
from grouprisk.sources.tables import LEDGER_SCHEMA, ROSTER_CORE, SchemaMismatch

#: Text in double quotes, in which a quote is doubled; white space belongs to the text.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}
#: Roster columns beyond the declared ones that hold text; all others are quantities.
_TEXT_COLUMNS = ("insurance_enrolled",)
_UNREAD = "_unread"


class UnreadableRows(ValueError):
    """An export holds rows that don't fit its columns."""


def read_export(spark: SparkSession, path: str, declared: T.StructType, others: bool = False) -> DataFrame:
    """An export with its declared columns as declared, null where it lacks a nullable one.

    With ``others``, further columns are kept: text where known, else numbers. An empty field is
    null. Rows that don't fit are kept in the column ``_unread``.
    """
    names = spark.read.options(**CSV_FORMAT).csv(path).columns
    absent = [f for f in declared.fields if f.name not in names]
    if required := [f.name for f in absent if not f.nullable]:
        raise SchemaMismatch(f"{path}: missing columns {', '.join(required)}")
    types = {f.name: f.dataType for f in declared.fields}
    kind = lambda name: types.get(name, T.StringType() if name in _TEXT_COLUMNS else T.DoubleType())
    schema = T.StructType([T.StructField(name, kind(name)) for name in names]).add(_UNREAD, T.StringType())
    rows = (spark.read.options(**CSV_FORMAT).schema(schema)
            .option("multiLine", True).option("columnNameOfCorruptRecord", _UNREAD).csv(path))
    kept = [n for n in names if others or n in types]
    return rows.select(*kept, *[F.lit(None).cast(f.dataType).alias(f.name) for f in absent], _UNREAD)


def _staged(spark: SparkSession, export_dir: str, seasons: list[int], name: str, declared: T.StructType,
            others: bool = False) -> DataFrame:
    """One export of every season, parsed once into a stored table."""
    parts = [read_export(spark, f"{export_dir}/{season}/{name}.csv", declared, others)
             .withColumn("export_season", F.lit(season)) for season in seasons]
    path = run_folder(spark, f"{name}-exports")
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).write.parquet(path)
    rows = spark.read.parquet(path)
    bad = rows.filter(F.col(_UNREAD).isNotNull()).groupBy("export_season").count().orderBy("export_season").collect()
    if bad:
        raise UnreadableRows(f"{name}: " + ", ".join(f"{n} rows of {season}" for season, n in bad))
    return rows.drop(_UNREAD)


def _totals(raw: DataFrame, rejected: Column, kept: DataFrame, amount: str, name: str) -> DataFrame:
    """Rows of each season's export and where they went."""
    read = raw.groupBy(F.col("export_season").alias("season")).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(rejected).alias("rows_rejected"))
    built = kept.groupBy("season").agg(F.count(F.lit(1)).alias("rows_kept"), F.sum(amount).alias("amount"))
    n_kept = F.coalesce("rows_kept", F.lit(0))
    return read.join(built, "season", "left").select(
        "season", F.lit(name).alias("export"), "rows_read", "rows_rejected",
        (F.col("rows_read") - F.col("rows_rejected") - n_kept).alias("rows_repeated"),
        n_kept.alias("rows_kept"), "amount")


def import_season_exports(spark: SparkSession, export_dir: str, output_dir: str, seasons: list[int] | None = None,
                          config: RiskConfig = DEFAULT) -> DataFrame:
    """Build the typed roster and ledger tables from the exports of ``seasons`` (default: all).

    Writes roster/ and ledger/ (one folder per season, others are left in place) and quarantine/,
    the ledger rows without a date or an amount. Returns control totals, one row per season and
    export: rows read, rejected, repeated and kept, and the credit or amount of the kept rows.
    Stops if an export has rows that don't fit its columns, before any table is written.
    """
    cal, out = config.calendar, output_dir.rstrip("/")
    seasons = seasons or list(range(cal.first_season, cal.last_season + 1))
    roster = _staged(spark, export_dir, seasons, "roster", ROSTER_CORE, others=True)
    ledger = _staged(spark, export_dir, seasons, "ledger", LEDGER_SCHEMA)
    clean, rejected = ingest_ledger(ledger)
    write_by_season(ingest_roster(roster.drop("export_season"), config), f"{out}/roster")
    write_by_season(clean, f"{out}/ledger")
    write_by_season(rejected, f"{out}/quarantine")
    unusable = F.col("repayment_date").isNull() | F.col("amount").isNull()
    return (_totals(roster, F.lit(False), spark.read.parquet(f"{out}/roster"), "total_credit", "roster")
            .unionByName(_totals(ledger, unusable, spark.read.parquet(f"{out}/ledger"), "amount", "ledger")))
