"""Current-season group repayment progress, kept up to date as ledger files arrive.

The ledger lands as Parquet files in a folder. A Structured Streaming query reads the folder and
keeps the current season's payments known by the cutoff. Each micro-batch is written with
``foreachBatch`` into a folder named by the batch id, overwriting it: a batch replayed after a
failure rewrites the same folder. The checkpoint keeps the source offsets.

The progress table is a batch read: the roster's current-season groups joined to the summed
payments. Transaction ids are kept with the payments and repeats are removed when the table is
read, so a payment counts once however late it or its copy arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grouprisk.config import DEFAULT, PAYMENT_TYPES, RiskConfig
from grouprisk.functions.numeric import null_divide
from grouprisk.functions.text import checked_season, trim_text
from grouprisk.sources.roster import GROUP_COLUMNS
from grouprisk.sources.tables import LEDGER_SCHEMA

STATE_SCHEMA = "txn_id bigint, client_id bigint, amount decimal(18,2)"
PROGRESS_COLUMNS = ("district", "site", "group_name", "members", "payers", "credit", "paid",
                    "cutoff_pct")


def current_payments(stream: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Current-season payments dated by the cutoff; a transaction may repeat."""
    cal = config.calendar
    t = trim_text(F.col("txn_type"))
    return stream.filter(
        (F.col("season") == cal.current_season)
        & F.col("repayment_date").isNotNull() & F.col("amount").isNotNull()
        & (F.col("repayment_date") <= F.lit(cal.as_of))
        & (F.col("repayment_date") <= F.lit(cal.current_horizon))
        & t.isin(*PAYMENT_TYPES)).select(
            "txn_id", "client_id", F.col("amount").cast("decimal(18,2)").alias("amount"))


def _write_batch(state_dir: str):
    base = state_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["txn_id"]).write.mode("overwrite").parquet(f"{base}/batch={batch_id}")

    return write


def start_progress_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                          checkpoint_dir: str, config: RiskConfig = DEFAULT,
                          files_per_batch: int = 1, available_now: bool = True
                          ) -> StreamingQuery:
    """Start the stream over ``landing_dir``; with ``available_now`` it processes what is there
    in batches of ``files_per_batch`` files and stops."""
    # An empty batch folder makes the state readable before the first batch lands.
    spark.createDataFrame([], STATE_SCHEMA).write.mode("overwrite").parquet(
        f"{state_dir.rstrip('/')}/batch=-1")
    stream = (spark.readStream.schema(LEDGER_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    writer = (current_payments(stream, config).writeStream
              .foreachBatch(_write_batch(state_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def member_rows(raw_roster: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Distinct (season, client, group) roster rows with the client's credit."""
    cal = config.calendar
    rows = raw_roster.select(
        checked_season(F.col("season_name"), cal.first_season, cal.last_season).alias("season"),
        F.col("client_id").cast("bigint").alias("client_id"),
        *[trim_text(F.col(c)).alias(c) for c in GROUP_COLUMNS],
        F.col("total_credit").cast("double").alias("total_credit"))
    return rows.dropDuplicates(["season", "client_id", *GROUP_COLUMNS])


def group_progress(spark: SparkSession, raw_roster: DataFrame, state_dir: str,
                   config: RiskConfig = DEFAULT) -> DataFrame:
    """Per current-season roster group: members, payers, credit, paid and cutoff %."""
    members = member_rows(raw_roster, config).filter(
        F.col("season") == config.calendar.current_season).drop("season")
    paid = spark.read.schema(STATE_SCHEMA).parquet(state_dir.rstrip("/")).dropDuplicates(
        ["txn_id"]).groupBy("client_id").agg(F.sum("amount").cast("double").alias("paid"),
                                             F.count("txn_id").alias("rows"))
    joined = members.join(paid, "client_id", "left")
    g = joined.groupBy(*GROUP_COLUMNS).agg(
        F.count_distinct("client_id").alias("members"),
        F.count_distinct(F.when(F.col("rows") > 0, F.col("client_id"))).alias("payers"),
        F.sum("total_credit").alias("credit"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"))
    return g.withColumn("cutoff_pct", null_divide(F.col("paid") * 100.0, F.col("credit"))) \
        .select(*PROGRESS_COLUMNS)
