"""Ingest the repayment ledger into a typed, de-duplicated transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.functions.text import trim_text

TXN_COLUMNS = ("txn_id", "client_id", "season", "paid_on", "amount", "txn_type", "recorded_at")


def typed_ledger(raw: DataFrame) -> DataFrame:
    """Rename the value date, trim the type; repeats and unusable rows still present."""
    return raw.select(
        F.col("txn_id").cast("bigint").alias("txn_id"),
        F.col("client_id").cast("bigint").alias("client_id"),
        F.col("season").cast("int").alias("season"),
        F.col("repayment_date").alias("paid_on"),
        F.col("amount").cast("double").alias("amount"),
        trim_text(F.col("txn_type")).alias("txn_type"),
        F.col("recorded_at"),
    )


def usable(df: DataFrame) -> DataFrame:
    """Rows with a value date and an amount."""
    return df.filter(F.col("paid_on").isNotNull() & F.col("amount").isNotNull())


def quarantined(df: DataFrame) -> DataFrame:
    """Rows that cannot be placed in time or valued: null date or null amount."""
    return df.filter(F.col("paid_on").isNull() | F.col("amount").isNull())


def distinct_transactions(df: DataFrame) -> DataFrame:
    """One row per txn_id. A re-exported transaction repeats with identical values, so removing
    identical rows keeps exactly one row per id. Grouping on the whole row is a hash aggregate
    that drops copies map-side before the shuffle; keeping "any row per txn_id" would instead
    need a sort-based aggregate, because its buffer holds text."""
    return df.distinct()


def ingest_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct usable transactions, and distinct unusable ones.

    Rows of clients absent from the roster, including the unallocated-payment account, stay:
    they are needed to account for all money.
    """
    typed = distinct_transactions(typed_ledger(raw))
    return usable(typed), quarantined(typed)
