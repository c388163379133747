"""Ledger operators: which rows count, and what they add up to per client and season.

All of them take the typed ledger (see :mod:`grouprisk.sources.ledger`). The per-client summary
computes the outcome and every cutoff feature in a single hash aggregation keyed by
(season, client_id). Partial aggregation runs before the shuffle, so a client that owns a large
share of all rows, such as the unallocated-payment account, reaches the reducer as one partial
row per map task instead of as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, PAYMENT_TYPES, TRANSFER_TYPE, RiskConfig
from grouprisk.functions.dates import by_cutoff, within_horizon
from grouprisk.functions.numeric import ieee_divide, nan_to_null
from grouprisk.sources.ledger import distinct_transactions, usable

CLIENT_KEY = ("season", "client_id")


def is_payment(txn_type=None):
    """A repayment by the client: Receipt, Auditor or Transfer (trimmed, exact case)."""
    t = F.col("txn_type") if txn_type is None else txn_type
    return t.isin(*PAYMENT_TYPES)


# Ledger columns the outcome and feature aggregations read.
VALUE_COLUMNS = ("txn_id", "client_id", "season", "paid_on", "amount", "txn_type")


def horizon_rows(ledger: DataFrame, config: RiskConfig = DEFAULT,
                 with_recorded: bool = False) -> DataFrame:
    """Distinct usable transactions dated within their season's outcome horizon.

    The recording time is dropped before de-duplication unless asked for, so the shuffle that
    removes copies carries only the columns the aggregations read.
    """
    cal = config.calendar
    cols = [*VALUE_COLUMNS, "recorded_at"] if with_recorded else list(VALUE_COLUMNS)
    rows = usable(ledger).filter(within_horizon(F.col("paid_on"), F.col("season"), cal))
    return distinct_transactions(rows.select(*cols))


def as_of_payments(ledger: DataFrame, config: RiskConfig = DEFAULT,
                   with_recorded: bool = False) -> DataFrame:
    """Payments known at each season's cutoff: the point-in-time view features are built from.

    Past seasons keep payments dated before the cutoff day; the current season keeps payments up
    to and including it.
    """
    cal = config.calendar
    rows = horizon_rows(ledger, config, with_recorded)
    return rows.filter(is_payment() & by_cutoff(F.col("paid_on"), F.col("season"), cal)) \
        .withColumn("is_transfer", (F.col("txn_type") == TRANSFER_TYPE).cast("int"))


def money_sum(c):
    """Exact sum of amounts held to cents, returned as double."""
    return F.sum(c.cast("decimal(18,2)")).cast("double")


def client_summary(ledger: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """One row per (season, client_id) with a horizon row: outcome total and cutoff features.

    Columns: horizon_rows, ledger_total (all types), n_payments, paid, mean_amount, sd_amount
    (sample sd, -1 for one payment), transfer_share, first_date, last_date, span_days,
    repay_rate (paid / span, 0 for 0/0, infinite for x/0). Cutoff columns are null for a client
    without a cutoff payment.
    """
    cal = config.calendar
    rows = horizon_rows(ledger, config)
    pay = is_payment() & by_cutoff(F.col("paid_on"), F.col("season"), cal)
    amount = F.when(pay, F.col("amount"))
    agg = rows.groupBy(*CLIENT_KEY).agg(
        F.count(F.lit(1)).alias("horizon_rows"),
        money_sum(F.col("amount")).alias("ledger_total"),
        F.count(amount).alias("n_payments"),
        money_sum(amount).alias("paid"),
        F.avg(amount).alias("mean_amount"),
        F.stddev_samp(amount).alias("_sd"),
        F.count(F.when(pay & (F.col("txn_type") == TRANSFER_TYPE), 1)).alias("_transfers"),
        F.min(F.when(pay, F.col("paid_on"))).alias("first_date"),
        F.max(F.when(pay, F.col("paid_on"))).alias("last_date"),
    )
    has_pay = F.col("n_payments") > 0
    span = F.datediff("last_date", "first_date")
    rate = ieee_divide(F.col("paid"), span)
    return agg.select(
        *CLIENT_KEY, "horizon_rows", "ledger_total", "n_payments", "paid", "mean_amount",
        F.when(has_pay, F.coalesce(nan_to_null(F.col("_sd")), F.lit(-1.0))).alias("sd_amount"),
        F.when(has_pay, F.col("_transfers") / F.col("n_payments")).alias("transfer_share"),
        "first_date", "last_date",
        span.alias("span_days"),
        F.when(has_pay, F.when(F.isnan(rate), F.lit(0.0)).otherwise(rate)).alias("repay_rate"),
    )


def late_recorded(ledger: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Cutoff payments per client whose recording came after the season's cutoff day.

    A model scored on the cutoff day could not have seen them; a large count means the
    point-in-time features drift when the ledger is re-read later.
    """
    cal = config.calendar
    pays = as_of_payments(ledger, config, with_recorded=True)
    recorded = F.to_date(F.col("recorded_at"))
    late = ~by_cutoff(recorded, F.col("season"), cal) & (F.col("season") <= cal.current_season)
    return pays.groupBy(*CLIENT_KEY).agg(
        F.count(F.when(late, 1)).alias("late_rows"),
        money_sum(F.when(late, F.col("amount"))).alias("late_amount"),
        money_sum(F.col("amount")).alias("paid_all"),
    ).filter(F.col("late_rows") > 0)
