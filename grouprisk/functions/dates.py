"""Column expressions for the season calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grouprisk.config import SeasonCalendar


def epoch_days(c: Column) -> Column:
    """A date as days since 1970-01-01, so it can be averaged and scaled."""
    return F.unix_date(c)


def from_epoch_days(c: Column) -> Column:
    return F.date_from_unix_date(c.cast("int"))


def horizon_date(season: Column, cal: SeasonCalendar) -> Column:
    """Last day (inclusive) whose ledger rows count towards a season's outcome."""
    return F.when(season == cal.current_season, F.lit(cal.current_horizon)).otherwise(
        F.lit(cal.past_horizon)
    )


def cutoff_date(season: Column, cal: SeasonCalendar) -> Column:
    """The season's cutoff day: the as-of day shifted back by whole years."""
    shift = F.lit(cal.current_season) - season
    return F.add_months(F.lit(cal.as_of), (-12 * shift).cast("int"))


def within_horizon(paid_on: Column, season: Column, cal: SeasonCalendar) -> Column:
    """Dated on or before the season's horizon.

    The literal upper bound on the latest horizon lets Parquet skip row groups; the per-season
    bound does the exact work.
    """
    return (paid_on <= F.lit(cal.max_horizon)) & (paid_on <= horizon_date(season, cal))


def by_cutoff(day: Column, season: Column, cal: SeasonCalendar) -> Column:
    """Known at the cutoff: before it for past seasons, up to and including it for the current.

    Seasons after the current one have no cutoff yet and are never included.
    """
    cut = cutoff_date(season, cal)
    return F.when(season == cal.current_season, day <= cut).otherwise(
        (season < cal.current_season) & (day < cut)
    )
