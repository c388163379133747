"""Column expressions for the roster's text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that exports leave around values.
WHITE_SPACE = " \t\n\r\x0b\x0c\u00a0"


def trim_text(c: Column) -> Column:
    """Trim leading and trailing white space; case, accents and inner text are kept."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def trim_or_null(c: Column) -> Column:
    """Trimmed text, with empty text as null."""
    t = trim_text(c)
    return F.when(t != "", t)


def season_year(season_name: Column) -> Column:
    """The 4-digit year in a season label such as ``2015A``, ``Season 2016`` or ``2017, Main``.

    Null when the label holds no 4-digit number.
    """
    digits = F.regexp_extract(season_name, r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return F.when(digits != "", digits.cast("int"))


def checked_season(season_name: Column, first: int, last: int) -> Column:
    """Season year that stops the job when it is missing or outside [first, last]."""
    year = season_year(season_name)
    return F.when(year.between(first, last), year).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"season outside {first}-{last} or missing in season_name: "),
                F.coalesce(season_name, F.lit("NULL")),
            )
        )
    ).cast("int")


def text_flag(c: Column) -> Column:
    """"True" -> 1, "False" -> 0 after trimming (exact case); anything else -> null."""
    t = trim_text(c)
    return F.when(t == "True", 1).when(t == "False", 0).cast("int")


def group_key(*cols: Column | str) -> Column:
    """Display key of a group: its parts joined by "-", a missing part printed as NA."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("NA")) for c in cols]
    return F.concat_ws("-", *parts)
