"""Schema operators for wide exports whose columns change from season to season.

Name rules work on the schema alone. Content rules (empty, sparse, mostly zero, boolean text)
profile every column in one aggregation per season, so a 500-column export costs one scan; the
one-row-per-season result is then unfolded into (season, column) rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouprisk.config import Keywords
from grouprisk.functions.text import trim_text

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType,
                 T.ByteType, T.DecimalType)

# Year-specific names: "20" followed by any two characters.
_YEAR = re.compile(r"20..", re.DOTALL)


def legal_names(columns: Sequence[str]) -> list[str]:
    """Legal, unique column names.

    Characters other than ASCII letters, digits and "_" become "_"; an "X" is prefixed when the
    result does not start with a letter; a name equal to an earlier result gets "_1", "_2" ...
    in column order.
    """
    seen: set[str] = set()
    counts: dict[str, int] = {}
    out = []
    for name in columns:
        legal = re.sub(r"[^A-Za-z0-9_]", "_", name)
        if not re.match(r"[A-Za-z]", legal):
            legal = "X" + legal
        base = legal
        while legal in seen:
            counts[base] = counts.get(base, 0) + 1
            legal = f"{base}_{counts[base]}"
        seen.add(legal)
        out.append(legal)
    return out


def sanitize_names(df: DataFrame) -> DataFrame:
    """The same table with legal, unique column names."""
    return df.toDF(*legal_names(df.columns))


def normalize_year(name: str) -> str:
    """Season-independent name: every "20" plus two characters becomes "20xx"."""
    return _YEAR.sub("20xx", name)


def normalized_name(c: Column) -> Column:
    return F.regexp_replace(c, "20(?s:..)", "20xx")


def normalize_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename year-specific columns to their season-independent names.

    Stops when two columns of the table would get the same name.
    """
    renames = dict(renames or {})
    target = {c: renames.get(c, normalize_year(c)) for c in df.columns}
    clashes = {v for v in target.values() if list(target.values()).count(v) > 1}
    if clashes:
        raise ValueError(f"columns collide after normalising names: {sorted(clashes)}")
    return df.withColumnsRenamed({k: v for k, v in target.items() if k != v})


def select_existing(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """The wanted columns that exist, each once, in the order given."""
    seen = []
    for c in wanted:
        if c in df.columns and c not in seen:
            seen.append(c)
    return df.select(*seen)


def matches_rule(name: str, rule: tuple[tuple[str, ...], ...]) -> bool:
    low = name.lower()
    return any(all(word in low for word in words) for words in rule)


def keyword_matches(columns: Sequence[str], keywords: Keywords) -> list[tuple[str, str]]:
    """(rule, column) for every column a keyword rule matches."""
    return [(rule, c) for rule, spec in keywords.rules().items() for c in columns
            if matches_rule(c, spec)]


def keyword_row_sum(df: DataFrame, rule: tuple[tuple[str, ...], ...],
                    exclude: Sequence[str] = ()) -> Column:
    """Row sum over the numeric columns a rule matches, nulls as 0; 0 when none match."""
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude
            and matches_rule(f.name, rule)]
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return total


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _unfold(wide: DataFrame, keys: Sequence[str], columns: Sequence[str],
            measures: Sequence[str]) -> DataFrame:
    """One row per (keys, column) from a wide row holding ``<measure>__<column>`` fields."""
    structs = [F.struct(F.lit(c).alias("column"),
                        *[F.col(f"`{m}__{c}`").alias(m) for m in measures])
               for c in columns]
    long = wide.select(*keys, F.explode(F.array(*structs)).alias("_p"))
    return long.select(*keys, "_p.*")


def text_value_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: counts of "True", "False" (trimmed, exact case), other values, nulls;
    ``is_boolean`` when only "True"/"False" occur, at least once. One scan of the table."""
    cols = list(columns) if columns is not None else string_columns(df)
    aggs = []
    for c in cols:
        t = trim_text(F.col(f"`{c}`"))
        aggs += [F.count(F.when(t == "True", 1)).alias(f"n_true__{c}"),
                 F.count(F.when(t == "False", 1)).alias(f"n_false__{c}"),
                 F.count(F.when(~t.isin("True", "False"), 1)).alias(f"n_other__{c}"),
                 F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n_null__{c}")]
    wide = df.agg(*aggs)
    long = _unfold(wide, [], cols, ["n_true", "n_false", "n_other", "n_null"])
    return long.withColumn("is_boolean", (F.col("n_other") == 0)
                           & (F.col("n_true") + F.col("n_false") > 0))


def parse_boolean_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Recode "True"/"False" text columns to 1/0 (anything else null)."""
    return df.withColumns({c: F.when(trim_text(F.col(c)) == "True", 1)
                           .when(trim_text(F.col(c)) == "False", 0).cast("int")
                           for c in columns})


def null_profile(df: DataFrame, by: str, columns: Sequence[str] | None = None,
                 sparse_share: float = 0.95) -> DataFrame:
    """Per (by, column): rows, nulls, null_share, all_null, sparse (null share > threshold)."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c != by]
    wide = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[(F.count(F.lit(1)) - F.count(F.col(f"`{c}`"))).alias(f"nulls__{c}") for c in cols])
    long = _unfold(wide, [by, "rows"], cols, ["nulls"])
    share = F.col("nulls") / F.col("rows")
    return long.select(by, "column", "rows", "nulls", share.alias("null_share"),
                       (F.col("nulls") == F.col("rows")).cast("int").alias("all_null"),
                       (share > F.lit(sparse_share)).cast("int").alias("sparse"))


def zero_profile(df: DataFrame, by: str, columns: Sequence[str],
                 zero_share: float = 0.95) -> DataFrame:
    """Per (by, column): rows, zeros, zero_share (nulls count in rows only), drop flag."""
    wide = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(f"`{c}`") == 0, 1)).alias(f"zeros__{c}") for c in columns])
    long = _unfold(wide, [by, "rows"], columns, ["zeros"])
    share = F.col("zeros") / F.col("rows")
    return long.select(by, "column", "rows", "zeros", share.alias("zero_share"),
                       (share > F.lit(zero_share)).cast("int").alias("drop"))


def present_columns(df: DataFrame, by: str, columns: Sequence[str] | None = None
                    ) -> DataFrame:
    """(by, column) for every column with at least one non-null value in that slice."""
    prof = null_profile(df, by, columns)
    return prof.filter(F.col("nulls") < F.col("rows")).select(by, "column")


def drop_sparse(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Drop columns whose null share is strictly above the threshold, empty ones included."""
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    n = row["__n"] or 0
    return df.drop(*[c for c in df.columns if n and (n - row[c]) / n > threshold])


def drop_mostly_zero(df: DataFrame, threshold: float = 0.95,
                     protect: Sequence[str] = ()) -> DataFrame:
    """Drop numeric columns whose zero share is strictly above the threshold."""
    cols = numeric_columns(df, protect)
    if not cols:
        return df
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count(F.when(F.col(f"`{c}`") == 0, 1)).alias(c) for c in cols]).first()
    n = row["__n"] or 0
    return df.drop(*[c for c in cols if n and row[c] / n > threshold])


def drop_text_columns(df: DataFrame, keep: Sequence[str] = ("phone", "district", "site",
                                                           "group_name", "first_name",
                                                           "last_name")) -> DataFrame:
    """Drop text columns other than the identifying ones in ``keep``."""
    return df.drop(*[c for c in string_columns(df) if c not in keep])


# Columns that never feed a model: identifiers, phone, margins and write-offs, and anything
# derived from the outcome the model predicts.
DENIED = ("client_id", "phone", "first_name", "last_name", "total_repaid", "reported_pct",
          "pct_repaid", "final_pct", "ledger_total", "defaulted", "write_off", "margin")


def drop_columns(df: DataFrame, denied: Sequence[str] = DENIED) -> DataFrame:
    """Drop the deny-listed columns that are present (absent ones are ignored)."""
    return df.drop(*[c for c in denied if c in df.columns])


class MissingColumns(ValueError):
    """A table lacks columns that a later step needs."""


def align_schema(df: DataFrame, columns: Sequence[str], required: Sequence[str] = ()
                 ) -> tuple[DataFrame, list[str]]:
    """Project ``df`` onto the base column list; columns it lacks come back as nulls.

    Returns the projected table and the names it lacked. Stops when a ``required`` column
    (a model input, say) is among them.
    """
    present = set(df.columns)
    lacking = [c for c in columns if c not in present]
    stop = [c for c in required if c in lacking]
    if stop:
        raise MissingColumns(f"absent required columns: {stop}")
    return df.select(*[F.col(f"`{c}`") if c in present else F.lit(None).alias(c)
                       for c in columns]), lacking


def union_aligned(base: DataFrame, *others: DataFrame) -> DataFrame:
    """Bag union on the base table's columns: each other table is aligned to them first."""
    out = base
    for other in others:
        aligned, _ = align_schema(other, base.columns)
        out = out.unionByName(aligned.select(*[F.col(f"`{f.name}`").cast(f.dataType)
                                               for f in base.schema.fields]))
    return out


def names_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table built from schema names (metadata, not data rows)."""
    return spark.createDataFrame(list(rows), schema)
