"""Sets of columns that are missing together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts that a task holds at a time.
_CELLS = 10_000_000
_COUNTS = "part long, known int, a int, b int, n long"


def _counts_within(sets: list[tuple[int, tuple[int, ...]]], width: int):
    """For each (part, columns) of ``sets``: in how many of the part's rows that lack all these
    columns each pair of columns is missing, too. One small matrix a set leaves a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(sets), width, width))
        for batch in batches:
            part, n = batch.column("part").to_numpy(), batch.column("n").to_numpy()
            lacks = np.array([list(p) for p in batch.column("pattern").to_pylist()]).reshape(-1, width) == "1"
            for i, (own, columns) in enumerate(sets):
                rows = (part == own) & lacks[:, list(columns)].all(axis=1)
                counts[i] += (lacks[rows] * n[rows, None]).T @ lacks[rows].astype(float)
        known, a, b = np.nonzero(counts)
        parts = np.array([own for own, _ in sets], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts[known]), pa.array(known.astype(np.int32)), pa.array(a.astype(np.int32)),
             pa.array(b.astype(np.int32)), pa.array(counts[known, a, b].astype(np.int64))],
            ["part", "known", "a", "b", "n"])
    return run


def missing_together(df: DataFrame, by: str, columns: Sequence[str], least: float = 0.01) -> DataFrame:
    """Sets of two or more columns that are null together in at least ``least`` of the rows of a
    value of ``by`` (an integer), each as large as it can be without losing one of those rows.

    Returns ``by``, column_set (names ascending), n_columns, rows and lift (how many times more
    often they are null together than if they were so independently). Columns that are null in all
    rows are left out. Rows are first counted per pattern of nulls. Sets are then found by adding
    a column at a time to those known, with all columns that it always brings along, so the work
    follows the number of such sets and not that of all combinations.
    """
    columns = sorted(columns)
    pattern = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    patterns = df.groupBy(F.col(by).cast("long").alias("part"), pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n")).persist()
    totals = dict(map(tuple, patterns.groupBy("part").agg(F.sum("n")).collect()))
    found: dict[tuple[int, tuple[int, ...]], int] = {}
    alone: dict[tuple[int, int], int] = {}
    frontier = [(part, ()) for part in sorted(totals)]
    at_once = max(_CELLS // len(columns) ** 2, 1)
    while frontier:
        now, frontier = frontier[:at_once], frontier[at_once:]
        pairs = (patterns.mapInArrow(_counts_within(now, len(columns)), _COUNTS)
                 .groupBy("part", "known", "a", "b").agg(F.sum("n").alias("n")))
        # With column a missing, too: how often that is, and which columns then always are.
        own = F.max(F.when(F.col("a") == F.col("b"), F.col("n")))
        sets = pairs.groupBy("part", "known", "a").agg(
            own.alias("rows"), F.collect_list(F.struct("b", "n")).alias("with")).select(
            "part", "a", "rows", F.array_sort(F.transform(F.filter("with", lambda x: x["n"] == F.col("rows")), lambda x: x["b"])).alias("set"))
        sets = sets.collect()
        alone = alone or {(r.part, r.a): r.rows for r in sets}
        new = {}
        for r in sets:
            varying = tuple(c for c in r.set if alone[r.part, c] < totals[r.part])
            if varying and r.rows >= least * totals[r.part] and (r.part, varying) not in found:
                new[r.part, varying] = r.rows
        found |= new
        frontier += sorted(new)
    patterns.unpersist()
    expected = lambda part, own: reduce(lambda x, c: x * alone[part, c] / totals[part], own, 1.0)
    rows = [(part, ",".join(columns[c] for c in own), len(own), n, n / totals[part] / expected(part, own))
            for (part, own), n in found.items() if len(own) > 1]
    return df.sparkSession.createDataFrame(rows, f"{by} int, column_set string, n_columns int, rows long, lift double")
