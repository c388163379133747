"""Mixing of sources to target weights by hash thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouprisk.llm.tables import read_table, stored
from grouprisk.llm.words import WORD_REGEX

_BITS, _LEVELS = 11, 3


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_REGEX)), F.lit(0)).cast("long")


def _place(id_col: str) -> Column:
    """A document's fixed place in its source's hash order: a number of 33 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string"), F.lit("mix")),
                                64 - _BITS * _LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float
                   ) -> DataFrame:
    """Each source's size and target: one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` times
    the total size. No target exceeds ``max_repeats`` times its source's size; what that leaves
    over goes to the others by weight. The result is a common level L with
    target = min(weight x L, limit), found from running sums over sources by limit / weight.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (rank % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", turn)
            .withColumn("limit", max_repeats * F.col("source_size"))
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct(
                "fills_at", F.col("source").isNull(), "source", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit")))
                    .alias("target")))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: how often all of it is taken, and the place below which documents are
    taken once more.

    A histogram of sizes by the leading hash bits finds the bucket in which the budget runs out;
    only that bucket is split further. Three levels of 2,048 buckets tell 8 billion places apart.
    """
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (targets.withColumn("whole", whole)
             .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
             .withColumn("prefix", F.lit(0).cast("long")))
    in_source = Window.partitionBy("source").orderBy("bucket")
    for level in range(_LEVELS):
        shift = _BITS * (_LEVELS - 1 - level)
        at = state.select(F.col("source").alias("of"), "prefix", "budget")
        edge = (sizes.join(at, sizes["source"].eqNullSafe(at["of"])
                           & (F.shiftright("place", shift + _BITS) == at["prefix"]))
                .groupBy("source", "budget", F.shiftright("place", shift).alias("bucket"))
                .agg(F.sum("size").alias("held"))
                .withColumn("left", F.col("budget") - F.sum("held").over(in_source) + F.col("held"))
                .filter("left >= 0")
                .groupBy("source").agg(F.max(F.struct("bucket", "left", "held")).alias("edge"))
                .select(F.col("source").alias("of"), "edge"))
        state = (state.join(edge, state["source"].eqNullSafe(edge["of"])).drop("of")
                 .withColumn("prefix", F.col("edge.bucket"))
                 .withColumn("budget", F.col("edge.left"))
                 .withColumn("held", F.col("edge.held")).drop("edge"))
    # The last bucket is taken if that comes closer to the budget than leaving it.
    closer = (F.abs(F.col("budget") - F.col("held")) < F.col("budget")).cast("long")
    return state.select("source", "source_size", "target", "whole",
                        (F.col("prefix") + closer).alias("below"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, max_repeats: int = 2) -> tuple[DataFrame, DataFrame]:
    """Choose how often each document enters a training mix.

    Returns (one row per document: id, source, size, source_size, target, copies;
    one row per source with its thresholds, for :func:`take`). Sizes are words. A document's
    copies depend only on its id and its source's totals, so reruns agree. Null texts have size
    0; null sources form one source; rows that share an id are taken or left together.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(text_col).alias("size"), _place(id_col).alias("place")),
                   "mix-sizes")
    plan = stored(_thresholds(sizes, source_targets(sizes, weights, share, max_repeats)),
                  "mix-plan")
    mixed = sizes.join(plan.withColumnRenamed("source", "of"),
                       F.col("source").eqNullSafe(F.col("of")))
    copies = F.col("whole") + (F.col("place") < F.col("below")).cast("long")
    return mixed.select("id", "source", "size", "source_size", "target",
                        F.least(copies, F.lit(max_repeats)).alias("copies")), plan


def take(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source",
         max_repeats: int = 2) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, columns unchanged."""
    at = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in ("source", "whole", "below")])
    copies = F.least(F.col("_mix_whole") + (_place(id_col) < F.col("_mix_below")).cast("long"),
                     F.lit(max_repeats)).cast("int")
    return (docs.join(at, docs[source_col].eqNullSafe(at["_mix_source"]))
            .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*[docs[c] for c in docs.columns]))


def mixed_documents(spark, source_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    mixed, _ = mix_sources(read_table(spark, source_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
