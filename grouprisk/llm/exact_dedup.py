"""Exact duplicates: texts that are equal apart from white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.tables import read_table, stored

_WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in _WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def content_hash(content: Column) -> Column:
    """The 128 bits by which texts are grouped."""
    return F.unhex(F.md5(content))


def _shared_hashes(docs: DataFrame, text_col: str) -> DataFrame:
    """Content hashes under which different texts collide.

    Texts are compared byte by byte. As grouping keys they are first combined within each task, so
    a group of copies moves one text per task, however large it is.
    """
    texts = docs.select(without_space(F.col(text_col)).alias("content"))
    return (texts.withColumn("hash", content_hash(F.col("content"))).distinct()
            .groupBy("hash").count().filter("count > 1").select("hash"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                     ) -> DataFrame:
    """Group equal texts and choose the row of each group that stays.

    Texts are grouped by a 128-bit content hash and compared inside each group. The row with
    the longest original text stays, then the one with the smallest id. One row per document:
    id, keep_id, group_size, kept, text_sha256 (of the text without white space). Null and empty
    texts are equal to each other; rows that share an id are kept or dropped together.
    """
    content = without_space(F.col(text_col))
    keys = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.char_length(text_col), F.lit(0)).alias("length"),
        content_hash(content).alias("hash"), F.sha2(content, 256).alias("text_sha256")),
        "exact-keys")
    # Groups are summed up before anything is joined: copies reach a task as one row per task.
    summary = (F.count(F.lit(1)).alias("group_size"),
               F.min(F.struct(-F.col("length"), F.col("id").alias("id")))["id"].alias("keep_id"))
    groups = keys.groupBy("hash").agg(*summary)
    # Colliding texts are told apart by their second, longer digest.
    apart = (keys.join(_shared_hashes(docs, text_col), "hash", "left_semi")
             .groupBy("hash", F.col("text_sha256").alias("variant")).agg(*summary))
    groups = stored(groups.alias("g").join(apart.alias("a"), "hash", "left").select(
        F.col("hash").alias("group_hash"), "variant", F.coalesce("a.group_size", "g.group_size").alias("group_size"),
        F.when(F.col("variant").isNull(), F.col("g.keep_id")).otherwise(F.col("a.keep_id")).alias("keep_id")),
        "exact-groups")
    # Both sides are plain tables here, so the planner can split the rows of a very large group.
    own = (F.col("hash") == F.col("group_hash")) & (F.col("variant").isNull() | (F.col("variant") == F.col("text_sha256")))
    return (keys.join(groups, own)
            .select("id", "keep_id", "group_size",
                    (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                          ) -> DataFrame:
    """The documents that stay, with their columns unchanged."""
    dropped = exact_duplicates(docs, id_col, text_col).filter("not kept").select(
        F.col("id").alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def exact_duplicate_report(spark, source_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return (exact_duplicates(read_table(spark, source_dir, "documents"))
            .withColumnRenamed("id", "doc_id"))
