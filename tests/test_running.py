"""Distributed numbering keeps every row and agrees with a plain window on large tables."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from grouprisk.operators.running import range_buckets, running_sum


def test_numbering_of_many_rows_equals_row_number(spark):
    rows = spark.range(0, 120_000, numPartitions=9).select(
        (F.col("id") % 3).alias("season"),
        F.concat(F.lit("group "), F.xxhash64("id").cast("string")).alias("key"))
    numbered = running_sum(range_buckets(rows, ["season", "key"]), "key", {"i": F.lit(1)},
                           partition_by=["season"])
    plain = rows.withColumn("n", F.row_number().over(Window.partitionBy("season").orderBy("key")))
    joined = numbered.join(plain, ["season", "key"])
    assert joined.agg(F.count("key"), F.count_if(F.col("i") != F.col("n"))).first() == (120_000, 0)


def test_buckets_of_an_empty_table(spark):
    assert range_buckets(spark.createDataFrame([], "a string"), ["a"]).count() == 0
