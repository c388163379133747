"""Shared plumbing of the jobs: loading inputs, writing season-partitioned tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from grouprisk.sources.tables import read_ledger, read_risk_lists, read_roster

GROUP_KEY = ("season", "district", "site", "group_name")


def load(spark: SparkSession, source_dir: str):
    """(raw roster, raw ledger) of a source folder; plans only, nothing is read yet."""
    return read_roster(spark, source_dir), read_ledger(spark, source_dir)


def load_risk_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_risk_lists(spark, source_dir)


def write_by_season(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table in one folder per season, replacing only the seasons present in ``df``.

    Dynamic partition overwrite keeps seasons that this run did not rebuild.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("season")
     .format(fmt)
     .save(path))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Local sessions without the setting get a fresh folder under /tmp; a cluster session
    without it is refused, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        import tempfile
        found = tempfile.mkdtemp(prefix="grouprisk-checkpoints-")
        sc.setCheckpointDir(found)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate tables inside the shared checkpoint folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
