"""Parquet snapshots of the registration extract, partitioned by registration year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.sources.tables import REGISTRATION_COLUMNS


def write_snapshot(df: DataFrame, path: str, partition_by: str = "year_of_registration") -> None:
    """Write ``df`` to ``path`` partitioned by ``partition_by``, replacing what was there.

    Static overwrite replaces the whole snapshot, so a rerun, or a restart after a failed run,
    never leaves rows written twice. Rows are rebalanced on the partition column: adaptive
    execution sizes the write tasks from the data and splits a year that is too large for one, so
    the number of tasks follows the input.
    """
    (df.hint("rebalance", partition_by)
       .write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(partition_by).parquet(path))


def read_snapshot(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a snapshot back with its columns in the extract order.

    Filters on ``year_of_registration`` prune partitions.
    """
    cols = columns or REGISTRATION_COLUMNS
    return spark.read.parquet(path).select(*[F.col(c) for c in cols])
