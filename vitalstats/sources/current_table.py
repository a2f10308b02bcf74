"""A current-registrations table kept by merging successive loads (upsert by person).

Each merge unites the load with the table so far, keeps the latest version of each person and writes an
ordinary Parquet table to a new folder, ``path/merge=<n>``. A merge that stops earlier leaves the table
as it was, since the next one reads the last two folders: the older of them is always whole, and
versions that stand in both count once. Folders before the last two can be removed.

Merging is idempotent and order-free: the latest version per person does not change when a load
is merged twice or when loads arrive out of order. One merge runs at a time.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitalstats.plans.registrations import current_versions


def _merges(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the merges that have written files, ascending."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:  # nothing is there yet
        return []
    return sorted({int(n) for f in files for n in re.findall(r"/merge=(\d+)/", f)})


def _versions(spark: SparkSession, path: str, merges: list[int]) -> DataFrame | None:
    """Rows of the last two merges, which hold every person's latest version."""
    return spark.read.parquet(*(f"{path}/merge={n}" for n in merges[-2:])) if merges else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current table; None before the first merge."""
    rows = _versions(spark, path, _merges(spark, path))
    return None if rows is None else current_versions(rows)


def merge_load(spark: SparkSession, load: DataFrame, path: str) -> DataFrame:
    """Upsert ``load`` (registration rows with ``upi_number`` and ``loaded_at``) into the table at ``path``:
    each person keeps the row with the latest ``loaded_at``. Returns the merged table."""
    merges = _merges(spark, path)
    earlier = _versions(spark, path, merges)
    rows = load if earlier is None else earlier.select(*load.columns).unionByName(load)
    target = f"{path}/merge={max(merges, default=0) + 1}"
    merged = current_versions(rows)
    merged.write.parquet(target)
    return spark.read.schema(merged.schema).parquet(target)
