"""Registration jobs that write tables: the extract snapshot, validation, current versions and
streamed running counts.

Work tables go under the cluster's checkpoint folder (``spark.checkpoint.dir``), named after the
job and the input folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType

from vitalstats.plans import history as H
from vitalstats.plans import linkage
from vitalstats.plans import registrations as G
from vitalstats.plans.cohort import registration_extract as extract_rows
from vitalstats.session import work_path
from vitalstats.sources import current_table, snapshots
from vitalstats.sources.tables import read_registrations, read_table
from vitalstats.streaming.bursts import run_late_delivery_bursts
from vitalstats.streaming.counts import run_registration_counts


def table_version(table: DataFrame) -> str:
    """A name for the files behind ``table`` as they are now: their paths, sizes and times."""
    files = table.sparkSession.read.format("binaryFile").load(table.inputFiles()).select("path", "length", "modificationTime")
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])


#: Partition value of rows that pass validation, and of rows held back.
CLEAN, QUARANTINE = "clean", "quarantine"


def registration_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations from 2014 on, written as a snapshot partitioned by registration year.

    A rerun replaces the snapshot. Returns the snapshot as read back.
    """
    path = work_path(spark, "registration_extract", source=folder)
    snapshots.write_snapshot(extract_rows(read_registrations(spark, folder)), path)
    return snapshots.read_snapshot(spark, path)


def validated_path(spark: SparkSession, folder: str) -> str:
    """Folder of the validated registrations: ``status=clean`` and ``status=quarantine``."""
    return work_path(spark, "registration_validation", source=folder)


def write_validated(spark: SparkSession, registrations: DataFrame, areas: DataFrame, path: str) -> None:
    """Validate every row once and write clean and quarantined rows in the same pass.

    Clean rows land in ``path/status=clean`` with the registration columns; flagged rows land in
    ``path/status=quarantine`` with their ``reasons``. A rerun replaces both.
    """
    validated = G.with_validation_reasons(registrations, areas)
    status = F.when(F.size("reasons") == 0, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    (validated.withColumn("status", status)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status").parquet(path))


def _read_validated(spark: SparkSession, folder: str, status: str) -> DataFrame:
    # With the schema given, a table without clean, without flagged or without any rows reads as empty.
    schema = read_registrations(spark, folder, with_load_time=True).schema
    schema = schema.add("reasons", ArrayType(StringType())).add("status", StringType())
    return spark.read.schema(schema).parquet(validated_path(spark, folder)).where(F.col("status") == status)


def registration_validation(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flagged registration and reason, read from the quarantine table written by
    the validation pass (the clean table is written beside it)."""
    write_validated(spark, read_registrations(spark, folder, with_load_time=True),
                    read_table(spark, folder, "council_areas"), validated_path(spark, folder))
    return G.flagged_rows(_read_validated(spark, folder, QUARANTINE))


def clean_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """The clean registrations written by :func:`registration_validation`."""
    return _read_validated(spark, folder, CLEAN).drop("reasons", "status")


def merge_registration_loads(spark: SparkSession, loads: list[DataFrame], path: str) -> DataFrame:
    """Merge ``loads`` in turn into the current-registrations table at ``path`` and return it
    (ten registration columns, one row per person)."""
    return [current_table.merge_load(spark, load, path) for load in loads][-1]


def registration_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the registrations table, as one load, into its current-registrations table.

    A table whose files have changed gets a new one.
    """
    load = read_registrations(spark, folder, with_load_time=True)
    version = table_version(read_table(spark, folder, "death_records"))
    return merge_registration_loads(spark, [load], work_path(spark, "registration_current", source=f"{folder}#{version}"))


def _feed(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    """The registrations of ``folder`` as a feed: where its files are, their pattern, and their version."""
    table = read_table(spark, folder, "death_records")
    feed, name = folder.rstrip("/"), "death_records.parquet"
    # A table is one file or a folder of them.
    single = any(f.endswith(f"/{name}") for f in table.inputFiles())
    return (feed, name, table_version(table)) if single else (f"{feed}/{name}", "*.parquet", table_version(table))


def _streamed(spark: SparkSession, run: Callable[..., StreamingQuery], name: str, folder: str, feed: str | None, file_pattern: str) -> DataFrame:
    """Let the stream ``run`` catch up on every file of the feed, and read the table that it keeps."""
    version = ""
    if feed is None:
        feed, file_pattern, version = _feed(spark, folder)
    base = work_path(spark, name, source=f"{feed}/{file_pattern}#{version}")
    run(spark, feed, f"{base}/table", f"{base}/checkpoint", file_pattern).awaitTermination()
    return spark.read.parquet(f"{base}/table")


def registration_stream_counts(spark: SparkSession, folder: str, feed: str | None = None,
                               file_pattern: str = "*.parquet") -> DataFrame:
    """Running counts per area, year and band from the registration feed.

    ``feed`` is the folder registration files arrive in and ``file_pattern`` picks them out. The
    stream catches up on every file present, resuming from its checkpoint, and the result table is
    returned. Without ``feed`` the registrations table of ``folder`` is streamed, be it one file or a
    folder of them, and a table whose files have changed is counted anew.
    """
    return _streamed(spark, run_registration_counts, "registration_stream_counts", folder, feed, file_pattern)


def late_delivery_bursts(spark: SparkSession, folder: str, feed: str | None = None,
                         file_pattern: str = "*.parquet") -> DataFrame:
    """Bursts of late deliveries per area, from the same feeds as :func:`registration_stream_counts`."""
    return _streamed(spark, run_late_delivery_bursts, "late_delivery_bursts", folder, feed, file_pattern)


def registry_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per area, year and ICD chapter as the registry stood on each yearly report date.

    Writes the history of all versions first, with the times between which each holds; a rerun replaces it.
    """
    path = work_path(spark, "registration_history", source=folder)
    history = H.version_history(read_registrations(spark, folder, with_load_time=True))
    history.write.mode("overwrite").parquet(path)
    return H.registry_as_of(spark.read.schema(history.schema).parquet(path), read_table(spark, folder, "council_areas"))


def expected_final_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly deaths per area as reported by the end of 2023, and as expected once late registrations are in."""
    return H.expected_final_counts(read_registrations(spark, folder, with_load_time=True), read_table(spark, folder, "council_areas"))


def linked_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations that describe one person, whatever their person numbers."""
    return linkage.linked_registrations(read_registrations(spark, folder, with_load_time=True))
