"""Session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "vitalstats",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time, which the
    jobs rely on: lookups are broadcast after a size check and derived small sides (rule
    matches, yearly cells) are turned into broadcasts by AQE from real shuffle sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Size post-shuffle partitions by bytes rather than by core count: the count
               # tables shuffle small aggregated cells, which then run in few tasks.
               .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.session.timeZone", "UTC")
               # Checkpoint files of intermediate tables go once nothing refers to them.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written work tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. Jobs that write
    tables (snapshots, merges, stream state) put them under it, so every executor sees them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
    return root.rstrip("/")


def work_path(spark: SparkSession, table: str, *, source: str | None = None) -> str:
    """Path of a named work table under the checkpoint root.

    ``source`` (an input path) is folded into the name so runs over different inputs keep
    separate tables.
    """
    name = table
    if source is not None:
        name += "-" + hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{name}"
