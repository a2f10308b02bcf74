"""Running registration counts per area, registration year and age band from a file feed.

The feed is a folder of parquet registration files arriving over time (``file_pattern`` picks
the registration files when the folder holds others). Counts are a
stateful streaming aggregation whose state lives in the checkpoint folder: after a stop, a
restart resumes from the last committed batch, so every row is counted exactly once. There is no
watermark, on purpose: a registration loaded years late still counts. The state holds one row
per (area, year, band), a few thousand for a whole registry.

Each batch writes the complete result table with an overwrite, so replaying a batch after a
failure rewrites the same table rather than adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalstats.functions.ages import age_band
from vitalstats.functions.names import snake_case_names


#: Files read per micro-batch: a backlog is worked off in bounded batches, while each batch, which
#: rewrites the result table, covers many files.
MAX_FILES_PER_BATCH = 1000


def registration_stream(spark: SparkSession, feed: str, file_pattern: str = "*.parquet",
                        max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """The registration files of folder ``feed`` as a stream of rows."""
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(feed).schema
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("pathGlobFilter", file_pattern).parquet(feed))
    return rows.toDF(*snake_case_names(rows.columns))


def registration_counts(rows: DataFrame) -> DataFrame:
    """Registrations per area, year and band."""
    return (rows.groupBy("council_area", F.col("year_of_registration").alias("year"),
                         age_band(F.col("age")).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("deaths")))


def keep_table(result: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream ``result`` and write the whole of it to ``table`` after every batch.

    With ``available_now`` the query processes every file present and stops (a scheduled
    catch-up run); otherwise it keeps running. Returns the started query.
    """
    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        # The result is small, so one file. ``repartition`` rather than ``coalesce``: the stateful
        # aggregation keeps its partitions and only the result moves to the single writer.
        batch.repartition(1).write.mode("overwrite").parquet(table)

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_registration_counts(spark: SparkSession, feed: str, table: str, checkpoint: str,
                            file_pattern: str = "*.parquet", max_files: int = MAX_FILES_PER_BATCH,
                            available_now: bool = True) -> StreamingQuery:
    """Start the count stream writing the result table ``table``."""
    rows = registration_stream(spark, feed, file_pattern, max_files)
    return keep_table(registration_counts(rows), table, checkpoint, available_now)
