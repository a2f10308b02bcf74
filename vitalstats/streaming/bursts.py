"""Bursts of late registrations, found in the registration feed read as a stream.

A burst is a session of one area's late rows: Spark extends, joins and keeps sessions as rows arrive, in
whatever order. There is no watermark, on purpose: a row that reaches the stream late still counts. The
state holds a row per burst, not per registration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalstats.streaming.counts import MAX_FILES_PER_BATCH, keep_table, registration_stream

#: Days from its date after which a registration is late.
LATE_DAYS = 30
#: Sessions join if one begins by the end of the other, ends included; a gap of a whole day parts them.
GAP = "86399999999 microseconds"


def late_delivery_bursts(rows: DataFrame) -> DataFrame:
    """Late rows of an area, each loaded less than a day after the one before, as one row.

    ``rows`` is a stream or a table of registrations. A row without a date is not late.
    """
    date = F.col("date_of_registration")
    late = rows.where(F.col("loaded_at") >= F.date_add(date, LATE_DAYS).cast("timestamp_ntz"))
    return (late.groupBy("council_area", F.session_window("loaded_at", GAP))
            .agg(F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"), F.count(F.lit(1)).alias("n_rows"),
                 F.min(date).alias("earliest_date"), F.max(date).alias("latest_date"))
            .drop("session_window"))


def run_late_delivery_bursts(spark: SparkSession, feed: str, table: str, checkpoint: str, file_pattern: str = "*.parquet",
                             max_files: int = MAX_FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the table of bursts at ``table``."""
    rows = registration_stream(spark, feed, file_pattern, max_files)
    return keep_table(late_delivery_bursts(rows), table, checkpoint, available_now)
