"""Input tables of the analysis, read from a folder of parquet files (one per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.functions.names import normalise_names

#: The nine analysis columns of a registration, after header normalisation.
REGISTRATION_COLUMNS = [
    "upi_number", "year_of_registration", "date_of_registration", "age",
    "underlying_cause_of_death", "postcode", "council_area", "council_area_2019", "sex",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_registrations(spark: SparkSession, folder: str, *, with_load_time: bool = False,
                       table: str = "death_records") -> DataFrame:
    """Registration rows with snake_case headers (``UPI_NUMBER`` -> ``upi_number``).

    Only the nine analysis columns are kept, plus ``loaded_at`` when asked, so the scan reads no
    other column. Header case in the source does not matter.
    """
    df = normalise_names(read_table(spark, folder, table))
    cols = REGISTRATION_COLUMNS + (["loaded_at"] if with_load_time else [])
    return df.select(*[F.col(c) for c in cols])


def read_registrations_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                            from_year: int = 2014, to_year: int = 2030,
                            num_partitions: int = 64) -> DataFrame:
    """The registration extract read from a database table over JDBC.

    The read is split into ``num_partitions`` ranges of ``YEAR_OF_REGISTRATION`` between
    ``from_year`` and ``to_year`` (rows outside still arrive, in the end ranges), each a separate
    query the database answers in parallel. The year filter and the nine-column selection are
    pushed into those queries, so only study rows and columns cross the network. Connection
    details, credentials included, come in ``properties`` (``user``, ``password``, ``driver``).
    """
    df = spark.read.jdbc(url, table, column="YEAR_OF_REGISTRATION", lowerBound=from_year,
                         upperBound=to_year + 1, numPartitions=num_partitions,
                         properties=properties)
    df = normalise_names(df).where(F.col("year_of_registration") >= from_year)
    return df.select(*[F.col(c) for c in REGISTRATION_COLUMNS])
