"""Registration quality: repeated deliveries, late loads, validation and the current version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.operators.joins import bounded_broadcast

#: A registration code shape: one capital letter, two digits and an optional third digit.
CAUSE_CODE_PATTERN = r"\A[A-Z][0-9]{2}[0-9]?\z"

#: Validation reasons, in the order they are tested.
REASONS = ("age_missing", "cause_missing", "cause_malformed", "area_unknown")


def duplicate_registrations(registrations: DataFrame) -> DataFrame:
    """Persons with two or more rows: rows, distinct load times (versions), identical repeats,
    distinct causes and first and last load time.

    Rows of a person and load time are copies, so they are counted first; a version is then one
    row, and only the causes need a distinct count.
    """
    versions = (registrations.groupBy("upi_number", "loaded_at")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("underlying_cause_of_death").alias("underlying_cause_of_death")))
    return (versions.groupBy("upi_number")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count("loaded_at").alias("versions"),
                 F.countDistinct("underlying_cause_of_death").alias("causes"),
                 F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
            .where(F.col("n_rows") >= 2)
            .select("upi_number", "n_rows", "versions",
                    (F.col("n_rows") - F.col("versions")).alias("repeats"), "causes",
                    "first_loaded", "last_loaded"))


def late_registration_revisions(registrations: DataFrame, close_month: int = 4,
                                close_day: int = 1) -> DataFrame:
    """Per area and registration year: rows loaded before the year's close (``close_month``/
    ``close_day`` of the next year), rows loaded at or after it, and the late share."""
    year = F.col("year_of_registration")
    close = F.make_timestamp_ntz(year + 1, F.lit(close_month), F.lit(close_day),
                                 F.lit(0), F.lit(0), F.lit(0))
    on_time = F.col("loaded_at").cast("timestamp_ntz") < close
    return (registrations.groupBy("council_area", year.alias("year"))
            .agg(F.count_if(on_time).alias("rows_at_close"),
                 F.count_if(~on_time).alias("rows_late"),
                 F.count(F.lit(1)).alias("rows_total"))
            .withColumn("late_share", F.col("rows_late") / F.col("rows_total")))


def with_validation_reasons(registrations: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``reasons``: the array of reasons a row cannot be placed as given (empty if none).

    The area check is a broadcast semi-lookup of the area table (a few dozen rows).
    """
    known = areas.select(F.col("council_area").alias("_known_area")).distinct()
    joined = registrations.join(bounded_broadcast(known),
                                F.col("council_area") == F.col("_known_area"), "left")
    cause = F.col("underlying_cause_of_death")
    checks = [
        F.when(F.col("age").isNull() | (F.col("age") < 0), F.lit(REASONS[0])),
        F.when(cause.isNull(), F.lit(REASONS[1])),
        F.when(cause.isNotNull() & ~cause.rlike(CAUSE_CODE_PATTERN), F.lit(REASONS[2])),
        F.when(F.col("_known_area").isNull(), F.lit(REASONS[3])),
    ]
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return joined.withColumn("reasons", reasons).drop("_known_area")


def flagged_rows(validated: DataFrame) -> DataFrame:
    """One row per flagged registration and reason."""
    return validated.select("upi_number", "loaded_at", "year_of_registration",
                            F.explode("reasons").alias("reason"))


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per person: the version with the latest ``loaded_at``.

    Rows equal in person and load time are identical deliveries, so the choice is never a tie.
    ``max_by`` is an ordinary aggregate, so a person's rows combine before the shuffle.
    """
    cols = [c for c in rows.columns if c != "upi_number"]
    latest = F.max_by(F.struct(*cols), F.col("loaded_at"))
    return rows.groupBy("upi_number").agg(latest.alias("_row")).select("upi_number", "_row.*")
