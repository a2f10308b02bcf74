"""The registration extract and the study cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.plans import EXTRACT_FROM_YEAR, STUDY_YEARS


def registration_extract(registrations: DataFrame, from_year: int = EXTRACT_FROM_YEAR) -> DataFrame:
    """Registrations of ``from_year`` on, values unchanged. The filter reaches the scan."""
    return registrations.where(F.col("year_of_registration") >= from_year)


def death_cohort(registrations: DataFrame, years: tuple[int, int] = STUDY_YEARS,
                 area: str | None = None) -> DataFrame:
    """Registrations of the study years that carry an area code, year renamed ``year``.

    ``area`` restricts to one area code, compared as exact text (``'7'`` is not ``'07'``); the
    default keeps every area. Rows without a postcode stay, as do repeats and versions.
    """
    df = registrations.where(F.col("year_of_registration").between(*years)
                             & F.col("council_area").isNotNull())
    if area is not None:
        df = df.where(F.col("council_area") == F.lit(area))
    return df.withColumnRenamed("year_of_registration", "year")
