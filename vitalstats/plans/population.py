"""Population denominators by single age, ten-year band, five-year group and period."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.ages import age_band, age_group
from vitalstats.functions.rates import period_label
from vitalstats.operators.reshape import complete_sum
from vitalstats.plans import PERIOD_YEARS, STUDY_YEARS


def population_by_age(estimates: DataFrame, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Population per year, area name and single age, summed over sex; null if a cell is null."""
    return (estimates.where(F.col("year").between(*years))
            .groupBy("year", "hscp2019name", "age")
            .agg(complete_sum("pop").alias("pop")))


def population_by_label(by_age: DataFrame, label: Callable[[Column], Column],
                        label_name: str) -> DataFrame:
    """Sum single-age population into age labels; null if any summed value is null."""
    return (by_age.withColumn(label_name, label(F.col("age")))
            .groupBy("year", "hscp2019name", label_name)
            .agg(complete_sum("pop").alias("pop")))


def population_by_band(by_age: DataFrame) -> DataFrame:
    """Population per year, area name and ten-year band."""
    return population_by_label(by_age, age_band, "age_band")


def population_by_group(by_age: DataFrame) -> DataFrame:
    """Population per year, area name and five-year group with infants apart."""
    return population_by_label(by_age, age_group, "age_group")


def population_period(by_band: DataFrame, period: tuple[int, int] = PERIOD_YEARS) -> DataFrame:
    """Person-years per area name and band over ``period`` (a sum, not a mean)."""
    return (by_band.where(F.col("year").between(*period))
            .groupBy("hscp2019name", "age_band")
            .agg(complete_sum("pop").alias("pop"))
            .withColumn("period", period_label(*period)))
