"""Population, death count and rate jobs over every area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.plans import PERIOD_YEARS, STUDY_YEARS
from vitalstats.plans import cohort as C
from vitalstats.plans import population as P
from vitalstats.plans import rates as R
from vitalstats.sources.tables import read_registrations, read_table


def _cohort(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    return C.death_cohort(read_registrations(spark, folder), STUDY_YEARS, area)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "population_estimates"), read_table(spark, folder, "council_areas")


def death_cohort(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    """Registrations of the study years with an area code (one area when ``area`` is given)."""
    return _cohort(spark, folder, area)


def population_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Population per area name, study year and single age."""
    return P.population_by_age(read_table(spark, folder, "population_estimates"))


def population_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Population per area name, study year and ten-year band."""
    return P.population_by_band(population_by_age(spark, folder))


def population_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Population per area name, study year and five-year group."""
    return P.population_by_group(population_by_age(spark, folder))


def population_period(spark: SparkSession, folder: str) -> DataFrame:
    """Person-years per area name and band over the period."""
    return P.population_period(population_by_band(spark, folder), PERIOD_YEARS)


def annual_rates_by_band(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    """Deaths, population and crude rate per area, year and band."""
    return R.annual_rates_by_band(_cohort(spark, folder, area), *_inputs(spark, folder))


def annual_rates_by_group(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    """Deaths, population and crude rate per area, year and five-year group."""
    return R.annual_rates_by_group(_cohort(spark, folder, area), *_inputs(spark, folder))


def rolling_rates(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    """Table A: five-year rolling rates with 95% limits per area and band."""
    out = R.rolling_rates(annual_rates_by_band(spark, folder, area))
    return out.orderBy(F.asc_nulls_last("council_area"), F.asc_nulls_last("age_band"), "year")


def rolling_rates_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Five-year rolling rates with 95% limits per area and five-year group."""
    return R.rolling_rates(annual_rates_by_group(spark, folder), label_name="age_group")


def rolling_rates_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Five-year rolling rates whose limits use frame totals."""
    return R.rolling_rates_pooled(annual_rates_by_band(spark, folder))


def rolling_rates_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Five-year rolling rates with limits per area, sex and band."""
    return R.rolling_rates_by_sex(_cohort(spark, folder), *_inputs(spark, folder))


def registry_rolling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Five-year rolling rates per band for the whole registry."""
    return R.registry_rolling_rates(_cohort(spark, folder),
                                    read_table(spark, folder, "population_estimates"))


def period_rates_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Crude rate and limits per area and band over the period."""
    return R.period_rates_by_band(annual_rates_by_band(spark, folder), PERIOD_YEARS)


def all_ages_rates(spark: SparkSession, folder: str) -> DataFrame:
    """All-ages crude rate per area and year."""
    return R.all_ages_rates(_cohort(spark, folder), *_inputs(spark, folder))


def area_rate_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's all-ages rate against the registry rate of the year."""
    estimates = read_table(spark, folder, "population_estimates")
    return R.area_rate_comparison(all_ages_rates(spark, folder), estimates)


def rate_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """The data behind the rate trend chart."""
    return R.rate_trend_series(R.rolling_rates(annual_rates_by_band(spark, folder)))


def missing_population_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with deaths whose rate cannot be computed, and why."""
    return R.missing_population_cells(annual_rates_by_band(spark, folder))
