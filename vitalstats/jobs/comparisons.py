"""The clean registry, and jobs that compare areas and months fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstats.jobs import rates
from vitalstats.plans import comparisons as K
from vitalstats.plans import disclosure, series, smoothing
from vitalstats.plans import registry as R
from vitalstats.session import work_path
from vitalstats.sources.tables import read_registrations, read_table


def _registry(spark: SparkSession, folder: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    areas = read_table(spark, folder, "council_areas")
    rows = read_registrations(spark, folder, with_load_time=True)
    return R.clean_registry(rows, areas, columns or R.REGISTRY_COLUMNS), areas


def clean_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per person with repaired codes, written as two tables and read back.

    Usable rows land in ``usable=true``, the clean registry, and the others in ``usable=false``, the
    quarantine, both in the job's work folder. A rerun replaces both.
    """
    path = work_path(spark, "clean_registry", source=folder)
    found = R.with_usable(_registry(spark, folder)[0])
    found.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("usable").parquet(path)
    # With the schema given, a table without any rows reads as empty.
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def excess_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly deaths per area in 2020-2023 against the same months of 2015-2019."""
    return R.excess_deaths(*_registry(spark, folder, "council_area", "date_of_registration", "underlying_cause_of_death"))


def standardised_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Age-standardised death rate with 95% limits per area and study year."""
    return K.standardised_rates(rates.annual_rates_by_group(spark, folder), read_table(spark, folder, "council_areas"))


def life_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Life tables of the period per area and sex."""
    return K.life_tables(rates.death_cohort(spark, folder), read_table(spark, folder, "population_estimates"),
                         read_table(spark, folder, "council_areas"))


def cause_mortality_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Observed against expected deaths of the period per area and ICD chapter."""
    registry, areas = _registry(spark, folder, "year_of_registration", "council_area", "sex", "age", "underlying_cause_of_death")
    return K.cause_mortality_ratios(registry, read_table(spark, folder, "population_estimates"), areas)


def life_expectancy_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years of life that each age group and ICD chapter adds or takes in an area, against all areas."""
    return K.life_expectancy_gaps(rates.death_cohort(spark, folder), read_table(spark, folder, "population_estimates"),
                                  read_table(spark, folder, "council_areas"))


def smoothed_young_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Death rates under 25 per area and age group, drawn towards all areas' as far as chance explains their spread."""
    return smoothing.smoothed_young_rates(rates.annual_rates_by_group(spark, folder), read_table(spark, folder, "council_areas"))


def publishable_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deaths per area and age group with every small count hidden beyond recovery."""
    registry, areas = _registry(spark, folder, "year_of_registration", "council_area", "age", "underlying_cause_of_death")
    return disclosure.publishable_counts(R.with_usable(registry).where("usable"), areas)


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return series.monthly_series(_registry(spark, folder, "council_area", "date_of_registration", "underlying_cause_of_death")[0])


def cause_level_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of months between shifts in the level of deaths, per area and ICD chapter."""
    return series.cause_level_breaks(_series(spark, folder))


def death_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The months with most more deaths than expected, per area and ICD chapter."""
    return series.death_clusters(_series(spark, folder).checkpoint())
