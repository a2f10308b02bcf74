"""Report jobs: published tables B and C, the published-count checks and the full bundle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitalstats.jobs.rates import annual_rates_by_group
from vitalstats.plans import PERIOD_YEARS, STUDY_YEARS
from vitalstats.plans import causes as K
from vitalstats.plans import cohort as C
from vitalstats.plans import published as U
from vitalstats.plans import reports as T
from vitalstats.plans.lookups import CauseLookups
from vitalstats.session import work_path
from vitalstats.sources.tables import read_registrations, read_table


def under_25_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Table B: deaths and population by year for the under-25 groups, per area."""
    return T.under_25_wide(annual_rates_by_group(spark, folder))


def chapter_by_band_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Table C: period deaths by computed chapter, one column per band, per area."""
    cohort = C.death_cohort(read_registrations(spark, folder), PERIOD_YEARS)
    classified = K.classified_counts(cohort, CauseLookups.from_folder(spark, folder))
    return T.chapter_by_band_wide(K.period_by(classified, "icd_chapter", PERIOD_YEARS))


def letter_by_band_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Period deaths by first-letter category, one column per band, per area."""
    cohort = C.death_cohort(read_registrations(spark, folder), PERIOD_YEARS)
    lookups = CauseLookups.from_folder(spark, folder, letters=True)
    classified = K.with_letter_category(K.classified_counts(cohort, lookups), lookups.letters)
    return T.chapter_by_band_wide(K.period_by(classified, "condition_category", PERIOD_YEARS),
                                  label="condition_category")


def published_counts_long(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    """Published counts, one row per area, year and age group."""
    return U.published_counts_long(read_table(spark, folder, "published_death_counts"),
                                   read_table(spark, folder, "council_areas"), area)


def published_counts_check(spark: SparkSession, folder: str) -> DataFrame:
    """Published counts against counts computed from the registrations."""
    areas = read_table(spark, folder, "council_areas")
    long = U.published_counts_long(read_table(spark, folder, "published_death_counts"), areas)
    return U.published_counts_check(long, read_registrations(spark, folder), areas, STUDY_YEARS)


def deaths_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole analysis: tables A-D for every area, written as one bundle under ``out``
    (default: a new folder for this run under a work folder named after the input). Returns the
    manifest of tables written.

    ``out`` must not hold the tables yet: the bundle never replaces what is there."""
    path = out or f"{work_path(spark, 'deaths_report', source=folder)}/run-{uuid.uuid4().hex}"
    cohort = C.death_cohort(read_registrations(spark, folder), STUDY_YEARS)
    return T.write_report(spark, cohort, read_table(spark, folder, "population_estimates"),
                          read_table(spark, folder, "council_areas"),
                          CauseLookups.from_folder(spark, folder), path)
