"""Cause-of-death jobs: classification, yearly and period counts, and young-age causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.plans import PERIOD_YEARS, STUDY_YEARS
from vitalstats.plans import causes as K
from vitalstats.plans import cohort as C
from vitalstats.plans import population as P
from vitalstats.plans.lookups import CauseLookups
from vitalstats.sources.tables import read_registrations, read_table


def _cohort(spark: SparkSession, folder: str, area: str | None = None,
            years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    return C.death_cohort(read_registrations(spark, folder), years, area)


def _classified(spark: SparkSession, folder: str, letters: bool = False,
                years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    lookups = CauseLookups.from_folder(spark, folder, letters=letters)
    out = K.classified_counts(_cohort(spark, folder, years=years), lookups)
    return K.with_letter_category(out, lookups.letters) if letters else out


def _by_deaths_desc(df: DataFrame, groups: list[str], label: str) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(g) for g in groups], F.desc("deaths"),
                      F.asc_nulls_last(label))


def classified_deaths(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    """Every study registration with its labels and lookups."""
    return K.classified_deaths(_cohort(spark, folder, area), CauseLookups.from_folder(spark, folder))


def rule_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct codes of the study years against every grouping rule."""
    regs = read_registrations(spark, folder).where(F.col("year_of_registration").between(*STUDY_YEARS))
    codes = regs.select(F.substring("underlying_cause_of_death", 1, 3).alias("code1"))
    return K.rule_matches(codes, CauseLookups.from_folder(spark, folder).rules)


def deaths_by_chapter(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deaths per area, band and computed chapter."""
    return K.deaths_by(_classified(spark, folder), "icd_chapter")


def deaths_by_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deaths per area, band and summary label."""
    return K.deaths_by(_classified(spark, folder), "nrs_sum_list")


def deaths_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deaths per area, band and code family."""
    return K.deaths_by(_classified(spark, folder), "icd_10_family")


def deaths_by_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deaths per area, band and first-letter category, most deaths first."""
    out = K.deaths_by(_classified(spark, folder, letters=True), "condition_category")
    return _by_deaths_desc(out, ["council_area", "year"], "condition_category")


def period_by_chapter(spark: SparkSession, folder: str) -> DataFrame:
    """Period deaths per area, band and computed chapter."""
    return K.period_by(_classified(spark, folder, years=PERIOD_YEARS), "icd_chapter", PERIOD_YEARS)


def period_by_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Period deaths per area, band and summary label, most deaths first."""
    out = K.period_by(_classified(spark, folder, years=PERIOD_YEARS), "nrs_sum_list", PERIOD_YEARS)
    return _by_deaths_desc(out, ["council_area", "age_band"], "nrs_sum_list")


def period_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Period deaths per area, band and code family, most deaths first."""
    out = K.period_by(_classified(spark, folder, years=PERIOD_YEARS), "icd_10_family", PERIOD_YEARS)
    return _by_deaths_desc(out, ["council_area", "age_band"], "icd_10_family")


def period_by_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Period deaths per area, band and first-letter category."""
    return K.period_by(_classified(spark, folder, letters=True, years=PERIOD_YEARS), "condition_category", PERIOD_YEARS)


def young_causes(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    """Table D: causes at ages 0-19 over the period by code, most deaths first."""
    out = K.young_causes(_cohort(spark, folder, area), CauseLookups.from_folder(spark, folder),
                         PERIOD_YEARS)
    return out.orderBy(F.asc_nulls_last("council_area"), F.asc_nulls_last("age_band"),
                       F.desc("deaths"), F.asc_nulls_last("code1"),
                       F.asc_nulls_last("icd3_description"))


def young_causes_by_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Causes at ages 0-19 over the period by summary label, most deaths first."""
    out = K.young_causes_by_summary(_cohort(spark, folder), CauseLookups.from_folder(spark, folder),
                                    PERIOD_YEARS)
    return _by_deaths_desc(out, ["council_area", "age_band"], "nrs_sum_list")


def cause_rates_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Cause-specific period rates per area, band and summary label."""
    person_years = P.population_period(
        P.population_by_band(P.population_by_age(read_table(spark, folder, "population_estimates"))),
        PERIOD_YEARS)
    deaths = K.period_by(_classified(spark, folder, years=PERIOD_YEARS), "nrs_sum_list", PERIOD_YEARS)
    return K.cause_rates_by_band(deaths, person_years, read_table(spark, folder, "council_areas"))
