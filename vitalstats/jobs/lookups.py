"""Lookup jobs: the cleaned lookup tables as the analysis reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstats.plans import lookups as L
from vitalstats.sources.tables import read_table


def code_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Three-character code headings of the code dictionary."""
    return L.code_headings(read_table(spark, folder, "icd10_codes"))


def summary_list(spark: SparkSession, folder: str) -> DataFrame:
    """Summary-list rows that carry a code range."""
    return L.summary_list(read_table(spark, folder, "summary_list"))


def summary_chapters(spark: SparkSession, folder: str) -> DataFrame:
    """Chapter rows of the summary list."""
    return L.summary_chapters(summary_list(spark, folder))


def summary_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Summary-list rows that are not chapter rows."""
    rows = summary_list(spark, folder)
    return L.summary_conditions(rows, L.summary_chapters(rows))


def code_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned code hierarchy."""
    return L.code_hierarchy(read_table(spark, folder, "icd10_hierarchy"))


def grouping_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Grouping rules that carry a pattern."""
    return L.grouping_rules(read_table(spark, folder, "grouping_rules"))


def letter_categories(spark: SparkSession, folder: str) -> DataFrame:
    """First-letter categories with proper column names."""
    return L.letter_categories(read_table(spark, folder, "first_letter_categories"))
