"""Lookup tables: code headings, summary list, code hierarchy, grouping rules, letter categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.functions.codes import code_prefix, csv_text
from vitalstats.operators.joins import lookup_join
from vitalstats.sources.tables import read_table


def code_headings(codes: DataFrame) -> DataFrame:
    """Three-character headings (``v7 = 3``) of the code dictionary: ``code1, description``.

    Text is read as from the dictionary's CSV file: trimmed, with empty or ``NA`` as null.
    """
    return (codes.where(F.col("v7") == 3)
            .select(csv_text("code1").alias("code1"), csv_text("description").alias("description")))


def summary_list(summary: DataFrame) -> DataFrame:
    """Summary-list rows that carry a code range."""
    return (summary.where(F.col("icd10_summary_list").isNotNull())
            .select("icd10_summary_list", "cause_of_death"))


def summary_chapters(summary_rows: DataFrame) -> DataFrame:
    """Chapter rows of the summary list: a full stop anywhere in the label."""
    return summary_rows.where(F.col("cause_of_death").contains("."))


def summary_conditions(summary_rows: DataFrame, chapter_rows: DataFrame) -> DataFrame:
    """Summary-list rows that are not chapter rows (anti-join on both columns, nulls equal)."""
    on = [("icd10_summary_list", "icd10_summary_list"), ("cause_of_death", "cause_of_death")]
    return lookup_join(summary_rows, chapter_rows, on, how="left_anti")


def code_hierarchy(hierarchy: DataFrame) -> DataFrame:
    """Hierarchy lookup ``icd3, icd3_description, icd_10_family, icd_10_chapter``.

    Totals and blank rows go, repeated rows are removed, and only then is the code cut from the
    heading text, so a code listed with two texts keeps both rows.
    """
    code = F.col("icd_10_3_digit_code")
    return (hierarchy.where(code.isNotNull() & (code != F.lit("Total")))
            .select("icd_10_3_digit_code", "icd_10_family", "icd_10_chapter").distinct()
            .select(code_prefix(code).alias("icd3"), code.alias("icd3_description"),
                    "icd_10_family", "icd_10_chapter"))


def grouping_rules(rules: DataFrame) -> DataFrame:
    """Rules that carry a pattern, as ``regex, description``; a repeated rule stays twice."""
    return rules.where(F.col("regex").isNotNull()).select("regex", "description")


def letter_categories(letters: DataFrame) -> DataFrame:
    """First-letter categories as ``diag_1_letter, condition_category``."""
    return letters.select("diag_1_letter",
                          F.col("condition_catergory").alias("condition_category"))


@dataclass(frozen=True)
class CauseLookups:
    """The cleaned lookups that classification reads."""

    headings: DataFrame
    hierarchy: DataFrame
    rules: DataFrame
    letters: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, letters: bool = False) -> "CauseLookups":
        return cls(
            headings=code_headings(read_table(spark, folder, "icd10_codes")),
            hierarchy=code_hierarchy(read_table(spark, folder, "icd10_hierarchy")),
            rules=grouping_rules(read_table(spark, folder, "grouping_rules")),
            letters=(letter_categories(read_table(spark, folder, "first_letter_categories"))
                     if letters else None),
        )
