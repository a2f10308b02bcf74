"""Workbook jobs over the table ``workbooks``: one row per delivered ``.xlsx`` file, in base64."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.plans.published import ALL_AGES
from vitalstats.sources.tables import read_table
from vitalstats.sources.workbooks import read_sheet_rows, read_workbooks, read_yearly_sheets, typed

#: Paths of the workbooks with lookups, and of the yearly editions of published counts.
REFERENCE_TABLES = r"reference-tables-[0-9]{4}\.xlsx"
TIME_SERIES = r"deaths-time-series-([0-9]{4})\.xlsx"


def _files(spark: SparkSession, folder: str, paths: str) -> DataFrame:
    return (read_table(spark, folder, "workbooks").where(F.col("path").rlike(rf"\A{paths}\z"))
            .select("path", F.unbase64("content").alias("content")))


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The code hierarchy (sheet ``6.04``, header in row 3) of every edition of the reference tables."""
    return read_workbooks(_files(spark, folder, REFERENCE_TABLES), sheet="6.04", cell_range="A3:C",
                          keep=("path",))


def _published(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every year sheet of every edition, a row for each area and age group with a value.

    Row 4 is the header: it names the age groups from the third column on. The first column holds the
    area, and the second the count of all ages.
    """
    rows = read_sheet_rows(_files(spark, folder, TIME_SERIES), "re:[0-9]{4}", "A4:V")
    rows = rows.select("path", F.col("sheet").cast("int").alias("year"), "row", "cells")
    sheet = ["path", "year"]
    header = rows.where("row = 4").select(*sheet, F.posexplode("cells").alias("k", "age_group"))
    header = header.where("k > 0").withColumn("age_group", F.when(F.col("k") == 1, ALL_AGES).otherwise(F.col("age_group")))
    values = rows.where("row > 4").select(*sheet, F.col("cells")[0].alias("area"), F.posexplode("cells").alias("k", "value"))
    return (typed(values.join(header, [*sheet, "k"]), {"value": "bigint"})
            .select("path", "year", "area", "age_group", F.col("value").alias("deaths")).where("deaths is not null"))


def yearly_sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Published counts of every year sheet of every edition, tagged with the sheet's year."""
    names = [f"count_{i}" for i in range(1, 22)]
    sheets = read_yearly_sheets(_files(spark, folder, TIME_SERIES), "A5:V", ["area", *names],
                                year_pattern="[0-9]{4}", keep=("path",))
    return typed(sheets, {name: "bigint" for name in names})


def published_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each published count changed over the yearly editions.

    One row per area, year and age group with a value in any edition: in how many ``editions``, the
    first and last value, the ``revision`` between them, and how often the value changed.
    """
    areas = read_table(spark, folder, "council_areas").select(F.col("hscp2019name").alias("area")).distinct()
    edition = F.regexp_extract("path", TIME_SERIES, 1).cast("int")
    values = _published(spark, folder).join(areas, "area", "left_semi").withColumn("edition", edition)
    cell = ["area", "year", "age_group"]
    before = F.lag("deaths").over(Window.partitionBy(*cell).orderBy("edition"))
    return (values.withColumn("changed", (F.col("deaths") != before).cast("bigint")).groupBy(*cell)
            .agg(F.count("*").alias("editions"), F.min_by("deaths", "edition").alias("first_deaths"),
                 F.max_by("deaths", "edition").alias("last_deaths"),
                 F.coalesce(F.sum("changed"), F.lit(0)).alias("changes"))
            .select(*cell, "editions", "first_deaths", "last_deaths",
                    (F.col("last_deaths") - F.col("first_deaths")).alias("revision"), "changes"))
