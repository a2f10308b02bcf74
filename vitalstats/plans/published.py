"""Published death counts: reshaped long, and compared with counts from the registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.ages import AGE_GROUPS, age_group
from vitalstats.operators.joins import bounded_broadcast
from vitalstats.operators.reshape import unpivot
from vitalstats.plans import STUDY_YEARS

#: Label of the all-ages column in the long form.
ALL_AGES = "all_ages"


def count_column(label: str) -> str:
    """Column of the published table holding an age group: ``'1-4'`` -> ``age_1_4``,
    ``'90+'`` -> ``age_90_plus``."""
    return "age_" + label.replace("-", "_").replace("+", "_plus")


def published_counts_long(published: DataFrame, areas: DataFrame, area: str | None = None) -> DataFrame:
    """One row per area, year and age group (``all_ages`` and the 20 groups), nulls kept.

    Only rows naming a listed area are kept, so totals and footnotes drop.
    """
    names = areas.select(F.col("hscp2019name").alias("area")).distinct()
    rows = published.join(bounded_broadcast(names), "area", "left_semi")
    if area is not None:
        rows = rows.where(F.col("area") == F.lit(area))
    columns = {ALL_AGES: ALL_AGES, **{count_column(g): g for g in AGE_GROUPS}}
    long = unpivot(rows, ["area", "year"], columns, "age_group", "deaths")
    return long.select("area", "year", "age_group", F.col("deaths").cast("bigint").alias("deaths"))


def published_counts_check(long: DataFrame, registrations: DataFrame, areas: DataFrame,
                           years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Published counts beside counts computed from the registrations, per area, year and group.

    Computed counts take registrations of ``years`` whose area code is the listed code of the
    area name; ``all_ages`` counts every such row, null ages included.
    """
    link = areas.select("council_area", F.col("hscp2019name").alias("area"))
    rows = (registrations.where(F.col("year_of_registration").between(*years))
            .join(bounded_broadcast(link), "council_area", "inner")
            .select("area", F.col("year_of_registration").alias("year"),
                    age_group(F.col("age")).alias("age_group")))
    # One scan of the registrations: each counted cell, not each registration, is then added both to
    # its age group and to all ages.
    cells = rows.groupBy("area", "year", "age_group").count()
    computed = (cells.withColumn("age_group", F.explode(F.array("age_group", F.lit(ALL_AGES))))
                .groupBy("area", "year", "age_group").agg(F.sum("count").alias("count")))
    out = (long.where(F.col("year").between(*years))
           .join(computed, ["area", "year", "age_group"], "left"))
    got = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select("area", "year", "age_group", F.col("deaths").alias("published"),
                      got.alias("computed"), (got - F.col("deaths")).alias("difference"))
