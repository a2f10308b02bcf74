"""The analysis-ready registry: one current row per person, with codes repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.operators.joins import bounded_broadcast
from vitalstats.plans.registrations import CAUSE_CODE_PATTERN, current_versions

REGISTRY_COLUMNS = ("upi_number", "year_of_registration", "date_of_registration", "age",
                    "underlying_cause_of_death", "postcode", "council_area", "sex")
OLDEST_AGE = 120

_SPACE = r"(?U)\s+"
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bare_code(value: str, ignored: str = _SPACE) -> Column:
    """A code without ``ignored`` characters, its letters a-z raised."""
    return F.translate(F.regexp_replace(value, ignored, ""), _LOWER, _UPPER)


def repaired_cause(cause: str) -> Column:
    """The cause code without spacing and dots, in capitals; null if that is no code."""
    code = bare_code(cause, r"(?U)[\s.]+")
    return F.when(code.rlike(CAUSE_CODE_PATTERN), code)


def repaired_postcode(postcode: str) -> Column:
    """The postcode in capitals, with one space before its last three characters."""
    return F.regexp_replace(bare_code(postcode), r"(?s)\A(.+)(.{3})\z", "$1 $2")


def with_known_area(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Replace ``council_area`` by the listed code it stands for, else by the one listed for the
    row's ``council_area_2019``, else by null."""
    bare = F.regexp_replace("council_area", _SPACE, "")
    known = areas.select(F.col("council_area").alias("_known")).distinct()
    by_2019 = (areas.where(F.col("council_area_2019").isNotNull()).groupBy(F.col("council_area_2019").alias("_2019"))
               .agg(F.min("council_area").alias("_listed")))
    return (rows.withColumn("_area", F.when(bare.rlike(r"\A[0-9]\z"), F.concat(F.lit("0"), bare)).otherwise(bare))
            .join(bounded_broadcast(known), F.col("_area") == F.col("_known"), "left")
            .join(bounded_broadcast(by_2019), F.col("council_area_2019") == F.col("_2019"), "left")
            .withColumn("council_area", F.coalesce("_known", "_listed"))
            .drop("_area", "_known", "_2019", "_listed", "council_area_2019"))


def clean_registry(registrations: DataFrame, areas: DataFrame,
                   columns: tuple[str, ...] = REGISTRY_COLUMNS) -> DataFrame:
    """``columns`` of one row per person, the most recently loaded one, with repaired codes.

    An age outside 0 to 120 is null. Only the columns needed are read and shuffled.
    """
    needed = dict.fromkeys(("upi_number", "loaded_at", *columns))
    if "council_area" in columns:
        needed["council_area_2019"] = None
    rows = current_versions(registrations.select(*needed))
    if "council_area" in columns:
        rows = with_known_area(rows, areas)
    repairs = {"underlying_cause_of_death": repaired_cause("underlying_cause_of_death"),
               "postcode": repaired_postcode("postcode"),
               "age": F.when(F.col("age").between(0, OLDEST_AGE), F.col("age"))}
    return rows.withColumns({c: x for c, x in repairs.items() if c in columns}).select(*columns)


def with_usable(registry: DataFrame) -> DataFrame:
    """Add ``usable``: whether cause, area and age are all present."""
    needed = ("underlying_cause_of_death", "council_area", "age")
    return registry.withColumn("usable", F.col(needed[0]).isNotNull() & F.col(needed[1]).isNotNull() & F.col(needed[2]).isNotNull())


def excess_deaths(registry: DataFrame, areas: DataFrame, base: tuple[int, int] = (2015, 2019),
                  years: tuple[int, int] = (2020, 2023)) -> DataFrame:
    """Deaths per area and month of ``years`` against the same month's mean over ``base``.

    ``registry`` has ``council_area``, ``date_of_registration`` and ``underlying_cause_of_death``.
    Months without deaths count as 0. ``covid_deaths`` have a cause of the special-purpose letter U.
    """
    date, month = F.col("date_of_registration"), F.trunc("date_of_registration", "month")
    first, last = F.make_date(F.lit(base[0]), F.lit(1), F.lit(1)), F.make_date(F.lit(years[1]), F.lit(12), F.lit(31))
    covid = F.coalesce(F.col("underlying_cause_of_death").startswith("U"), F.lit(False))
    counts = (registry.where(F.col("council_area").isNotNull() & date.between(first, last))
              .groupBy("council_area", month.alias("month"))
              .agg(F.count(F.lit(1)).alias("deaths"), F.count_if(covid).alias("covid_deaths")))
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    none = F.lit(0).cast("bigint")
    # A row per area and month without deaths, so that every month is there.
    every = areas.select("council_area").distinct().select("council_area", months, none.alias("deaths"), none.alias("covid_deaths"))
    monthly = (counts.unionByName(every).groupBy("council_area", "month")
               .agg(F.sum("deaths").alias("deaths"), F.sum("covid_deaths").alias("covid_deaths")))
    earlier = F.when(F.year("month") <= base[1], F.col("deaths"))
    same_month = (monthly.groupBy("council_area", F.month("month").alias("_m"))
                  .agg((F.sum(earlier) / F.lit(float(base[1] - base[0] + 1))).alias("expected"), F.max(earlier).alias("_most")))
    return (monthly.where(F.year("month") >= years[0]).withColumn("_m", F.month("month"))
            .join(same_month, ["council_area", "_m"])
            .withColumn("excess", F.col("deaths") - F.col("expected"))
            .select("council_area", "month", "deaths", "expected", "excess",
                    F.try_divide("excess", "expected").alias("excess_share"),
                    (F.col("deaths") > F.col("_most")).alias("above_range"), "covid_deaths"))
