"""The registry over time: which version of a person held when, and how months fill up with late loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.functions.codes import chapter_of_code, code_prefix
from vitalstats.plans import EXTRACT_FROM_YEAR
from vitalstats.plans.registry import repaired_cause, with_known_area

#: 1 April, when the figures of the year before are reported.
REPORT_DATES = tuple(date(year, 4, 1) for year in range(2015, 2025))
#: First month that is predicted, and the month of the prediction.
FIRST_MONTH, REPORT_MONTH = date(2014, 1, 1), date(2023, 12, 1)


def version_history(registrations: DataFrame) -> DataFrame:
    """Every version of every person with the times ``valid_from`` and ``valid_to`` between which it holds.

    A version holds from its load until the person's next one is loaded; the last has no end. Rows of
    a person and load time are copies, of which the last in order stays: only it is followed by a later load.
    """
    following = F.lead("loaded_at").over(Window.partitionBy("upi_number").orderBy("loaded_at"))
    return (registrations.withColumn("valid_to", following)
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("loaded_at")))
            .withColumnRenamed("loaded_at", "valid_from"))


def registry_as_of(history: DataFrame, areas: DataFrame, dates: tuple[date, ...] = REPORT_DATES,
                   from_year: int = EXTRACT_FROM_YEAR) -> DataFrame:
    """Deaths per area, year and ICD chapter as the registry stood at the start of each of ``dates``.

    Counts the years from ``from_year`` to the one before the date. A version is counted at each date
    that it holds, so a person counts once at most, and loads from that date on change nothing.
    """
    year = F.col("year_of_registration")
    holds = F.filter(F.array(*map(F.lit, dates)), lambda d: (F.col("valid_from") < d) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d)) & (F.year(d) > year))
    rows = (history.where(year >= from_year)
            .select("council_area", "council_area_2019", year.alias("year"), "underlying_cause_of_death", F.explode(holds).alias("report_date")))
    chapter = chapter_of_code(code_prefix(repaired_cause("underlying_cause_of_death"))).alias("icd_chapter")
    return (with_known_area(rows, areas).groupBy("report_date", "council_area", "year", chapter)
            .agg(F.count(F.lit(1)).alias("deaths")))


def expected_final_counts(registrations: DataFrame, areas: DataFrame, first: date = FIRST_MONTH,
                          last: date = REPORT_MONTH) -> DataFrame:
    """Deaths per listed area and month as reported by the end of month ``last``, and how many to expect
    once late registrations have arrived.

    A person counts by the first row loaded. Its delay is the number of months between its date and that
    load. ``growth`` of a delay is how much all months that are old enough grew in the month after it
    (the chain-ladder method); a month is expected to grow by all that lie ahead of it.
    """
    months = (last.year - first.year) * 12 + last.month - first.month
    month_no = lambda c: F.year(c) * 12 + F.month(c)
    end = F.add_months(F.lit(last), 1)
    earliest = (registrations.where(F.col("loaded_at") < end)
                .groupBy("upi_number").agg(F.min_by(F.struct("date_of_registration", "council_area", "council_area_2019"), "loaded_at").alias("row"),
                                           F.min("loaded_at").alias("loaded_at"))
                .select("row.*", "loaded_at").where(F.col("date_of_registration").between(F.lit(first), F.date_sub(end, 1))))
    cells = (with_known_area(earliest, areas).where("council_area is not null")
             .select("council_area", (month_no(F.lit(last)) - month_no("date_of_registration")).alias("age"),
                     F.greatest(F.lit(0), month_no("loaded_at") - month_no("date_of_registration")).alias("delay"))
             .groupBy("council_area", "age", "delay").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    # A cell has its part in the growth from each delay k that its months have passed. Both tables
    # have a row for each month or less.
    k = F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)).alias("k")
    passed = cells.where("age > 0").select("delay", "n", k)
    growth = (passed.groupBy("k").agg((F.sum("n") / F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n")))).alias("growth")))
    ages = registrations.sparkSession.range(months + 1).select(F.col("id").cast("int").alias("age"))
    ahead = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    factors = (ages.join(growth, ages["age"] == growth["k"], "left")
               .select(F.col("age").alias("k"), F.coalesce("growth", F.lit(1.0)).alias("growth"))
               .select(F.col("k").alias("age"), F.product("growth").over(ahead).alias("factor")))
    reported = cells.groupBy("council_area", "age").agg(F.sum("n").alias("n"))
    every = areas.select("council_area").distinct().select("council_area", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("age"))
    return (every.join(F.broadcast(factors), "age").join(reported, ["council_area", "age"], "left")
            .select("council_area", F.add_months(F.lit(last), -F.col("age")).alias("month"), F.coalesce("n", F.lit(0)).alias("reported"),
                    (F.coalesce("n", F.lit(0)) * F.col("factor")).alias("expected")))
