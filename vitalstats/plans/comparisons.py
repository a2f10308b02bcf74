"""Measures that compare areas of different age structure: standardised rates, life tables and
mortality ratios. All of them work on counts per area, age group and sex, never on registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.functions.ages import AGE_GROUPS, age_group
from vitalstats.functions.codes import CHAPTERS, chapter_of_code, code_prefix
from vitalstats.functions.rates import count_lower, count_upper
from vitalstats.operators.joins import bounded_broadcast
from vitalstats.plans import PERIOD_YEARS
from vitalstats.plans.rates import death_population_cells, linked_population

#: People of each age group, youngest first, in a standard population of 100,000
#: (European Standard Population 2013, with 90 and over as one group).
STANDARD_POPULATION = (1000, 4000, 5500, 5500, 5500, 6000, 6000, 6500, 7000, 7000,
                       7000, 7000, 6500, 6000, 5500, 5000, 4000, 2500, 1500, 1000)
SEXES = ("1", "2")
#: Survivors at birth in a life table.
BIRTHS = 100_000.0


def standardised_rates(annual: DataFrame, areas: DataFrame) -> DataFrame:
    """Directly age-standardised death rate per 100,000 with 95% limits, per listed area and year.

    ``annual`` has deaths and population per area, year and five-year group. The rate is null
    unless every group has people; the limits are also null without deaths (Dobson et al., 1991).
    """
    weight = F.element_at(F.create_map(*(F.lit(x) for g, w in zip(AGE_GROUPS, STANDARD_POPULATION) for x in (g, float(w)))), F.col("age_group"))
    listed = areas.select("council_area").distinct()
    share = F.try_divide(weight, F.col("pop").cast("double"))
    whole = F.count_if(F.col("pop") > 0) == len(AGE_GROUPS)
    sums = (annual.where(F.col("age_group").isNotNull()).join(bounded_broadcast(listed), "council_area", "left_semi")
            .groupBy("council_area", "year")
            .agg(F.sum("deaths").alias("deaths"), F.when(whole, F.sum(share * F.col("deaths"))).alias("std_rate"),
                 F.sum(share * share * F.col("deaths")).alias("_variance")))
    scale = F.sqrt(F.try_divide(F.col("_variance"), F.col("deaths").cast("double")))
    return sums.select("council_area", "year", "deaths", "std_rate",
                       (F.col("std_rate") + scale * (count_lower("deaths") - F.col("deaths"))).alias("lowci"),
                       (F.col("std_rate") + scale * (count_upper("deaths") - F.col("deaths"))).alias("upci"))


def life_tables(cohort: DataFrame, estimates: DataFrame, areas: DataFrame,
                period: tuple[int, int] = PERIOD_YEARS) -> DataFrame:
    """Abridged life tables per listed area and sex, by five-year group with infants apart.

    Death rates ``mx`` of the period give the chance ``qx`` of dying within a group, the survivors
    ``lx`` at its start of 100,000 births, and the life expectancy ``ex`` there. A table with a group
    that has no known population, or without deaths at the oldest ages, has none of the last three.
    """
    keys = ["council_area", "sex", "age_group"]
    group = age_group(F.col("age")).alias("age_group")
    cells = death_population_cells(cohort.where(F.col("year").between(*period)).select("council_area", "sex", group),
                                   linked_population(estimates, areas, period).select("council_area", "sex", group, "pop"), keys)
    every = (areas.select("council_area").distinct().withColumn("sex", F.explode(F.array(*map(F.lit, SEXES))))
             .withColumn("age_group", F.explode(F.array(*map(F.lit, AGE_GROUPS)))))
    return with_life_expectancy(every.join(cells, keys, "left").withColumn("deaths", F.coalesce("deaths", F.lit(0).cast("bigint")))
                                .select(*keys, "deaths", "pop"))


def with_life_expectancy(cells: DataFrame) -> DataFrame:
    """Add ``mx``, ``qx``, ``lx`` and ``ex`` to the ``deaths`` and ``pop`` of every age group of a life table
    per ``council_area`` and ``sex``."""
    widths = [1, 4, *[5] * (len(AGE_GROUPS) - 2)]
    place = F.array_position(F.array(*map(F.lit, AGE_GROUPS)), F.col("age_group")).cast("int") - 1
    table = Window.partitionBy("council_area", "sex")
    by_age, oldest = table.orderBy("_k"), F.col("_k") == len(AGE_GROUPS) - 1
    m, n, a = F.col("mx"), F.col("_n"), F.col("_a")
    q = F.when(oldest, F.lit(1.0)).otherwise(F.least(F.lit(1.0), n * m / (1 + n * (1 - a) * m)))
    following = F.lead("lx").over(by_age)
    lived = F.when(oldest, F.try_divide(F.col("lx"), m)).otherwise(n * following + n * a * (F.col("lx") - following))
    return (cells.withColumn("_k", place).withColumn("_n", F.array(*map(F.lit, map(float, widths)))[F.col("_k")])
            .withColumn("_a", F.when(F.col("_k") > 0, 0.5).otherwise(0.1))
            .withColumn("mx", F.try_divide(F.col("deaths").cast("double"), F.col("pop").cast("double")))
            .withColumn("_whole", F.count_if(m.isNotNull() & (~oldest | (m > 0))).over(table) == len(AGE_GROUPS))
            .withColumn("qx", F.when(F.col("_whole"), q))
            .withColumn("lx", F.when(F.col("_whole"), BIRTHS * F.coalesce(
                F.product(1 - F.col("qx")).over(by_age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))))
            .withColumn("_lived", lived)
            .withColumn("ex", F.try_divide(F.sum("_lived").over(by_age.rowsBetween(0, Window.unboundedFollowing)), F.col("lx")))
            .select(*cells.columns, "mx", "qx", "lx", "ex"))


def life_expectancy_gaps(cohort: DataFrame, estimates: DataFrame, areas: DataFrame,
                         period: tuple[int, int] = PERIOD_YEARS) -> DataFrame:
    """Years by which each age group and ICD chapter lengthens or shortens life in an area and sex,
    compared with all areas together.

    The gap in life expectancy is split by age (Arriaga, 1984, with the survivors of all areas), and that of
    an age group by the chapters' parts in the difference of its death rates. A null chapter stands for
    causes without one. Areas and sexes without a whole life table are left out.
    """
    stratum, everywhere = ["sex", "age_group"], F.lit("")
    own = life_tables(cohort, estimates, areas, period).checkpoint()
    known = own.where(F.col("pop").isNotNull())
    whole = with_life_expectancy(known.groupBy(*stratum).agg(F.sum("deaths").alias("deaths"), F.sum("pop").alias("pop"))
                                 .select(everywhere.alias("council_area"), *stratum, "deaths", "pop"))
    whole = whole.select(*stratum, F.col("pop").alias("all_pop"), F.col("mx").alias("all_mx"), F.col("lx").alias("all_lx"), F.col("ex").alias("all_ex"))
    table = Window.partitionBy("council_area", "sex")
    place = F.array_position(F.array(*map(F.lit, AGE_GROUPS)), F.col("age_group"))
    difference = F.col("all_lx") / BIRTHS * (F.col("ex") - F.col("all_ex"))
    gaps = (own.join(whole, stratum).withColumn("_d", difference)
            .withColumn("gap", F.col("_d") - F.coalesce(F.lead("_d").over(table.orderBy(place)), F.lit(0.0)))
            .withColumn("_known", F.count("_d").over(table)).where(F.col("_known") == len(AGE_GROUPS)))
    chapter = chapter_of_code(code_prefix("underlying_cause_of_death"))
    # A label for causes without a chapter lets them join; it is taken off at the end.
    deaths = (cohort.where(F.col("year").between(*period))
              .groupBy("council_area", "sex", age_group(F.col("age")).alias("age_group"), F.coalesce(chapter, F.lit("")).alias("icd_chapter"))
              .agg(F.count(F.lit(1)).alias("n")).join(own.select("council_area", *stratum, "pop"), ["council_area", *stratum]).checkpoint())
    # A chapter's deaths count towards the rate of all areas where the people they are among are known.
    all_rates = deaths.where("pop is not null").groupBy(*stratum, "icd_chapter").agg(F.sum("n").alias("all_n"))
    chapters = [r.icd_chapter for r in deaths.select("icd_chapter").distinct().collect()]  # a few labels
    rows = (gaps.withColumn("icd_chapter", F.explode(F.array(*map(F.lit, chapters)).cast("array<string>"))).join(deaths.drop("pop"), ["council_area", *stratum, "icd_chapter"], "left")
            .join(all_rates, [*stratum, "icd_chapter"], "left"))
    rate = lambda n, pop: F.coalesce(n, F.lit(0)) / F.col(pop)
    part = (rate("n", "pop") - rate("all_n", "all_pop")) / (F.col("mx") - F.col("all_mx"))
    return rows.select("council_area", *stratum, F.nullif("icd_chapter", F.lit("")).alias("icd_chapter"),
                       F.when(F.col("mx") == F.col("all_mx"), 0.0).otherwise(F.col("gap") * part).alias("years"))


def cause_mortality_ratios(registry: DataFrame, estimates: DataFrame, areas: DataFrame,
                           period: tuple[int, int] = PERIOD_YEARS) -> DataFrame:
    """Observed deaths per listed area and ICD chapter against those that the rates of all areas
    by sex and age group predict for its people, with 95% limits of the ratio.

    ``registry`` has ``year_of_registration``, ``council_area``, ``sex``, ``age`` and
    ``underlying_cause_of_death``. Cells without a known population count on neither side. ``outlier`` is
    ``high`` or ``low`` if the limits leave out 1.
    """
    stratum = ["sex", "age_group"]
    group = age_group(F.col("age")).alias("age_group")
    people = (linked_population(estimates, areas, period).where(F.col("sex").isin(*SEXES))
              .groupBy("council_area", "sex", group)
              .agg(F.when(F.count("pop") == F.count(F.lit(1)), F.sum("pop")).alias("pop")).where("pop > 0 and age_group is not null"))
    chapter = chapter_of_code(code_prefix("underlying_cause_of_death")).alias("icd_chapter")
    deaths = (registry.where(F.col("year_of_registration").between(*period))
              .groupBy("council_area", "sex", group, chapter).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("icd_chapter").isNotNull()).join(people, ["council_area", *stratum], "left_semi"))
    rates = (deaths.groupBy(*stratum, "icd_chapter").agg(F.sum("n").alias("n"))
             .join(people.groupBy(*stratum).agg(F.sum("pop").alias("_all")), stratum)
             .select(*stratum, "icd_chapter", (F.col("n") / F.col("_all")).alias("_rate")))
    none, nobody = F.lit(0).cast("bigint"), F.lit(0.0)
    expected = people.join(rates, stratum).select("council_area", "icd_chapter", none.alias("o"), (F.col("pop") * F.col("_rate")).alias("e"))
    observed = deaths.select("council_area", "icd_chapter", F.col("n").alias("o"), nobody.alias("e"))
    labels = F.explode(F.array(*(F.lit(label) for _, _, label in CHAPTERS))).alias("icd_chapter")
    every = (areas.select("council_area").distinct().select("council_area", labels, none.alias("o"), nobody.alias("e"))
             .join(rates.select("icd_chapter").distinct(), "icd_chapter", "left_semi"))
    found = (observed.unionByName(expected).unionByName(every).groupBy("council_area", "icd_chapter")
             .agg(F.sum("o").alias("observed"), F.sum("e").alias("expected")))
    return (found.withColumn("ratio", F.try_divide(F.col("observed").cast("double"), F.col("expected")))
            .withColumn("lowci", F.try_divide(count_lower("observed"), F.col("expected")))
            .withColumn("upci", F.try_divide(count_upper("observed"), F.col("expected")))
            .withColumn("outlier", F.when(F.col("lowci") > 1, "high").when(F.col("upci") < 1, "low"))
            .select("council_area", "icd_chapter", "observed", "expected", "ratio", "lowci", "upci", "outlier"))
