"""Death counts, crude rates and five-year rolling rates with confidence limits.

Numerator and denominator meet in one aggregation: death cells and population cells are
stacked with ``unionByName`` and grouped once on the cell key. That is a full outer join of deaths
and population without a join: cells with population and no deaths get 0 deaths, and deaths with
no population (a null band, an unlisted area code) get a null population.

Registration rows (one per death, or pre-counted rows with ``n``) are first counted into cells by
a hash aggregation with partial aggregation before the shuffle, so an area holding a large share
of all rows costs no more than any other, and registrations never pass through the sort-based
aggregation that the area name (a text aggregate) needs: only cells and population rows do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.functions.ages import age_band, age_group
from vitalstats.functions.rates import byar_lower, byar_upper, crude_rate, period_label
from vitalstats.operators.joins import bounded_broadcast
from vitalstats.operators.windows import rolling_frame
from vitalstats.plans import PERIOD_YEARS, STUDY_YEARS

AREA_NAME = "hscp2019name"


def death_population_cells(deaths: DataFrame, population: DataFrame, keys: list[str]) -> DataFrame:
    """Deaths and population per cell ``keys``, present on either side.

    ``deaths`` has the keys and optionally ``n`` (registrations a row stands for, default 1).
    ``population`` has the keys, ``pop`` and optionally ``hscp2019name``. ``deaths`` is never
    null; ``pop`` is null when the cell has no population or any of its cells is null.
    """
    n = F.col("n").cast("bigint") if "n" in deaths.columns else F.lit(1).cast("bigint")
    with_name = AREA_NAME in population.columns
    counted = deaths.groupBy(*keys).agg(F.sum(n).alias("_n"))
    d = counted.select(*keys, "_n", F.lit(None).cast("bigint").alias("pop"),
                       F.lit(0).alias("_pop_rows"),
                       *([F.lit(None).cast("string").alias(AREA_NAME)] if with_name else []))
    p = population.select(*keys, F.lit(0).cast("bigint").alias("_n"),
                          F.col("pop").cast("bigint").alias("pop"), F.lit(1).alias("_pop_rows"),
                          *([F.col(AREA_NAME)] if with_name else []))
    pop_rows = F.sum("_pop_rows")
    aggs = [F.sum("_n").alias("deaths")]
    if with_name:
        aggs.append(F.max(AREA_NAME).alias(AREA_NAME))
    aggs.append(F.when((pop_rows > 0) & (F.count("pop") == pop_rows), F.sum("pop")).alias("pop"))
    return d.unionByName(p).groupBy(*keys).agg(*aggs)


def linked_population(estimates: DataFrame, areas: DataFrame,
                      years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Population cells of ``years`` with the area code linked from the area name (exact text).

    The area link is a 32-row lookup, broadcast after a size check.
    """
    link = areas.select("council_area", AREA_NAME)
    return (estimates.where(F.col("year").between(*years))
            .join(bounded_broadcast(link), AREA_NAME, "inner"))


def _annual(cohort: DataFrame, estimates: DataFrame, areas: DataFrame,
            label: Callable[[Column], Column], label_name: str,
            years: tuple[int, int]) -> DataFrame:
    deaths = cohort.select("council_area", "year", label(F.col("age")).alias(label_name),
                           *(["n"] if "n" in cohort.columns else []))
    pop = (linked_population(estimates, areas, years)
           .select("council_area", "year", label(F.col("age")).alias(label_name), AREA_NAME, "pop"))
    cells = death_population_cells(deaths, pop, ["council_area", "year", label_name])
    return cells.select("council_area", "year", label_name, "deaths", AREA_NAME, "pop",
                        crude_rate("deaths", "pop").alias("deaths_rate"))


def annual_rates_by_band(cohort: DataFrame, estimates: DataFrame, areas: DataFrame,
                         years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Deaths, population and crude rate per area, year and ten-year band, zero-death cells
    included."""
    return _annual(cohort, estimates, areas, age_band, "age_band", years)


def annual_rates_by_group(cohort: DataFrame, estimates: DataFrame, areas: DataFrame,
                          years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """As :func:`annual_rates_by_band`, per five-year age group with infants apart."""
    return _annual(cohort, estimates, areas, age_group, "age_group", years)


def _with_limits(df: DataFrame, m: str, p: str, rate: str) -> DataFrame:
    return df.withColumns({rate: crude_rate(m, p), "lowci": byar_lower(m, p),
                           "upci": byar_upper(m, p)})


def rolling_rates(annual: DataFrame, label_name: str = "age_band", k: int = 5,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Table A: ``k``-row rolling means of deaths and population, their rate and 95% limits.

    Frames run in year order within each area and label (or ``partition_by``); only full frames
    are kept. The limits use the mean count, as published.
    """
    parts = partition_by or ["council_area", label_name]
    rolled = rolling_frame(annual, parts, "year", k,
                           means={"deaths_5y": "deaths", "pop_5y": "pop"}, strict=("pop",))
    return _with_limits(rolled, "deaths_5y", "pop_5y", "deaths_5y_rate")


def rolling_rates_pooled(annual: DataFrame, k: int = 5) -> DataFrame:
    """Rolling rates whose limits use frame totals of deaths and person-years, not means."""
    rolled = rolling_frame(annual, ["council_area", "age_band"], "year", k,
                           totals={"deaths_5y_total": "deaths", "pop_5y_total": "pop"},
                           strict=("pop",))
    return (_with_limits(rolled, "deaths_5y_total", "pop_5y_total", "deaths_5y_rate")
            .select("council_area", "year", "age_band",
                    F.col("deaths_5y_total").cast("bigint").alias("deaths_5y_total"),
                    F.col("pop_5y_total").cast("bigint").alias("pop_5y_total"),
                    "deaths_5y_rate", "lowci", "upci"))


def rolling_rates_by_sex(cohort: DataFrame, estimates: DataFrame, areas: DataFrame,
                         years: tuple[int, int] = STUDY_YEARS, k: int = 5) -> DataFrame:
    """Rolling rates and limits per area, sex (as given) and ten-year band."""
    keys = ["council_area", "year", "sex", "age_band"]
    deaths = cohort.select("council_area", "year", "sex", age_band(F.col("age")).alias("age_band"))
    pop = (linked_population(estimates, areas, years)
           .select("council_area", "year", "sex", age_band(F.col("age")).alias("age_band"), "pop"))
    cells = death_population_cells(deaths, pop, keys)
    rolled = rolling_rates(cells, partition_by=["council_area", "sex", "age_band"], k=k)
    return rolled.select(*keys, "deaths", "pop", "deaths_5y", "pop_5y", "deaths_5y_rate",
                         "lowci", "upci")


def registry_rolling_rates(cohort: DataFrame, estimates: DataFrame,
                           years: tuple[int, int] = STUDY_YEARS, k: int = 5) -> DataFrame:
    """Rolling rates per band for the whole registry: every area code's deaths over every area
    name's population."""
    deaths = cohort.select("year", age_band(F.col("age")).alias("age_band"))
    pop = (estimates.where(F.col("year").between(*years))
           .select("year", age_band(F.col("age")).alias("age_band"), "pop"))
    cells = death_population_cells(deaths, pop, ["year", "age_band"])
    rolled = rolling_rates(cells, partition_by=["age_band"], k=k)
    return rolled.select("year", "age_band", "deaths", "pop", "deaths_5y", "pop_5y",
                         "deaths_5y_rate", "lowci", "upci")


def all_ages_rates(cohort: DataFrame, estimates: DataFrame, areas: DataFrame,
                   years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """All-ages deaths, population and crude rate per area and year (null ages count)."""
    deaths = cohort.select("council_area", "year")
    pop = linked_population(estimates, areas, years).select("council_area", "year", AREA_NAME, "pop")
    cells = death_population_cells(deaths, pop, ["council_area", "year"])
    return cells.select("council_area", "year", AREA_NAME, "deaths", "pop",
                        crude_rate("deaths", "pop").alias("deaths_rate"))


def area_rate_comparison(area_rates: DataFrame, estimates: DataFrame,
                         years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Each area's all-ages rate beside the registry rate of the same year, and their ratio.

    The registry's deaths are the sum of its areas' deaths (a row per area and year), so the
    registrations are not counted again. Its population covers every area name and is null if any cell is.
    """
    people = (estimates.where(F.col("year").between(*years)).groupBy("year")
              .agg(F.when(F.count("pop") == F.count(F.lit(1)), F.sum("pop")).alias("_registry_pop")))
    deaths = F.sum("deaths").over(Window.partitionBy("year"))
    return (area_rates.withColumn("_registry_deaths", deaths).join(people, "year", "left")
            .select("council_area", "year", F.col("deaths_rate").alias("area_rate"),
                    crude_rate("_registry_deaths", "_registry_pop").alias("registry_rate"))
            .withColumn("rate_ratio", F.try_divide(F.col("area_rate"), F.col("registry_rate"))))


def period_rates_by_band(annual: DataFrame, period: tuple[int, int] = PERIOD_YEARS) -> DataFrame:
    """Period deaths, person-years, crude rate and limits per area and band.

    Person-years are null unless every year of the period has a non-null population.
    """
    n_years = period[1] - period[0] + 1
    agg = (annual.where(F.col("year").between(*period))
           .groupBy("council_area", "age_band")
           .agg(F.max(AREA_NAME).alias(AREA_NAME), F.sum("deaths").alias("deaths"),
                F.when(F.count("pop") == n_years, F.sum("pop")).alias("pop")))
    out = _with_limits(agg, "deaths", "pop", "deaths_rate")
    return out.select("council_area", AREA_NAME, period_label(*period).alias("period"),
                      "age_band", "deaths", "pop", "deaths_rate", "lowci", "upci")


def rate_trend_series(rolling: DataFrame) -> DataFrame:
    """The chart series: rolling rate and limits per area and band, labelled by period."""
    return rolling.select("council_area", period_label(F.col("year") - 4, F.col("year")).alias("period"),
                          "age_band", "deaths_5y_rate", "lowci", "upci")


def missing_population_cells(annual: DataFrame) -> DataFrame:
    """Cells with deaths but no usable population, with why the rate is missing."""
    reason = (F.when(F.col("age_band").isNull(), F.lit("no_band"))
              .when(F.col(AREA_NAME).isNull(), F.lit("unknown_area"))
              .when(F.col("pop").isNull(), F.lit("null_pop"))
              .otherwise(F.lit("zero_pop")))
    return (annual.where((F.col("deaths") > 0) & (F.col("pop").isNull() | (F.col("pop") == 0)))
            .select("council_area", "year", "age_band", "deaths", "pop", reason.alias("reason")))
