"""Death rates of small areas, drawn towards the rate of all areas as far as chance explains their spread."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.ages import UNDER_25_GROUPS
from vitalstats.functions.rates import crude_rate
from vitalstats.operators.joins import bounded_broadcast
from vitalstats.plans import PERIOD_YEARS

#: Range in which the prior's shape is searched, as natural logarithms, and the steps of the first look.
_SHAPES, _STEPS = (-10.0, 25.0), 70


def _mean(shape: float, deaths: list[int], people: list[int]) -> float:
    """The likeliest mean rate for a shape, as a fixed point: areas weigh less the more they vary."""
    mean = sum(deaths) / sum(people)
    for _ in range(500):
        weights = [1 / (shape + mean * p) for p in people]
        new = sum(w * d for w, d in zip(weights, deaths)) / sum(w * p for w, p in zip(weights, people))
        if abs(new - mean) <= 1e-13 * mean:
            break
        mean = new
    return mean


def _rising(shape: float, n: int) -> float:
    """The logarithm of ``shape (shape + 1) ... (shape + n - 1) / shape^n``, without large terms that cancel."""
    if n < 500:
        return math.fsum(math.log1p(i / shape) for i in range(n))
    if shape < 1e4:
        return math.lgamma(shape + n) - math.lgamma(shape) - n * math.log(shape)
    return (shape + n - 0.5) * math.log1p(n / shape) - n + (1 / (shape + n) - 1 / shape) / 12


def _gain(shape: float, deaths: list[int], people: list[int]) -> float:
    """Log-likelihood of the counts at the best mean for a shape, above that of one rate for all areas."""
    mean, common = _mean(shape, deaths, people), sum(deaths) / sum(people)
    out = 0.0
    for d, p in zip(deaths, people):
        out += _rising(shape, d) - (shape + d) * math.log1p(mean * p / shape) + d * math.log(mean / common) + common * p
    return out


def gamma_prior(deaths: list[int], people: list[int]) -> tuple[float, float] | None:
    """Shape and rate of the gamma distribution of areas' rates that makes their ``deaths`` likeliest.

    None if nobody died, or if the areas differ by no more than chance: the likelihood then grows with
    the shape without end.
    """
    if not sum(deaths):
        return None
    low, high = _SHAPES
    step = (high - low) / _STEPS
    gain = lambda x: _gain(math.exp(x), deaths, people)
    top = max((low + k * step for k in range(_STEPS + 1)), key=gain)
    a, b = top - step, top + step
    golden = (math.sqrt(5) - 1) / 2
    for _ in range(60):
        c, d = b - golden * (b - a), a + golden * (b - a)
        a, b = (a, d) if gain(c) >= gain(d) else (c, b)
    shape = math.exp((a + b) / 2)
    if gain((a + b) / 2) <= 1e-9:
        return None
    return shape, shape / _mean(shape, deaths, people)


def smoothed_young_rates(annual: DataFrame, areas: DataFrame, period: tuple[int, int] = PERIOD_YEARS) -> DataFrame:
    """Death rate per 100,000 of each listed area and under-25 age group over ``period``, plain and smoothed.

    ``annual`` has deaths and population per area, year and five-year group. An area is left out of a group
    without a known population in each year. An area's deaths are taken as Poisson, and the rates of all
    areas of a group as gamma distributed; ``smoothed_rate`` is the mean of the area's rate given its deaths.
    """
    listed = areas.select("council_area").distinct()
    rows = (annual.where(F.col("year").between(*period) & F.col("age_group").isin(UNDER_25_GROUPS))
            .join(bounded_broadcast(listed), "council_area", "left_semi").groupBy("council_area", "age_group")
            .agg(F.sum("deaths").alias("deaths"), F.sum("pop").alias("pop"), F.count("pop").alias("_years"))
            .where((F.col("_years") == period[1] - period[0] + 1) & (F.col("pop") > 0)).drop("_years"))

    def smooth(group: pd.DataFrame) -> pd.DataFrame:
        # A row for each area.
        deaths, people = group["deaths"].tolist(), group["pop"].tolist()
        prior = gamma_prior(deaths, people)
        shape, rate = prior or (0.0, 0.0)
        rates = [(shape + d) / (rate + p) if prior else sum(deaths) / sum(people) for d, p in zip(deaths, people)]
        return group.assign(smoothed_rate=[100_000 * r for r in rates])

    found = rows.groupBy("age_group").applyInPandas(smooth, "council_area string, age_group string, deaths bigint, pop bigint, smoothed_rate double")
    return found.select("council_area", "age_group", "deaths", "pop", crude_rate("deaths", "pop").alias("deaths_rate"), "smoothed_rate")
