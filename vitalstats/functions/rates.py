"""Crude rates and Byar's approximate 95% Poisson limits.

With ``m`` deaths (or a mean of deaths) and ``P`` people (or a mean population)::

    rate  = m / P * 100000
    lower = m     * (1 - 1/(9m)     - z/(3 sqrt m))^3     / P * 100000
    upper = (m+1) * (1 - 1/(9(m+1)) + z/(3 sqrt(m+1)))^3 / P * 100000

(Breslow and Day, Statistical Methods in Cancer Research, vol. II, 1987.) Every division is a
``try_divide``: a zero or null population gives null rather than an error or infinity, and the
lower limit of zero deaths is null. A negative lower limit at small counts is kept as computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rates are per 100,000 people.
PER_POPULATION = 100000
#: Normal quantile of a two-sided 95% interval.
Z_95 = 1.96


def _c(x: Column | str) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast("double")


def crude_rate(deaths: Column | str, pop: Column | str) -> Column:
    """Deaths per 100,000 people; null when the population is null or zero."""
    return F.try_divide(_c(deaths), _c(pop)) * F.lit(float(PER_POPULATION))


def count_lower(deaths: Column | str, z: float = Z_95) -> Column:
    """Lower confidence limit of a count; null for zero deaths."""
    m = _c(deaths)
    return m * F.pow(F.lit(1.0) - F.try_divide(F.lit(1.0), F.lit(9.0) * m)
                     - F.try_divide(F.lit(z), F.lit(3.0) * F.sqrt(m)), F.lit(3.0))


def count_upper(deaths: Column | str, z: float = Z_95) -> Column:
    """Upper confidence limit of a count."""
    m1 = _c(deaths) + F.lit(1.0)
    return m1 * F.pow(F.lit(1.0) - F.try_divide(F.lit(1.0), F.lit(9.0) * m1)
                      + F.try_divide(F.lit(z), F.lit(3.0) * F.sqrt(m1)), F.lit(3.0))


def byar_lower(deaths: Column | str, pop: Column | str, z: float = Z_95) -> Column:
    """Lower confidence limit of the rate; null for zero deaths or no population."""
    return F.try_divide(count_lower(deaths, z), _c(pop)) * F.lit(float(PER_POPULATION))


def byar_upper(deaths: Column | str, pop: Column | str, z: float = Z_95) -> Column:
    """Upper confidence limit of the rate; null when there is no population."""
    return F.try_divide(count_upper(deaths, z), _c(pop)) * F.lit(float(PER_POPULATION))


def period_label(first_year: Column | int, last_year: Column | int) -> Column:
    """Text label of a span of years, ``'2014-2018'``."""
    first = first_year if isinstance(first_year, Column) else F.lit(first_year)
    last = last_year if isinstance(last_year, Column) else F.lit(last_year)
    return F.concat_ws("-", first.cast("string"), last.cast("string"))
