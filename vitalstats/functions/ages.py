"""Age labels: fixed-width bands with an open top band, and the published five-year groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _labels(start: int, stop: int, width: int) -> list[str]:
    return [f"{lo}-{lo + width - 1}" for lo in range(start, stop, width)] + [f"{stop}+"]


#: Ten-year bands: 0-9, 10-19, ..., 80-89, 90+.
AGE_BANDS: list[str] = _labels(0, 90, 10)
#: Five-year groups with infants apart: 0, 1-4, 5-9, ..., 85-89, 90+.
AGE_GROUPS: list[str] = ["0", "1-4"] + _labels(5, 90, 5)
#: The groups of the under-25 table.
UNDER_25_GROUPS: list[str] = AGE_GROUPS[:6]


def age_bands(age: Column | str, start: int = 0, stop: int = 90, width: int = 10) -> Column:
    """Label ``age`` with a closed-left band ``lo-hi`` of ``width`` years from ``start``.

    Ages at or over ``stop`` get ``'<stop>+'``; a null age or one below ``start`` gets null.
    """
    age = F.col(age) if isinstance(age, str) else age
    lo = age - F.pmod(age - F.lit(start), F.lit(width))
    label = F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width - 1)).cast("string"))
    return (F.when(age.isNull() | (age < F.lit(start)), F.lit(None).cast("string"))
            .when(age >= F.lit(stop), F.lit(f"{stop}+"))
            .otherwise(label))


def age_band(age: Column | str) -> Column:
    """Ten-year band of an age: ``0-9`` ... ``80-89``, ``90+``; null for null or negative."""
    return age_bands(age, 0, 90, 10)


def age_group(age: Column | str) -> Column:
    """Five-year group of an age with infants apart: ``0``, ``1-4``, ``5-9`` ... ``90+``."""
    age = F.col(age) if isinstance(age, str) else age
    return (F.when(age == F.lit(0), F.lit("0"))
            .when(age.between(1, 4), F.lit("1-4"))
            .otherwise(age_bands(age, 0, 90, 5)))
