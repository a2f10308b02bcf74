"""Header normalisation: unique snake_case column names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def _snake(name: str) -> str:
    s = name.replace("%", "_percent_").replace("#", "_number_")
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)       # camelCase -> camel_Case
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)     # HTMLFile -> HTML_File
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    if not s:
        s = "x"
    if s[0].isdigit():
        s = "x" + s
    return s


def snake_case_names(names: list[str]) -> list[str]:
    """Make headers snake_case and unique: punctuation becomes ``_``, ``%`` and ``#`` are spelled
    out, a leading digit gets an ``x``, and repeats get ``_2``, ``_3``, ... in order."""
    out: list[str] = []
    for name in names:
        base = free = _snake(name)
        n = 1
        while free in out:
            n += 1
            free = f"{base}_{n}"
        out.append(free)
    return out


def normalise_names(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its unique snake_case form (metadata only)."""
    return df.toDF(*snake_case_names(df.columns))
