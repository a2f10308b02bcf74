"""Sums that respect missing values, and long <-> wide reshaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_sum(col: str, expected: Column | None = None) -> Column:
    """Sum of ``col`` that is null when any summed value is null.

    With ``expected`` (a count of rows that should contribute), it is also null unless exactly
    that many non-null values were summed.
    """
    have = F.count(col)
    need = F.count(F.lit(1)) if expected is None else expected
    return F.when(have == need, F.sum(col))


def pivot_measures(df: DataFrame, ids: list[str], label_col: str, labels: list[str | None],
                   measures: list[str], name: str = "{measure}_{label}",
                   null_label: str = "NA") -> DataFrame:
    """Long to wide: one column per ``(measure, label)``, named by ``name``.

    ``labels`` is the full label list, so the schema is fixed and Spark needs no extra job to
    find the labels. A null label is pivoted under ``null_label``. The input must have at most
    one row per ``ids`` and label; absent cells are null.
    """
    label = F.coalesce(F.col(label_col), F.lit(null_label))
    keys = [null_label if v is None else v for v in labels]
    grouped = df.withColumn(label_col, label).groupBy(*ids).pivot(label_col, keys)
    aggs = [F.first(m, ignorenulls=True).alias(m) for m in measures]
    wide = grouped.agg(*aggs)
    if len(measures) == 1:
        m = measures[0]
        return wide.select(*ids, *[F.col(f"`{k}`").alias(name.format(measure=m, label=k))
                                   for k in keys])
    return wide.select(*ids, *[F.col(f"`{k}_{m}`").alias(name.format(measure=m, label=k))
                               for k in keys for m in measures])


def unpivot(df: DataFrame, ids: list[str], columns: dict[str, str], label_col: str,
            value_col: str) -> DataFrame:
    """Wide to long: one row per id row and column of ``columns`` (source name -> label).

    Null values are kept as rows.
    """
    renamed = df.select(*ids, *[F.col(src).alias(lbl) for src, lbl in columns.items()])
    return renamed.unpivot(ids, list(columns.values()), label_col, value_col)
