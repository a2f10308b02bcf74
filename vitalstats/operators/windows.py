"""Rolling frames over yearly cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_frame(df: DataFrame, partition_by: list[str], order_by: str, k: int,
                  means: dict[str, str] | None = None, totals: dict[str, str] | None = None,
                  strict: tuple[str, ...] = ()) -> DataFrame:
    """Add frame statistics over each row and the ``k - 1`` rows before it, and keep only rows
    whose frame is full.

    The frame counts rows, not calendar years: a partition with gaps spans more years.
    ``means`` and ``totals`` map output name to input column. An input listed in ``strict`` gives
    a null statistic when any value in the frame is null (otherwise nulls are skipped).

    Meant for already aggregated cells (area x band x year), so the partitions are small and
    the window adds one shuffle of tiny data.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(1 - k, 0)
    full = F.count(F.lit(1)).over(w)
    cols = {}
    for out, src in (means or {}).items():
        stat = F.avg(src).over(w)
        cols[out] = F.when(F.count(src).over(w) == k, stat) if src in strict else stat
    for out, src in (totals or {}).items():
        stat = F.sum(src).over(w)
        cols[out] = F.when(F.count(src).over(w) == k, stat) if src in strict else stat
    return (df.withColumn("_frame_rows", full).withColumns(cols)
            .where(F.col("_frame_rows") == k).drop("_frame_rows"))
