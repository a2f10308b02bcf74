"""Running totals and gapless numbers over groups of any size, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, by: str, order: str, size: Column, name: str,
                       rows: int) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before this one in its ``by`` group.

    Each group is dealt into about the square root of ``rows`` (the table's row count) parts by a
    hash of ``order``, so neither a part nor the list of a group's parts is large, even if one
    group holds most rows. Rows stand by part, then ``order``. ``by`` must not be null. Rows with
    equal ``order`` get distinct places in any order.
    """
    parts = max(1, math.isqrt(max(rows, 0)))
    df = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(by, "_part").agg(F.sum(size).alias("_sum"))
              .select(by, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(by, "_part").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(starts, [by, "_part"])
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_part", "_inside", "_start"))
