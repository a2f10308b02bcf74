"""Monthly death counts per area and ICD chapter: shifts of level, and clusters in time.

A series is one row with a count for each month, so its size is fixed however many deaths it counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.functions.codes import chapter_of_code, code_prefix
from vitalstats.plans import STUDY_YEARS

#: Cost of a further stretch, and the fewest months in one.
STRETCH_COST, LEAST_MONTHS = 10.0, 12
#: The most months in a cluster, and how often its series is simulated.
LONGEST_CLUSTER, SIMULATIONS = 60, 2000
#: Sums of the same logarithms in another order differ by less than this.
_EQUAL = 1e-7


def monthly_series(registry: DataFrame, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """``council_area``, ``icd_chapter`` and ``counts``: the deaths of each month of ``years``.

    ``registry`` has ``council_area``, ``date_of_registration`` and ``underlying_cause_of_death``. Rows without
    an area, a chapter or a date in ``years`` don't count.
    """
    day, months = F.col("date_of_registration"), 12 * (years[1] - years[0] + 1)
    month = ((F.year(day) - years[0]) * 12 + F.month(day) - 1).alias("month")
    chapter = chapter_of_code(code_prefix("underlying_cause_of_death")).alias("icd_chapter")
    cells = (registry.where(F.year(day).between(*years)).groupBy("council_area", chapter, month).agg(F.count(F.lit(1)).alias("n"))
             .where("council_area is not null and icd_chapter is not null"))
    # At most one entry per month reaches the map of a series.
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    counts = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0)))
    return (cells.groupBy("council_area", "icd_chapter").agg(by_month.alias("by_month"))
            .select("council_area", "icd_chapter", counts.alias("counts")))


def _month(first_year: int, number: Column) -> Column:
    return F.add_months(F.lit(date(first_year, 1, 1)), number)


def stretches(counts: np.ndarray, least: int = LEAST_MONTHS, cost: float = STRETCH_COST) -> list[int]:
    """Where the stretches of the cheapest cut of ``counts`` begin.

    Works from the end: the best cut of the months from i on is a stretch up to some j and the best
    cut from j on. Equal costs go to fewer stretches, then to the earliest breaks.
    """
    n, sums = len(counts), np.append(0, np.cumsum(counts))
    best: list[tuple[float, int, int] | None] = [None] * n + [(0.0, 0, n)]
    for i in range(n - least, -1, -1):
        ends = [j for j in range(i + least, n + 1) if best[j] is not None]
        deaths, months = sums[ends] - sums[i], np.array(ends) - i
        own = cost - 2 * deaths * np.log(np.where(deaths > 0, deaths / months, 1.0))
        costs = own + np.array([best[j][0] for j in ends])
        equal = np.flatnonzero(costs <= costs.min() + _EQUAL)
        k = min(equal, key=lambda k: (best[ends[k]][1], k))
        best[i] = (costs[k], best[ends[k]][1] + 1, ends[k])
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def cause_level_breaks(series: DataFrame, first_year: int = STUDY_YEARS[0]) -> DataFrame:
    """The stretches of months in which the level of deaths of an area and chapter held, a row each.

    A cut into stretches costs ``STRETCH_COST`` for each, less twice the log-likelihood of its months at
    the mean of their stretch. ``change`` is the mean relative to that of the stretch before.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(starts=[stretches(np.asarray(c)) for c in batch["counts"]])

    found = series.mapInPandas(cut, "council_area string, icd_chapter string, counts array<bigint>, starts array<int>")
    end = F.coalesce(F.get("starts", F.col("k") + 1), F.size("counts"))
    rows = (found.select("*", F.posexplode("starts").alias("k", "start")).withColumn("months", end - F.col("start"))
            .withColumn("deaths", F.aggregate(F.slice("counts", F.col("start") + 1, F.col("months")), F.lit(0).cast("bigint"), lambda a, x: a + x))
            .withColumn("monthly_mean", F.col("deaths") / F.col("months")))
    before = F.lag("monthly_mean").over(Window.partitionBy("council_area", "icd_chapter").orderBy("k"))
    return rows.select("council_area", "icd_chapter", _month(first_year, F.col("start")).alias("first_month"),
                       _month(first_year, F.col("start") + F.col("months") - 1).alias("last_month"), "deaths", "monthly_mean",
                       F.try_divide("monthly_mean", before).alias("change"))


class Scan:
    """All stretches of months up to a length, for series whose deaths fall into months by ``shares``."""

    def __init__(self, shares: np.ndarray, longest: int = LONGEST_CLUSTER):
        n, self.shares = len(shares), shares
        stretch = [(i, i + length) for i in range(n) for length in range(1, min(longest, n - i) + 1)]
        self.starts, self.ends = np.array(stretch).T
        self.by_length = [np.flatnonzero(self.ends - self.starts == length) for length in range(1, min(longest, n) + 1)]
        sums = np.append(0.0, np.cumsum(shares))
        self.part = np.clip(sums[self.ends] - sums[self.starts], 0.0, 1.0)

    def scores(self, seen: np.ndarray, total: int) -> np.ndarray:
        """The score of each stretch with ``seen`` of ``total`` deaths; 0 where no more died than expected."""
        term = lambda o, e: o * np.log(np.where(o > 0, o, 1) / np.where((o > 0) & (e > 0), e, 1))
        score = term(seen, total * self.part) + term(total - seen, total * (1 - self.part))
        return np.where(seen > total * self.part * (1 + 1e-12), score, 0.0)

    def chance(self, total: int, score: float, rng: np.random.Generator, simulations: int = SIMULATIONS) -> float:
        """How often ``total`` deaths that fall by the shares alone have a stretch with this score or more."""
        # More deaths in a stretch score higher, so each has a least number that reaches the score.
        low, high = np.floor(total * self.part).astype(np.int64), np.full(len(self.part), total + 1)
        while (high - low > 1).any():
            middle = (low + high) // 2
            reached = self.scores(middle, total) >= score - _EQUAL
            low, high = np.where(reached, low, middle), np.where(reached, middle, high)
        sums = np.zeros((simulations, len(self.shares) + 1), np.int64)
        np.cumsum(rng.multinomial(total, self.shares, simulations), axis=1, out=sums[:, 1:])
        hit = np.zeros(simulations, bool)
        for length, own in enumerate(self.by_length, 1):
            hit |= (sums[:, length:] - sums[:, :-length] >= high[own]).any(axis=1)
        return float(hit.mean())

    def cluster(self, counts: np.ndarray, rng: np.random.Generator) -> tuple | None:
        """First month, end, deaths, expected deaths, score and p-value of the best stretch; None if in
        none more died than expected."""
        sums = np.append(0, np.cumsum(counts))
        seen, total = sums[self.ends] - sums[self.starts], int(sums[-1])
        scores = self.scores(seen, total)
        top = float(scores.max())
        if not top > 0:
            return None
        k = int(np.flatnonzero(scores >= top - _EQUAL)[0])  # the earliest start, then the shortest
        return (int(self.starts[k]), int(self.ends[k]), int(seen[k]), float(total * self.part[k]), top, self.chance(total, top, rng))


def death_clusters(series: DataFrame, first_year: int = STUDY_YEARS[0]) -> DataFrame:
    """The stretch of months in which an area had most more deaths from a chapter than its share of all
    areas' deaths predicts (Kulldorff's scan statistic), and how likely chance alone does as much.

    The p-value comes from simulated series, with random numbers that depend on area and chapter alone.
    """
    every = series.select("icd_chapter", F.posexplode("counts").alias("month", "n"))
    totals = (every.groupBy("icd_chapter", "month").agg(F.sum("n").alias("n")).groupBy("icd_chapter")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("month", "n"))), lambda x: x.n).alias("all_counts")))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scans: dict[str, Scan] = {}
        for batch in batches:
            rows = []
            for area, chapter, counts, everywhere in batch.itertuples(index=False):
                if chapter not in scans:
                    everywhere = np.asarray(everywhere, float)
                    scans[chapter] = Scan(everywhere / everywhere.sum())
                found = scans[chapter].cluster(np.asarray(counts), np.random.default_rng(zlib.crc32(f"{area}\n{chapter}".encode())))
                if found:
                    rows.append((area, chapter, *found))
            yield pd.DataFrame(rows, columns=["council_area", "icd_chapter", "start", "end", "observed", "expected", "score", "p_value"])

    # Few rows with much work each: dealt evenly over many tasks.
    found = (series.join(totals, "icd_chapter").select("council_area", "icd_chapter", "counts", "all_counts").repartition(64, "council_area", "icd_chapter")
             .mapInPandas(scan, "council_area string, icd_chapter string, start int, end int, observed bigint, expected double, score double, p_value double"))
    return found.select("council_area", "icd_chapter", _month(first_year, F.col("start")).alias("first_month"), _month(first_year, F.col("end") - 1).alias("last_month"),
                        "observed", "expected", "score", "p_value")
