"""Death counts that are safe to publish: small ones hidden, and others so that totals don't tell them.

A year's table has a row for each area and a column for each age group, and its totals are known. What
a reader can't see may shift along a cycle of hidden counts: one goes up, the next in its row or column
down, and so on, while all totals stay. A small count is safe if such a cycle changes it without
taking any count below 0.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.ages import AGE_GROUPS, age_group
from vitalstats.plans import STUDY_YEARS
from vitalstats.plans.published import ALL_AGES

ALL_AREAS = "All areas"
#: Counts from 1 to this are hidden.
SMALL = 4

Cell = tuple[Hashable, Hashable]


class HiddenCounts:
    """Hidden counts of a table by row and column, as a graph between its rows and columns.

    A step from a row to a column raises their count by one, and a step back lowers it, unless it is 0.
    """

    def __init__(self, counts: dict[Cell, int]):
        self.counts, self.steps = counts, defaultdict(set)
        for (row, column), n in counts.items():
            self.steps["row", row].add(("column", column))
            if n:
                self.steps["column", column].add(("row", row))

    def show(self, cell: Cell) -> None:
        row, column = ("row", cell[0]), ("column", cell[1])
        self.steps[row].discard(column)
        self.steps[column].discard(row)

    def hide(self, cell: Cell) -> None:
        row, column = ("row", cell[0]), ("column", cell[1])
        self.steps[row].add(column)
        if self.counts[cell]:
            self.steps[column].add(row)

    def _path(self, start: tuple, end: tuple) -> set[Cell] | None:
        """Cells on a shortest path that doesn't step between its ends directly."""
        came, queue = {start: start}, deque([start])
        while queue:
            at = queue.popleft()
            for to in self.steps[at]:
                if to not in came and not (at == start and to == end):
                    came[to] = at
                    if to == end:
                        cells = set()
                        while to != start:
                            pair = dict((came[to], to))
                            cells.add((pair["row"], pair["column"]))
                            to = came[to]
                        return cells
                    queue.append(to)
        return None

    def cycle(self, cell: Cell) -> set[Cell] | None:
        """Other hidden cells that let ``cell`` change; None if its count can be worked out."""
        row, column = ("row", cell[0]), ("column", cell[1])
        found = self._path(column, row)  # raises the cell's count
        return self._path(row, column) if found is None and self.counts[cell] else found


def hidden_cells(counts: dict[Cell, int], small: int = SMALL) -> set[Cell] | None:
    """The cells to hide: counts from 1 to ``small`` and as few others as keep those from being worked
    out; None if even hiding all does not. No other can be shown without giving one away."""
    secret = {cell for cell, n in counts.items() if 1 <= n <= small}
    table, hidden = HiddenCounts(counts), set(counts)
    cycles = {cell: table.cycle(cell) for cell in secret}
    if None in cycles.values():
        return None
    # Large counts are shown first, so that small and empty cells stay hidden instead.
    for cell in sorted(hidden - secret, key=lambda c: (-counts[c], c)):
        table.show(cell)
        changed = {}
        for other in (s for s in secret if cell in cycles[s]):
            changed[other] = table.cycle(other)
            if changed[other] is None:
                table.hide(cell)
                break
        else:
            cycles |= changed
            hidden.discard(cell)
    return hidden


def publishable_counts(registry: DataFrame, areas: DataFrame, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Deaths per year, listed area and age group with totals over both, hidden where null.

    ``registry`` has ``year_of_registration``, ``council_area`` and ``age`` of usable rows. If even hiding all
    counts of a year but its totals would give a small one away, the totals are null too.
    """
    year = F.col("year_of_registration").alias("year")
    cells = (registry.where(F.col("year_of_registration").between(*years)).groupBy("council_area", year, age_group("age").alias("age_group"))
             .agg(F.count(F.lit(1)).alias("n")))
    every = (areas.select("council_area").distinct().select("council_area", F.explode(F.sequence(*map(F.lit, years))).alias("year"))
             .select("*", F.explode(F.array(*map(F.lit, AGE_GROUPS))).alias("age_group")))
    counts = every.join(cells, ["council_area", "year", "age_group"], "left").withColumn("n", F.coalesce("n", F.lit(0)))

    def decide(table: pd.DataFrame) -> pd.DataFrame:
        # A year's table: a cell for each area and age group.
        by_cell = {(a, g): n for a, g, n in zip(table["council_area"], table["age_group"], table["n"])}
        hidden = hidden_cells(by_cell)
        state = ["year" if hidden is None else "cell" if c in hidden else "shown" for c in by_cell]
        return pd.DataFrame({"year": table["year"], "council_area": table["council_area"], "age_group": table["age_group"], "n": table["n"], "state": state})

    decided = counts.groupBy("year").applyInPandas(decide, "year int, council_area string, age_group string, n bigint, state string")
    area = F.explode(F.array("council_area", F.lit(ALL_AREAS))).alias("area")
    group = F.explode(F.array("age_group", F.lit(ALL_AGES))).alias("group")
    # Only a cell's own row can be hidden by it; the totals are hidden with the whole year.
    own = (F.col("area") != ALL_AREAS) & (F.col("group") != ALL_AGES)
    gone = (F.col("state") == "year") | own & (F.col("state") == "cell")
    return (decided.select("year", area, "age_group", "n", "state").select("year", "area", group, "n", "state")
            .groupBy("year", F.col("area").alias("council_area"), F.col("group").alias("age_group"))
            .agg(F.when(~F.bool_or(gone), F.sum("n")).alias("deaths")))
