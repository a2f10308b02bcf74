"""The published report tables A-D for every area, and the bundle that writes them together.

- A: five-year rolling rates with limits per band (``rates.rolling_rates``).
- B: deaths and population by year for the under-25 groups, one column pair per group.
- C: deaths by computed chapter over the period, one column per band.
- D: causes of death at ages 0-19 over the period by code (``causes.young_causes``).

The bundle reduces the registrations once to ``(area, year, age, code1, exact-cause label, n)``,
checkpoints that compact table in the cluster's checkpoint folder, and derives all four tables
from it, so a registry-sized input is scanned once and a lost executor does not send the job back
to the registrations. The four tables are then written as concurrent jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.functions.ages import AGE_BANDS, UNDER_25_GROUPS, age_band
from vitalstats.operators.reshape import pivot_measures
from vitalstats.plans import PERIOD_YEARS, STUDY_YEARS
from vitalstats.plans import causes as K
from vitalstats.plans import rates as R
from vitalstats.plans.lookups import CauseLookups

#: Bands of the wide chapter table, with ``NA`` for deaths of unknown age.
WIDE_BANDS: list[str] = AGE_BANDS + ["NA"]


def under_25_wide(annual_by_group: DataFrame) -> DataFrame:
    """Table B: per area and year, ``deaths_<group>`` and ``pop_<group>`` for each group under
    25 (``0``, ``1-4``, ..., ``20-24``). One row per area and year; absent cells are null."""
    young = annual_by_group.where(F.col("age_group").isin(*UNDER_25_GROUPS))
    wide = pivot_measures(young, ["council_area", "year"], "age_group", UNDER_25_GROUPS,
                          ["deaths", "pop"])
    return wide.orderBy(F.asc_nulls_last("council_area"), "year")


def chapter_by_band_wide(period_chapters: DataFrame, label: str = "icd_chapter") -> DataFrame:
    """Table C: period deaths per area and chapter (or ``label``), one column per band.

    Empty cells are null, not 0; a null band is the ``NA`` column. Sorted by area and label as
    text, nulls last.
    """
    wide = pivot_measures(period_chapters, ["council_area", "period", label], "age_band",
                          AGE_BANDS + [None], ["deaths"], name="{label}")
    return wide.orderBy(F.asc_nulls_last("council_area"), F.asc_nulls_last(label))


def reduced_cohort(cohort: DataFrame) -> DataFrame:
    """The cohort as ``(council_area, year, age, code1, cause_label, n)``."""
    return K.cause_counts(cohort, keys=("council_area", "year", "age"))


def report_tables(reduced: DataFrame, estimates: DataFrame, areas: DataFrame,
                  lookups: CauseLookups, years: tuple[int, int] = STUDY_YEARS,
                  period: tuple[int, int] = PERIOD_YEARS) -> dict[str, DataFrame]:
    """Tables A-D for every area from the reduced cohort."""
    classified = K.classify(reduced.withColumn("age_band", age_band(F.col("age"))), lookups,
                            per_death=False)
    return {
        "table_a_rolling_rates": R.rolling_rates(R.annual_rates_by_band(reduced, estimates, areas, years)),
        "table_b_under_25": under_25_wide(R.annual_rates_by_group(reduced, estimates, areas, years)),
        "table_c_chapters": chapter_by_band_wide(K.period_by(classified, "icd_chapter", period)),
        "table_d_young_causes": K.young_causes_of(classified, lookups.hierarchy, period),
    }


def write_report(spark: SparkSession, cohort: DataFrame, estimates: DataFrame, areas: DataFrame,
                 lookups: CauseLookups, path: str) -> DataFrame:
    """Write tables A-D under ``path/<table>``, partitioned by area, and return a manifest of
    ``table, council_area, rows`` read back from what was written.

    Nothing under ``path`` is replaced: a table that is already there stops the write with an
    error, so a bundle goes to a new folder each time.
    """
    reduced = reduced_cohort(cohort).checkpoint(eager=True)
    tables = report_tables(reduced, estimates, areas, lookups)

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").partitionBy("council_area").parquet(f"{path}/{name}")

    # The four tables are independent and each is small next to the cluster: they are written
    # as concurrent jobs, so their tasks share the executors instead of queueing table by table.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    manifest = None
    for name, table in tables.items():
        # Read back with the written schema: area codes such as ``01`` stay text.
        written = (spark.read.schema(table.schema).parquet(f"{path}/{name}")
                   .groupBy("council_area").count()
                   .select(F.lit(name).alias("table"), "council_area",
                           F.col("count").alias("rows")))
        manifest = written if manifest is None else manifest.unionByName(written)
    return manifest
