"""Laws the results obey, on generated registrations and on a deliberately skewed registry.

- The band and group tables count every cohort row once; reduced and per-row inputs agree.
- An all-area run equals the single-area runs put together.
- A registry where one area, one person and one group of identical rows hold a large share of
  all rows gives the same figures as a plain count in Python.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalstats.functions.ages import age_band
from vitalstats.plans import cohort as C
from vitalstats.plans import rates as R
from vitalstats.plans import registrations as G
from vitalstats.plans.causes import cause_counts
from vitalstats.sources.tables import read_registrations, read_table

REG_SCHEMA = ("upi_number string, year_of_registration int, date_of_registration date, age int, "
              "underlying_cause_of_death string, postcode string, council_area string, "
              "council_area_2019 string, sex string, loaded_at timestamp_ntz")

# Made-up registrations: area codes with and without the leading zero or unknown, odd ages,
# causes in several shapes.
registration = st.tuples(
    st.sampled_from(["0000000001", "0000000002", "0000000003", "0000000004"]),
    st.integers(2012, 2024),
    st.one_of(st.none(), st.integers(-1, 120), st.just(999)),
    st.sampled_from([None, "I219", "C349", "Y870", "i21.9", " J18", "U071"]),
    st.sampled_from(["01", "02", "7", "17", None]),
    st.sampled_from(["1", "2", None]),
    st.integers(0, 3),
)


def to_rows(items):
    return [(upi, year, dt.date(year, 6, 1), age, cause, "AB1 2CD", area, None, sex,
             dt.datetime(year + 1, 1, 1 + load)) for upi, year, age, cause, area, sex, load in items]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(registration, min_size=0, max_size=40))
def test_band_and_group_tables_count_each_cohort_row_once(spark, smallest, items):
    regs = spark.createDataFrame(to_rows(items), REG_SCHEMA)
    estimates = read_table(spark, smallest, "population_estimates")
    areas = read_table(spark, smallest, "council_areas")
    cohort = C.death_cohort(regs)
    size = cohort.count()
    by_band = R.annual_rates_by_band(cohort, estimates, areas)
    by_group = R.annual_rates_by_group(cohort, estimates, areas)
    reduced = R.annual_rates_by_band(cause_counts(cohort, ("council_area", "year", "age")),
                                     estimates, areas)
    for table in (by_band, by_group, reduced):
        assert (table.agg(F.sum("deaths")).first()[0] or 0) == size
    key = ["council_area", "year", "age_band"]
    assert Counter(tuple(r) for r in by_band.select(*key, "deaths", "pop").collect()) == \
        Counter(tuple(r) for r in reduced.select(*key, "deaths", "pop").collect())


def test_all_area_run_is_the_union_of_single_area_runs(spark, smallest):
    regs = read_registrations(spark, smallest)
    estimates = read_table(spark, smallest, "population_estimates")
    areas = read_table(spark, smallest, "council_areas")
    whole = R.rolling_rates(R.annual_rates_by_band(C.death_cohort(regs), estimates, areas))
    codes = ["01", "07", "17", "32"]
    parts = Counter()
    for code in codes:
        # A one-area run still carries every area's population cells; its own area is its result.
        one = R.rolling_rates(R.annual_rates_by_band(C.death_cohort(regs, area=code),
                                                     estimates, areas))
        parts.update(tuple(r) for r in one.where(F.col("council_area") == code).collect())
    listed = whole.where(F.col("council_area").isin(codes))
    assert Counter(tuple(r) for r in listed.collect()) == parts


def test_hot_area_person_and_copies(spark, smallest):
    """One area, one person and one group of identical rows each hold a large share."""
    regs = read_registrations(spark, smallest, with_load_time=True)
    n = regs.count()
    hot = regs.where(F.col("council_area") == "17").first()
    copies = spark.range(n // 2).select(*[F.lit(hot[f.name]).cast(f.dataType).alias(f.name)
                                          for f in regs.schema.fields])
    same_person = (regs.where(F.col("council_area") == "17")
                   .withColumn("upi_number", F.lit("9999999999")))
    skewed = regs.unionByName(copies).unionByName(same_person)
    rows = skewed.collect()

    cohort = C.death_cohort(skewed.drop("loaded_at"))
    got = {(r.council_area, r.year, r.age_band): r.deaths
           for r in cohort.groupBy("council_area", "year", age_band("age").alias("age_band"))
           .agg(F.count(F.lit(1)).alias("deaths")).collect()}
    estimates = read_table(spark, smallest, "population_estimates")
    areas = read_table(spark, smallest, "council_areas")
    table = R.annual_rates_by_band(cohort, estimates, areas)
    from_table = {(r.council_area, r.year, r.age_band): r.deaths
                  for r in table.where(F.col("deaths") > 0).collect()}

    def band(age):
        if age is None or age < 0:
            return None
        return "90+" if age >= 90 else f"{age - age % 10}-{age - age % 10 + 9}"

    want = Counter((r.council_area, r.year_of_registration, band(r.age)) for r in rows
                   if 2014 <= r.year_of_registration <= 2023 and r.council_area is not None)
    assert got == dict(want) == from_table

    current = G.current_versions(skewed)
    assert current.count() == len({r.upi_number for r in rows})
    person = current.where(F.col("upi_number") == "9999999999").first()
    latest = max((r for r in rows if r.upi_number == "9999999999"), key=lambda r: r.loaded_at)
    assert person.loaded_at == latest.loaded_at
