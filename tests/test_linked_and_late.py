"""Registrations of one person under several numbers, and bursts of late deliveries."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vitalstats.plans.linkage import learn, linked_registrations
from vitalstats.sources.tables import read_registrations
from vitalstats.streaming.bursts import late_delivery_bursts, run_late_delivery_bursts


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_versions_of_a_person_are_linked(spark, smallest, scale):
    """Equal person numbers, which the linkage doesn't look at, are the truth."""
    rows = read_registrations(spark, smallest.replace("sf0.001", scale), with_load_time=True)
    links = linked_registrations(rows).checkpoint()
    versions = rows.select("upi_number", "loaded_at").distinct().groupBy("upi_number").count()
    true = versions.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    found = links.where("upi_number = other_upi_number").count()
    assert found >= 0.9 * true
    assert links.count() - found <= 0.15 * links.count()
    assert links.where("loaded_at > other_loaded_at or probability < 0.5 or probability > 1").count() == 0


def test_links_ignore_numbers_order_case_spacing_and_copies(spark, smallest):
    rows = read_registrations(spark, smallest.replace("sf0.001", "sf0.01"), with_load_time=True)
    before = linked_registrations(rows).checkpoint()
    # Another number for the second version of each person: the same pairs are found.
    renamed = F.when(F.second("loaded_at") % 2 == 0, F.concat(F.lit("X"), "upi_number")).otherwise(F.col("upi_number"))
    untidy = (rows.union(rows.limit(3000)).repartition(7).withColumn("upi_number", renamed)
              .withColumn("postcode", F.lower(F.regexp_replace("postcode", " ", "  "))).withColumn("underlying_cause_of_death", F.concat(F.lit(" "), F.lower("underlying_cause_of_death"))))
    after = linked_registrations(untidy).checkpoint()
    plain = lambda df: Counter((r.upi_number.lstrip("X"), r.loaded_at, r.other_upi_number.lstrip("X"), r.other_loaded_at, round(r.probability, 9)) for r in df.collect())
    assert plain(after) == plain(before) and before.count() > 0
    assert linked_registrations(rows.limit(0)).count() == 0


def test_pairs_that_meet_by_chance_are_not_written(spark):
    """Made-up registrations of one day and area without a postcode: more than a million pairs. Others came twice."""
    def written():
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files}

    day, load = date(2020, 1, 1), datetime(2020, 1, 2)
    rows = [(f"{i:010}", 2020, day, i % 90, f"{'ABCDEFGHIJ'[i % 10]}{i // 10:03}", None, "07", None, "12"[i % 2], load) for i in range(1500)]
    rows += [(f"{x}{i}", 2020, day, i, f"I{i}", f"AB{i}", "08", None, "1", load) for i in range(50) for x in "XY"]
    registrations = spark.createDataFrame(rows, "upi_number string, year_of_registration int, date_of_registration date, age int, underlying_cause_of_death string, "
                                                "postcode string, council_area string, council_area_2019 string, sex string, loaded_at timestamp_ntz")
    before = written()
    links = linked_registrations(registrations).select("upi_number", "other_upi_number").collect()
    assert sorted(map(tuple, links)) == sorted((f"X{i}", f"Y{i}") for i in range(50))
    assert sum(size for path, size in written().items() if path not in before) < 2_000_000


def test_learns_matches_from_patterns():
    """Made-up counts: a fifth of the pairs match and agree in nine of ten fields, others by chance."""
    chance, counts = (0.05, 0.1, 0.5), {}
    for pattern in [(a, b, c) for a in (True, False) for b in (True, False) for c in (True, False)]:
        weight = lambda p: (p[0] if pattern[0] else 1 - p[0]) * (p[1] if pattern[1] else 1 - p[1]) * (p[2] if pattern[2] else 1 - p[2])
        counts[pattern] = round(1_000_000 * (0.2 * weight((0.9, 0.9, 0.9)) + 0.8 * weight(chance)))
    share, agreement = learn(counts, chance)
    assert share == pytest.approx(0.2, abs=0.01) and agreement == pytest.approx((0.9, 0.9, 0.9), abs=0.01)


def test_bursts_part_at_a_whole_day(spark):
    """Made-up loads of one area, a microsecond around the limits."""
    day, tick = date(2020, 1, 1), timedelta(microseconds=1)
    first = datetime(2020, 1, 31)  # exactly 30 days later
    loads = [first, first + timedelta(days=1) - tick, first + timedelta(days=2) - tick, first + timedelta(days=3) - 2 * tick]
    rows = [("07", t, day) for t in loads] + [("07", first - tick, day), (None, first, day), ("07", first, None)]
    got = late_delivery_bursts(spark.createDataFrame(rows, "council_area string, loaded_at timestamp_ntz, date_of_registration date")).collect()
    assert sorted(((r.council_area or "", r.first_loaded, r.last_loaded, r.n_rows) for r in got)) == [
        ("", first, first, 1), ("07", loads[0], loads[1], 2), ("07", loads[2], loads[3], 2)]


def test_bursts_equal_a_batch_after_a_restart_and_late_files(spark, smallest, tmp_path):
    rows = spark.read.parquet(os.path.join(smallest, "death_records.parquet"))
    # The latest loads reach the stream first.
    cut = rows.select(F.percentile_approx("LOADED_AT", [0.3, 0.6])).first()[0]
    parts = [rows.where(F.col("LOADED_AT") >= cut[1]), rows.where(F.col("LOADED_AT") < cut[0]), rows.where((F.col("LOADED_AT") >= cut[0]) & (F.col("LOADED_AT") < cut[1]))]
    feed, table, checkpoint = tmp_path / "feed", str(tmp_path / "bursts"), str(tmp_path / "checkpoint")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"load{i}"))
        feed.mkdir(exist_ok=True)
        os.rename(next((tmp_path / f"load{i}").glob("part-*.parquet")), feed / f"{i}.parquet")
        if i:
            run_late_delivery_bursts(spark, str(feed), table, checkpoint, max_files=1).awaitTermination()
    batch = late_delivery_bursts(read_registrations(spark, smallest, with_load_time=True))
    assert rows_of(spark.read.parquet(table)) == rows_of(batch)
