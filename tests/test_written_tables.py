"""Jobs that write tables: merged current versions, the streamed counts and the report bundle.

Each is checked against a plain batch formulation of the same result.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from vitalstats.functions.ages import age_band
from vitalstats.jobs import causes, rates, registrations, reports
from vitalstats.plans.registrations import current_versions
from vitalstats.session import checkpoint_root, work_path
from vitalstats.sources import current_table
from vitalstats.sources.tables import read_registrations
from vitalstats.streaming.counts import run_registration_counts


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_merge_keeps_latest_version_in_any_order(spark, odd, tmp_path):
    regs = read_registrations(spark, odd, with_load_time=True)
    # Three loads split by load time; merged twice and out of order.
    cut1, cut2 = (regs.select(F.percentile_approx("loaded_at", [0.33, 0.66])).first()[0])
    loads = [regs.where(F.col("loaded_at") >= cut2),
             regs.where(F.col("loaded_at") < cut1),
             regs.where((F.col("loaded_at") >= cut1) & (F.col("loaded_at") < cut2)),
             regs.where(F.col("loaded_at") < cut1)]
    path = str(tmp_path / "current")
    merged = registrations.merge_registration_loads(spark, loads, path)
    want = current_versions(regs)
    assert merged.columns == want.columns
    assert rows_of(merged) == rows_of(want) == rows_of(current_table.read_current(spark, path))
    assert merged.count() == regs.select("upi_number").distinct().count()


def test_stopped_merge_leaves_the_table_and_a_rerun_completes_it(spark, smallest, tmp_path):
    regs = read_registrations(spark, smallest, with_load_time=True)
    cuts = regs.select(F.percentile_approx("loaded_at", [0.3, 0.6])).first()[0]
    loads = [regs.where(F.col("loaded_at") < cuts[0]), regs.where(F.col("loaded_at").between(*cuts)), regs.where(F.col("loaded_at") > cuts[1])]
    path = str(tmp_path / "current")
    assert current_table.read_current(spark, path) is None
    registrations.merge_registration_loads(spark, loads[:2], path)
    before = rows_of(current_table.read_current(spark, path))
    # A stopped merge may have written some of its files.
    current_versions(loads[2]).limit(5).coalesce(1).write.parquet(f"{path}/merge=3")
    left = rows_of(current_table.read_current(spark, path))
    assert sum((left - before).values()) <= 5 and not {r[0] for r in before} - {r[0] for r in left}
    merged = registrations.merge_registration_loads(spark, [loads[2]], path)
    assert rows_of(merged) == rows_of(current_versions(regs))


def test_merge_of_an_empty_load(spark, smallest, tmp_path):
    regs = read_registrations(spark, smallest, with_load_time=True)
    path = str(tmp_path / "current")
    assert registrations.merge_registration_loads(spark, [regs.limit(0)], path).count() == 0
    assert rows_of(registrations.merge_registration_loads(spark, [regs, regs.limit(0)], path)) == rows_of(current_versions(regs))


def copy_tables(spark, source, target, rows=None, parts=None):
    """A folder with the registrations (``rows`` of them) as a folder of files, and the areas."""
    regs = spark.read.parquet(os.path.join(source, "death_records.parquet"))
    regs = regs if rows is None else rows(regs)
    (regs.repartition(parts) if parts else regs).write.mode("overwrite").parquet(f"{target}/death_records.parquet")
    spark.read.parquet(os.path.join(source, "council_areas.parquet")).write.mode("overwrite").parquet(f"{target}/council_areas.parquet")
    return str(target)


def test_stream_and_merge_follow_a_replaced_table(spark, smallest, tmp_path):
    whole = rows_of(registrations.registration_stream_counts(spark, smallest))
    folder = copy_tables(spark, smallest, tmp_path, parts=3)
    assert rows_of(registrations.registration_stream_counts(spark, folder)) == whole
    persons = registrations.registration_snapshot_merge(spark, folder).count()
    copy_tables(spark, smallest, tmp_path, rows=lambda d: d.orderBy("UPI_NUMBER").limit(300))
    assert registrations.registration_stream_counts(spark, folder).agg(F.sum("deaths")).first()[0] == 300
    left = registrations.registration_snapshot_merge(spark, folder)
    assert left.count() == read_registrations(spark, folder).select("upi_number").distinct().count() < persons


def test_validation_without_flagged_or_clean_rows(spark, smallest, tmp_path):
    cause = lambda value: lambda d: d.where("AGE >= 0").withColumn("COUNCIL_AREA", F.lit("07")).withColumn("UNDERLYING_CAUSE_OF_DEATH", F.lit(value))
    clean = copy_tables(spark, smallest, tmp_path / "clean", cause("I219"))
    assert registrations.registration_validation(spark, clean).count() == 0
    assert registrations.clean_registrations(spark, clean).count() == read_registrations(spark, clean).count() > 0
    flagged = copy_tables(spark, smallest, tmp_path / "flagged", cause("I219\n"))
    reasons = registrations.registration_validation(spark, flagged)
    assert [r[0] for r in reasons.select("reason").distinct().collect()] == ["cause_malformed"]
    assert registrations.clean_registrations(spark, flagged).count() == 0
    empty = copy_tables(spark, smallest, tmp_path / "empty", lambda d: d.limit(0))
    assert registrations.registration_validation(spark, empty).count() == 0


def test_snapshot_is_replaced_and_splits_a_large_year(spark, smallest, tmp_path):
    folder = copy_tables(spark, smallest, tmp_path, parts=6)
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        first = registrations.registration_extract(spark, folder).count()
        again = registrations.registration_extract(spark, folder)
        assert again.count() == first
        years = Counter(re.search(r"year_of_registration=(\d+)", f).group(1) for f in again.inputFiles())
        assert max(years.values()) > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_stream_counts_resume_without_double_counting(spark, smallest, tmp_path):
    regs = spark.read.parquet(os.path.join(smallest, "death_records.parquet"))
    feed = tmp_path / "feed"
    parts = regs.randomSplit([1.0, 1.0, 1.0], seed=7)
    table, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")

    def batch_counts(df):
        df = df.toDF(*[c.lower() for c in df.columns])
        return rows_of(df.groupBy("council_area", F.col("year_of_registration").alias("year"),
                                  age_band("age").alias("age_band")).count())

    for i in range(2):
        parts[i].write.parquet(str(feed / f"load{i}"))
    for i in range(2):
        os.rename(next((feed / f"load{i}").glob("part-*.parquet")), feed / f"death_records_{i}.parquet")
    # One file per batch: the first run commits two batches.
    run_registration_counts(spark, str(feed), table, checkpoint, "death_records_*.parquet",
                            max_files=1).awaitTermination()
    assert rows_of(spark.read.parquet(table)) == batch_counts(parts[0].unionByName(parts[1]))

    # A restart finds its checkpoint and counts only the new file.
    parts[2].write.parquet(str(feed / "load2"))
    os.rename(next((feed / "load2").glob("part-*.parquet")), feed / "death_records_2.parquet")
    run_registration_counts(spark, str(feed), table, checkpoint, "death_records_*.parquet").awaitTermination()
    assert rows_of(spark.read.parquet(table)) == batch_counts(regs)


def test_report_bundle_equals_the_single_tables(spark, smallest, tmp_path):
    out = str(tmp_path / "report")
    manifest = reports.deaths_report(spark, smallest, out)
    single = {
        "table_a_rolling_rates": rates.rolling_rates(spark, smallest),
        "table_b_under_25": reports.under_25_wide(spark, smallest),
        "table_c_chapters": reports.chapter_by_band_wide(spark, smallest),
        "table_d_young_causes": causes.young_causes(spark, smallest),
    }
    counts = {(r.table, r.council_area): r.rows for r in manifest.collect()}
    for name, df in single.items():
        written = spark.read.schema(df.schema).parquet(f"{out}/{name}").select(*df.columns)
        assert rows_of(written) == rows_of(df), name
        per_area = {a: n for (t, a), n in counts.items() if t == name}
        assert sum(per_area.values()) == df.count(), name

    # A second bundle into the same folder stops instead of replacing the first.
    with pytest.raises(AnalysisException):
        reports.deaths_report(spark, smallest, out)
    # The manifest reads the files again: the first bundle is still whole.
    assert {(r.table, r.council_area): r.rows for r in manifest.collect()} == counts


def test_default_bundles_go_to_new_folders(spark, smallest):
    first = reports.deaths_report(spark, smallest).inputFiles()
    second = reports.deaths_report(spark, smallest).inputFiles()
    assert first and second and not set(first) & set(second)


def test_work_tables_live_under_the_checkpoint_folder(spark, smallest):
    root = checkpoint_root(spark)
    assert work_path(spark, "x", source=smallest).startswith(root + "/x-")
