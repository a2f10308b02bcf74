"""Plan shape: filters and column selections reach the parquet scan, windows are partitioned,
no row-at-a-time Python runs in the analysis, and the registrations are scanned once per count
table."""

from __future__ import annotations

import pytest

from vitalstats.jobs import causes, rates


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_year_filter_and_columns_reach_the_scan(spark, smallest):
    plan = executed_plan(rates.death_cohort(spark, smallest))
    assert "PushedFilters: [IsNotNull(YEAR_OF_REGISTRATION), GreaterThanOrEqual(YEAR_OF_REGISTRATION,2014)" in plan
    counts = executed_plan(rates.annual_rates_by_band(spark, smallest))
    # The rate tables read three registration columns, not all ten.
    assert "ReadSchema: struct<YEAR_OF_REGISTRATION:int,AGE:int,COUNCIL_AREA:string>" in counts


def test_rolling_windows_are_partitioned(spark, smallest):
    import re
    plan = optimized_plan(rates.rolling_rates(spark, smallest))
    specs = re.findall(r"windowspecdefinition\(([a-z_]+)#\d+, ([a-z_]+)#\d+, year#\d+ ASC", plan)
    assert specs and set(specs) == {("council_area", "age_band")}


def test_count_tables_scan_registrations_once(spark, smallest):
    plan = executed_plan(causes.deaths_by_summary(spark, smallest))
    # The count is read from the checkpointed reduction, which scanned the registrations once.
    assert "death_records.parquet" not in plan


def test_classified_deaths_never_shuffles_registrations(spark, smallest):
    """Every lookup, the rule matches included, is joined by broadcast: the registration rows
    stream through map-side joins with no exchange of their own."""
    plan = executed_plan(causes.classified_deaths(spark, smallest))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 3


@pytest.mark.parametrize("job", [rates.rolling_rates, rates.annual_rates_by_group,
                                 rates.period_rates_by_band, rates.all_ages_rates],
                         ids=lambda j: j.__name__)
def test_registrations_are_counted_by_hash(spark, smallest, job):
    """Registration rows are counted into cells by a hash aggregation before anything else; the
    sort-based aggregation that carries the area name sees only cells and population rows."""
    plan = executed_plan(job(spark, smallest))
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "death_records.parquet" in line]
    assert scans
    for i in scans:
        # Walk up from the registration scan to its first shuffle: only projections, filters
        # and the partial hash aggregation lie between.
        depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
        above = []
        for line in reversed(lines[:i]):
            d = len(line) - len(line.lstrip(" :+-"))
            if d < depth:
                above.append(line.strip(" :+-"))
                depth = d
                if above[-1].startswith("Exchange"):
                    break
        assert above and above[-1].startswith("Exchange")
        assert not any(node.startswith("SortAggregate") for node in above)
        assert any(node.startswith("HashAggregate") for node in above)
