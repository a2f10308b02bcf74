"""Measures for areas with few deaths, each against a plain search over small tables."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalstats.functions.ages import AGE_GROUPS
from vitalstats.jobs import comparisons, rates
from vitalstats.plans import disclosure, series, smoothing


def cheapest_cut(counts, least, cost):
    """The best of all cuts into stretches of ``least`` months or more."""
    found = []
    for n in range(len(counts) // least):
        for breaks in itertools.combinations(range(1, len(counts)), n):
            edges = [0, *breaks, len(counts)]
            if all(b - a >= least for a, b in itertools.pairwise(edges)):
                total = sum(cost - 2 * sum(counts[a:b]) * (math.log(sum(counts[a:b]) / (b - a)) if sum(counts[a:b]) else 0) for a, b in itertools.pairwise(edges))
                found.append((round(total, 7), n, breaks))
    return [0, *min(found)[2]]


def test_stretches_are_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(1)
    for k in range(60):
        counts = rng.poisson(np.repeat(rng.choice([0, 1, 3, 12], 4), 4))
        assert series.stretches(counts, least=3, cost=4.0) == cheapest_cut(counts.tolist(), 3, 4.0), counts
    # The same step up and down again: either break alone costs the same, and the earlier one holds.
    assert series.stretches(np.array([0, 0, 9, 9, 0, 0]), least=2, cost=1.0) == cheapest_cut([0, 0, 9, 9, 0, 0], 2, 1.0)


def registry_rows(spark, rows):
    return spark.createDataFrame(rows, "council_area string, date_of_registration date, underlying_cause_of_death string")


def test_series_break_and_cluster_where_planted(spark):
    """Invented deaths: area 01 has a burst in mid-2018 and a higher level from 2021 on; others are steady."""
    rows = []
    for k in range(120):
        day = date(2014 + k // 12, k % 12 + 1, 5)
        rows += [("01", day, "I219")] * (2 + 20 * (k in (54, 55)) + 6 * (k >= 84)) + [("02", day, "I50")] * 30 + [("03", day, "C34")]
    rows += [(None, date(2018, 1, 1), "I219"), ("01", None, "I219"), ("01", date(2018, 1, 1), None), ("01", date(2013, 12, 31), "I219")]
    found = series.monthly_series(registry_rows(spark, rows)).checkpoint()
    stretches = series.cause_level_breaks(found).where("council_area = '01'").orderBy("first_month").collect()
    assert date(2021, 1, 1) in [r.first_month for r in stretches]
    assert sum(r.deaths for r in stretches) == sum(r[0] == "01" and r[1] is not None and r[1].year >= 2014 and r[2] is not None for r in rows)
    assert stretches[0].change is None and stretches[-1].change == stretches[-1].monthly_mean / stretches[-2].monthly_mean
    clusters = {r.council_area: r for r in series.death_clusters(found).collect()}
    assert clusters["01"].p_value < 0.01 and clusters["01"].first_month in (date(2018, 7, 1), date(2021, 1, 1))
    assert "03" not in clusters  # the only area with its chapter: nothing is unexpected
    assert sorted(series.death_clusters(found).collect()) == sorted(clusters.values())


def test_cluster_equals_a_plain_scan():
    rng = np.random.default_rng(5)
    scan = series.Scan(np.arange(1, 13) / 78, longest=5)
    for total in (1, 2, 7, 60):
        counts = rng.multinomial(total, scan.shares)
        best = (0.0, 0, 0)
        for length, i in itertools.product(range(1, 6), range(12)):
            o, e = counts[i:i + length].sum(), total * scan.shares[i:i + length].sum()
            if i + length <= 12 and o > e:
                score = o * math.log(o / e) + ((total - o) * math.log((total - o) / (total - e)) if total > o else 0)
                best = max(best, (round(score, 7), -i, -length))
        start, end, _, _, score, p = scan.cluster(counts, rng)
        assert (round(score, 7), -start, start - end) == best
        sums = np.concatenate([np.zeros((20_000, 1), int), rng.multinomial(total, scan.shares, 20_000).cumsum(axis=1)], axis=1)
        highest = scan.scores(sums[:, scan.ends] - sums[:, scan.starts], total).max(axis=1)
        assert abs((highest >= score - 1e-7).mean() - p) < 0.05


def changes(counts, hidden, small):
    """Small counts that take another value in some table with the same totals and shown counts."""
    free, rows, columns = sorted(hidden), {}, {}
    for (i, j) in free:
        rows[i], columns[j] = rows.get(i, 0) + counts[i, j], columns.get(j, 0) + counts[i, j]
    moved = set()

    def fill(k, rows, columns, values):
        if k == len(free):
            if not any(rows.values()) and not any(columns.values()):
                moved.update(c for c, v in zip(free, values) if v != counts[c])
            return
        i, j = free[k]
        for v in range(min(rows[i], columns[j]) + 1):
            fill(k + 1, {**rows, i: rows[i] - v}, {**columns, j: columns[j] - v}, [*values, v])

    fill(0, rows, columns, [])
    return {c for c in small if c in moved}


def test_no_small_count_can_be_worked_out():
    """All tables with the same totals are tried."""
    rng = random.Random(4)
    given_up = 0
    for _ in range(150):
        counts = {(i, j): rng.choice([0, 0, 1, 2, 5, 6]) for i in range(3) for j in range(3)}
        small = {c for c, n in counts.items() if 1 <= n <= 4}
        hidden = disclosure.hidden_cells(counts)
        if hidden is None:
            given_up += 1
            assert changes(counts, set(counts), small) != small
            continue
        assert small <= hidden and changes(counts, hidden, small) == small
        for cell in hidden - small:  # each of them is needed
            assert changes(counts, hidden - {cell}, small) != small
    assert 0 < given_up < 150


def test_publishable_counts_are_true_or_hidden(spark, smallest, odd):
    for folder in (smallest, odd):
        got = comparisons.publishable_counts(spark, folder).toPandas()
        true = comparisons.clean_registry(spark, folder).where("usable and year_of_registration between 2014 and 2023")
        year_totals = {r[0]: r[1] for r in true.groupBy("year_of_registration").count().collect()}
        areas = got["council_area"].nunique()
        assert len(got) == 10 * areas * (len(AGE_GROUPS) + 1) and not got.duplicated(["year", "council_area", "age_group"]).any()
        cells = got[(got["council_area"] != disclosure.ALL_AREAS) & (got["age_group"] != "all_ages")]
        assert not cells["deaths"].between(1, 4).any()
        for year, own in got[(got["council_area"] == disclosure.ALL_AREAS) & (got["age_group"] == "all_ages")].groupby("year"):
            assert own["deaths"].isna().all() or own["deaths"].item() == year_totals.get(year, 0)


@pytest.mark.parametrize("seed", range(6))
def test_prior_is_the_likeliest(seed):
    """Against a search over a fine grid of shapes and means."""
    rng = np.random.default_rng(seed)
    people = rng.integers(500, 50_000, 12).tolist()
    deaths = rng.poisson(np.array(people) * 0.002 * (rng.gamma(2.0, 0.5, 12) if seed % 2 else 1)).tolist()

    def likelihood(shape, mean):
        return sum(math.lgamma(shape + d) - math.lgamma(shape) + shape * math.log(shape / (shape + mean * p)) + d * math.log(mean * p / (shape + mean * p))
                   for d, p in zip(deaths, people))

    common = sum(deaths) / sum(people)
    best = max(likelihood(math.exp(a), common * math.exp(m)) for a in np.linspace(-3, 12, 151) for m in np.linspace(-0.8, 0.8, 81))
    one_rate = sum(d * math.log(common * p) - common * p for d, p in zip(deaths, people))
    prior = smoothing.gamma_prior(deaths, people)
    if prior is None:
        assert best <= one_rate + 1e-3
    else:
        assert best - 1e-9 <= likelihood(prior[0], prior[0] / prior[1]) <= best + 0.02 and best > one_rate


def test_smoothed_rates_lie_between(spark, smallest):
    assert smoothing.gamma_prior([0, 0], [10, 20]) is None
    rows = comparisons.smoothed_young_rates(spark, smallest).toPandas()
    annual = rates.annual_rates_by_group(spark, smallest).where("year >= 2019 and age_group = '20-24'").groupBy("council_area").agg(F.sum("deaths")).collect()
    own = rows[rows["age_group"] == "20-24"].set_index("council_area")["deaths"]
    assert all(own[a] == n for a, n in annual if a in own.index) and len(own) > 20
    for _, group in rows.groupby("age_group"):
        pooled = 100_000 * group["deaths"].sum() / group["pop"].sum()
        assert group["smoothed_rate"].min() >= min(group["deaths_rate"].min(), pooled) - 1e-9
        assert group["smoothed_rate"].max() <= max(group["deaths_rate"].max(), pooled) + 1e-9
        assert group["smoothed_rate"].std() <= group["deaths_rate"].std() + 1e-9


@pytest.mark.parametrize("folder", ["smallest", "larger"])
def test_years_add_up_to_the_gap_in_life_expectancy(spark, smallest, folder):
    path = smallest if folder == "smallest" else smallest.replace("sf0.001", "sf0.01")
    tables = comparisons.life_tables(spark, path).toPandas()
    got = comparisons.life_expectancy_gaps(spark, path).toPandas()
    known = tables[tables["pop"].notna()].groupby(["sex", "age_group"])[["deaths", "pop"]].sum()
    whole = {}
    for sex in ("1", "2"):
        alive, lived = 1.0, 0.0
        for k, g in enumerate(AGE_GROUPS):
            m, n, a = known.loc[(sex, g), "deaths"] / known.loc[(sex, g), "pop"], (1, 4, 5)[min(k, 2)], 0.5 if k else 0.1
            q = min(1.0, n * m / (1 + n * (1 - a) * m)) if k < 19 else 1.0
            lived += alive / m if k == 19 else n * alive * (1 - q) + n * a * alive * q
            alive *= 1 - q
        whole[sex] = lived
    births = tables[(tables["age_group"] == "0") & tables["ex"].notna()].set_index(["council_area", "sex"])["ex"]
    added = got.groupby(["council_area", "sex"])["years"].sum()
    assert not got.duplicated(["council_area", "sex", "age_group", "icd_chapter"]).any()
    assert set(added.index) <= set(births.index) and (folder == "smallest" or len(added) > 5)
    for (area, sex), years in added.items():
        assert years == pytest.approx(births[area, sex] - whole[sex], abs=1e-6)
