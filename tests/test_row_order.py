"""Rows of the sorted tables come in their published order, nulls last."""

from __future__ import annotations

import pytest

from vitalstats.jobs import causes, rates

MOST_FIRST = "deaths"

#: Each job and its sort columns; deaths go from most to fewest, the others up.
ORDERS = [
    (rates.rolling_rates, ["council_area", "age_band", "year"]),
    (causes.deaths_by_letter, ["council_area", "year", MOST_FIRST, "condition_category"]),
    (causes.period_by_summary, ["council_area", "age_band", MOST_FIRST, "nrs_sum_list"]),
    (causes.period_by_family, ["council_area", "age_band", MOST_FIRST, "icd_10_family"]),
    (causes.young_causes, ["council_area", "age_band", MOST_FIRST, "code1", "icd3_description"]),
    (causes.young_causes_by_summary, ["council_area", "age_band", MOST_FIRST, "nrs_sum_list"]),
]


@pytest.mark.parametrize("job,columns", ORDERS, ids=lambda x: getattr(x, "__name__", ""))
def test_rows_are_sorted(spark, odd, job, columns):
    def place(row):
        return [(row[c] is None, 0 if row[c] is None else -row[c] if c == MOST_FIRST else row[c]) for c in columns]

    places = [place(row) for row in job(spark, odd).collect()]
    assert len(places) > 1
    assert places == sorted(places)
