"""Column helpers against plain-Python versions of the same rules, on small rows with odd values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vitalstats.functions.ages import AGE_BANDS, AGE_GROUPS, age_band, age_group
from vitalstats.functions.codes import (CHAPTERS, cause_override, chapter_of_code, code_prefix,
                                        csv_text, summary_label)
from vitalstats.functions.names import snake_case_names
from vitalstats.functions.rates import byar_lower, byar_upper, crude_rate, period_label

AGES = [None, -1, 0, 1, 4, 5, 9, 10, 19, 24, 25, 84, 85, 89, 90, 91, 120, 999]


def python_band(age):
    if age is None or age < 0:
        return None
    if age >= 90:
        return "90+"
    lo = age - age % 10
    return f"{lo}-{lo + 9}"


def python_group(age):
    if age is None or age < 0:
        return None
    if age == 0:
        return "0"
    if age <= 4:
        return "1-4"
    if age >= 90:
        return "90+"
    lo = age - age % 5
    return f"{lo}-{lo + 4}"


def test_age_labels(spark):
    df = spark.createDataFrame([(a,) for a in AGES], "age int")
    got = {r.age: (r.band, r.group) for r in
           df.select("age", age_band("age").alias("band"), age_group("age").alias("group")).collect()}
    assert got == {a: (python_band(a), python_group(a)) for a in AGES}


def test_label_lists():
    assert AGE_BANDS == ["0-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79",
                         "80-89", "90+"]
    assert AGE_GROUPS[:4] == ["0", "1-4", "5-9", "10-14"] and AGE_GROUPS[-1] == "90+"
    assert len(AGE_GROUPS) == 20


def python_byar(m, pop, z=1.96):
    if pop in (None, 0):
        return None, None, None
    rate = m / pop * 1e5
    lower = None if m == 0 else m * (1 - 1 / (9 * m) - z / (3 * math.sqrt(m))) ** 3 / pop * 1e5
    m1 = m + 1
    upper = m1 * (1 - 1 / (9 * m1) + z / (3 * math.sqrt(m1))) ** 3 / pop * 1e5
    return rate, lower, upper


@pytest.mark.parametrize("m,pop", [(0, 1000), (1, 1000), (3, 250), (12.4, 5321.6), (500, 90000),
                                   (4, 0), (4, None)])
def test_rates_and_limits(spark, m, pop):
    df = spark.createDataFrame([(float(m), None if pop is None else float(pop))], "m double, p double")
    r = df.select(crude_rate("m", "p").alias("rate"), byar_lower("m", "p").alias("lower"),
                  byar_upper("m", "p").alias("upper")).first()
    want = python_byar(m, pop)
    for got, exp in zip((r.rate, r.lower, r.upper), want):
        assert (got is None and exp is None) or got == pytest.approx(exp, rel=1e-12)


def test_period_label(spark):
    assert spark.range(1).select(period_label(2019, 2023).alias("p")).first().p == "2019-2023"


def python_chapter(code):
    import re
    if code is None:
        return None
    for letters, pattern, label in CHAPTERS:
        if (code[:1] in set(letters)) or (pattern and re.search(pattern, code)):
            return label
    return None


# Made-up codes: well-formed, lower case, punctuation, the D ranges, and a code whose range
# pattern appears after the first character.
CODES = [None, "A09", "B99", "C34", "D05", "D49", "D50", "D89", "D90", "E11", "G30", "H66",
         "I21", "i21", "J18", "U07", "V89", "Y87", "Z99", "XD1", "9D0", "", " I2", "R99", "1D55"]


def test_chapter_of_code(spark):
    df = spark.createDataFrame([(c,) for c in CODES], "code string")
    got = {r.code: r.ch for r in df.select("code", chapter_of_code("code").alias("ch")).collect()}
    assert got == {c: python_chapter(c) for c in CODES}


def test_code_prefix_keeps_text_as_given(spark):
    df = spark.createDataFrame([("I219",), (" I21",), ("i21.9",), (None,), ("C3",)], "c string")
    assert [r.p for r in df.select(code_prefix("c").alias("p")).collect()] == \
        ["I21", " I2", "i21", None, "C3"]


def test_exact_cause_and_summary_labels(spark):
    rows = [("Y870", "Y87", None, "XX.  External"), ("Y873", "Y87", "Rule", "XX.  External"),
            ("C349", "C34", "Rule", "II.  Neoplasms"), ("K703", "K70", None, "XI. Digestive"),
            ("Q999", "Q99", None, None), (None, None, "Rule", None)]
    df = spark.createDataFrame(rows, "cause string, code1 string, rule string, chapter string")
    df = df.withColumn("rule", F.coalesce(cause_override("cause"), F.col("rule")))
    got = [r.s for r in df.select(summary_label("code1", "rule", "chapter").alias("s")).collect()]
    assert got == ["Intentional self-harm", "Rule", "Malignant neoplasms", "Other in XI. Digestive",
                   "Other in NA", None]


def test_csv_text(spark):
    df = spark.createDataFrame([(" a ",), ("NA",), ("",), ("  ",), (None,), ("NAB",)], "t string")
    assert [r.t for r in df.select(csv_text("t").alias("t")).collect()] == \
        ["a", None, None, None, None, "NAB"]


def test_snake_case_names():
    assert snake_case_names(["UPI_NUMBER", "YearOfRegistration", "% Change", "# Deaths",
                             "2019 Area", "a b", "a-b", "HTMLFile"]) == \
        ["upi_number", "year_of_registration", "percent_change", "number_deaths", "x2019_area",
         "a_b", "a_b_2", "html_file"]


def test_names_stay_unique_when_a_suffix_is_taken():
    assert snake_case_names(["a", "a_2", "a"]) == ["a", "a_2", "a_3"]
