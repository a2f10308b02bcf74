"""Building blocks: size-checked broadcast, lookup and regex joins, rolling frames, reshaping."""

from __future__ import annotations

import re

from vitalstats.operators.joins import bounded_broadcast, lookup_join, lookup_size, regex_left_join
from vitalstats.operators.reshape import complete_sum, pivot_measures, unpivot
from vitalstats.operators.windows import rolling_frame


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_broadcast_checks_size(spark):
    big = spark.range(10_000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, max_rows=100), "k")
        unhinted = big.join(bounded_broadcast(small, max_rows=5), "k")
        assert "BroadcastHashJoin" in plan_text(hinted)
        assert "BroadcastHashJoin" not in plan_text(unhinted)
        assert hinted.count() == unhinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bounded_broadcast_checks_bytes(spark):
    big = spark.range(10_000).withColumnRenamed("id", "k")
    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(10)], "k long, text string")
    assert lookup_size(wide) == (10, 10 * (8 + 1000))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(wide, max_bytes=20_000), "k")
        unhinted = big.join(bounded_broadcast(wide, max_bytes=5_000), "k")
        assert "BroadcastHashJoin" in plan_text(hinted)
        assert "BroadcastHashJoin" not in plan_text(unhinted)
        assert hinted.count() == unhinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_size_of_empty_and_null_values(spark):
    empty = spark.createDataFrame([], "k long, text string")
    assert lookup_size(empty) == (0, 0)
    nulls = spark.createDataFrame([(None, None), (1, "ab")], "k long, text string")
    assert lookup_size(nulls) == (2, 8 + 8 + 2)


def test_lookup_size_of_nested_values(spark):
    nested = spark.createDataFrame([(["ab", "c"], {"k": 1})], "tags array<string>, m map<string,int>")
    # Nested values count by the length of their JSON text: ["ab","c"] and {"k":1}.
    assert lookup_size(nested) == (1, len('["ab","c"]') + len('{"k":1}'))


def test_lookup_join_matches_nulls(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("z", 3)], "k string, v int")
    right = spark.createDataFrame([("a", "A"), (None, "NULL"), ("a", "A2")], "key string, label string")
    got = sorted((r.v, r.label) for r in lookup_join(left, right, [("k", "key")]).collect())
    assert got == [(1, "A"), (1, "A2"), (2, "NULL"), (3, None)]
    anti = lookup_join(left, right, [("k", "key")], how="left_anti")
    assert [r.v for r in anti.collect()] == [3]


def test_regex_left_join_against_python(spark):
    texts = ["I21", "I25", "I26", "C34", None, "i21", "XI2"]
    rules = [("I2[0-5]", "ischaemic"), ("I2[12]", "infarct"), ("I2", "any I2"), ("^C", "cancer")]
    left = spark.createDataFrame([(t,) for t in texts], "code string")
    rdf = spark.createDataFrame(rules, "pattern string, label string")
    got = sorted(((r.code, r.label) for r in regex_left_join(left, "code", rdf, "pattern").collect()),
                 key=str)
    want = []
    for t in texts:
        hits = [lbl for p, lbl in rules if t is not None and re.search(p, t)]
        want += [(t, h) for h in hits] or [(t, None)]
    assert got == sorted(want, key=str)


def test_rolling_frame_full_frames_only(spark):
    rows = [("a", y, float(y - 2000), 10.0) for y in range(2014, 2024)]
    rows += [("b", 2014, 1.0, None), ("b", 2015, 2.0, 5.0), ("b", 2016, 3.0, 5.0)]
    df = spark.createDataFrame(rows, "g string, year int, d double, p double")
    out = rolling_frame(df, ["g"], "year", 3, means={"d_mean": "d", "p_mean": "p"},
                        totals={"p_total": "p"}, strict=("p",))
    got = {(r.g, r.year): (r.d_mean, r.p_mean, r.p_total) for r in out.collect()}
    for y in range(2016, 2024):
        ds = [float(x - 2000) for x in range(y - 2, y + 1)]
        assert got[("a", y)] == (sum(ds) / 3, 10.0, 30.0)
    assert got[("b", 2016)] == (2.0, None, None)
    assert len(got) == 9


def test_complete_sum_is_null_when_a_value_is_missing(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", None)], "k string, v int")
    got = {r.k: r.s for r in df.groupBy("k").agg(complete_sum("v").alias("s")).collect()}
    assert got == {"a": 3, "b": None}


def test_pivot_then_unpivot_round_trip(spark):
    rows = [("x", "0-9", 1), ("x", "10-19", 2), ("y", None, 3), ("y", "10-19", None)]
    long = spark.createDataFrame(rows, "id string, band string, n int")
    wide = pivot_measures(long, ["id"], "band", ["0-9", "10-19", None], ["n"], name="{label}")
    assert wide.columns == ["id", "0-9", "10-19", "NA"]
    back = unpivot(wide, ["id"], {"0-9": "0-9", "10-19": "10-19", "NA": "NA"}, "band", "n")
    got = {(r.id, r.band): r.n for r in back.collect()}
    assert got == {("x", "0-9"): 1, ("x", "10-19"): 2, ("x", "NA"): None,
                   ("y", "0-9"): None, ("y", "10-19"): None, ("y", "NA"): 3}
