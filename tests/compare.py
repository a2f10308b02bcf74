"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["death_records", "population_estimates", "council_areas", "icd10_codes",
          "icd10_hierarchy", "grouping_rules", "summary_list", "first_letter_categories",
          "published_death_counts"]


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, odd, ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


#: Spark types and the statement types that stand for them. A sum of whole numbers is wider there.
TYPES = {"int": {"INTEGER"}, "bigint": {"BIGINT", "HUGEINT"}, "timestamp": {"TIMESTAMP", "TIMESTAMP WITH TIME ZONE"},
         "timestamp_ntz": {"TIMESTAMP"}, "string": {"VARCHAR"}, "double": {"DOUBLE"}, "boolean": {"BOOLEAN"}, "date": {"DATE"}}


def type_differences(spark_df, folder: str, sql: str) -> list[str]:
    """Columns whose Spark type is not the one that the statement gives."""
    _, described = duckdb_rows(folder, f"DESCRIBE {sql}")
    wanted = {row[0]: row[1] for row in described}
    return [f"{name}: {got} is not {wanted.get(name)}" for name, got in spark_df.dtypes if wanted.get(name) not in TYPES.get(got, ())]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Describe how the Spark result and the SQL result differ (empty when equal as multisets).

    Doubles are compared to 9 significant digits; column names must match in order.
    """
    cols, expected = duckdb_rows(folder, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got != want:
        extra, missing = got - want, want - got
        problems.append(f"rows spark={sum(got.values())} sql={sum(want.values())}; "
                        f"{sum(extra.values())} only in spark, {sum(missing.values())} only in sql")
        problems += [f"  spark only: {r}" for r in list(extra)[:limit]]
        problems += [f"  sql only:   {r}" for r in list(missing)[:limit]]
    return problems
