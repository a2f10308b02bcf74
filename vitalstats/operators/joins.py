"""Joins against lookup tables.

Lookups (code dictionary, hierarchy, rules, area links) are small and fixed in size, but a
broadcast must never depend on that assumption: ``bounded_broadcast`` measures the lookup
(rows, and bytes from the lengths of its values) and broadcasts it only under both bounds; above
them the join is left to the planner (sort-merge or shuffled hash, or a broadcast chosen by
adaptive execution from the real shuffle size).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

#: Largest lookup, in rows, that is shipped whole to every executor.
LOOKUP_MAX_ROWS = 2_000_000

#: Largest lookup, in bytes of its values, that is shipped whole to every executor.
LOOKUP_MAX_BYTES = 256 * 1024 * 1024


def _value_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: text and binary by their length, nested values by the length of
    their JSON form, and 8 bytes for any other value."""
    parts = []
    for field in df.schema.fields:
        col = df[field.name]
        if isinstance(field.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(col), F.lit(0)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(col)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return reduce(lambda a, b: a + b, parts, F.lit(0)).cast("long")


def lookup_size(df: DataFrame) -> tuple[int, int]:
    """``(rows, bytes)`` of ``df``, measured in one aggregate pass. Pass only lookups: measuring a
    frame derived from a large table would scan it."""
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(_value_bytes(df)), F.lit(0)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"])


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS,
                      max_bytes: int = LOOKUP_MAX_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of
    values, else ``df`` unchanged."""
    rows, size = lookup_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def lookup_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]],
                how: str = "left", max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Join a lookup onto ``left`` where each ``(left_col, right_col)`` pair is equal, nulls
    matching nulls. Only the left key columns are kept.

    ``right`` must not share non-key column names with ``left``; rename before joining.
    """
    l_alias, r_alias = left.alias("_l"), bounded_broadcast(right, max_rows).alias("_r")
    cond: Column | None = None
    for lc, rc in on:
        c = F.col(f"_l.{lc}").eqNullSafe(F.col(f"_r.{rc}"))
        cond = c if cond is None else cond & c
    right_keys = {rc for _, rc in on}
    cols = [F.col(f"_l.{c}") for c in left.columns]
    if how not in ("left_anti", "left_semi", "anti", "semi"):
        cols += [F.col(f"_r.{c}") for c in right.columns if c not in right_keys]
    return l_alias.join(r_alias, cond, how).select(*cols)


def regex_left_join(left: DataFrame, text_col: str, rules: DataFrame, pattern_col: str,
                    max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """One row per left row and rule whose pattern is found anywhere in ``text_col``.

    Unanchored, case-sensitive Java regex. A left row that no rule matches, or whose text is
    null, stays once with the rule columns null. Run it on *distinct* texts and equi-join the
    result back: the cost is texts x rules, not rows x rules. Every rule has to meet every text, so
    Spark can only broadcast the rules; more than ``max_rows`` or ``LOOKUP_MAX_BYTES`` of them are
    refused with an error.
    """
    rows, size = lookup_size(rules)
    if rows > max_rows or size > LOOKUP_MAX_BYTES:
        raise ValueError(f"too many rules to match at once: {rows} rows, {size} bytes")
    return left.join(F.broadcast(rules), F.regexp_like(left[text_col], rules[pattern_col]), "left")
