"""Lookup files as CSV, read the way a CSV reader with header and ``NA`` handling reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstats.functions.names import normalise_names


def read_csv_lookup(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a headed CSV: fields trimmed, empty and ``NA`` fields null, headers snake_case.

    Give ``schema`` (a DDL string) for typed columns; otherwise every column is text.
    """
    reader = (spark.read.option("header", "true").option("nullValue", "NA")
              .option("emptyValue", None).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
              .option("mode", "PERMISSIVE"))
    if schema:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return normalise_names(reader.csv(path))
