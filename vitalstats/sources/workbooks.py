"""Spreadsheet workbooks (``.xlsx``) as tables.

Lookups and published counts arrive as workbooks: a sheet per lookup or per year, the data in a
cell range below title rows, with or without a header row. A workbook is a zip archive of XML
documents. Python only unpacks it, on the executors; Spark's XML functions read sheet names, shared
strings and cells. A workbook is a row from beginning to end, so nothing is shuffled.

Cells keep the text a spreadsheet shows for them: shared and inline strings as written, numbers as
stored (``2019``, ``12.5``), booleans as ``TRUE``/``FALSE``. Blank cells are null. Inside the range, a blank
row between data rows is kept as a row of nulls and blank rows after the last data row are dropped, as
spreadsheet readers do. Types are given afterwards with casts (:func:`typed`).
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from vitalstats.functions.names import snake_case_names

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_LAST_REF = re.compile(r"^([A-Z]+)([0-9]*)$")

# The parts of the XML documents that are read. A text stands in one element or in runs of its own.
_TEXT = "struct<t: string, r: array<struct<t: string>>>"
_SHEETS = "sheets struct<sheet: array<struct<_name: string, _id: string>>>"
_TARGETS = "Relationship array<struct<_Id: string, _Target: string>>"
_STRINGS = f"si array<{_TEXT}>"
_ROWS = f"sheetData struct<row: array<struct<_r: int, c: array<struct<_r: string, _t: string, v: string, `is`: {_TEXT}>>>>>"
_XML = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}


def column_number(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def parse_range(cell_range: str | None) -> tuple[int, int, int | None, int | None]:
    """``'A3:C150'`` -> (first row, first column, last row, last column), 1-based inclusive.

    ``'A3:C'`` has no last row, and ``None`` is the whole sheet.
    """
    if not cell_range:
        return 1, 1, None, None
    first, _, last = cell_range.upper().partition(":")
    m1, m2 = _CELL_REF.match(first), _LAST_REF.match(last or first)
    if not m1 or not m2:
        raise ValueError(f"not a cell range: {cell_range!r}")
    return (int(m1.group(2)), column_number(m1.group(1)),
            int(m2.group(2)) if m2.group(2) else None, column_number(m2.group(1)))


def workbook_files(spark: SparkSession, folder: str, file_pattern: str = "*.xlsx") -> DataFrame:
    """The workbooks in ``folder``: ``path`` and binary ``content``."""
    # Files are packed into read splits by size, so decoding work, which grows with file size,
    # is balanced without shuffling the file bytes.
    return (spark.read.format("binaryFile").option("pathGlobFilter", file_pattern)
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))


def _unpacked(files: DataFrame) -> DataFrame:
    """``path`` and ``parts``: the XML documents of each workbook by their names inside it."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(data)) as book:
                    parts = {n: book.read(n).decode("utf-8-sig") for n in book.namelist() if re.fullmatch(r"xl/(_rels/)?[^/]+\.(xml|rels)|xl/worksheets/[^/]+\.xml", n)}
                yield pd.DataFrame({"path": [path], "parts": [parts]})

    return files.select("path", "content").mapInPandas(unpack, "path string, parts map<string, string>")


def _text(item: Column) -> Column:
    """A text, or its runs end to end."""
    return F.coalesce(item["t"], F.array_join(item["r"]["t"], ""))


def _column_number(reference: Column) -> Column:
    """The column of a cell reference: ``AB7`` -> 28."""
    letters = F.split(F.regexp_extract(reference, "^[A-Z]+", 0), "")
    return F.aggregate(letters, F.lit(0), lambda n, x: n * 26 + F.ascii(x) - 64)


@F.pandas_udf(ArrayType(StringType()))
def _column_names(heads: pd.Series) -> pd.Series:
    """The column names that a sheet's first row of the range gives."""
    return heads.map(lambda cells: snake_case_names([c or f"x{i}" for i, c in enumerate(cells, 1)]))


def read_sheet_rows(files: DataFrame, sheets: str | list[str] | None = None,
                    cell_range: str | None = None) -> DataFrame:
    """Rows ``(path, sheet, row, cells, head)`` of the chosen sheets of every workbook.

    ``files`` has a row per workbook, with ``path`` and binary ``content``. ``sheets`` is one sheet
    name, a list of names, a regular expression given as ``re:<pattern>`` matched against whole sheet
    names, or None for each workbook's first sheet. Sheets a workbook lacks are skipped. ``cells`` has the
    range's width, or that of the widest row if the range is open; ``head`` names them by the first row.
    """
    first_row, first_column, last_row, last_column = parse_range(cell_range)
    if sheets is None:
        chosen = F.col("number") == 0
    elif isinstance(sheets, str) and sheets.startswith("re:"):
        chosen = F.col("sheet").rlike(rf"\A(?:{sheets[3:]})\z")
    else:
        chosen = F.col("sheet").isin([sheets] if isinstance(sheets, str) else list(sheets))
    part = lambda name: F.try_element_at("parts", F.lit(name))
    books = _unpacked(files).select(
        "path", "parts", F.from_xml(part("xl/workbook.xml"), _SHEETS, _XML)["sheets"]["sheet"].alias("sheets"),
        F.from_xml(part("xl/_rels/workbook.xml.rels"), _TARGETS, _XML)["Relationship"].alias("targets"),
        F.transform(F.from_xml(part("xl/sharedStrings.xml"), _STRINGS, _XML)["si"], _text).alias("strings"))
    target = F.filter("targets", lambda t: t["_Id"] == F.col("id"))[0]["_Target"]
    document = F.when(target.startswith("/"), F.substring(target, 2, 1_000)).otherwise(F.concat(F.lit("xl/"), target))
    found = (books.select("path", "parts", "targets", "strings", F.posexplode("sheets").alias("number", "s"))
             .select("path", "parts", "targets", "strings", "number", F.col("s._name").alias("sheet"), F.col("s._id").alias("id")).where(chosen)
             .select("path", "sheet", "strings", F.from_xml(F.try_element_at("parts", document), _ROWS, _XML)["sheetData"]["row"].alias("rows")))

    def cell(c: Column, place: Column) -> Column:
        kind = c["_t"]
        value = (F.when(kind == "inlineStr", _text(c["is"])).when(kind == "s", F.get("strings", c["v"].cast("int")))
                 .when(kind == "b", F.when(c["v"] == "1", "TRUE").otherwise("FALSE")).otherwise(c["v"]))
        return F.struct(F.coalesce(_column_number(c["_r"]), place + 1).alias("column"), value.alias("value"))

    inside = lambda x, low, high: (x >= low) & (x <= high) if high is not None else x >= low
    rows = F.transform("rows", lambda r, i: F.struct(F.coalesce(r["_r"], i + 1).alias("row"), F.filter(
        F.transform(r["c"], cell), lambda c: (c["value"] != "") & inside(c["column"], first_column, last_column)).alias("cells")))
    rows = F.filter(rows, lambda r: inside(r["row"], first_row, last_row) & (F.size(r["cells"]) > 0))
    width = F.lit(last_column) if last_column else F.array_max(F.transform("rows", lambda r: F.array_max(r["cells"]["column"])))

    def spread(cells: Column) -> Column:
        at = lambda c: F.array_position(cells["column"], c).cast("int") - 1
        return F.transform(F.sequence(F.lit(first_column), F.col("width")), lambda c: F.when(at(c) >= 0, F.get(cells["value"], at(c))))

    found = found.select("path", "sheet", rows.alias("rows")).where(F.size("rows") > 0).select("*", width.alias("width"))
    first = F.when(F.col("rows")[0]["row"] == first_row, F.col("rows")[0]["cells"]).otherwise(F.slice(F.col("rows")[0]["cells"], 1, 0))
    # Each row brings the blank ones before it.
    placed = F.transform("rows", lambda r, i: F.struct(F.when(i > 0, F.get("rows", i - 1)["row"] + 1).otherwise(first_row).alias("from"), r["row"].alias("to"), r["cells"].alias("own")))
    # The names come before the rows are taken apart, so that they are made once for each sheet.
    return (found.select("path", "sheet", "width", "rows", _column_names(spread(first)).alias("head"))
            .select("path", "sheet", "width", "head", F.inline(placed))
            .select("path", "sheet", F.explode(F.sequence("from", "to")).alias("row"), "to", "own", "width", "head")
            .select("path", "sheet", "row", spread(F.when(F.col("row") == F.col("to"), F.col("own")).otherwise(F.slice("own", 1, 0))).alias("cells"), "head"))


def as_columns(rows: DataFrame, names: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Spread the ``cells`` of decoded rows into text columns ``names`` (snake_cased, unique),
    keeping the ``keep`` columns (``path``, ``sheet``, ``row``) in front."""
    clean = snake_case_names(names)
    cells = [F.col("cells").getItem(i).alias(n) for i, n in enumerate(clean)]
    return rows.select(*keep, *cells)


def read_workbooks(files: DataFrame, sheet: str | None = None, cell_range: str | None = None,
                   header: bool = True, names: list[str] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One table from the same sheet and range of every workbook of ``files``.

    With ``header`` the first row of the range names the columns of its workbook, in whatever order
    they stand there. The table has the columns ``names``, by default those of one workbook (a single
    row reaches the driver); a workbook that lacks one stops the read with an error. Without a header
    ``names`` go to the columns by position. Columns are text; see :func:`typed`.
    """
    rows = read_sheet_rows(files, sheet, cell_range)
    if not header:
        if names is None:
            raise ValueError("give the column names of a sheet without a header")
        return as_columns(rows, names, keep)
    if names is None:
        first = rows.select("head").first()
        if first is None:
            raise ValueError("the workbooks have no such rows")
        names = first["head"]

    def column(name: str):
        place = F.array_position("head", name)
        missing = F.raise_error(F.concat(F.lit(f"no column {name} in "), F.col("path")))
        return F.when(place > 0, F.get("cells", place.cast("int") - 1)).otherwise(missing).alias(name)

    rows = rows.where(F.col("row") > parse_range(cell_range)[0])
    return rows.select(*keep, *map(column, snake_case_names(names)))


def read_yearly_sheets(files: DataFrame, cell_range: str | None, names: list[str],
                       year_pattern: str = r"(19|20)[0-9]{2}", keep: tuple[str, ...] = ()) -> DataFrame:
    """The same range of every sheet named for a year, across workbooks, tagged with ``year``.

    ``names`` are the columns of the range (sheets of published counts carry their header in
    title rows above it). A year present in two workbooks appears twice.
    """
    rows = read_sheet_rows(files, f"re:{year_pattern}", cell_range)
    return as_columns(rows, names, keep=("sheet", *keep)).select(
        *keep, *snake_case_names(names), F.col("sheet").cast("int").alias("year"))


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns of a decoded sheet: ``{"year": "int", "pop": "bigint"}``.

    Numbers come as stored (``2019`` or ``2019.0``); a cell that does not parse becomes null.
    """
    return df.withColumns({c: F.expr(f"try_cast(try_cast(`{c}` AS double) AS {t})")
                           if t in ("int", "bigint", "smallint", "tinyint")
                           else F.expr(f"try_cast(`{c}` AS {t})")
                           for c, t in types.items()})
