"""Workbook decoding: shared and inline strings, numbers, booleans, skipped cells, blank rows,
cell ranges, headers and year sheets, on small workbooks built here with ``zipfile``."""

from __future__ import annotations

import base64
import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from vitalstats.jobs import workbooks as jobs
from plain_workbooks import sheet_cells
from vitalstats.sources.workbooks import (parse_range, read_sheet_rows, read_workbooks, read_yearly_sheets,
                                          typed, workbook_files)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_book(path, sheets: list[tuple[str, str]], shared: list[str]) -> None:
    """``sheets``: (name, sheetData inner XML). Sheet files sit in a subfolder, as usual."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                             for i, (n, _) in enumerate(sheets, 1)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                   + "".join(f'<Relationship Id="rId{i}" Target="worksheets/s{i}.xml"/>'
                             for i in range(1, len(sheets) + 1)) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + f'<si><r><t>rich </t></r><r><t>text</t></r></si></sst>')
        for i, (_, data) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')


LOOKUP = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Title</t></is></c></row>'
          '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" t="s"><v>2</v></c></row>'
          '<row r="4"><c r="A4" t="inlineStr"><is><t>A15 Disease</t></is></c><c r="C4"><v>12.5</v></c></row>'
          '<row r="6"><c r="A6" t="s"><v>3</v></c><c r="B6" t="b"><v>1</v></c><c r="C6"><v>7</v></c>'
          '<c r="D6" t="inlineStr"><is><t>outside</t></is></c></row>'
          '<row r="7"><c r="A7" t="inlineStr"><is><t></t></is></c></row>')
SHARED = ["Code Text", "Family", "% Share", "A16 Other"]


def test_parse_range():
    assert parse_range("A3:C150") == (3, 1, 150, 3)
    assert parse_range("AA1:AB2") == (1, 27, 2, 28)
    assert parse_range("A3:C") == (3, 1, None, 3)
    assert parse_range(None) == (1, 1, None, None)


def test_sheet_rows_reads_a_range(spark, tmp_path):
    write_book(tmp_path / "a.xlsx", [("Notes", '<row r="1"><c r="A1" t="s"><v>4</v></c></row>'), ("Lookup", LOOKUP)],
               SHARED)
    files = workbook_files(spark, str(tmp_path))
    read = lambda *which: [tuple(r)[1:4] for r in read_sheet_rows(files, *which).orderBy("row").collect()]
    # First sheet by default; the rich-text string joins its runs.
    assert read() == [("Notes", 1, ["rich text"])]
    assert read("Lookup", "A3:C20") == [("Lookup", 3, ["Code Text", "Family", "% Share"]),
                                        ("Lookup", 4, ["A15 Disease", None, "12.5"]),
                                        ("Lookup", 5, [None, None, None]),
                                        ("Lookup", 6, ["A16 Other", "TRUE", "7"])]
    assert read("Lookup", "B2:B5") == [("Lookup", 2, [None]), ("Lookup", 3, ["Family"])]
    assert read("Missing") == []


def test_read_workbooks_unions_a_folder(spark, tmp_path):
    for i in range(3):
        write_book(tmp_path / f"book{i}.xlsx", [("Notes", ""), ("Lookup", LOOKUP)], SHARED)
    df = read_workbooks(workbook_files(spark, str(tmp_path)), sheet="Lookup", cell_range="A3:C20")
    assert df.columns == ["code_text", "family", "percent_share"]
    df = typed(df, {"percent_share": "double"})
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted([("A15 Disease", None, 12.5), (None, None, None),
                          ("A16 Other", "TRUE", 7.0)] * 3, key=repr)
    headless = read_workbooks(workbook_files(spark, str(tmp_path)), sheet="Lookup", cell_range="A4:B6",
                              header=False, names=["code", "flag"])
    assert headless.count() == 9 and headless.columns == ["code", "flag"]


def test_read_yearly_sheets_tags_years(spark, tmp_path):
    def sheet(n):
        return (f'<row r="1"><c r="A1" t="inlineStr"><is><t>Deaths</t></is></c></row>'
                f'<row r="4"><c r="A4" t="inlineStr"><is><t>Area {n}</t></is></c><c r="B4"><v>{n}</v></c></row>')
    write_book(tmp_path / "a.xlsx", [("Contents", ""), ("2019", sheet(1)), ("2020", sheet(2))], [])
    write_book(tmp_path / "b.xlsx", [("2021", sheet(3)), ("Totals 2021", sheet(9))], [])
    df = typed(read_yearly_sheets(workbook_files(spark, str(tmp_path)), "A4:B10", ["Area", "Deaths"]),
               {"deaths": "bigint"})
    assert df.columns == ["area", "deaths", "year"]
    assert sorted(tuple(r) for r in df.collect()) == [("Area 1", 1, 2019), ("Area 2", 2, 2020),
                                                      ("Area 3", 3, 2021)]


def cells(number: int, *values: str) -> str:
    return f'<row r="{number}">' + "".join(f'<c r="{c}{number}" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in zip("ABC", values)) + "</row>"


def test_columns_follow_each_workbooks_own_header(spark, tmp_path):
    write_book(tmp_path / "a.xlsx", [("S", cells(1, "Code", "Name") + cells(2, "A1", "alpha"))], [])
    write_book(tmp_path / "b.xlsx", [("S", cells(1, "Name", "Code") + cells(2, "beta", "B1"))], [])
    files = workbook_files(spark, str(tmp_path))
    assert sorted(map(tuple, read_workbooks(files, names=["Code", "Name"]).collect())) == [("A1", "alpha"), ("B1", "beta")]
    with pytest.raises(Exception, match="no column price in"):
        read_workbooks(files, names=["Code", "Price"]).collect()


def test_open_range_reads_a_long_sheet_whole(spark, tmp_path):
    rows = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c></row>' for r in range(1, 120_001))
    write_book(tmp_path / "long.xlsx", [("S", rows)], [])
    found = read_workbooks(workbook_files(spark, str(tmp_path)), cell_range="A3:C", header=False, names=["n", "b", "c"])
    assert found.agg(F.count("n"), F.max(F.col("n").cast("int"))).first() == (119_998, 120_000)


def revisions(spark, path, books) -> set[tuple]:
    """Revisions of the published counts, by each sheet's own header."""
    areas = {r[0] for r in spark.read.parquet(f"{path}/council_areas.parquet").select("hscp2019name").collect()}
    seen: dict[tuple, list[int]] = {}
    for book in sorted(books, key=lambda b: b.path):
        for year in range(2000, 2030) if book.path.startswith("deaths-time-series-") else ():
            found = sheet_cells(base64.b64decode(book.content), str(year))
            groups = {"B": "all_ages"} | {c: v for (r, c), v in found.items() if r == 4 and c > "B"}
            for (r, c), value in found.items():
                if r > 4 and c in groups and found.get((r, "A")) in areas:
                    seen.setdefault((found[r, "A"], year, groups[c]), []).append(int(float(value)))
    return {(*k, len(v), v[0], v[-1], v[-1] - v[0], sum(a != b for a, b in zip(v, v[1:]))) for k, v in seen.items()}


@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_published_revisions_against_python(spark, folder, request):
    path = request.getfixturevalue(folder)
    want = revisions(spark, path, spark.read.parquet(f"{path}/workbooks.parquet").collect())
    assert set(map(tuple, jobs.published_revisions(spark, path).collect())) == want and want


def test_published_revisions_follow_the_header(spark, smallest, tmp_path):
    """Two age groups change places in one edition, header and counts alike: the result stays."""
    books = spark.read.parquet(f"{smallest}/workbooks.parquet").where("path like 'deaths-time-series-202%'").collect()
    want = revisions(spark, smallest, books)

    def swapped(content: str) -> str:
        out = io.BytesIO()
        with zipfile.ZipFile(io.BytesIO(base64.b64decode(content))) as old, zipfile.ZipFile(out, "w") as new:
            for name in old.namelist():
                text = old.read(name).decode()
                if "worksheets" in name:
                    text = re.sub(r'r="([DK])(\d+)"', lambda m: f'r="{"K" if m[1] == "D" else "D"}{m[2]}"', text)
                new.writestr(name, text)
        return base64.b64encode(out.getvalue()).decode()

    rows = [(b.path, swapped(b.content) if k == 1 else b.content) for k, b in enumerate(books)]
    spark.createDataFrame(rows, "path string, content string").write.parquet(str(tmp_path / "workbooks.parquet"))
    spark.read.parquet(f"{smallest}/council_areas.parquet").write.parquet(str(tmp_path / "council_areas.parquet"))
    assert set(map(tuple, jobs.published_revisions(spark, str(tmp_path)).collect())) == want


def test_workbook_table_is_read_whole(spark, smallest):
    hierarchy = jobs.workbook_ingest(spark, smallest)
    codes = [c for c in hierarchy.columns if "digit" in c or c.endswith("code")]
    assert hierarchy.select("path").distinct().count() == 2
    # Whatever the order of columns in an edition, a code never lands in another column.
    assert codes and hierarchy.where(F.col(codes[0]).rlike("^Chapter|Family$")).count() == 0
    assert jobs.yearly_sheet_ingest(spark, smallest).select("path", "year").distinct().count() == sum(range(6, 12))


def test_csv_lookup_round_trip(spark, smallest, tmp_path):
    """The code dictionary written as CSV (padded fields, NA and empty fields) reads back with
    fields trimmed and NA or empty as null, headers snake_cased."""
    from vitalstats.sources.csv_lookups import read_csv_lookup
    path = tmp_path / "codes.csv"
    # Made-up rows for the test.
    path.write_text('Code1,Description,V7\n A00 ,"Cholera, unspecified",3\nA01,NA,3\n'
                    'A010,,4\n  ,  Typhoid  ,4\n')
    df = read_csv_lookup(spark, str(path), "code1 string, description string, v7 int")
    assert df.columns == ["code1", "description", "v7"]
    assert [tuple(r) for r in df.collect()] == [("A00", "Cholera, unspecified", 3),
                                                ("A01", None, 3), ("A010", None, 4),
                                                (None, "Typhoid", 4)]
