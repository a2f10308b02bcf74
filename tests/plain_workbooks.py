"""A plain reader of small workbooks, to compare the distributed one with."""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def sheet_cells(data: bytes, sheet: str) -> dict[tuple[int, str], str]:
    """The cells of a sheet that hold something, by row number and column letters; none if it is missing."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        read = lambda name: ElementTree.fromstring(book.read(name))
        text = lambda e: "".join(t.text or "" for t in e.iter(f"{MAIN}t"))
        ids = {s.get("name"): s.get(ID) for s in read("xl/workbook.xml").iter(f"{MAIN}sheet")}
        if sheet not in ids:
            return {}
        target = next(r.get("Target") for r in read("xl/_rels/workbook.xml.rels") if r.get("Id") == ids[sheet])
        shared = [text(s) for s in read("xl/sharedStrings.xml")] if "xl/sharedStrings.xml" in book.namelist() else []
        out = {}
        for cell in read(target.lstrip("/") if target.startswith("/") else f"xl/{target}").iter(f"{MAIN}c"):
            value = text(cell) if cell.get("t") == "inlineStr" else cell.findtext(f"{MAIN}v")
            if value:
                letters, row = re.fullmatch(r"([A-Z]+)([0-9]+)", cell.get("r")).groups()
                out[int(row), letters] = shared[int(value)] if cell.get("t") == "s" else value
        return out
