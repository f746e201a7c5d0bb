"""Spreadsheet workbooks (.xlsx) dropped next to the CSV exports.

A workbook is a zip of XML parts.  Each file is unpacked inside one task
with ``zipfile`` and ``xml.etree`` (cell values only: shared strings, inline
strings, numbers, booleans) and then goes through the same header matching
and row rules as a CSV file of its kind.  Which sheet and which header row
are read depends on the kind:

* tickets: the first sheet, header in row 1;
* telemetry: the first sheet whose lower-cased name contains ``todos``,
  else the first sheet; header in row 2;
* checks: the first sheet whose lower-cased name contains ``prueba`` (a
  workbook without one is rejected); header in row 4, header names trimmed,
  and the two ``Resultado`` columns named initial and follow-up in order.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from deskmetrics.sources import csv_files
from deskmetrics.sources.csv_files import FileKind, canonical_rows

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Canonical columns whose numeric cells are spreadsheet serial dates.
DATE_COLUMNS = {"closed_at", "created_at", "checked_on", "followed_up_on"}
DATE_ONLY_COLUMNS = {"checked_on", "followed_up_on"}
HEADER_ROW = {"tickets": 1, "telemetry": 2, "checks": 4}


class NumberCell(str):
    """Text of a numeric cell (so serial dates can be told from date text)."""


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    f = float(v)
    return str(int(f)) if f.is_integer() and "e" not in v.lower() and "." not in v else v


def sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    out = []
    for s in wb.findall("m:sheets/m:sheet", _NS):
        target = targets[s.get(_REL_ID)]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _cell_value(cell: ElementTree.Element, strings: list[str]) -> str | None:
    kind, value = cell.get("t"), cell.find("m:v", _NS)
    if kind == "inlineStr":
        return "".join(x.text or "" for x in cell.iter(f"{{{_NS['m']}}}t"))
    if value is None or value.text is None and kind != "b":
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text if kind in ("str", "e") else NumberCell(_number_text(value.text))


def sheet_rows(book: zipfile.ZipFile, path: str, strings: list[str]) -> Iterator[list[str | None]]:
    """Cell values of one sheet, row by row (row 1 first; gaps are None).

    The sheet is unpacked and read as a stream, so only one row is held.
    """
    due = 1
    with book.open(path) as part:
        for _, row in ElementTree.iterparse(part):
            if row.tag != f"{{{_NS['m']}}}row":
                continue
            # row and cell references are optional; without them, position counts
            at = int(row.get("r")) if row.get("r") else due
            yield from ([] for _ in range(due, at))
            cells: list[str | None] = []
            for c in row.findall("m:c", _NS):
                col = _column_index(c.get("r")) if c.get("r") else len(cells)
                cells += [None] * (col + 1 - len(cells))
                cells[col] = _cell_value(c, strings)
            yield cells
            due = at + 1
            row.clear()


def choose_sheet(kind_name: str, names: list[str]) -> int | None:
    """Index of the sheet read for a kind, or None when the workbook has none."""
    if not names:
        return None
    if kind_name == "telemetry":
        return next((i for i, n in enumerate(names) if "todos" in n.lower()), 0)
    if kind_name == "checks":
        return next((i for i, n in enumerate(names) if "prueba" in n.lower()), None)
    return 0


def serial_to_text(column: str, cell: str) -> str:
    """A numeric cell in a date column as ISO text; other cells unchanged."""
    if column not in DATE_COLUMNS or not isinstance(cell, NumberCell):
        return cell
    # a cell holds a fraction of a day, which only comes close to whole seconds
    stamp = dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(float(cell) * 86400))
    if column in DATE_ONLY_COLUMNS:
        return stamp.date().isoformat()
    return stamp.isoformat(sep=" ")


def _check_header(header: list[str | None]) -> list[str]:
    """Trimmed names; the first two 'Resultado' columns become initial and follow-up."""
    out, seen = [], 0
    for h in header:
        name = (h or "").strip()
        if name == "Resultado":
            name = ("Resultado inicial", "Resultado seguimiento")[min(seen, 1)]
            seen += 1
        out.append(name)
    return out


# What a workbook with damaged parts can raise while it is opened or read.
DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, IndexError, ValueError, EOFError)


def parse_workbook(file_name: str, content: bytes, kind: FileKind) -> Iterator[dict]:
    """Rows of one workbook for its kind, or one rejection record.

    A workbook that turns out to be damaged further on gives no rows either.
    """
    reject = lambda reason: {"file_name": file_name, "line_no": None, "rejected": reason}
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
        found = sheets(book)
        index = choose_sheet(kind.name, [n for n, _ in found])
        if index is None:
            yield reject("no sheet for this kind")
            return
        path, strings = found[index][1], shared_strings(book)
        lines = sum(1 for _ in sheet_rows(book, path, strings))   # reads it all once, before any row is passed on
    except DAMAGE:
        yield reject("not a readable workbook")
        return
    header_at = HEADER_ROW[kind.name]
    if lines < header_at:
        yield reject("no header row")
        return
    rows = sheet_rows(book, path, strings)
    header = [h if h is not None else "" for h in next(itertools.islice(rows, header_at - 1, None))]
    if kind.name == "checks":
        header = _check_header(header)
    yield from canonical_rows(file_name, header, rows, kind, convert=serial_to_text)


def scan_workbooks(files: DataFrame, kind_name: str, partitions: int | None = None) -> DataFrame:
    """Parse workbook files (``file_name``, ``content``) of one kind.

    Returns canonical rows (``rejected`` null) and rejection records in one
    DataFrame, as ``csv_files.parse_files`` does for CSV.
    """
    return csv_files.parse_files(files, csv_files.KINDS[kind_name], partitions, parser=parse_workbook)


def land_workbooks(files: DataFrame, kind_name: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land workbooks of one kind as the same canonical table and rejection
    list that CSV landing writes."""
    return csv_files.land_parsed(scan_workbooks(files, kind_name), csv_files.KINDS[kind_name], out_dir)
