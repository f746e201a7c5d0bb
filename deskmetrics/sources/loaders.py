"""Loading the three kinds of dropped files whatever their format.

Files ending in ``.xlsx`` are read as workbooks, everything else as CSV; both
go through the same header rules and are landed together as one canonical
table plus a rejection list.  DataFrames that already carry export headers
(for instance read by another tool) can be brought to canonical names with
``canonical_columns`` and checked with ``check_ticket_columns``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.sources import csv_files, workbooks
from deskmetrics.sources.csv_files import FileKind


def parse_any(file_name: str, content: bytes, kind: FileKind) -> Iterator[dict]:
    """Parse one file by its extension."""
    if file_name.lower().endswith(".xlsx"):
        yield from workbooks.parse_workbook(file_name, content, kind)
    else:
        yield from csv_files.parse_file(file_name, content, kind)


def load_files(files: DataFrame, kind_name: str, out_dir: str,
               folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land every file of one kind (CSV or workbook) from a table of dropped
    files (``file_name``, ``folder``, ``content``)."""
    kind = csv_files.KINDS[kind_name]
    chosen = files.where(F.col("folder") == (folder or kind.name))
    parsed = csv_files.parse_files(chosen, kind, parser=parse_any)
    return csv_files.land_parsed(parsed, kind, out_dir)


def canonical_columns(df: DataFrame) -> DataFrame:
    """Rename export headers to canonical ticket columns (the header rules of
    CSV landing: normalised, the first alias present wins, unknown columns
    kept as they are)."""
    found = csv_files._ticket_match(df.columns)
    names = list(df.columns)
    winners = set(found.values())
    for canon, i in found.items():
        names[i] = canon
    for i, h in enumerate(df.columns):
        if i not in winners and csv_files.normalise_header(h) in {
                a for aliases in csv_files.TICKET_HEADER_ALIASES.values() for a in aliases}:
            names[i] = f"_shadowed_{i}"
    out = df.toDF(*names)
    return out.drop(*[n for n in names if n.startswith("_shadowed_")])


def check_ticket_columns(df: DataFrame) -> DataFrame:
    """Reject a ticket table that has neither a contact nor a resolution column."""
    if "contact" not in df.columns and "resolution" not in df.columns:
        raise ValueError("a ticket table needs a contact or a resolution column")
    return df
