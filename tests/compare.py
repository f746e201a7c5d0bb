"""Result comparison used by the tests: multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("ticket_export", "telemetry_report", "check_log", "crm_stages", "crm_owners",
          "crm_assoc_batches", "crm_contacts", "crm_ticket_pages", "export_files", "file_deliveries",
          "workbook_files", "documents")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def differences(got_cols, got_rows, want_cols, want_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two results (empty when equal)."""
    problems = []
    if list(got_cols) != list(want_cols):
        problems.append(f"columns {list(got_cols)} != {list(want_cols)}")
        return problems
    g, w = normalised(got_rows), normalised(want_rows)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    close = lambda a, b: (a == b) or (isinstance(a, float) and isinstance(b, float)
                                      and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9))
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            problems.append(f"got {a}\n   want {b}")
            if len(problems) >= limit:
                break
    return problems
