"""Small ticket tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.sources.tables import TICKET_EXPORT_COLUMNS

_TYPES = {"ticket_id": "bigint", "exported_at": "timestamp_ntz"}
SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in TICKET_EXPORT_COLUMNS)


def tickets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A ticket_export-shaped table; unspecified columns are null."""
    full = []
    for i, r in enumerate(rows):
        base = {"ticket_id": i + 1, "export_file": "f1.csv", "exported_at": dt.datetime(2026, 6, 1)}
        base.update(r)
        full.append(tuple(base.get(c) for c in TICKET_EXPORT_COLUMNS))
    return spark.createDataFrame(full, SCHEMA)
