"""Reading the landed Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of a landed ticket export row, in export order.
TICKET_EXPORT_COLUMNS = (
    "ticket_id", "export_file", "exported_at", "subject", "contact", "description", "priority",
    "status", "closed_at", "sla_close", "close_hms", "responded", "resolution", "category",
    "sla_first", "close_range", "contact_ids", "created_at", "owner", "pipeline", "source",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
