"""Readers and writers: Parquet tables, dropped CSV files, CRM pages, workbooks."""
