"""Jobs over landed tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``ticket_export.parquet`` …).
"""
