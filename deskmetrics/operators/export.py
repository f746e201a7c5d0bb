"""Export helpers: spreadsheet-safe text and CSV files that read back unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, TimestampType

from deskmetrics.config import EXPORT_TEXT_LIMIT

# Control characters a spreadsheet cell cannot hold; tab, LF and CR are allowed.
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"

# Options that make Spark's CSV writer and reader agree byte for byte.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n",
}


def sanitize_text(c: Column, limit: int = EXPORT_TEXT_LIMIT) -> Column:
    """Cut to ``limit`` code points, then drop control characters (in that order)."""
    return F.regexp_replace(F.substring(c, 1, limit), CONTROL_CHARS, "")


def export_sanitize(df: DataFrame, keep: tuple[str, ...] = ("ticket_id", "exported_at"),
                    limit: int = EXPORT_TEXT_LIMIT) -> DataFrame:
    """Every text column cut and cleaned for spreadsheet export; ±infinity in
    floating-point columns becomes null and zoned timestamps lose their zone
    (a cell cannot hold either); others unchanged."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType) and field.name not in keep:
            cols.append(sanitize_text(c, limit).alias(field.name))
        elif isinstance(field.dataType, TimestampType):
            cols.append(c.cast("timestamp_ntz").alias(field.name))
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.when(F.abs(c) != float("inf"), c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def iso_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, with ``.ffffff`` only when microseconds are non-zero."""
    text = ts.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: timestamps in ISO form, numbers in decimal form."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            cols.append(iso_text(c).alias(field.name))
        else:
            cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV part files with a header line (no byte-order mark)."""
    as_text(df).write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, columns) -> DataFrame:
    """Read a folder written by ``write_csv``, every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def file_profile(spark, path: str, text_columns) -> DataFrame:
    """What a folder written by ``write_csv`` holds, told by reading it back.

    One row per column: its ``position`` and ``column_name`` from the header, the
    ``records``, how many values are ``filled``, and for ``text_columns`` the
    ``characters`` of all values together.
    """
    found = spark.read.options(**CSV_OPTIONS).csv(path)
    names = found.columns
    found = found.toDF(*[f"c{i}" for i in range(len(names))])
    totals = found.agg(F.count(F.lit(1)).alias("records"), *[
        F.struct(F.count_if(F.length(c) > 0).alias("filled"), F.coalesce(F.sum(F.length(c)), F.lit(0)).alias("characters")).alias(c)
        for c in found.columns])
    rows = F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), F.col("records").alias("records"),
        F.col(f"c{i}.filled").alias("filled"),
        (F.col(f"c{i}.characters") if name in text_columns else F.lit(None)).cast("long").alias("characters"))
        for i, name in enumerate(names)])
    return totals.select(F.inline(rows))


def write_downloads(downloads: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV to a folder of its name under ``out_dir`` and return
    the profile of all files as read back."""
    profiles = []
    for name, table in downloads.items():
        write_csv(table, f"{out_dir}/{name}")
        texts = {f.name for f in table.schema.fields if isinstance(f.dataType, StringType)}
        profile = file_profile(table.sparkSession, f"{out_dir}/{name}", texts)
        profiles.append(profile.select(F.lit(name).alias("download"), "*"))
    found = profiles[0]
    for more in profiles[1:]:
        found = found.unionByName(more)
    return found
