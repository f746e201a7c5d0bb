"""Tables that jobs keep between runs, one Parquet folder per run.

A run writes its result to a new folder and never touches earlier ones.  Spark
puts a ``_SUCCESS`` file into a folder once all of it is written, so readers
take finished folders only and a stopped run leaves nothing to repair.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Completely written folders that match a glob pattern, in order of name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(s.getPath().getParent()) for s in found or [])


def _newest(spark: SparkSession, state_dir: str) -> str | None:
    found = finished_folders(spark, f"{state_dir}/*/rows")
    return found[-1].removesuffix("/rows") if found else None


def current_table(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The table as last written (None before the first run)."""
    newest = _newest(spark, state_dir)
    return spark.read.parquet(f"{newest}/rows") if newest else None


def merged_exports(spark: SparkSession, state_dir: str) -> set[str]:
    """Names of the exports that the current table holds."""
    newest = _newest(spark, state_dir)
    return {r[0] for r in spark.read.parquet(f"{newest}/exports").collect()} if newest else set()


def write_table(rows: DataFrame, exports: set[str], state_dir: str) -> DataFrame:
    """Write ``rows`` as the new current table, with the names of its exports beside it."""
    spark = rows.sparkSession
    newest = _newest(spark, state_dir)
    number = int(newest.rsplit("/", 1)[1].split("-")[0]) + 1 if newest else 1
    folder = f"{state_dir}/{number:08d}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(e,) for e in sorted(exports)], "export_file string").coalesce(1).write.parquet(f"{folder}/exports")
    rows.write.parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")


def pending_exports(rows: DataFrame, done: set[str], only: set[str] | None = None) -> set[str]:
    """Exports in ``rows`` (one name per monthly file) that are not merged yet."""
    names = {r[0] for r in rows.select("export_file").distinct().collect()}
    return {n for n in names if n not in done and (only is None or n in only)}
