"""A key for every row, for tables whose ids can be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from deskmetrics.session import require_checkpoint_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called so."""
    while name in docs.columns:
        name += "_"
    return name


def with_row_keys(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``docs`` with a number that is unique per row, and the name of its column.

    Whole-number ids that are never null or repeated serve as they are.  Else a
    checkpoint holds the numbered table, so every later read sees the same
    numbers, and Spark's cleaner can free it once the result is written.
    """
    if isinstance(docs.schema[id_col].dataType, IntegralType):
        if docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
            return docs, id_col
    require_checkpoint_dir(docs.sparkSession)
    row = free_name(docs, "row_key")
    return docs.withColumn(row, F.monotonically_increasing_id()).checkpoint(), row
