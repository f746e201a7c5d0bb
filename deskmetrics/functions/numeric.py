"""Lenient number parsing for hand-made reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions._cache import reusable
from deskmetrics.functions.text import _col

# A decimal number with optional exponent; Java's casts also take "12d" or "inf".
DECIMAL = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$"


@reusable
def to_number(c: Column | str) -> Column:
    """Text read as a decimal number (``26`` and ``26.0`` are equal); junk,
    infinities, null and NaN give null."""
    text = _col(c).cast("string")
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


@reusable
def to_metric(c: Column | str) -> Column:
    """An event count where ``-``, ``–``, junk and null all mean zero."""
    return F.coalesce(to_number(c), F.lit(0.0))
