"""Text and arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions._cache import reusable
from deskmetrics.config import NO_DATA

# Leading or trailing Unicode white space (tabs, no-break and ideographic spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@reusable
def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


@reusable
def lower_strip(c: Column | str) -> Column:
    """Stripped and lower-cased text."""
    return F.lower(strip(c))


@reusable
def no_data(c: Column | str) -> Column:
    """A missing value read as the ``Sin dato`` label."""
    return F.coalesce(_col(c), F.lit(NO_DATA))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100·n/d as a double, and 0 when d is 0 or missing."""
    n, d = _col(numerator), _col(denominator)
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * n.cast("double") / d.cast("double"))


def rnd(c: Column | str, decimals: int) -> Column:
    """Round with exact halves going to the even neighbour (12.5 → 12)."""
    return F.bround(_col(c).cast("double"), decimals)
