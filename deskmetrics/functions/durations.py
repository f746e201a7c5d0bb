"""Durations held as hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions._cache import reusable
from deskmetrics.functions.text import _col, strip
from deskmetrics.functions.numeric import to_number

# Exactly three signed integer parts, e.g. 50:30:00 or -1:30:00.
HMS_PATTERN = r"^([+-]?[0-9]+):([+-]?[0-9]+):([+-]?[0-9]+)$"


@reusable
def hms_to_hours(c: Column | str) -> Column:
    """``H:M:S`` text to hours: h + m/60 + s/3600, each part with its own sign.

    No range check, so hours may pass 24 and minutes may pass 59; anything
    other than three integer parts is null.
    """
    return hms_to_hours_stripped(strip(c))


@reusable
def hms_to_hours_stripped(s: Column | str) -> Column:
    """``hms_to_hours`` of text already stripped of surrounding space."""
    s = _col(s)
    part = lambda i: F.regexp_extract(s, HMS_PATTERN, i).cast("double")
    return F.when(s.rlike(HMS_PATTERN), part(1) + part(2) / 60.0 + part(3) / 3600.0)


@reusable
def ms_to_hours(c: Column | str) -> Column:
    """Milliseconds (text or number) to hours; junk and NaN give null."""
    return to_number(_col(c).cast("string")) / 3_600_000.0


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from one timestamp without zone to another, whatever the session's time zone."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)").cast("double") / 3600.0
