"""Date text to UTC timestamps without zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions._cache import reusable
from deskmetrics.functions.text import _col, strip

# ISO date, optionally with a time (space or 'T'), a fraction and 'Z' or an offset ±HH:MM.
ISO_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
               r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$")
# Day-first date with hours and minutes, e.g. 08/11/2025 22:42.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


@reusable
def parse_timestamp(c: Column | str) -> Column:
    """Parse ISO or day-first date text into a UTC ``timestamp_ntz``.

    A value with ``Z`` or an offset is converted to UTC; a value without one
    is taken as UTC.  Junk, empty text and impossible dates give null.  The
    result never depends on the session time zone.
    """
    return parse_stripped_timestamp(strip(_col(c)))


@reusable
def parse_stripped_timestamp(s: Column | str) -> Column:
    """``parse_timestamp`` of text already stripped of surrounding space."""
    s = _col(s)
    part = lambda start, length: F.substring(s, start, length)
    number = lambda start: part(start, 2).try_cast("int")
    # both formats have fixed places once the pattern fits; a zone is the last 1 or 6 characters
    offset = (F.length(s) > 19) & part(-6, 1).isin("+", "-")
    zone_length = F.when(s.endswith("Z"), F.lit(1)).when(offset, F.lit(6)).otherwise(F.lit(0))
    iso_local = F.left(s, F.length(s) - zone_length).try_cast("timestamp_ntz")
    ahead = F.when(offset, (number(-5) * 3600 + number(-2) * 60)
                   * F.when(part(-6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))).otherwise(F.lit(0))
    dmy_local = F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), F.lit(" "),
                         part(12, 5), F.lit(":00")).try_cast("timestamp_ntz")
    return (F.when(s.rlike(ISO_PATTERN), F.timestamp_add("SECOND", -ahead, iso_local))
            .when(s.rlike(DAY_FIRST_PATTERN), dmy_local))
