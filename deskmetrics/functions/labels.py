"""Classifications of single values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions._cache import reusable
from deskmetrics.config import (SLA_CLASS_NO_DATA, SLA_CLASS_ON_TIME, SLA_CLASS_OVERDUE,
                                SLA_ON_TIME_PHRASE, SLA_OVERDUE_PHRASE, TIER_CRITICAL,
                                TIER_HIGH, TIER_LOW, TIER_MEDIUM)
from deskmetrics.functions.text import _col


@reusable
def sla_class(sla_first: Column | str) -> Column:
    """On time, overdue, or no data (null and 'late' included)."""
    low = F.lower(_col(sla_first))
    return (F.when(F.coalesce(low.contains(SLA_ON_TIME_PHRASE), F.lit(False)), F.lit(SLA_CLASS_ON_TIME))
            .when(F.coalesce(low.contains(SLA_OVERDUE_PHRASE), F.lit(False)), F.lit(SLA_CLASS_OVERDUE))
            .otherwise(F.lit(SLA_CLASS_NO_DATA)))


@reusable
def severity_tier(rounded_pct: Column | str) -> Column:
    """Tier of an incident type from its rounded share of all events."""
    p = _col(rounded_pct)
    return (F.when(p >= 30, F.lit(TIER_CRITICAL)).when(p >= 10, F.lit(TIER_HIGH))
            .when(p >= 1, F.lit(TIER_MEDIUM)).otherwise(F.lit(TIER_LOW)))
