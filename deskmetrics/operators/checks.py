"""One-to-one technical checks: typing and effectiveness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import CHECK_BAD_PHRASE, CHECK_DONE_PHRASE, CHECK_GOOD_PREFIX
from deskmetrics.functions import lower_strip, pct, to_number

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _iso_date(c: Column) -> Column:
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def load_checks(raw: DataFrame) -> DataFrame:
    """Typed check log: rows without a specialist dropped (legend rows with
    text stay), counts and rate as numbers, ISO dates as dates, text verbatim.
    Absent columns come out null (and so count zero downstream)."""
    text = lambda c: F.col(c) if c in raw.columns else F.lit(None).cast("string")
    kept = raw.where(F.col("specialist").isNotNull())
    return kept.select(
        *[text(c).alias(c) for c in ("report_month", "specialist", "kind", "manager")],
        *[to_number(text(c)).alias(c) for c in ("sessions", "incident_sessions", "incident_rate")],
        _iso_date(text("checked_on")).alias("checked_on"),
        *[text(c).alias(c) for c in ("check_state", "initial_result", "action")],
        _iso_date(text("followed_up_on")).alias("followed_up_on"), text("followup_result").alias("followup_result"))


def bad_and_improved() -> tuple[Column, Column]:
    """Whether a check was bad at first, and whether it was good at the follow-up then."""
    bad = F.coalesce(lower_strip("initial_result") == CHECK_BAD_PHRASE, F.lit(False))
    return bad, bad & F.coalesce(lower_strip("followup_result").startswith(CHECK_GOOD_PREFIX), F.lit(False))


def _effectiveness_aggs():
    bad, improved = bad_and_improved()
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(F.col("check_state").contains(CHECK_DONE_PHRASE), F.lit(False))).alias("done"),
            F.count_if(bad).alias("bad"),
            F.count_if(improved).alias("improved")]


def check_effectiveness(checks: DataFrame) -> DataFrame:
    """Rows, done, initially bad, improved at follow-up and improvement share."""
    rows = checks.where(F.col("specialist").isNotNull())
    return rows.agg(*_effectiveness_aggs()).withColumn("improved_pct", pct("improved", "bad"))


def check_effectiveness_by_month(checks: DataFrame) -> DataFrame:
    """Check effectiveness per report month."""
    rows = checks.where(F.col("specialist").isNotNull())
    out = rows.groupBy("report_month").agg(*_effectiveness_aggs())
    return out.withColumn("improved_pct", pct("improved", "bad"))
