"""SLA compliance, specialist figures and close-time breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import (SEGMENT_EXTERNAL, SEGMENT_SPECIALIST, SLA_LATE_PHRASE,
                                SLA_ON_TIME_PHRASE, SLA_OVERDUE_PHRASE)
from deskmetrics.functions import pct, sla_class
from deskmetrics.operators.kpis import positive_close
from deskmetrics.operators.stats import exact_quantiles, merge_rows

HISTOGRAM_BINS = 24


def _has(c: str, phrase: str):
    return F.coalesce(F.lower(F.col(c)).contains(phrase), F.lit(False))


def sla_compliance(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """On-time, overdue and late counts per SLA column (one pass, two rows
    per group of ``by``)."""
    aggs = []
    for name, c in (("first", "sla_first"), ("close", "sla_close")):
        aggs += [F.count_if(_has(c, SLA_ON_TIME_PHRASE)).alias(f"{name}_on_time"),
                 F.count_if(_has(c, SLA_OVERDUE_PHRASE)).alias(f"{name}_overdue"),
                 F.count_if(_has(c, SLA_LATE_PHRASE)).alias(f"{name}_late"),
                 F.count(c).alias(f"{name}_with_data")]
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("sla"), F.col(f"{name}_on_time").alias("on_time"),
                 F.col(f"{name}_overdue").alias("overdue"), F.col(f"{name}_late").alias("late"),
                 F.col(f"{name}_with_data").alias("with_data"))
        for name in ("first", "close")])
    long = wide.select(*by, F.inline(rows))
    return long.select(
        *by, "sla", "on_time", "overdue", "late", "with_data",
        pct("on_time", "with_data").alias("on_time_pct"),
        F.when(F.col("sla") == "close", F.col("overdue") + F.col("late"))
         .otherwise(F.col("overdue")).alias("breaches"))


def sla_compliance_by_month(df: DataFrame) -> DataFrame:
    """SLA compliance per export file, every month in one pass."""
    return sla_compliance(df, by=("export_file",))


def with_sla_class(df: DataFrame) -> DataFrame:
    return df.withColumn("sla_class", sla_class("sla_first"))


def specialist_kpis(df: DataFrame) -> DataFrame:
    """Ticket figures for specialists' own tickets (no view filter)."""
    spec = df.where(F.col("segment") == SEGMENT_SPECIALIST).withColumn(
        "close_days", F.col("close_hours") / 24.0)
    base = spec.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(_has("sla_first", SLA_ON_TIME_PHRASE)).alias("first_on_time"),
        F.count("sla_first").alias("first_with_data"),
        F.count("first_response_hours").alias("_first_known"))
    close = exact_quantiles(spec, "close_days", [0.5, 0.9], ["median_close_days", "p90_close_days"],
                            where=positive_close()).drop("n")
    first = exact_quantiles(spec, "first_response_hours", [0.5],
                            ["median_first_response_hours"]).drop("n")
    merged = merge_rows([base, close, first])
    return merged.select(
        "tickets", "first_on_time", "first_with_data",
        pct("first_on_time", "first_with_data").alias("first_on_time_pct"),
        "median_close_days", "p90_close_days",
        (F.col("_first_known") > 0).alias("has_first_response"),
        "median_first_response_hours")


def segment_close_times(df: DataFrame) -> DataFrame:
    """Median and P90 days to close for specialists and external clients, long form."""
    src = (df.where(F.col("segment").isin(SEGMENT_SPECIALIST, SEGMENT_EXTERNAL))
           .withColumn("close_days", F.col("close_hours") / 24.0))
    wide = exact_quantiles(src, "close_days", [0.5, 0.9], ["median", "p90"], by=["segment"],
                           where=positive_close())
    rows = F.array(F.struct(F.lit("median").alias("metric"), F.col("median").alias("days")),
                   F.struct(F.lit("p90").alias("metric"), F.col("p90").alias("days")))
    return wide.select("segment", F.inline(rows))


def segment_sla_crosstab(df: DataFrame) -> DataFrame:
    """Tickets of specialists and external clients by first-response SLA class."""
    src = with_sla_class(df.where(F.col("segment").isin(SEGMENT_SPECIALIST, SEGMENT_EXTERNAL)))
    return src.groupBy("segment", "sla_class").agg(F.count(F.lit(1)).alias("tickets"))


def close_days_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Tickets by days to close in ``bins`` equal-width bins over [min, max].

    A value on the edge of two bins belongs to the upper one, by the bounds as
    they are returned.
    """
    days = df.where(positive_close()).select((F.col("close_hours") / 24.0).alias("d"))
    bounds = days.agg(F.struct(F.min("d").alias("lo"), F.max("d").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / float(bins)
    lower = lambda b: lo + (b - 1) * width
    guess = F.least(F.greatest(F.floor((F.col("d") - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    # the division can miss the bin by one
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(
        guess + (F.col("d") >= lower(guess + 1)).cast("int") - (F.col("d") < lower(guess)).cast("int"), F.lit(bins)))
    counts = days.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("tickets"))
    return counts.select(
        F.col("bin").cast("int").alias("bin"),
        lower(F.col("bin")).alias("lower"),
        lower(F.col("bin") + 1).alias("upper"),
        "tickets")
