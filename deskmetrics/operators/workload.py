"""Team workload reports: per-owner load and the age of the open backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import NO_DATA
from deskmetrics.functions import parse_timestamp, pct
from deskmetrics.operators.kpis import positive_close
from deskmetrics.operators.sla import sla_compliance
from deskmetrics.operators.stats import exact_quantiles, merge_rows

# Upper bounds (days) of the backlog age buckets; older tickets fall in the last one.
AGE_BUCKETS = ((1, "0-1 d"), (3, "1-3 d"), (7, "3-7 d"), (14, "7-14 d"), (30, "14-30 d"))
OLDEST_BUCKET = "30+ d"


def owner_workload(df: DataFrame) -> DataFrame:
    """Per ticket owner (blank or missing read as 'Sin dato'): tickets,
    unanswered count and share, open tickets, and exact median and P90 days
    to close over positive durations.

    Owners are many at scale, so the per-owner quantiles go through the
    distributed path whenever one owner has too many distinct durations.
    """
    owned = df.withColumns({
        "owner_label": _owner_label(),
        "close_days": F.col("close_hours") / 24.0})
    base = owned.groupBy("owner_label").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if("unanswered").alias("unanswered"),
        F.count_if(~F.col("is_closed")).alias("open"))
    quant = exact_quantiles(owned, "close_days", [0.5, 0.9], ["median_close_days", "p90_close_days"],
                            by=["owner_label"], where=positive_close()).drop("n")
    merged = merge_rows([base, quant], ["owner_label"])
    return merged.select(F.col("owner_label").alias("owner"), "tickets", "unanswered",
                         pct("unanswered", "tickets").alias("unanswered_pct"), "open",
                         "median_close_days", "p90_close_days")


def _owner_label():
    return F.when(F.coalesce(F.trim("owner"), F.lit("")) == "", F.lit(NO_DATA)).otherwise(F.col("owner"))


def owner_sla(df: DataFrame) -> DataFrame:
    """First-response and close SLA compliance per ticket owner (blank or
    missing read as 'Sin dato'), two rows per owner."""
    out = sla_compliance(df.withColumn("owner_label", _owner_label()), by=("owner_label",))
    return out.withColumnRenamed("owner_label", "owner")


def open_backlog_age(df: DataFrame) -> DataFrame:
    """Open tickets of each export file by age at export time (days since
    creation): buckets 0-1, 1-3, 3-7, 7-14, 14-30 and 30+ days; tickets
    without a readable creation date are counted under 'Sin dato'."""
    created = parse_timestamp("created_at")
    # differences of zone-less timestamps, so the session time zone plays no part
    age = F.timestamp_diff("MICROSECOND", created, F.col("exported_at").cast("timestamp_ntz")) / 86_400_000_000.0
    bucket = F.when(created.isNull(), F.lit(NO_DATA))
    for upper, label in AGE_BUCKETS:
        bucket = bucket.when(age < upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(OLDEST_BUCKET))
    open_rows = df.where(~F.col("is_closed"))
    return (open_rows.groupBy("export_file", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("open_tickets"), F.max("exported_at").alias("exported_at"))
            .select("export_file", "exported_at", "age_bucket", "open_tickets"))


def first_response_stats(df: DataFrame) -> DataFrame:
    """Per creation month (``YYYY-MM`` of the parsed creation date, 'Sin
    dato' when unreadable): tickets, tickets with a first-response time, and
    the mean and exact median / P90 of first-response hours (zeros kept)."""
    months = df.withColumn("created_month", F.coalesce(
        F.date_format(parse_timestamp("created_at"), "yyyy-MM"), F.lit(NO_DATA)))
    base = months.groupBy("created_month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("first_response_hours").alias("with_first_response"),
        F.avg("first_response_hours").alias("mean_first_response_hours"))
    quant = exact_quantiles(months, "first_response_hours", [0.5, 0.9],
                            ["median_first_response_hours", "p90_first_response_hours"],
                            by=["created_month"]).drop("n")
    merged = merge_rows([base, quant], ["created_month"])
    return merged.select("created_month", "tickets", "with_first_response", "mean_first_response_hours",
                         "median_first_response_hours", "p90_first_response_hours")
