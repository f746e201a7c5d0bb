"""Tickets, sessions and technical checks of each specialist side by side."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import SEGMENT_SPECIALIST
from deskmetrics.functions import pct, to_number
from deskmetrics.operators.checks import bad_and_improved
from deskmetrics.operators.enrich import derive_tickets
from deskmetrics.sources.csv_files import normalise_header


def with_plain_names(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``specialist``: the name in ``column`` without accents, case and
    extra white space.  Rows with no or an empty name go.

    Only distinct names are passed to Python.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(normalise_header)

    names = df.select(F.col(column).alias("_name")).where("_name is not null").distinct()
    names = names.select("_name", plain("_name").alias("_plain")).where("_plain != ''")
    return df.join(names, F.col(column) == F.col("_name")).withColumn("specialist", F.col("_plain")).drop("_name", "_plain")


def specialist_profile(tickets: DataFrame, telemetry: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per specialist found in ``tickets`` (one row each) or telemetry lines.

    A side that doesn't know the specialist counts 0.
    """
    own = derive_tickets(tickets).where(F.col("segment") == SEGMENT_SPECIALIST)
    own = with_plain_names(own, "contact_name").groupBy("specialist").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if("unanswered").alias("unanswered"))
    sessions = with_plain_names(telemetry, "specialist").groupBy("specialist").agg(
        *[F.sum(to_number(c)).alias(c) for c in ("sessions", "incident_sessions")])
    bad, improved = bad_and_improved()
    checked = with_plain_names(checks, "specialist").groupBy("specialist").agg(
        F.count_if(bad).alias("bad_checks"), F.count_if(improved).alias("improved_checks"))
    both = own.join(sessions, "specialist", "full").join(checked, "specialist", "left").na.fill(0)
    return both.select("specialist", "tickets", "unanswered", "sessions", "incident_sessions",
                       pct("incident_sessions", "sessions").alias("incident_pct"), "bad_checks", "improved_checks")
