"""Whether two sources of the same tickets agree."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import parse_timestamp, strip

COMPARED = ("contact", "status", "created_at", "closed_at", "resolution", "category")
_DATES = ("created_at", "closed_at")


def _same_moment(a: str, b: str) -> Column:
    """Both unreadable or missing, or less than a minute apart."""
    one, other = parse_timestamp(a), parse_timestamp(b)
    near = F.abs(one - other) < F.expr("INTERVAL '1' MINUTE")
    return (one.isNull() & other.isNull()) | F.coalesce(near, F.lit(False))


def source_reconciliation(exported: DataFrame, board: DataFrame) -> DataFrame:
    """One row per ticket id of either table: where it was found, and which fields differ.

    Both tables have one row per ticket and the columns in ``COMPARED``.  Texts
    are compared without surrounding white space, case and the way accents are
    composed, and null equals an empty text; categories are compared as sets.
    Rows without an id are left out.
    """
    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t))

    def side(df: DataFrame, name: str) -> DataFrame:
        rows = df.where(F.col("ticket_id").isNotNull())
        texts = [(F.col(c) if c in _DATES else F.coalesce(c, F.lit(""))).alias(f"{name}_{c}") for c in COMPARED]
        return rows.select(F.col("ticket_id").cast("string").alias("ticket_id"), F.lit(True).alias(name), *texts)

    plain = lambda text: F.lower(strip(text))
    tokens = lambda text: F.array_sort(F.array_distinct(F.filter(F.transform(F.split(text, ";"), plain), lambda t: t != "")))
    both = side(exported, "export").join(side(board, "crm"), "ticket_id", "full")
    # null where a ticket is missing on one side, so only shared tickets' texts are composed
    shared = F.col("export") & F.col("crm")
    composable = [f"{s}_{c}" for s in ("export", "crm") for c in COMPARED if c not in _DATES]
    both = both.withColumns({c: composed(F.when(shared, F.col(c)).otherwise(F.lit(""))) for c in composable})

    def same(c: str) -> Column:
        a, b = f"export_{c}", f"crm_{c}"
        if c in _DATES:
            return _same_moment(a, b)
        return tokens(F.col(a)) == tokens(F.col(b)) if c == "category" else plain(F.col(a)) == plain(F.col(b))

    differing = F.array_compact(F.array(*[F.when(~same(c), F.lit(c)) for c in COMPARED]))
    return both.select(
        "ticket_id",
        F.when(shared, F.lit("both")).when(F.col("export"), F.lit("export")).otherwise(F.lit("crm")).alias("found_in"),
        F.when(shared, differing).otherwise(F.array().cast("array<string>")).alias("differing"))
