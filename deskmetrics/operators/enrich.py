"""Per-ticket derivations: contact parts, durations, dates and flags.

Each function appends columns with built-in expressions only, so a chain of
them stays inside one whole-stage-codegen span next to the Parquet scan and
keeps the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import (CLOSED_BY_IT_PHRASE, DEFAULT_COMPANY_MARKER, ESCALATED_PHRASE,
                                SEGMENT_SPECIALIST, SEGMENT_STAFF, UNANSWERED_PHRASE)
from deskmetrics.sources.tables import TICKET_EXPORT_COLUMNS
from deskmetrics.functions import (clean_name, contact_segment, extract_email, hms_to_hours,
                                   lower_strip, ms_to_hours, parse_timestamp, strip)
from deskmetrics.functions.contact import contact_segment_stripped
from deskmetrics.functions.dates import parse_stripped_timestamp
from deskmetrics.functions.durations import hms_to_hours_stripped

CRITERIA = ("resolution", "category", "either")


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def with_contact_parts(df: DataFrame, contact: str = "contact",
                       company_marker: str = DEFAULT_COMPANY_MARKER) -> DataFrame:
    """Add ``contact_name``, ``email`` and ``segment`` from the contact text."""
    email = extract_email(contact)
    return df.withColumns({
        "contact_name": clean_name(contact),
        "email": email,
        "segment": contact_segment(contact, email, company_marker),
    })


def with_close_hours(df: DataFrame, mode: str = "hms") -> DataFrame:
    """Add ``close_hours`` and ``first_response_hours``.

    ``mode`` picks the source: ``hms`` reads the ``close_hms`` text, ``ms``
    reads ``close_ms`` / ``first_response_ms``, and ``auto`` uses milliseconds
    for the whole table when any row has a numeric value there (one extra
    aggregate, evaluated once as a scalar subquery).
    """
    has_ms = "close_ms" in df.columns
    hms = hms_to_hours("close_hms") if "close_hms" in df.columns else F.lit(None).cast("double")
    ms = ms_to_hours("close_ms") if has_ms else F.lit(None).cast("double")
    first = (ms_to_hours("first_response_ms") if "first_response_ms" in df.columns
             else F.lit(None).cast("double"))
    if mode == "hms" or (mode == "auto" and not has_ms):
        close = hms
    elif mode == "ms":
        close = ms
    elif mode == "auto":
        use_ms = df.agg(F.coalesce(F.max(ms.isNotNull()), F.lit(False))).scalar()
        close = F.when(use_ms, ms).otherwise(hms)
    else:
        raise ValueError(f"unknown duration mode {mode!r}")
    return df.withColumns({"close_hours": close, "first_response_hours": first})


def with_close_days(df: DataFrame) -> DataFrame:
    """Add ``close_days`` = ``close_hours`` / 24."""
    return df.withColumn("close_days", F.col("close_hours") / 24.0)


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Add ``created_ts`` and ``closed_ts`` as UTC ``timestamp_ntz``."""
    return df.withColumns({"created_ts": parse_timestamp("created_at"),
                           "closed_ts": parse_timestamp("closed_at")})


def unanswered_resolution(resolution: str = "resolution") -> Column:
    return _flag(lower_strip(resolution) == UNANSWERED_PHRASE)


def unanswered_category(category: str = "category") -> Column:
    return _flag(F.lower(F.col(category)).contains(UNANSWERED_PHRASE))


def unanswered_by(criterion: str = "either") -> Column:
    """The unanswered flag under a criterion: resolution, category or either."""
    if criterion == "resolution":
        return unanswered_resolution()
    if criterion == "category":
        return unanswered_category()
    if criterion == "either":
        return unanswered_resolution() | unanswered_category()
    raise ValueError(f"criterion must be one of {CRITERIA}, not {criterion!r}")


def with_flags(df: DataFrame, criterion: str = "either") -> DataFrame:
    """Add the unanswered, IT and closed flags; flags are never null."""
    low_status = F.lower(F.col("status"))
    escalated = _flag(low_status.contains(ESCALATED_PHRASE))
    return df.withColumns({
        "unanswered_resolution": unanswered_resolution(),
        "unanswered_category": unanswered_category(),
        "unanswered": unanswered_by(criterion),
        "escalated_it": escalated,
        "it_involved": escalated | _flag(low_status.contains(CLOSED_BY_IT_PHRASE)),
        "is_closed": parse_timestamp("closed_at").isNotNull(),
    })


def derive_tickets(df: DataFrame, company_marker: str = DEFAULT_COMPANY_MARKER,
                   duration_mode: str = "hms", criterion: str = "either") -> DataFrame:
    """Contact parts, close hours and flags: what every ticket report reads.

    Built as two flat projections: the first strips each text once, the
    second derives everything from the stripped values, which keeps the
    expression trees (and the generated code) small.
    """
    if duration_mode != "hms":
        df = with_contact_parts(df, company_marker=company_marker)
        df = with_close_hours(df, duration_mode)
        return with_flags(df, criterion)
    stripped = df.select("*", strip("contact").alias("_contact_s"), strip("close_hms").alias("_hms_s"),
                         strip("closed_at").alias("_closed_s"), lower_strip("resolution").alias("_res_s"))
    email = extract_email("contact")
    low_status = F.lower(F.col("status"))
    escalated = _flag(low_status.contains(ESCALATED_PHRASE))
    by_resolution = _flag(F.col("_res_s") == UNANSWERED_PHRASE)
    by_category = unanswered_category()
    unanswered = {"resolution": by_resolution, "category": by_category,
                  "either": by_resolution | by_category}
    if criterion not in unanswered:
        raise ValueError(f"criterion must be one of {CRITERIA}, not {criterion!r}")
    derived = stripped.select(
        *df.columns,
        clean_name("contact").alias("contact_name"), email.alias("email"),
        contact_segment_stripped(F.col("_contact_s"), email, company_marker).alias("segment"),
        hms_to_hours_stripped("_hms_s").alias("close_hours"),
        (ms_to_hours("first_response_ms") if "first_response_ms" in df.columns
         else F.lit(None).cast("double")).alias("first_response_hours"),
        by_resolution.alias("unanswered_resolution"), by_category.alias("unanswered_category"),
        unanswered[criterion].alias("unanswered"), escalated.alias("escalated_it"),
        (escalated | _flag(low_status.contains(CLOSED_BY_IT_PHRASE))).alias("it_involved"),
        parse_stripped_timestamp("_closed_s").isNotNull().alias("is_closed"))
    return derived


def enrich_tickets(df: DataFrame, company_marker: str = DEFAULT_COMPANY_MARKER,
                   duration_mode: str = "hms", criterion: str = "either") -> DataFrame:
    """The enriched ticket table: every input column plus the derived ones.

    Adds e-mail, cleaned name, segment, close and first-response hours, the
    internal and specialist markers, the five unanswered / IT flags and the
    closed flag, plus parsed creation and close timestamps.  Row count is kept.
    """
    df = derive_tickets(df, company_marker, duration_mode, criterion)
    df = df.withColumns({
        "is_internal": F.col("segment") == SEGMENT_STAFF,
        "is_specialist": F.col("segment") == SEGMENT_SPECIALIST,
    })
    return with_parsed_dates(df)


def backfill_ticket_columns(df: DataFrame) -> DataFrame:
    """Add every export column the table lacks as a null text column, so a
    table from another source (the CRM) runs through the same reports."""
    missing = {c: F.lit(None).cast("string") for c in TICKET_EXPORT_COLUMNS
               if c not in df.columns and c not in ("export_file", "exported_at")}
    return df.withColumns(missing) if missing else df
