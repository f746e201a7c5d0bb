"""Split a contact text such as ``(E) Ada Uno (ada@staff.example)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions._cache import reusable
from deskmetrics.config import (DEFAULT_COMPANY_MARKER, SEGMENT_EXTERNAL,
                                SEGMENT_SPECIALIST, SEGMENT_STAFF)
from deskmetrics.functions.text import _col, strip

# A parenthesised group without ')' inside, holding an '@' with text on both sides.
EMAIL_GROUP = r"\(([^)]+@[^)]+)\)"
# Any parenthesised group without ')' inside that holds an '@' (so '(@)' too).
ANY_EMAIL_GROUP = r"\([^)]*@[^)]*\)"
# The specialist prefix with the white space around it.
SPECIALIST_PREFIX = r"(?U)^\s*\(E\)\s*"


@reusable
def extract_email(contact: Column | str) -> Column:
    """First e-mail group, stripped and lower-cased; null when there is none."""
    found = F.regexp_extract(_col(contact), EMAIL_GROUP, 1)
    return F.lower(strip(F.nullif(found, F.lit(""))))


@reusable
def clean_name(contact: Column | str) -> Column:
    """The contact without e-mail groups and without a leading ``(E)``."""
    no_mail = F.regexp_replace(_col(contact), ANY_EMAIL_GROUP, "")
    return strip(F.regexp_replace(no_mail, SPECIALIST_PREFIX, ""))


def contact_segment(contact: Column | str, email: Column,
                    company_marker: str = DEFAULT_COMPANY_MARKER) -> Column:
    """Specialist when the contact starts with ``(E)``; staff when the e-mail
    holds the company marker; otherwise an external client (null included)."""
    return contact_segment_stripped(strip(contact), email, company_marker)


def contact_segment_stripped(stripped_contact: Column, email: Column,
                             company_marker: str = DEFAULT_COMPANY_MARKER) -> Column:
    """``contact_segment`` of a contact already stripped of surrounding space."""
    return (F.when(F.coalesce(stripped_contact.startswith("(E)"), F.lit(False)), F.lit(SEGMENT_SPECIALIST))
            .when(F.coalesce(email.contains(company_marker), F.lit(False)), F.lit(SEGMENT_STAFF))
            .otherwise(F.lit(SEGMENT_EXTERNAL)))
