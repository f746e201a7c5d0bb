"""Ticket tables that can leave the support team: no names, addresses or phone numbers."""

from __future__ import annotations

import functools
import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions import strip
from deskmetrics.operators.enrich import with_contact_parts
from deskmetrics.operators.identities import contact_identities

SECRET_SETTING = "spark.deskmetrics.pseudonymSecret"
SHARED_COLUMNS = ("ticket_id", "export_file", "exported_at", "person", "segment", "subject", "description", "priority",
                  "status", "closed_at", "sla_close", "close_hms", "responded", "resolution", "category", "sla_first",
                  "close_range", "created_at", "pipeline", "source")
# A whole run without white space and delimiters that has an '@' between two of its characters.
_IN_ADDRESS = r'[^\s()<>\[\],;:"]'
ADDRESS = rf"(?U)(?<!{_IN_ADDRESS}){_IN_ADDRESS}+@{_IN_ADDRESS}+"
# Eight digits or more with at most one space, dot or hyphen between two of them.
PHONE = r"[0-9](?:[ .-]?[0-9]){7,}+"


@functools.cache
def _own_secret() -> str:
    return secrets.token_hex(32)


def pseudonym_secret(spark: SparkSession) -> str:
    """The secret in ``spark.deskmetrics.pseudonymSecret``, which Spark hides in its
    logs, or a random one that lasts as long as this process."""
    return spark.conf.get(SECRET_SETTING, None) or _own_secret()


def without_personal_data(text: Column | str, name: Column | str) -> Column:
    """``text`` with '[email]', '[phone]' and '[name]' in place of addresses, phone
    numbers and the names in ``name``, which ';' separates.

    The text is cut at what goes, and only the pieces between are searched on,
    so a mark that was put in is never taken for a name.
    """
    text, name = (F.col(c) if isinstance(c, str) else c for c in (text, name))
    pieces = F.filter(F.transform(F.split(F.coalesce(name, F.lit("")), ";"), strip), lambda n: n != "")
    longest_first = F.transform(F.array_sort(F.transform(F.array_distinct(pieces), lambda n: F.struct(-F.length(n), n.alias("n")))),
                                lambda s: s["n"])
    literal = lambda n: F.concat(F.lit(r"\Q"), F.replace(n, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = lambda n: F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])"), literal(n), F.lit(r"(?![\p{L}\p{N}])"))
    unnamed = lambda part: F.array_join(F.aggregate(
        longest_first, F.array(part), lambda parts, n: F.flatten(F.transform(parts, lambda p: F.split(p, alone(n))))), "[name]")
    uncalled = lambda part: F.array_join(F.transform(F.split(part, PHONE), unnamed), "[phone]")
    return F.array_join(F.transform(F.split(text, ADDRESS), uncalled), "[email]")


def shareable_tickets(df: DataFrame, secret: str) -> DataFrame:
    """Every row of ``df`` with a pseudonym for its contact's person.

    Pseudonyms are keyed hashes: the same for all spellings of a person and for
    every run with the same ``secret``, and not to be computed without it.  They
    are made in Python, once per contact text, to keep the secret out of query plans.
    """
    @F.pandas_udf("string")
    def pseudonym(persons: pd.Series) -> pd.Series:
        return persons.map(lambda p: hmac.new(secret.encode(), p.encode(), hashlib.sha256).hexdigest())

    persons = contact_identities(df).select("contact", pseudonym("person").alias("person"))
    rows = with_contact_parts(df).join(persons, "contact", "left")
    return rows.withColumns({c: without_personal_data(c, "contact_name") for c in ("subject", "description")}).select(*SHARED_COLUMNS)
