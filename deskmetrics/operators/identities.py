"""Which differently written contact texts are the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import extract_email, strip
from deskmetrics.operators.components import connected_components
from deskmetrics.session import require_checkpoint_dir

SINGLE_ID = "^[0-9]+$"


def contact_identities(df: DataFrame) -> DataFrame:
    """One row per distinct contact text: its ``person``, the smallest text of all
    that share an e-mail or a single CRM id with it, directly or through others.

    Also the person's ``texts``, the distinct ``tickets`` of the text and the
    ``person_tickets`` of all its person's texts.  Names alone never join.
    """
    require_checkpoint_dir(df.sparkSession)
    rows = df.where(F.col("contact").isNotNull())
    crm_id = strip("contact_ids")
    # keys sort after texts, so the smallest member of a component is a text
    marks = F.array_compact(F.array(F.concat(F.lit("e"), extract_email("contact")),
                                    F.when(crm_id.rlike(SINGLE_ID), F.concat(F.lit("i"), crm_id))))
    links = rows.select("contact", F.explode(marks).alias("mark")).distinct()
    parts = connected_components(links.select(F.concat(F.lit("k"), "mark").alias("a"), F.concat(F.lit("c"), "contact").alias("b")))
    persons = parts.where(F.col("node").startswith("c")).select(
        F.expr("substring(node, 2)").alias("contact"), F.expr("substring(root, 2)").alias("person"))
    tickets = rows.select("contact", "ticket_id").distinct()
    texts = (tickets.groupBy("contact").agg(F.count(F.lit(1)).alias("tickets")).join(persons, "contact", "left")
             .withColumn("person", F.coalesce("person", "contact")))
    named = tickets.join(persons, "contact", "left").select(F.coalesce("person", "contact").alias("person"), "ticket_id")
    sizes = (named.distinct().groupBy("person").agg(F.count(F.lit(1)).alias("person_tickets"))
             .join(texts.groupBy("person").agg(F.count(F.lit(1)).alias("texts")), "person"))
    return texts.join(sizes, "person").select("contact", "person", "texts", "tickets", "person_tickets")
