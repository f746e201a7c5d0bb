"""CRM objects fetched as JSON pages: catalogues, associations and tickets.

Pages are landed as they were fetched (one row per page, objects in a
``results`` array).  Everything here is a scan, an ``explode`` and a
grouped aggregate, so pages of any number are processed in parallel.
Catalogues are reduced to one row per id before they are joined, so a join
can never multiply ticket rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT_PIPELINE
from deskmetrics.functions import parse_timestamp, strip, to_number

NO_NAME = "Sin nombre"

# CRM ticket properties and the export columns they fill.
TICKET_PROPERTIES = {
    "subject": "subject", "content": "description", "hs_ticket_priority": "priority",
    "hs_resolution": "resolution", "hs_ticket_category": "category", "source_type": "source",
    "createdate": "created_at", "closed_date": "closed_at",
}
EXPORT_COLUMNS = ("ticket_id", "subject", "contact", "description", "priority", "status", "closed_at",
                  "created_at", "resolution", "category", "owner", "source", "close_ms",
                  "first_response_ms")


def stage_dim(stages: DataFrame) -> DataFrame:
    """Stage id → label per board, one row per listed stage with an id."""
    out = stages.select("pipeline_id", F.inline("stages"))
    return out.where(F.col("id").isNotNull()).select(
        "pipeline_id", F.col("id").alias("stage_id"), "label", "display_order")


def owner_dim(owners: DataFrame) -> DataFrame:
    """Owner id → full name, else e-mail, else the id; one row per id."""
    name = strip(F.concat_ws(" ", "first_name", "last_name"))
    label = F.when(name != "", name).when(F.col("email").isNotNull(), F.col("email")).otherwise(F.col("id"))
    return owners.groupBy(F.col("id").alias("owner_id")).agg(F.max(label).alias("label"))


def contact_label(first: Column, last: Column, email: Column) -> Column:
    """``Name (email)``; a blank name reads 'Sin nombre'; no e-mail, no brackets."""
    name = strip(F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))))
    shown = F.when(name == "", F.lit(NO_NAME)).otherwise(name)
    has_mail = email.isNotNull() & (email != "")
    return F.when(has_mail, F.concat(shown, F.lit(" ("), email, F.lit(")"))).otherwise(shown)


def contact_dim(contacts: DataFrame) -> DataFrame:
    """Contact id → the label used as a ticket's contact text; one row per id."""
    p = F.col("properties")
    label = contact_label(p["firstname"], p["lastname"], p["email"])
    return contacts.groupBy(F.col("id").alias("contact_id")).agg(F.max(label).alias("label"))


def first_contact(batches: DataFrame) -> DataFrame:
    """Each ticket's first associated contact.

    Results with an empty ``to`` list are skipped; when a ticket occurs in
    several results the last one in (batch, position) order wins.
    """
    items = batches.select("batch_no", F.posexplode("results").alias("_pos", "_r"))
    items = items.where(F.coalesce(F.size("_r.to"), F.lit(-1)) > 0)
    items = items.select(F.col("_r.from.id").alias("ticket_id"),
                         F.get(F.col("_r.to"), 0)["toObjectId"].alias("contact_id"),
                         F.struct("batch_no", "_pos").alias("_order"))
    return items.groupBy("ticket_id").agg(F.max_by("contact_id", "_order").alias("contact_id"))


def ticket_objects(pages: DataFrame) -> DataFrame:
    """Every ticket object of every page, one row per object (repeats kept)."""
    objs = pages.select("page_no", "fetched_at", F.explode("results").alias("_o"))
    return objs.select("page_no", "fetched_at", F.col("_o.id").alias("ticket_id"),
                       F.col("_o.properties").alias("p"))


def latest_versions(objects: DataFrame) -> DataFrame:
    """One object per ticket id: the one with the latest modification instant.

    A grouped ``max_by`` (partial aggregation on every task) instead of a
    window, so a ticket fetched many times cannot pile up in one task.
    """
    modified = parse_timestamp(F.col("p.hs_lastmodifieddate"))
    order = F.struct(modified.isNotNull(), modified, F.col("page_no"))
    return objects.groupBy("ticket_id").agg(
        F.max_by("p", order).alias("p"), F.count(F.lit(1)).alias("versions"))


def ticket_sync(pages: DataFrame, stages: DataFrame, owners: DataFrame, batches: DataFrame,
                contacts: DataFrame, pipeline: str = DEFAULT_PIPELINE,
                require_tickets: bool = True) -> DataFrame:
    """The export-shaped ticket table of one board, ready for enrichment.

    Status is the stage label (else the raw stage id), owner the owner label
    (else ''), contact the label of the first associated contact (else '').
    All sides are joined by key; adaptive execution broadcasts those whose
    measured bytes are small.
    """
    objects = ticket_objects(pages).where(F.col("p.hs_pipeline") == pipeline)
    if require_tickets and objects.isEmpty():
        raise ValueError(f"board {pipeline!r} has no tickets")
    latest = latest_versions(objects)
    stages_of_board = (stage_dim(stages).where(F.col("pipeline_id") == pipeline)
                       .groupBy("stage_id").agg(F.max("label").alias("stage_label")))
    owners_dim = owner_dim(owners).withColumnRenamed("label", "owner_label")
    contact_labels = (first_contact(batches)
                      .join(contact_dim(contacts).withColumnRenamed("contact_id", "_cid"),
                            F.col("contact_id").cast("string") == F.col("_cid"), "inner")
                      .select("ticket_id", F.col("label").alias("contact_label")))
    t = latest.select("ticket_id", "p.*")
    t = (t.join(stages_of_board, t["hs_pipeline_stage"] == stages_of_board["stage_id"], "left")
          .join(owners_dim, t["hubspot_owner_id"] == owners_dim["owner_id"], "left")
          .join(contact_labels, "ticket_id", "left"))
    renamed = [F.col(src).alias(dst) for src, dst in TICKET_PROPERTIES.items()]
    out = t.select(
        "ticket_id", *renamed,
        F.coalesce("stage_label", "hs_pipeline_stage").alias("status"),
        F.coalesce("owner_label", F.lit("")).alias("owner"),
        F.coalesce("contact_label", F.lit("")).alias("contact"),
        to_number("hs_time_to_close").alias("close_ms"),
        to_number("hs_time_to_first_response").alias("first_response_ms"))
    return out.select(*EXPORT_COLUMNS)


# Schemas of fetched response pages; every leaf is read as text so numeric
# ids and string ids compare alike.
_TICKET_PROPS = ", ".join(f"{p}: string" for p in (
    "subject", "content", "hs_pipeline", "hs_pipeline_stage", "hs_ticket_priority",
    "hs_ticket_category", "hs_resolution", "createdate", "closed_date", "hs_lastmodifieddate",
    "hs_time_to_first_response", "hs_time_to_close", "source_type", "hubspot_owner_id"))
PAGE_SCHEMAS = {
    "tickets": f"results array<struct<id: string, properties: struct<{_TICKET_PROPS}>, "
               "createdAt: string, updatedAt: string, archived: boolean>>, "
               "paging struct<next: struct<after: string>>",
    "associations": "results array<struct<from: struct<id: string>, "
                    "to: array<struct<toObjectId: bigint, label: string>>>>",
    "contacts": "results array<struct<id: string, properties: struct<firstname: string, "
                "lastname: string, email: string>, updatedAt: string>>",
    "owners": "results array<struct<id: string, firstName: string, lastName: string, email: string>>",
    "stages": "id string, label string, stages array<struct<id: string, label: string, "
              "displayOrder: bigint>>",
}


def read_json_pages(spark, path: str, kind: str) -> DataFrame:
    """Fetched response pages stored as JSON files (one page per file, pretty
    printed or not) under ``path``, with the page's file as ``page_file``.

    Reading with an explicit schema and ``multiLine`` keeps pretty-printed
    pages whole; each file is one task, so many pages read in parallel.
    """
    if kind not in PAGE_SCHEMAS:
        raise ValueError(f"kind must be one of {sorted(PAGE_SCHEMAS)}")
    pages = spark.read.schema(PAGE_SCHEMAS[kind]).option("multiLine", "true").json(path)
    return pages.select("*", F.col("_metadata.file_path").alias("page_file"),
                        F.col("_metadata.file_modification_time").alias("page_time"))


def ticket_pages_from_json(pages: DataFrame) -> DataFrame:
    """JSON ticket pages in the landed page-table shape: ``page_no`` is a hash
    of the page's file (an id, not an order), ``fetched_at`` the file's time
    and ``next_after`` the paging cursor."""
    return pages.select(F.xxhash64("page_file").alias("page_no"),
                        F.col("page_time").cast("timestamp_ntz").alias("fetched_at"),
                        F.col("paging.next.after").alias("next_after"), "results")
