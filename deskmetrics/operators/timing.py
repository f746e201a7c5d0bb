"""What follows in time: new tickets after a closed one, and days that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions import no_data, strip
from deskmetrics.operators.categories import explode_categories
from deskmetrics.operators.enrich import with_contact_parts, with_parsed_dates
from deskmetrics.operators.stats import checkpointed, exact_quantiles

DAYS_BEFORE = 28


def next_created(events: DataFrame) -> DataFrame:
    """``events`` with ``next``, the (time, ticket) of the next created ticket of
    the same contact.

    ``events`` has ``who``, ``at``, ``closes`` (false for a created ticket) and
    ``ticket_id``; what is created at the moment of closing doesn't follow it.
    Events are sorted in slices of bounded size, so a contact with a tenth of all
    tickets is spread over many tasks.  A slice's last events look on to the
    contact's first new ticket in a later slice.
    """
    order = ["who", "at", "closes", "ticket_id"]
    sliced = checkpointed(events.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
                          .withColumn("made", F.when(~F.col("closes"), F.struct("at", "ticket_id"))))
    earlier = (Window.unboundedPreceding, -1)
    down = [F.desc(c) for c in order[1:]]
    inside = F.last("made", True).over(Window.partitionBy("_slice", "who").orderBy(*down).rowsBetween(*earlier))
    firsts = sliced.groupBy("who", "_slice").agg(F.min("made").alias("made"))
    later = firsts.select("who", "_slice", F.last("made", True).over(
        Window.partitionBy("who").orderBy(F.desc("_slice")).rowsBetween(*earlier)).alias("later")).where("later is not null")
    return (sliced.withColumn("next", inside).join(later, ["who", "_slice"], "left")
            .withColumn("next", F.coalesce("next", "later")).drop("_slice", "made", "later"))


def recontact_after_close(tickets: DataFrame, days: float = 7) -> DataFrame:
    """Per resolution, how many closed tickets are followed by another ticket of
    the same contact within ``days``, and the median hours until then.

    ``tickets`` has one row per ticket.
    """
    rows = with_parsed_dates(with_contact_parts(tickets.where(F.col("contact").isNotNull())))
    rows = rows.select(F.to_json(F.struct("contact_name", "email", "segment")).alias("who"), "ticket_id",
                       no_data(strip("resolution")).alias("resolution"), "created_ts", "closed_ts")
    times = F.array(F.struct(F.col("created_ts").alias("at"), F.lit(False).alias("closes")),
                    F.struct(F.col("closed_ts").alias("at"), F.lit(True).alias("closes")))
    events = rows.select("who", "ticket_id", "resolution", F.inline(times)).where("at is not null")
    # a ticket dated as created after its own closing doesn't follow itself: the one after it does
    closing, created = (F.max(F.when(F.col("closes") == flag, F.struct("at", "next"))) for flag in (True, False))
    found = next_created(events).groupBy("ticket_id").agg(F.first("resolution").alias("resolution"), closing.alias("c"), created.alias("o"))
    follow = F.when(F.col("c.next.ticket_id") == F.col("ticket_id"), F.col("o.next.at")).otherwise(F.col("c.next.at"))
    micros = lambda ts: F.unix_micros(ts.cast("timestamp"))
    hours = (micros(follow) - micros(F.col("c.at"))) / 3_600_000_000
    closed = found.where("c is not null").select("resolution", hours.alias("hours"))
    closed = checkpointed(closed.withColumn("hours", F.when(F.col("hours") <= days * 24, F.col("hours"))))
    counts = closed.groupBy("resolution").agg(F.count(F.lit(1)).alias("closed"), F.count("hours").alias("recontacted"))
    medians = exact_quantiles(closed, "hours", [0.5], ["median_hours"], by=["resolution"]).drop("n")
    return counts.join(medians, "resolution", "left").select(
        "resolution", "closed", "recontacted", (100.0 * F.col("recontacted") / F.col("closed")).alias("recontact_pct"), "median_hours")


def incident_spikes(tickets: DataFrame) -> DataFrame:
    """New tickets per day and category against the 28 days before.

    Days without tickets count as 0 without a row of their own: sums over the
    days that have some, divided by 28, give the same mean and spread.
    """
    dated = with_parsed_dates(tickets).where(F.col("created_ts").isNotNull()).withColumn("day", F.to_date("created_ts"))
    tokens = (explode_categories(dated, keep=("ticket_id", "day")).select("ticket_id", "day", F.lower("token").alias("category"))
              .where("category != ''").distinct())
    daily = tokens.groupBy("day", "category").agg(F.count(F.lit(1)).alias("tickets"))
    number = F.unix_date("day")
    before = Window.partitionBy("category").orderBy(number).rangeBetween(-DAYS_BEFORE, -1)
    total, squares = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (F.col("tickets"), F.col("tickets") * F.col("tickets")))
    spread = F.sqrt((DAYS_BEFORE * squares - total * total).cast("double")) / DAYS_BEFORE
    scored = daily.select("day", "category", "tickets", (total / DAYS_BEFORE).alias("baseline"), spread.alias("spread"))
    first = dated.agg(F.date_add(F.min("day"), DAYS_BEFORE)).scalar()
    return scored.where(F.col("day") >= first).withColumn(
        "score", F.when(F.col("spread") > 0, (F.col("tickets") - F.col("baseline")) / F.col("spread")))
