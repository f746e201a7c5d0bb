"""Connected components of an edge table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSY_SHARE = 1000           # a node with over a thousandth of all links is busy


def _with_lowest(edges: DataFrame, links: int) -> DataFrame:
    """``edges`` with ``low``, the smallest node among u and all its v.

    Busy nodes get it by broadcast, so the links of a hub never meet in one
    task.  No more than 2 * BUSY_SHARE nodes can be busy, as ``edges`` has at
    most twice ``links`` rows.
    """
    least = (edges.groupBy("u").agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("degree"))
             .select("u", F.least("u", "low").alias("low"), (F.col("degree") > links / BUSY_SHARE).alias("busy")))
    busy = F.broadcast(least.where("busy").select("u", "low"))
    told = edges.join(busy, "u", "left")
    rest = told.where("low is null").drop("low").join(least.where("not busy").select("u", "low"), "u")
    return told.where("low is not null").unionByName(rest)


def _hang_larger(edges: DataFrame, links: int) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_lowest(both, links).where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _hang_smaller(edges: DataFrame, links: int) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    return (_with_lowest(edges, links).select("low", F.explode(F.array("u", "v")).alias("u"))
            .select("u", F.col("low").alias("v")).where("u > v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with.

    ``edges`` has the nodes of each link in its first two columns; loops, nulls
    and repeats don't matter.  Roots themselves are not listed.  Every round
    writes its edges to the checkpoint folder; the number of rounds grows with
    the logarithm of the longest path.  Only two sums reach the driver.
    """
    a, b = edges.columns[:2]
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    total = lambda t: t.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    before, after = None, total(now)
    while before != after:
        now = _hang_smaller(_hang_larger(now, after[0]), after[0]).checkpoint()
        before, after = after, total(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
