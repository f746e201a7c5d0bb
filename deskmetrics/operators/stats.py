"""Order statistics, ranks and result assembly that stay distributed at any size.

Exact quantiles
    Values are first reduced to distinct (value, multiplicity) pairs with a
    partial aggregate, so a hot value is a single weighted row.  The pairs are
    range-partitioned, so every task holds a contiguous slice of the sorted
    values; slice totals give each slice its starting position and each task
    finds the values at the wanted positions on its own.  Interpolation is
    linear at 0-based position (n-1)·q.

Global ranks
    Range partitioning plus per-slice offsets, where only the slice table (one
    row per partition) is broadcast.

Both write their slices to the checkpoint folder while the query is built,
so that every later step sees the same slices.

Merging one-row partials
    Reports combine figures that come from different aggregation levels
    (row counts, per-contact counts, quantiles).  ``merge_rows`` unions the
    partial results and folds them with ``max`` per key, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.session import require_checkpoint_dir


def merge_rows(frames: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Fold partial results holding at most one row per key into one row per key.

    Each frame carries the key columns ``by`` and some of the result columns;
    a column is filled by whichever frame carries it.  Without keys the result
    is exactly one row, even when every frame is empty.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    cols = list(dict.fromkeys(c for f in frames for c in f.columns if c not in by))
    return merged.groupBy(*by).agg(*[F.max(c).alias(c) for c in cols])


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    Used where later steps must see exactly the same partition layout as an
    earlier one (positions computed per partition).
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    names: Sequence[str], by: Sequence[str] = (),
                    where: Column | None = None, mean: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, with linear interpolation.

    Returns one row per group that has at least one non-null value: the ``by``
    columns, ``n`` (values counted), one column per name in ``names`` and the
    average under the name ``mean``, if given.  The rows are read once.
    ``by`` should be a reporting key (month, segment); the per-slice position
    table holds at most one row per (slice, group).
    """
    keys = list(by)
    v = F.col(value).cast("double")
    src = df.where(where) if where is not None else df
    src = src.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    distinct = src.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_w"))

    nparts = _partitions(df)
    sliced = (distinct.repartitionByRange(nparts, *keys, "_v")
              .withColumn("_pid", F.spark_partition_id()))
    sliced = checkpointed(sliced)

    part_keys = ["_pid", *keys]
    within = Window.partitionBy(*part_keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    sliced = sliced.withColumn("_before", F.coalesce(F.sum("_w").over(within), F.lit(0)))

    group_w = Window.partitionBy(*keys)
    slices = sliced.groupBy(*part_keys).agg(F.sum("_w").alias("_pw"), F.sum(F.col("_v") * F.col("_w")).alias("_ps"))
    slices = (slices
              .withColumn("_off", F.coalesce(F.sum("_pw").over(
                  group_w.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("n", F.sum("_pw").over(group_w))
              .withColumn("_sum", F.sum("_ps").over(group_w)))
    targets = {}
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        targets[f"_pos{i}"] = pos
        targets[f"_lo{i}"] = F.floor(pos)
        targets[f"_hi{i}"] = F.ceil(pos)
    slices = slices.withColumns(targets).drop("_pw", "_ps")

    located = sliced.join(slices, part_keys).withColumn("_start", F.col("_off") + F.col("_before"))
    hits = []
    for i in range(len(probs)):
        for side in ("lo", "hi"):
            r = F.col(f"_{side}{i}")
            hits.append((F.col("_start") <= r) & (r < F.col("_start") + F.col("_w")))
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    located = located.where(cond)

    aggs = [F.max("n").alias("n"), F.max("_sum").alias("_sum")]
    for i in range(len(probs)):
        for side in ("lo", "hi"):
            r = F.col(f"_{side}{i}")
            inside = (F.col("_start") <= r) & (r < F.col("_start") + F.col("_w"))
            aggs.append(F.max(F.when(inside, F.col("_v"))).alias(f"_v{side}{i}"))
        aggs.append(F.max(f"_pos{i}").alias(f"_pos{i}"))
        aggs.append(F.max(f"_lo{i}").alias(f"_lo{i}"))
    found = located.groupBy(*keys).agg(*aggs)
    out = [*keys, "n"]
    for i, name in enumerate(names):
        lo, hi = F.col(f"_vlo{i}"), F.col(f"_vhi{i}")
        frac = F.col(f"_pos{i}") - F.col(f"_lo{i}")
        out.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    if mean:
        out.append((F.col("_sum") / F.col("n")).alias(mean))
    return found.select(*out)


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                     by: Sequence[str] = (), accuracy: int = 10000,
                     where: Column | None = None) -> DataFrame:
    """Approximate quantiles from a mergeable sketch (bounded memory per group).

    Each result is a value of the data whose rank is within about
    ``1/accuracy`` of the target rank.
    """
    src = df.where(where) if where is not None else df
    v = F.col(value).cast("double")
    src = src.select(*by, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    q = F.percentile_approx("_v", [float(p) for p in probs], accuracy)
    found = src.groupBy(*by).agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return found.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows 1..n in ``order`` without a single-partition window.

    ``order`` must be a total order (its keys unique per row).  Rows are
    range-partitioned on the order and sorted inside each slice; a row's rank is
    its slice's offset (from slice sizes, at most one row per partition, so
    the offset table is broadcast) plus its place in the slice.
    """
    nparts = _partitions(df)
    sliced = (df.repartitionByRange(nparts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    sliced = checkpointed(sliced)
    sizes = sliced.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = sliced.join(F.broadcast(sizes.drop("_c")), "_pid")
    ranked = ranked.withColumn(rank_col, F.col("_off") + F.col("_mid") - F.col("_m0") + 1)
    return ranked.drop("_pid", "_mid", "_m0", "_off")
