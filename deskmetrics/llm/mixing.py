"""Mixing sources to target weights by balanced (cube-method) sampling.

Every document of a source has the same expected number of copies, the
source's target over its size.  The whole part is taken outright; the
fractional part is an inclusion probability.  The cube method moves these
probabilities along directions that leave both the number of documents and
the number of words unchanged, until all but two per block are 0 or 1; the
leftovers of many blocks meet in later rounds, and a last pair is settled by
giving up the word balance first and the document balance second.

Documents that are long against their source's target are settled before all
others, the longest first.  What they take too much or too little is made up
for by the shorter ones, so a source misses its target by short documents only.
"""

from __future__ import annotations

import math
import random
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.row_keys import free_name, with_row_keys
from deskmetrics.session import require_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BLOCK_ROWS = 4096
LONG_PART = 1024            # a document over this part of its source's target is long
MOST_LONG = 2 ** 18         # long documents of a source, at most
EPSILON = 1e-9
SETTLED = "source_no int, id string, row long, row_hash long, size long, whole int, p double"


def source_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no source gets more than ``most`` times its
    size, and what it can't take goes to the others by weight."""
    target = {s: 0.0 for s in sizes}
    left, open_ = total, {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= most * sizes[s]}
        if not full:
            return target | {s: unit * weights[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def settle_probabilities(p: list[float], sizes: list[float], rng: random.Random, last: bool) -> list[float]:
    """Flight phase over one block, keeping sum(p) and sum(p * size).

    At most two values stay strictly between 0 and 1; with ``last`` they are
    settled too.
    """
    p = list(p)
    active: list[int] = []
    for i in range(len(p)):
        if not EPSILON < p[i] < 1 - EPSILON:
            p[i] = float(round(p[i]))
            continue
        active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[k] for k in active)
            _move(p, active, [c - b, a - c, b - a] if not a == b == c else [1.0, -1.0, 0.0], rng)
    if last:
        while active:
            _move(p, active, [1.0, -1.0] if len(active) == 2 else [1.0], rng)
    return p


def _move(p: list[float], active: list[int], along: list[float], rng: random.Random) -> None:
    """Move ``active`` along a direction to either end, keeping expectations."""
    up = min((1 - p[k]) / u if u > 0 else p[k] / -u for k, u in zip(active, along) if u)
    down = min(p[k] / u if u > 0 else (1 - p[k]) / -u for k, u in zip(active, along) if u)
    step = up if rng.random() * (up + down) < down else -down
    for k, u in zip(active, along):
        p[k] += step * u
        if p[k] <= EPSILON or p[k] >= 1 - EPSILON:
            p[k] = float(round(p[k]))
    active[:] = [k for k in active if 0 < p[k] < 1]


def settle_long(sizes: list[int], target: float, total: int, most: float, rng: random.Random) -> list[int]:
    """Copies of a source's long documents; ``sizes`` fall.

    ``target`` and ``total`` are the words wanted and held by the whole source.
    Documents within a factor of two are settled together, at the rate that
    the source still needs.  Where chance would leave the shorter documents a
    target they can't meet, single documents are taken once more or less.
    """
    copies: list[int] = []
    while len(copies) < len(sizes):
        at = len(copies)
        part = [s for s in sizes[at:] if 2 * s > sizes[at]]
        rate = min(max(target / total, 0.0), most)
        total -= sum(part)
        chances = settle_probabilities([rate % 1] * len(part), part, rng, True)
        taken = [int(rate) + int(p) for p in chances]
        target -= sum(c * s for c, s in zip(taken, part))
        missed = lambda left: max(-left, left - most * total, 0.0)
        while missed(target) > EPSILON * (1 + most * total):
            step = -1 if target < 0 else 1
            best = min((k for k, c in enumerate(taken) if 0 <= c + step <= math.ceil(most)),
                       key=lambda k: missed(target - step * part[k]), default=None)
            if best is None or missed(target - step * part[best]) >= missed(target):
                break
            taken[best] += step
            target -= step * part[best]
        copies += taken
    return copies


def _balanced_rounds(docs: DataFrame, rows_of: dict, seed: int, block_rows: int) -> DataFrame:
    """Settle ``p`` of every row; columns source_no, id, size, p."""
    spark = docs.sparkSession
    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["row_hash", "id", "size"], kind="stable", na_position="first")
        rng = random.Random(zlib.crc32(":".join(str(pdf[c].iloc[0]) for c in ("turn", "source_no", "block")).encode()) + seed)
        pdf["p"] = settle_probabilities(pdf.p.tolist(), pdf["size"].tolist(), rng, pdf.blocks.iloc[0] == 1)
        return pdf[["source_no", "id", "row", "row_hash", "size", "whole", "p"]]

    done, todo, left, turn = None, docs, dict(rows_of), 0
    while True:
        blocks = {s: max(1, -(-n // block_rows)) for s, n in left.items()}
        table = spark.createDataFrame([(int(s), int(b)) for s, b in blocks.items()], "source_no int, blocks int")

        out = (todo.join(F.broadcast(table), "source_no").withColumn("turn", F.lit(turn))
               .withColumn("block", F.pmod(F.xxhash64("row_hash", "turn"), F.col("blocks")).cast("int"))
               .groupBy("source_no", "block").applyInPandas(settle, SETTLED).checkpoint())
        open_ = (F.col("p") > 0) & (F.col("p") < 1)
        settled = out.where(~open_)
        done = settled if done is None else done.unionByName(settled)
        left = {s: 2 * b for s, b in blocks.items() if b > 1}
        if not left:
            return done
        todo, turn = out.where(open_), turn + 1


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple = WEIGHTS, total_share: float = 1.5, most: float = 2.0, seed: int = 7,
                block_rows: int = BLOCK_ROWS, row_col: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Size is the number of words.  Sources in code-point order, null last,
    take ``weights`` in turn; together they get ``total_share`` times the
    corpus, none more than ``most`` times its own size.  Returns one row per
    input row: id, ``source``, ``size``, ``source_size``, ``target`` (of the
    source), ``copies`` and ``taken`` (copies times size), and ``row_col``, a
    number per row, where that is given.  A null text has size 0; an empty table gives an empty result; reruns agree.  The one
    thing gathered on the driver is a row per source.
    """
    require_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(id_col, text_col, F.lit(seed)).alias("row_hash"),
        (F.col(row_col) if row_col else F.lit(0)).cast("long").alias("row"),
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    names = sorted((r["source"] for r in totals), key=lambda s: (s is None, s or ""))
    size_of = {r["source"]: r["size"] for r in totals}
    count_of = {r["source"]: r["n"] for r in totals}
    target = source_targets(size_of, {s: weights[i % len(weights)] for i, s in enumerate(names)},
                            total_share * sum(size_of.values()), most)
    spark = docs.sparkSession
    plan = [(i, s, size_of[s], float(target[s])) for i, s in enumerate(names)]
    sources = spark.createDataFrame(plan, "source_no int, source string, source_size long, target double")
    is_long = F.col("size") > F.greatest(F.col("target") / LONG_PART, F.col("source_size") / MOST_LONG)
    numbered = (sized.join(F.broadcast(sources.withColumnRenamed("source", "_s")), F.col("source").eqNullSafe(F.col("_s")))
                .select("source_no", F.col("id").cast("string").alias("id"), "row", "row_hash", "size", "source_size", "target",
                        is_long.alias("long")))

    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "row_hash", "id"], ascending=False, kind="stable")
        first = pdf.iloc[0]
        rng = random.Random(zlib.crc32(f"long:{first.source_no}".encode()) + seed)
        pdf["whole"] = settle_long(pdf["size"].tolist(), float(first.target), int(first.source_size), most, rng)
        return pdf.assign(p=0.0)[["source_no", "id", "row", "row_hash", "size", "whole", "p"]]

    long_docs = numbered.where("long").groupBy("source_no").applyInPandas(settle, SETTLED).checkpoint()
    gone = {r["source_no"]: r for r in long_docs.groupBy("source_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.sum(F.col("whole") * F.col("size")).alias("taken")).collect()}
    rates, rows_of = [], {}
    for i, s, size, wanted in plan:
        n, words, taken = (gone[i][c] for c in ("n", "size", "taken")) if i in gone else (0, 0, 0)
        rates.append((i, min(max((wanted - taken) / (size - words), 0.0), most) if size > words else 0.0))
        rows_of[i] = count_of[s] - n
    rated = (numbered.where("not long").join(F.broadcast(spark.createDataFrame(rates, "source_no int, rate double")), "source_no")
             .select("source_no", "id", "row", "row_hash", "size", F.floor("rate").cast("int").alias("whole"), (F.col("rate") % 1).alias("p")))
    settled = long_docs.unionByName(_balanced_rounds(rated, rows_of, seed, block_rows))
    copies = F.col("whole") + F.col("p").cast("int")
    return (settled.join(F.broadcast(sources), "source_no")
            .select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "source", "size", "source_size",
                    "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
                    *([F.col("row").alias(row_col)] if row_col else [])))


def repeat_to_mix(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; repeats are equal
    rows.  Ids can be null or repeated."""
    keyed, row = with_row_keys(docs, id_col)
    times = free_name(keyed, "times")
    taken = mix_sources(keyed, id_col, row_col=None if row == id_col else row, **settings).where("copies > 0").select(
        row, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(times))
    return keyed.join(taken, row).select(*docs.columns)
