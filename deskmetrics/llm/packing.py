"""Packing documents into few sequences by bin completion.

Pieces of equal length are interchangeable, so the search works on counts per
length: at most ``capacity`` numbers, whatever the size of the corpus.  It
fills bins around the largest open piece, tries undominated fillings only
(largest pieces first, an exact fit ends the search), keeps the best-fit
filling as its first solution and applies each filling to as many bins as the
counts allow.  The few pieces left at the end are settled by branch and bound
over their fillings.  The plan is a short table of ranges that tells the n-th
piece of a length its bin and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from deskmetrics.llm.encoders import bpe_encoder
from deskmetrics.llm.text_batches import map_texts
from deskmetrics.session import require_checkpoint_dir

RANK_BUCKETS = 256


def fillings(counts: Counter, sizes: list[int], room: int, nodes: int = 3000) -> list[tuple[int, ...]]:
    """Fillings of ``room``, least waste first; the first found is the best fit.

    ``sizes`` are the open lengths in falling order.  A branch ends when the
    room it leaves can't beat the waste found so far.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    best, left = room + 1, nodes
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    while stack and left and best:
        left -= 1
        at, open_, chosen = stack.pop()
        while at < len(sizes) and (sizes[at] > open_ or chosen.count(sizes[at]) >= counts[sizes[at]]):
            at += 1
        if at == len(sizes):
            if open_ < best:
                best = open_
                found.append((open_, chosen))
            continue
        stack.append((at + 1, open_, chosen))
        stack.append((at, open_ - sizes[at], (*chosen, sizes[at])))
    return [f for _, f in sorted(found)]


def _settle(counts: Counter, capacity: int, nodes: int) -> list[tuple[int, ...]]:
    """Bins for a few pieces: branch over fillings, prune by the waste bound."""
    best: list | None = None
    lower = lambda c: -(-sum(s * n for s, n in c.items()) // capacity)
    stack = [(counts, [])]
    while stack and nodes:
        nodes -= 1
        left, bins = stack.pop()
        left = +left
        if not left:
            if best is None or len(bins) < len(best):
                best = bins
            continue
        if best is not None and len(bins) + lower(left) >= len(best):
            continue
        top = max(left)
        rest = left - Counter([top])
        options = fillings(rest, sorted(rest, reverse=True), capacity - top, 300)
        for f in reversed(options or [()]):
            stack.append((rest - Counter(f), [*bins, (top, *f)]))
    return best or []


def plan_bins(lengths: dict[int, int], capacity: int, tail: int = 48) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many bins take each, for ``lengths`` (length: pieces)."""
    counts, plan = Counter({s: n for s, n in lengths.items() if n}), []
    while counts:
        if sum(counts.values()) <= tail:
            return plan + [(f, 1) for f in _settle(counts, capacity, 2000)]
        top = max(counts)
        rest = counts - Counter([top])
        chosen = (top, *(fillings(rest, sorted(rest, reverse=True), capacity - top) or [()])[0])
        need = Counter(chosen)
        times = min(counts[s] // n for s, n in need.items())
        plan.append((chosen, times))
        for s, n in need.items():
            counts[s] -= n * times
        counts = +counts
    return plan


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id",
                  text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, in pieces that fit.

    Only documents over ``capacity`` are cut; their first piece takes the odd
    rest.  Columns: id, those in ``keep``, ``piece``, ``start``, ``length``, ``ids`` (32-bit
    little-endian).  A null text counts as empty and yields just the end id;
    an empty table gives no pieces.
    """
    def make():
        encode = bpe_encoder(tokenizer_path)

        def pieces(texts: list[str]) -> Iterator[tuple]:
            for ids in encode(texts):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                yield ([(a, b - a, ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])] or [(0, len(ids), ids.tobytes())],)
        return pieces

    cut = map_texts(docs, {c: F.col(c) for c in (id_col, *keep)}, F.col(text_col), make,
                    "pieces array<struct<start:bigint,length:bigint,ids:binary>>")
    return cut.select(id_col, *keep, F.posexplode("pieces").alias("piece", "p")).select(id_col, *keep, "piece", "p.*")


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``length`` (1 to ``capacity``) is all that counts; other columns pass
    through.  A full piece is a sequence of its own, with a negative number.
    Within any other length, pieces are numbered in hash buckets with offsets,
    so a very common length is not numbered by one task.  No pieces give no rows.
    """
    require_checkpoint_dir(pieces.sparkSession)
    every = pieces.withColumn("_bucket", F.pmod(F.xxhash64(id_col, "piece"), F.lit(RANK_BUCKETS)).cast("int")).checkpoint()
    full = every.where(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    keyed = every.where(F.col("length") < capacity)
    counted = keyed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    lengths: Counter = Counter()
    before = {}
    for r in sorted(counted, key=lambda r: (r["length"], r["_bucket"])):
        before[r["length"], r["_bucket"]] = lengths[r["length"]]
        lengths[r["length"]] += r["n"]
    ranges, taken, bins = [], Counter(), 0
    for filling, times in plan_bins(lengths, capacity):
        offset = 0
        for s in filling:
            ranges.append((s, taken[s], bins, offset))
            taken[s] += times
            offset += s
        bins += times
    ranges.sort()
    first = np.array([(s << 44) + r for s, r, _, _ in ranges], np.int64)
    rank0, bin0, offset0 = (np.array([r[i] for r in ranges], np.int64) for i in (1, 2, 3))
    base = np.zeros((capacity + 1, RANK_BUCKETS), np.int64)
    for (s, b), n in before.items():
        base[s, b] = n
    shared = pieces.sparkSession.sparkContext.broadcast((first, rank0, bin0, offset0, base))
    names = pieces.columns

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rank0, bin0, offset0, base = shared.value
        for batch in batches:
            get = lambda c: batch.column(batch.schema.get_field_index(c)).to_numpy().astype(np.int64)
            length = get("length")
            rank = base[length, get("_bucket")] + get("_nth") - 1
            at = np.searchsorted(first, (length << 44) + rank, side="right") - 1
            columns = [batch.column(batch.schema.get_field_index(c)) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(bin0[at] + rank - rank0[at]), pa.array(offset0[at])],
                                             [*names, "sequence_id", "offset"])

    numbered = keyed.withColumn("_nth", F.row_number().over(
        Window.partitionBy("length", "_bucket").orderBy(id_col, "piece")))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return full.unionByName(numbered.mapInArrow(place, schema))
