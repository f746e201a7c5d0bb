"""Similarity join of documents on the Jaccard index of their word n-grams.

1. Each text becomes its set of n-gram hashes; equal sets form one class and
   only its first document goes on.
2. Bands of a few hash functions each look at every set.  Two sets agree on a
   band when each function has the same smallest value; sets over the threshold
   agree on none with a chance below ``MISS``.  Documents that agree somewhere,
   directly or through others, form a group.
3. Groups are compared exactly, all pairs of a group, in tiles of bounded
   size.  Large groups are cut into bands of set size, of which only
   neighbours can hold similar sets, and these into hashed slices, so no task
   holds a large group.  In a tile, parity bitmaps bound each pair's overlap
   from above by their differing bits; what passes is decided by merging the
   sorted hash arrays.

Tiles return link counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.piece_cache import mixed, segments, span_hashes
from deskmetrics.llm.row_keys import with_row_keys
from deskmetrics.llm.text_batches import map_texts
from deskmetrics.operators.components import connected_components
from deskmetrics.session import require_checkpoint_dir

MISS = 1e-10                 # chance that a similar pair agrees on no band
HASHES = 5                   # hash functions per band
TILE_DOCS = 512
TILE_NGRAMS = 400_000
SMALL_GROUP_BUCKETS = 2048   # tasks' worth of small groups at most
SIGNATURE_BITS = 1024
_FACTORS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams, A-Z in lower case; a
    shorter text is one n-gram, one without words has none."""
    found = []
    for part in segments(text):
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        space = (chars == 32) | ((chars >= 9) & (chars <= 13))
        edge = np.diff(np.concatenate([[1], space, [1]]).astype(np.int8))
        small = np.where((chars >= 65) & (chars <= 90), chars + 32, chars)
        found.append(span_hashes(small, np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)))
    words = np.concatenate(found)
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * _FACTORS[k]
    return np.unique(mixed(total))


def band_count(threshold: int) -> int:
    """Bands that leave a pair at ``threshold`` percent unseen with chance MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (threshold / 100) ** HASHES))


def band_keys(grams: np.ndarray, bands: int) -> np.ndarray:
    """One key per band, none without n-grams.

    Every hash function sees the whole set, so short texts agree no more often
    than long ones.
    """
    if not len(grams):
        return np.zeros(0, np.int64)
    factors = (mixed(np.arange(1, bands * HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1))[:, None]
    heads = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.min([(factors * heads[at:at + 1024]).min(1) for at in range(0, len(heads), 1024)], axis=0)
    least = least.reshape(bands, HASHES).astype(np.uint64)
    return mixed((least * _FACTORS[:HASHES]).sum(1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def signature(grams: np.ndarray) -> np.ndarray:
    """Bit k is the parity of the n-grams hashed to k, so differing bits of two
    signatures never exceed the n-grams in one set only."""
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) % SIGNATURE_BITS, minlength=SIGNATURE_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of different sets, from one merge of the
    sorted arrays; the diagonal has no meaning."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    run = np.cumsum(new) - 1
    shared = np.bincount(run) > 1
    column = (np.cumsum(shared) - 1)[run]
    keep = shared[run]
    owner, column = owner[keep], column[keep]
    out = np.zeros((len(sets), len(sets)))
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        marks = np.zeros((len(sets), 4096), np.float32)
        marks[owner[a:b], column[a:b] - at] = 1
        out += marks @ marks.T
    return out.astype(np.int64)


def linked_pairs(sets: list[np.ndarray], side: np.ndarray, threshold: int) -> np.ndarray:
    """Matrix of the pairs at or over ``threshold`` percent.  ``side`` is 0 where
    all pairs count, else only pairs of 1 with 2 do."""
    size = np.array([len(s) for s in sets])
    both = size[:, None] + size
    signs = np.array([signature(s) for s in sets])
    apart = np.zeros(both.shape, np.int64)
    for word in signs.T:
        apart += np.bitwise_count(word[:, None] ^ word)
    enough = lambda common: common * (100 + threshold) >= threshold * both
    open_ = enough((both - apart) // 2) & ((side[:, None] == 0) | (side[:, None] != side))
    np.fill_diagonal(open_, False)
    rows = np.flatnonzero(open_.any(1))
    if len(rows):
        common = np.zeros(both.shape, np.int64)
        common[np.ix_(rows, rows)] = overlaps([sets[i] for i in rows])
        open_ &= enough(common)
    return open_


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Every linked row but the first of its component, with that first row."""
    out, todo = [], linked.any(1)
    while todo.any():
        root = int(np.argmax(todo))
        reach = np.zeros(len(linked), bool)
        reach[root] = True
        edge = reach.copy()
        while edge.any():
            edge = linked[edge].any(0) & ~reach
            reach |= edge
        out += [(int(i), root) for i in np.flatnonzero(reach) if i != root]
        todo &= ~reach
    return out


def _tiles(members: DataFrame, threshold: int) -> DataFrame:
    """(id, copies, grp, tile, side): where each member meets the others.

    ``members`` has id, copies, grp and n.
    """
    width = -math.log(threshold / 100) * 1.001
    load = lambda: F.greatest(F.count(F.lit(1)) / TILE_DOCS, F.sum("n") / TILE_NGRAMS)
    banded = members.withColumn("band", F.floor(F.log("n") / width).cast("int"))
    whole = members.groupBy("grp").agg(load().alias("load")).withColumn("small", F.col("load") <= 1).drop("load")
    sized = banded.join(whole, "grp").checkpoint()
    small = sized.where("small").select(
        "id", "copies", "grp", F.concat(F.lit("s"), F.pmod(F.xxhash64("grp"), F.lit(SMALL_GROUP_BUCKETS))).alias("tile"),
        F.lit(0).alias("side"))
    large = sized.where("not small")
    slices = large.groupBy("grp", "band").agg(F.ceil(load()).cast("int").alias("slices"))
    above = slices.select("grp", (F.col("band") - 1).alias("band"), F.col("slices").alias("above"))
    below = slices.select("grp", (F.col("band") + 1).alias("band"), F.col("slices").alias("below"))
    shape = slices.join(above, ["grp", "band"], "left").join(below, ["grp", "band"], "left").na.fill(0)
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    meets = F.expr("""concat(
        transform(sequence(0, slices - 1), x -> struct(band as b1, least(own, x) as s1, band as b2, greatest(own, x) as s2,
            case when x = own then 0 when own < x then 1 else 2 end as side)),
        transform(filter(sequence(0, above), x -> x < above), x -> struct(band as b1, own as s1, band + 1 as b2, x as s2, 1 as side)),
        transform(filter(sequence(0, below), x -> x < below), x -> struct(band - 1 as b1, x as s1, band as b2, own as s2, 2 as side)))""")
    large = (large.join(shape, ["grp", "band"]).withColumn("own", own).withColumn("m", F.explode(meets))
             .select("id", "copies", "grp", F.concat_ws("_", "grp", "m.b1", "m.s1", "m.b2", "m.s2").alias("tile"), "m.side"))
    return small.unionByName(large)


def ngram_groups(docs: DataFrame, n: int = 5, threshold: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Similar documents by word n-grams, at a Jaccard index of ``threshold``
    percent or more.

    Returns one row per input row: id, ``n_shingles`` (set size), ``component_id``
    (smallest id reachable over links, its own included) and ``n_links`` (other
    documents it links with).  Null and wordless texts have no n-grams and no
    links.  Ids identify documents and are of an ordered type; a row with a null
    id gets its class's component.
    """
    require_checkpoint_dir(docs.sparkSession)
    bands = band_count(threshold)

    def make():
        def digest(texts: list[str]):
            for t in texts:
                grams = ngram_set(t, n)
                yield len(grams), hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), band_keys(grams, bands)
        return digest

    sets = map_texts(docs, {"id": F.col(id_col)}, F.col(text_col), make,
                     "n long, digest binary, keys array<bigint>").checkpoint()
    classes = (sets.where("n > 0").groupBy("digest")
               .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"),
                    F.first("keys").alias("keys"))).checkpoint()
    keyed = classes.select("id", F.explode("keys").alias("key"))
    meeting = keyed.groupBy("key").agg(F.min("id").alias("root"), F.max("id").alias("top")).where("root < top").drop("top")
    grouped = connected_components(keyed.join(meeting, "key").select("id", "root").where("id > root"))
    roots = grouped.select(F.col("root").alias("id"), F.col("root").alias("grp")).distinct()
    members = (grouped.select(F.col("node").alias("id"), F.col("root").alias("grp")).unionByName(roots)
               .join(classes.select("id", "copies", "n"), "id"))
    id_type = sets.schema["id"].dataType.simpleString()

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        ids, others, links = [], [], []
        tile = tile.sort_values(["grp", "id"])
        for _, part in tile.groupby("grp", sort=False):
            linked = linked_pairs([ngram_set(t, n) for t in part.text], part.side.to_numpy(), threshold)
            names, count = part.id.tolist(), linked @ part.copies.to_numpy()
            root = dict(forest(linked))
            for i in np.flatnonzero(count).tolist():
                ids.append(names[i])
                others.append(names[root.get(i, i)])
                links.append(int(count[i]))
        return pd.DataFrame({"id": ids, "other": others, "links": links})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = (_tiles(members, threshold).join(texts, "id").groupBy("tile")
             .applyInPandas(link, f"id {id_type}, other {id_type}, links long").checkpoint())
    parts = connected_components(found.select("id", "other"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = (classes.select("digest", "id", "copies").join(parts, F.col("id") == F.col("node"), "left").join(links, "id", "left")
              .select("digest", F.coalesce("root", "id").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    some = sets.where("n > 0").select("id", "n", "digest").join(placed, "digest").select("id", "n", "component", "links")
    none = sets.where("n = 0").select("id", "n", F.col("id").alias("component"), F.lit(0).cast("long").alias("links"))
    return some.unionByName(none).toDF(id_col, "n_shingles", "component_id", "n_links")


def drop_near_duplicates(docs: DataFrame, n: int = 5, threshold: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document of each group of similar ones.

    That is the one with the smallest id, null last.  Rows are told apart by a
    key of their own, so ids can be null or repeated.
    """
    keyed, row = with_row_keys(docs, id_col)
    order = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    first = (ngram_groups(keyed, n, threshold, row, text_col).select(row, "component_id")
             .join(keyed.select(row, order.alias("order")), row)
             .groupBy("component_id").agg(F.min("order").alias("first")).select(F.col("first.row").alias(row)))
    return keyed.join(first, row, "left_semi").select(*docs.columns)
