"""How far the sources of a language differ in the words they use.

Terms that enough documents of a language hold are found by growing byte
prefixes: each level counts the documents per prefix and drops those below the
threshold, since no longer prefix or term can reach it either.  Levels go on
until every surviving prefix is a complete term.  What survives a level is
told to the next one by a fixed-size table of hashed prefixes.  A dropped
prefix that shares a slot with another is merely counted once more.

All figures are exact whole numbers.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.session import require_checkpoint_dir

FIRST_WIDTH = 6             # bytes of the first prefixes
GROWTH = 3                  # by which each level lengthens them, as each reads all texts
END = b" "                  # closes a complete term
FILTER_BITS = 1 << 23
HELD_PREFIXES = 400_000     # prefixes that a task counts before it hands them on
CELLS = 20_000              # terms times sources compared in one task
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters, A-Z in lower case."""
    return text.translate(_LETTERS).split(b" ") if text else []


def _surviving(table: bytes, lang: bytes) -> Callable[[bytes], int]:
    """Tells whether a prefix survived, or shares its slot with one that did."""
    start, last, crc = zlib.crc32(lang + END), len(table) - 1, zlib.crc32
    return lambda prefix: table[crc(prefix, start) & last]


def _table(kept: DataFrame) -> bytes:
    """One bit per slot that a row of ``kept`` (lang, prefix) falls into."""
    slot = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(END), "prefix")).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = kept.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    for r in words:
        out[r["at"]] = r["bits"]
    return np.unpackbits(out.view(np.uint8), bitorder="little").tobytes()


def _count(docs: DataFrame, keys: tuple[str, ...], entries: Callable[[bytes, bytes], Iterable[bytes]],
           choose: Callable[[bytes, Counter], Counter] = lambda lang, counts: counts) -> DataFrame:
    """``n`` per ``keys`` and ``prefix``, over what ``entries`` gives for each (lang, text)
    and what ``choose`` leaves of the counts for a language."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Counter] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for key, counts in found.items():
                counts = choose(key[0].encode(), counts)
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array([k] * len(counts), pa.string()) for k in key],
                     pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], [*keys, "prefix", "n"])
            found.clear()

        for batch in batches:
            for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(tuple(key), Counter()).update(entries(key[0].encode(), text))
            if sum(map(len, found.values())) > HELD_PREFIXES:
                yield from hand_on()
        yield from hand_on()

    schema = ", ".join([*[f"{k} string" for k in keys], "prefix binary", "n long"])
    return docs.select(*keys, "text").mapInArrow(run, schema).groupBy(*keys, "prefix").agg(F.sum("n").alias("n"))


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang`` and ``prefix``, each term (closed by a blank) that at least
    ``min_docs`` documents of a language hold; ``docs`` has lang and binary text."""
    spark, width, alive, complete = docs.sparkSession, FIRST_WIDTH, None, []
    while alive is None or alive.value is not None:
        def grow(lang: bytes, text: bytes, width: int = width, before=alive) -> set[bytes]:
            terms = set(terms_of(text))
            terms.discard(b"")
            if before is None:
                return {(t + END)[:width] for t in terms}
            table, start, crc, last = before.value, zlib.crc32(lang + END), zlib.crc32, width // GROWTH
            slots = len(table) - 1
            return {(t + END)[:width] for t in terms if len(t) >= last and table[crc(t[:last], start) & slots]}

        kept = _count(docs, ("lang",), grow).where(F.col("n") >= min_docs).select("lang", "prefix").checkpoint()
        closed = F.substring("prefix", -1, 1) == F.lit(END)
        complete.append(kept.where(closed))
        growing = kept.where(~closed)
        if growing.isEmpty():
            break
        alive = spark.sparkContext.broadcast(_table(growing))
        width *= GROWTH
    found = complete[0]
    for more in complete[1:]:
        found = found.unionByName(more)
    return found


def _share(n: str, total: str) -> F.Column:
    """Smoothed share of a count in billionths, rounded down, plus one."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10,0)) * cast({n} + 5 as decimal(20,0))) div cast({total} + 5 * terms as decimal(20,0))")


def _distances(part: pd.DataFrame) -> pd.DataFrame:
    """Sums of absolute differences between the sources of one slice of terms.

    Rows without a term give each source's share of a term that it lacks."""
    base = part[part.prefix.isna()].drop_duplicates("source")
    names = base.source.to_numpy()
    rows = part[part.prefix.notna()]
    column, terms = pd.factorize(rows.prefix)
    shares = np.repeat(base.p.to_numpy(np.int64)[:, None], len(terms), 1)
    shares[pd.Index(names).get_indexer(rows.source), column] = rows.p
    sums = np.array([np.abs(shares - own).sum(1) for own in shares])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": part.lang.iloc[0], "source": names[one], "item": names[other], "value": sums[one, other]})


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that mark them.

    Rows (lang, source, part, item, value, rank): ``pair`` has every other source
    of the language by the sum of absolute differences of their term shares,
    largest first; ``term`` the ``top`` terms that a source uses more than its
    language does.  Shares are billionths of the smoothed counts of terms that
    ``min_docs`` documents of the language hold.  Ties go by the bytes of
    ``item``.  Null text, lang or source counts as empty; a source without such
    terms is compared all the same, and an empty table gives no rows.
    """
    require_checkpoint_dir(docs.sparkSession)
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    docs = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).cast("binary").alias("text"))
    kept = frequent_terms(docs, min_docs)
    wanted = docs.sparkSession.sparkContext.broadcast(_table(kept))

    def known(lang: bytes, counts: Counter) -> Counter:
        kept = _surviving(wanted.value, lang)
        return Counter({t + END: n for t, n in counts.items() if t and kept(t + END)})

    counts = _count(docs, ("lang", "source"), lambda lang, text: terms_of(text), known).join(kept, ["lang", "prefix"], "left_semi").checkpoint()
    sources = docs.select("lang", "source").distinct()
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    groups = (sources.join(own, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["own", "terms"])
              .checkpoint())

    # terms that a source uses more than its language
    of_lang = counts.groupBy("lang", "prefix").agg(F.sum("n").alias("lang_n"))
    lang_sums = counts.groupBy("lang").agg(F.sum("n").alias("lang_sum"))
    more = (counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "own"))
            .join(of_lang, ["lang", "prefix"]).join(lang_sums, "lang").withColumn("q", _share("lang_n", "lang_sum"))
            .where("p > q").select("lang", "source", F.lit("term").alias("part"),
                                   F.rtrim(F.col("prefix").cast("string")).alias("item"), (F.col("p") - F.col("q")).alias("value")))

    # each slice of a language's terms meets all its sources once
    cells = groups.groupBy("lang").agg((F.floor(F.count(F.lit(1)) * F.max("terms") / CELLS) + 1).alias("slices"))
    sliced = groups.join(cells, "lang")
    lacking = sliced.select("lang", "source", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
                            F.lit(None).cast("binary").alias("prefix"),
                            F.when(F.col("terms") > 0, _share("0", "own")).otherwise(0).alias("p"))
    used = (counts.join(sliced, ["lang", "source"])
            .select("lang", "source", F.pmod(F.xxhash64("prefix"), "slices").alias("slice"), "prefix", _share("n", "own").alias("p")))
    pairs = (lacking.unionByName(used).groupBy("lang", "slice")
             .applyInPandas(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return ranked(pairs).unionByName(ranked(more).where(F.col("rank") <= top))


# The same figures in DuckDB, for at least 30 documents and 50 terms.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                     translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
              FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
langs AS (SELECT lang, count(*) AS v, sum(lang_n)::HUGEINT AS total FROM kept GROUP BY lang),
sums AS (SELECT lang, source, sum(n)::HUGEINT AS own FROM counts GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
shares AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
                  1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 5)) // (coalesce(s.own, 0) + 5 * l.v) AS p,
                  1 + (1000000000::HUGEINT * (k.lang_n + 5)) // (l.total + 5 * l.v) AS q
           FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang)
           LEFT JOIN sums s ON s.lang = g.lang AND s.source = g.source
           LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
found AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
                 coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
                           WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
