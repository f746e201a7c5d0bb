"""Spelling variants: words of a corpus that are one edit apart.

1. Words are counted per task, then over the corpus.
2. Each word's letter pairs are ordered by how many words hold them, rarest
   first.  The first three (and ties) are its prefix; a dynamic programme picks
   from them the two rarest that don't overlap, its pivots.  One edit leaves
   one pivot whole, so of two near words one has a pivot that is in the
   other's prefix, in the same place or moved by the difference in length.
3. Pivots and prefixes are joined on pair, place and length, and what meets is
   compared letter by letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.session import require_checkpoint_dir

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
HELD_WORDS = 400_000        # distinct words that a task counts before it hands them on
PREFIX_PAIRS = 3


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A-Z in lower case, of at least
    ``min_letters`` letters and ``min_count`` occurrences.  Null texts have none."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hand_on() -> pa.RecordBatch:
            merged: Counter = Counter()
            for run, n in found.items():
                merged[run.translate(SMALL)] += n
            return pa.RecordBatch.from_arrays([pa.array(merged, pa.string()), pa.array(merged.values(), pa.int64())], ["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update([run for run in RUN.findall(text) if len(run) >= min_letters])
                if len(found) > HELD_WORDS:
                    yield hand_on()
                    found.clear()
        yield hand_on()

    return (docs.where(F.col(text_col).isNotNull()).select(text_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def prefix_and_pivots(word: str, rank: dict[str, tuple[int, str]]) -> tuple[list[int], list[int]]:
    """Places of a word's rarest letter pairs, and of the two among them that
    don't overlap and are rarest together.  ``rank`` orders the pairs."""
    order = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(order)[PREFIX_PAIRS - 1]
    prefix = [i for i, r in enumerate(order) if r <= last]
    cost = lambda *places: sum(order[i][0] for i in places)
    best_one = best_two = None
    done = 0
    for i in prefix:
        while prefix[done] <= i - 2:   # pairs that end before this one begins
            if best_one is None or cost(prefix[done]) < cost(best_one):
                best_one = prefix[done]
            done += 1
        if best_one is not None and (best_two is None or cost(best_one, i) < cost(*best_two)):
            best_two = [best_one, i]
    return prefix, best_two


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of words that differ by exactly one inserted, deleted or
    replaced letter; ``words`` has a distinct column ``word`` of four letters or more.

    The counts of letter pairs reach the driver: at most the square of the
    alphabet, some 8,000 for Latin letters.
    """
    pairs = words.select(F.explode(F.array_distinct(F.expr(
        "transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))"))).alias("pair"))
    rank = {r.pair: (r["count"], r.pair) for r in pairs.groupBy("pair").count().collect()}

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_pylist()
            chosen = [prefix_and_pivots(w, rank) for w in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([c[i] for c in chosen], pa.list_(pa.int32())) for i in (0, 1)]],
                ["word", "prefix", "pivots"])

    placed = words.select("word").mapInArrow(places, "word string, prefix array<int>, pivots array<int>")
    pair = F.expr("substring(word, at + 1, 2)").alias("pair")
    pivots = placed.select("word", F.explode("pivots").alias("at")).select(F.col("word").alias("one"), pair, "at", F.length("word").alias("size"))
    # where the pivot can stand in a word of the same length, one letter less and one more
    meets = F.expr("""explode(array(struct(at, length(word) as size),
        struct(at, length(word) - 1 as size), struct(at - 1 as at, length(word) - 1 as size),
        struct(at, length(word) + 1 as size), struct(at + 1 as at, length(word) + 1 as size)))""")
    prefixes = (placed.select("word", F.explode("prefix").alias("at")).select("word", pair, meets.alias("m"))
                .select(F.col("word").alias("other"), "pair", "m.at", "m.size"))
    met = pivots.join(prefixes, ["pair", "at", "size"]).where("one != other and levenshtein(one, other, 1) = 1")
    return met.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5,
                      times: int = 5) -> DataFrame:
    """Every frequent word with the more common spelling it may stand for.

    ``form`` is the near word with the most occurrences (ties: first in
    code-point order), if those are at least ``times`` the word's own, else
    null; ``root`` is where following the forms ends, the word itself if it has
    none.  Also ``n``, ``n_near`` (near words) and ``form_n``.  A table without
    such words gives no rows; ``min_letters`` is four at least.
    """
    if min_letters < 4 or times < 2:
        raise ValueError("words need four letters, and a form must be at least twice as common")
    require_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text_col, min_letters, min_count).checkpoint()
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))
    best = (both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    common = -F.col("best.less") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()

    # each step to a form multiplies the count, which bounds the steps; following doubles them
    most = found.agg(F.max("n")).first()[0] or 1
    steps = math.floor(math.log(most, times)) + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
