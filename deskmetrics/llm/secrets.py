"""Credentials in text, judged by who else in the corpus carries them.

Patterns find candidates in every whole text.  Their hashes are then counted
over distinct owners and repositories: a value that several owners carry is a
copied example, one that a single owner carries looks live.  Base patterns
always report; the loose pattern for long mixed tokens reports only values of
one owner, which is what keeps it usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.session import require_checkpoint_dir

# kind, pattern, group that holds the secret, its least length
BASE_PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
LOOSE_KIND = "mixed"
LOOSE_PATTERN = r"[A-Za-z0-9_-]{32,}"
LOOSE_NEEDS = (r"[a-z]", r"[A-Z]", r"[0-9].*[0-9]")


def _matches(text: Column, kind_no: int, pattern: str, group: int) -> Column:
    """Array of (kind, order, length of the gap before, length, secret) per match.

    Splitting at the pattern yields the gaps between the matches, so running
    sums of gap and match lengths give positions in code points.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))
    row = lambda x, i: F.struct(F.lit(kind_no).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"),
                                F.length(x["hit"]).alias("len"), x["secret"].alias("secret"))
    none = F.expr("cast(array() as array<struct<kind:int,nth:int,gap:int,len:int,secret:string>>)")
    return F.when(text.rlike(pattern), F.transform(F.filter(found, lambda x: x["hit"].isNotNull()), row)).otherwise(none)


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                      repository_col: str | None = None) -> DataFrame:
    """One row per candidate span, and one row without a span per document."""
    kinds = [*BASE_PATTERNS, (LOOSE_KIND, LOOSE_PATTERN, 0, 32)]
    text = F.col("text")
    found = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         F.col(owner_col).cast("string").alias("owner"),
                         F.col(repository_col or id_col).cast("string").alias("repository"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .select("row", "id", "owner", "repository", F.explode_outer(
                 F.concat(*[_matches(text, k, p, g) for k, (_, p, g, _) in enumerate(kinds)])).alias("m"))
             .select("row", "id", "owner", "repository", "m.*"))
    before = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(k[3]) for k in kinds]), F.col("kind") + 1)
    long_enough = F.length("secret") >= least
    for need in LOOSE_NEEDS:
        long_enough &= (F.col("kind") < len(BASE_PATTERNS)) | F.col("secret").rlike(need)
    return (found.withColumn("end", F.sum(F.col("gap") + F.col("len")).over(before))
            .select("row", "id", "owner", "repository", "kind", (F.col("end") - F.col("len")).alias("start"), "end",
                    F.when(long_enough, F.sha2("secret", 256)).alias("secret_hash")))


def secret_ownership(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories per secret; partial sums come first, so
    an example that everyone copied is counted where it is read."""
    return (candidates.where("secret_hash is not null").groupBy("secret_hash")
            .agg(F.count_distinct(F.coalesce("owner", F.lit(""))).alias("owners"),
                 F.count_distinct(F.coalesce("repository", F.lit(""))).alias("repositories")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None, example_owners: int = 2) -> DataFrame:
    """Secret spans of every document.

    Returns one row per input row: the id and ``spans``, an array of (start,
    kind_no, end, kind, owners, repositories, live) in text order; positions
    count code points, ends are exclusive.  ``live`` is false for values that
    ``example_owners`` or more owners carry.  Null and empty texts have no
    spans; a null owner counts as one owner.
    """
    require_checkpoint_dir(docs.sparkSession)
    candidates = secret_candidates(docs, id_col, text_col, owner_col, repository_col).checkpoint()
    names = F.array(*[F.lit(k[0]) for k in BASE_PATTERNS], F.lit(LOOSE_KIND))
    live = F.col("owners") < example_owners
    spans = (candidates.where("secret_hash is not null").join(secret_ownership(candidates), "secret_hash")
             .where(live | (F.col("kind") < len(BASE_PATTERNS)))
             .select("row", "id", F.struct("start", F.col("kind").alias("kind_no"), "end",
                                           F.element_at(names, F.col("kind") + 1).alias("kind"),
                                           "owners", "repositories", live.alias("live")).alias("span")))
    every = candidates.select("row", "id").distinct().withColumn("span", F.lit(None).cast(spans.schema["span"].dataType))
    return (every.unionByName(spans).groupBy("row", "id").agg(F.array_sort(F.collect_list("span")).alias("spans"))
            .select(F.col("id").alias(id_col), "spans"))
