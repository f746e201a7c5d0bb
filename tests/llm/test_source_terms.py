"""Source comparison against its reference SQL, and frequent terms against plain counts."""

import re
from collections import defaultdict

import duckdb
import pytest

from compare import differences
from conftest import data_dir
from corpus import ODD_TEXTS, documents
from deskmetrics.llm import source_terms
from deskmetrics.llm.source_terms import SOURCE_DIVERGENCE_SQL, frequent_terms, source_divergence
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    path = f"{data_dir(folder)}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    want = con.execute(SOURCE_DIVERGENCE_SQL)
    got = source_divergence(spark.read.parquet(path))
    assert differences(got.columns, [tuple(r) for r in got.collect()], [c[0] for c in want.description], want.fetchall()) == []


def test_prefixes_grow_to_the_frequent_terms(spark, monkeypatch):
    monkeypatch.setattr(source_terms, "FILTER_BITS", 64)   # nearly every slot is taken, which must not matter
    texts = [*ODD_TEXTS, "Übermaß übermaß internationalisation internationalise inter in", "internationalisation IN, übermaß",
             "abcdefgh abcd abcdefghi", "abcdefgh-abcd", "naïve 漢字かな", "x" * 40, "x" * 40]
    docs = documents(spark, texts).select("lang", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    held = defaultdict(set)
    for i, t in enumerate(texts):
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or ""):
            held["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term)].add(i)
    got = [bytes(r.prefix).decode() for r in frequent_terms(docs, 2).collect()]
    assert sorted(got) == sorted(t + " " for t, where in held.items() if len(where) >= 2)


def test_slices_of_terms_add_up(spark, monkeypatch):
    texts = [f"alpha beta {'gamma ' * i} delta{i % 3} epsilon" for i in range(12)] + [None]
    docs = documents(spark, texts, [None, "a", "b"] * 4 + ["empty"])
    whole = sorted(map(tuple, source_divergence(docs, min_docs=2).collect()))
    monkeypatch.setattr(source_terms, "CELLS", 5)
    assert sorted(map(tuple, source_divergence(docs, min_docs=2).collect())) == whole
    assert {r[1] for r in whole} == {"", "a", "b", "empty"}


def test_no_terms_and_empty_table(spark):
    docs = documents(spark, ["one", "two", "3"], ["a", "b", None])
    assert sorted(map(tuple, source_divergence(docs).collect())) == [
        ("en", "", "pair", "a", 0, 1), ("en", "", "pair", "b", 0, 2), ("en", "a", "pair", "", 0, 1),
        ("en", "a", "pair", "b", 0, 2), ("en", "b", "pair", "", 0, 1), ("en", "b", "pair", "a", 0, 2)]
    assert source_divergence(documents(spark, [])).count() == 0
