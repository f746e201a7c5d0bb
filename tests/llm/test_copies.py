"""Exact and near duplicates against brute force."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from conftest import data_dir
from corpus import ODD_TEXTS, SCHEMA, by_id, documents
from pyspark.sql import functions as F

from deskmetrics.llm import ngram_join, queries
from deskmetrics.operators.components import connected_components
from deskmetrics.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from deskmetrics.llm.ngram_join import drop_near_duplicates, ngram_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups_by_hand(rows, n, threshold):
    """Every pair compared, then links followed."""
    sets = {i: shingles(t, n) for i, t in rows}
    links = {i: set() for i in sets}
    for a, b in itertools.combinations([i for i in sets if sets[i]], 2):
        if 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    out = {}
    for i in sorted(sets):
        todo = [i] if i not in out else []
        while todo:
            j = todo.pop()
            if j not in out:
                out[j] = (len(sets[j]), i, len(links[j]))
                todo += links[j]
    return out


def near_copies(seed, base_words, copies, edits):
    """Made-up texts that differ from one another in a few words."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(base_words)]
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(edits)):
            words[rng.randrange(len(words))] = f"e{rng.randrange(9999)}"
        yield " ".join(words)


@pytest.mark.parametrize("n, threshold", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, n, threshold):
    texts = [*ODD_TEXTS, *near_copies(1, 90, 40, 6), *near_copies(2, 12, 20, 3), *near_copies(3, 300, 10, 30)]
    rows = list(enumerate(texts))
    want = groups_by_hand(rows, n, threshold)
    got = {r[0]: tuple(r)[1:] for r in ngram_groups(documents(spark, texts), n, threshold).collect()}
    assert got == want
    monkeypatch.setattr(ngram_join, "TILE_DOCS", 7)   # every group now is a large one
    got = {r[0]: tuple(r)[1:] for r in ngram_groups(documents(spark, texts), n, threshold).collect()}
    assert got == want


def test_groups_on_landed_documents(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in queries.similar_documents(spark, data_dir("sf0.001")).collect()}
    assert got == groups_by_hand(rows, 4, 85)


def test_overlap_counts_and_bound():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 400, rng.integers(1, 200)).astype(np.uint64) << np.uint64(20)) for _ in range(30)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = ngram_join.overlaps(sets)
    np.fill_diagonal(got, [len(s) for s in sets])   # a set with itself is no pair
    assert got.tolist() == want
    for a, b in itertools.combinations(sets, 2):
        apart = int(np.bitwise_count(ngram_join.signature(a) ^ ngram_join.signature(b)).sum())
        assert len(np.intersect1d(a, b)) <= (len(a) + len(b) - apart) // 2


def test_near_duplicates_keep_one_of_each_group(spark):
    docs = documents(spark, [None, "", *near_copies(5, 200, 6, 4), "quite another text"])
    kept = drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 8]
    assert kept.columns == docs.columns


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 130)}, 201: 200}


def test_components_with_hubs(spark):
    """Hubs at either end of the ids, beside many small components."""
    links = [(0, i) for i in range(1, 3000)] + [(9999, i) for i in range(5000, 8000)] + [(i, i + 1) for i in range(20000, 26000, 2)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 3000)}, **{i: 5000 for i in [*range(5001, 8000), 9999]},
                   **{i + 1: i for i in range(20000, 26000, 2)}}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert ngram_groups(none).count() == 0
    assert exact_duplicates(none).count() == 0


@pytest.mark.parametrize("heavy_items", [1, 1000])
def test_exact_groups(spark, heavy_items):
    texts = [*ODD_TEXTS, *["copied text"] * 300, "Copied text", "copied text "]
    got = by_id(exact_duplicates(documents(spark, texts).withColumn("text_sha256", F.lit("clash")), heavy_items=heavy_items))
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        assert tuple(got[i])[1:] == (max(same), len(same), i == max(same), hashlib.sha256((t or "").encode()).hexdigest())


def test_exact_duplicates_leave_whole_rows(spark):
    docs = documents(spark, ["a", "b", "a", None, ""])
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect())) == [tuple(r) for r in docs.collect() if r.doc_id in (1, 2, 4)]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_null_and_repeated_ids_keep_one_row_of_each_text(spark, drop):
    rows = [(None, "x y"), (7, "x y"), (None, "a text of its own"), (5, "whole row"), (5, "whole row"), (5, "another text"),
            (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, drop(docs).collect()))) == sorted(map(str, [rows[i] for i in (1, 2, 3, 5, 6)]))


@pytest.mark.parametrize("threshold", [85, 80])
def test_short_texts_that_differ_rarely_meet(threshold):
    """Random sets of 40 n-grams that share a third agree on few bands, similar ones on some."""
    rng = np.random.default_rng(5)
    bands = ngram_join.band_count(threshold)
    new = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    meets = lambda a, b: bool(set(ngram_join.band_keys(np.sort(a), bands)) & set(ngram_join.band_keys(np.sort(b), bands)))
    apart, near = 0, 0
    for _ in range(200):
        shared = new(20)
        apart += meets(np.append(shared, new(20)), np.append(shared, new(20)))
        shared = new(37)
        near += meets(np.append(shared, new(3)), np.append(shared, new(3)))
    assert near == 200 and apart < 60
