"""Page text and vector search."""

import math
import os
import random
import time

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from deskmetrics.llm import queries
from deskmetrics.llm.vector_search import cover_tree, search_block, top_inner_products

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="page"><header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="ad">Buy</div>
<article class="post"><header><h1>Title &amp; more</h1></header><p><b>First
 line<br>second&nbsp;half<p>a &lt;b&gt; <i>in</i>line <!-- gone --> end</p>
<div class="share-buttons">Share</div><aside>Aside</aside><form>Mail <input name=x></form><p>Last</p>
<section id="comments"><p>Nice post</p></section></article><footer>&copy; x</footer></body>"""


NOTICE = "we use some small files to make this site work well for you"


def own_words(i, n):
    return " ".join(f"w{i}x{k}" for k in range(n))


def best_by_hand(rows, k):
    whole = {i: [math.floor(64 * c) for c in v] for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)}
    out = {}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[v])), v) for v in whole if v != q)
        out[q] = [(r + 1, v, -s) for r, (s, v) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_neighbours_equal_brute_force(spark, monkeypatch, folder):
    monkeypatch.setattr("deskmetrics.llm.vector_search.VECTORS_PER_BLOCK", 120)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(data_dir(folder), "embeddings.parquet")).collect()]
    got = {}
    for r in queries.nearest_vectors(spark, data_dir(folder)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(tuple(r)[1:])
    assert got == best_by_hand(rows, 20)


def test_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_inner_products(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 5120), (0, 2, 2, 5120), (0, 3, 6, 2048)]
    assert top_inner_products(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_trees_prune_and_stay_exact():
    import pandas as pd
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 60, (12, 8))
    x = np.floor(np.concatenate([c + rng.normal(0, 2, (400, 8)) for c in centres]))
    assert cover_tree(x).children
    frame = pd.DataFrame({"id": np.arange(len(x)), "x": list(x)})
    got = search_block(frame[frame.id % 9 == 0], frame, 5)
    scores = (x[::9] @ x.T).astype(int)
    for q, part in got.groupby("query_id"):
        want = sorted((-s, i) for i, s in enumerate(scores[q // 9]) if i != q)[:5]
        assert sorted(zip(-part.score, part.vec_id)) == want
