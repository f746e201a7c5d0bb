"""Repeated passages against a search of every window, on small made-up texts."""

import random

import numpy as np
import pandas as pd
import pytest

from corpus import ODD_TEXTS, documents
from deskmetrics.llm import repeated_spans
from deskmetrics.llm.repeated_spans import remove_repeats, repeated_windows, suffix_order


def kept_by_search(docs, length):
    """id: (kept bytes, gaps), from a table of all windows in document order."""
    seen, out = set(), {}
    for key, text in sorted(docs.items()):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            window = text[i:i + length]
            if window in seen:
                gone[i:i + length] = True
            seen.add(window)
        gaps = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[key] = (bytes(np.frombuffer(text, np.uint8)[~gone]), gaps)
    return out


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "the cat sat "])
def test_suffixes_in_order(letters):
    rng = random.Random(3)
    text = "".join(rng.choice(letters) for _ in range(800)).encode()
    order = suffix_order(np.frombuffer(text, np.uint8), len(text)).tolist()
    assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_windows_that_start_earlier():
    text = b"abcabcabd" * 3
    hits = repeated_windows(np.frombuffer(text, np.uint8), np.arange(len(text) - 4), 5)
    assert hits.tolist() == [i for i in range(len(text) - 4) if text.find(text[i:i + 5]) < i]


@pytest.mark.parametrize("length", [12, 100])
def test_equals_search_of_every_window(spark, length, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", 20000)
    rng = random.Random(length)
    words = ["".join(rng.choice("aeioulmn") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(40) for _ in range(5)]
    texts = [prose(rng.randint(0, 60)) + rng.choice(["", *shared]) + prose(rng.randint(0, 60)) for _ in range(150)]
    texts += texts[:10] + ["ab" * 300, "x" * 900, "x" * 950 + "yé" * 80, *ODD_TEXTS[:-4], ODD_TEXTS[-2], ODD_TEXTS[-1]]
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts), length).collect()}
    want = kept_by_search({i: (t or "").encode() for i, t in enumerate(texts)}, length)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        kept, gaps = want[i]
        assert (bytes(got[i].kept), got[i].n_spans) == (kept, gaps), i
        assert got[i].n_removed == got[i].n_bytes - len(kept) and got[i].n_bytes == len((text or "").encode())


def test_short_rhythmic_passages(spark):
    """Made-up texts that repeat themselves over little more than one window."""
    texts = ["x" * 105, "ab" * 55, "q" + "abc" * 40 + "z", "intro " + "-=" * 60 + " end", "plain text without repeats " * 3]
    want = kept_by_search({i: t.encode() for i, t in enumerate(texts)}, 100)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in remove_repeats(documents(spark, texts), 100).collect()}
    assert got == want and len(want[0][0]) == 1


def test_common_grams_are_counted_over_every_text(spark, monkeypatch):
    df = documents(spark, ["the same footer stands below every page"] * 200)
    monkeypatch.setattr(type(df), "sample", None)
    rows = df.selectExpr("cast(text as binary) as text")
    common = repeated_spans.common_grams(rows, 200 * 39, 24)
    grams = repeated_spans.gram_hashes(np.frombuffer(b"the same footer stands below every page", np.uint8), 8)
    assert common[repeated_spans.slots(grams)].all()


def test_keys_sent_twice_are_answered():
    sent = lambda *keys: np.array(keys, np.uint64).tobytes()
    bucket = pd.DataFrame({"bucket": 0, "block": [1, 2, 3], "keys": [sent(3, 5, 5), sent(3, 9), sent(7)]})
    got = repeated_spans._answer_keys(bucket)
    assert [sorted(set(np.frombuffer(k, np.uint64).tolist())) for k in got["keys"]] == [[3, 5], [3], []]


def test_null_and_repeated_ids(spark):
    text = "one passage that is long enough to count as repeated " * 3
    df = spark.createDataFrame([(None, text), (4, text), (4, text), (2, "short"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_removed, len(r.kept)) for r in remove_repeats(df, 100).collect())
    own = next(n for none, i, n, _ in got if i == 4)
    assert got == [(False, 2, 0, 5), (False, 4, own, len(text) - own), (False, 4, own, len(text) - own),
                   (True, 0, 0, 0), (True, 0, len(text), 0)]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
