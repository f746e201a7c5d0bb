"""Near words against a comparison of all pairs, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from corpus import documents
from deskmetrics.llm.spelling import near_words, prefix_and_pivots, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts, times=5):
    small = lambda run: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
    counts = Counter(small(run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out = {}
    for w, n in words.items():
        near = [x for x in words if one_edit(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        form = best if best and words[best] >= times * n else None
        out[w] = [form, None, n, len(near), words.get(form)]
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def edited(word, rng):
    i, letter = rng.randrange(len(word)), rng.choice("abcé")
    return rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_pairs_equal_a_comparison_of_all(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(4, 9))) for _ in range(150)}
    words |= {w for x in sorted(words) if len(w := edited(x, rng)) >= 4} | {"aaaaaa", "aaaaaaa", "ananana", "nananan"}
    got = {(r.a, r.b) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_pivots_are_the_rarest_pairs_that_do_not_overlap():
    rank = {p: (n, p) for p, n in {"ab": 1, "bc": 2, "cd": 9, "de": 3, "ef": 8}.items()}
    assert prefix_and_pivots("abcdef", rank) == ([0, 1, 3], [0, 3])


def test_forms_and_roots(spark):
    rng = random.Random(5)
    base = ["Telefon", "telephone", "colour", "señores", "straße", "conexión"]
    typo = {w: edited(w, rng) for w in base}
    twice = {w: edited(t, rng) for w, t in typo.items()}
    texts = [" ".join([w] * 200 + [typo[w]] * 30 + [twice[w]] * 5 + ["rare" + w] * 4) for w in base]
    texts += [None, "", "x1y2", "ÀÉÎÕÜÇ " * 7, "planets " * 6 + "planetS. " * 6 + "planted " * 5]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(documents(spark, texts)).collect()}
    assert got == variants(texts)
    assert sum(form is not None for form, *_ in got.values()) >= 8


def test_empty_table(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
