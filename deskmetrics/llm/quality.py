"""Text quality from a factorisation machine.

Features are the shares of hashed words, statistics of the text's structure
and its length.  Besides a weight per feature, every feature has a short
vector, and each pair of features adds the product of their vectors.  The sum
over all pairs is half of (square of the sum less sum of the squares), so
scoring takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.piece_cache import SPACES, segments, span_hashes
from deskmetrics.llm.text_batches import map_texts

WORD_BUCKETS = 2048
SAMPLE_ROWS = 6000          # labelled rows the model is fitted on, at most
FACTORS = 8
STATISTICS = 20


def _count(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word bucket counts and raw sums of one part of a text."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    upper = (chars >= 65) & (chars <= 90)
    small = np.where(upper, chars + 32, chars)
    space = np.isin(chars, SPACES[:6])
    edge = np.diff(np.concatenate([[1], space, [1]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    words = np.bincount((span_hashes(small, starts, ends) >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS,
                        minlength=WORD_BUCKETS) if len(starts) else np.zeros(WORD_BUCKETS, np.int64)
    digit = (chars >= 48) & (chars <= 57)
    sign = (chars < 128) & ~(upper | digit | space | ((chars >= 97) & (chars <= 122)))
    length = ends - starts
    last = chars[ends - 1] if len(ends) else chars[:0]
    first = chars[starts] if len(starts) else chars[:0]
    sums = [len(chars), len(starts), upper.sum(), digit.sum(), sign.sum(), (chars > 127).sum(), (chars == 10).sum(),
            (length == 1).sum(), (length > 12).sum(), (length ** 2).sum(), ((last == 46) | (last == 44)).sum(),
            ((first >= 65) & (first <= 90)).sum(), np.isin(chars, [33, 63]).sum(), np.isin(chars, [35, 36, 37, 38, 42, 124]).sum(),
            (chars[1:] == chars[:-1]).sum(), (np.diff(span_hashes(small, starts, ends).astype(np.int64)) == 0).sum()]
    return words, np.array(sums, float)


def features(text: str) -> np.ndarray:
    """One row of WORD_BUCKETS word shares and STATISTICS numbers."""
    parts = [_count(p) for p in segments(text)]
    words, s = sum(w for w, _ in parts), sum(x for _, x in parts)
    chars, n = max(s[0], 1), max(s[1], 1)
    shares = words / n
    used = shares[shares > 0]
    statistics = [np.log1p(s[0]), np.log1p(s[1]), *(s[2:7] / chars), *(s[7:9] / n), np.sqrt(s[9] / n), *(s[10:12] / n),
                  *(s[12:15] / chars), s[15] / n, len(used) / min(n, WORD_BUCKETS), used.max(initial=0),
                  -(used * np.log(used)).sum(), float(s[1] == 0)]
    return np.concatenate([np.sqrt(shares), statistics]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """``bias``, one weight and one row of ``factors`` per scaled feature."""

    shift: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        x = np.clip((x - self.shift) / self.scale, -4, 4)
        pairs = ((x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 30, rate: float = 0.01, decay: float = 2e-3, seed: int = 1,
        batch: int = 256) -> FactorisationMachine:
    """Fit by Adam on the logistic loss; with one class only, the score is that
    class's share, and without rows it is one half."""
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    shift, scale = np.zeros(width, np.float32), np.full(width, 0.2, np.float32)
    if len(x):
        shift[WORD_BUCKETS:], scale[WORD_BUCKETS:] = x[:, WORD_BUCKETS:].mean(0), x[:, WORD_BUCKETS:].std(0) + 1e-3
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = FactorisationMachine(shift, scale, float(np.log(share / (1 - share))), np.zeros(width, np.float32),
                                 rng.normal(0, 0.01, (width, FACTORS)).astype(np.float32))
    if len(set(y.tolist())) < 2:
        model.factors[:] = 0
        return model
    values = [np.array([model.bias], np.float32), model.weights, model.factors]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    x, step = np.clip((x - shift) / scale, -4, 4), 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            part, label = x[order[at:at + batch]], y[order[at:at + batch]]
            bias, weights, factors = values
            total, square = part @ factors, part ** 2
            raw = bias[0] + part @ weights + (total ** 2 - square @ factors ** 2).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label) / len(part)
            slopes = [error.sum(keepdims=True), part.T @ error + decay * weights,
                      part.T @ (error[:, None] * total) - (square.T @ error)[:, None] * factors + decay * factors]
            step += 1
            for v, m, s, g in zip(values, first, second, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    model.bias = float(values[0][0])
    return model


def held_out(id_col: str):
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on up to ``sample_rows`` labelled documents, picked by a hash of
    their id among those not held out; null labels and ids take no part."""
    picked = (labels.where(F.col(label_col).isNotNull() & ~held_out(id_col))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows))
    rows = docs.select(id_col, text_col).join(F.broadcast(picked), F.col(id_col) == F.col("_id"))
    make = lambda: lambda texts: ((features(t).astype("<f4").tobytes(),) for t in texts)
    made = map_texts(rows, {"id": F.col(id_col), "label": F.col("_label")}, F.col(text_col), make, "x binary").collect()
    made.sort(key=lambda r: (str(r["id"]), r["label"], bytes(r["x"])))
    x = np.array([np.frombuffer(r["x"], "<f4") for r in made]).reshape(len(made), WORD_BUCKETS + STATISTICS)
    return fit(x, np.array([r["label"] for r in made], np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``held_out``, ``score`` (0 to 1) and ``predicted`` for every whole text.

    Only the text is an input.  A null text counts as empty and has a score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def score(texts: list[str]):
            for at in range(0, len(texts), 100):
                yield from ((float(s),) for s in shared.value.score(np.array([features(t) for t in texts[at:at + 100]])))
        return score

    scored = map_texts(docs, {id_col: F.col(id_col)}, F.col(text_col), make, "score double")
    return scored.select(id_col, F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
