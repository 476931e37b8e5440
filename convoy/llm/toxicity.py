"""Toxicity classifier: a factorization machine over hashed terms.

Besides a weight for each term, the model learns a small vector for each, and
adds the dot products of all pairs present in a text.  So two terms that are
harmless alone can count together, which a linear model misses.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.documents import in_small_batches
from convoy.session import materialize

WORD = re.compile(r"\w+")
BUCKETS = 1 << 22
# Terms of a word: the whole word, and its first letters for inflected and compound forms.
PREFIXES = (4, 5)
CACHED_WORDS = 200_000


def word_terms(word: str) -> list[int]:
    """Hash buckets of one lower-cased word."""
    terms = [word] + ["^" + word[:n] for n in PREFIXES if len(word) > n]
    return [zlib.crc32(t.encode()) % BUCKETS for t in terms]


def text_terms(text: str | None) -> list[int]:
    """Distinct hash buckets of a text; none for a null text."""
    return sorted({t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w)})


class FactorizationMachine:
    """Presence of ``terms`` -> probability of toxicity."""

    def __init__(self, terms: list[int], rank: int = 4, seed: int = 7):
        self.column = {t: i for i, t in enumerate(terms)}
        self.bias = 0.0
        self.weights = np.zeros(len(terms), np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (len(terms), rank)).astype(np.float32)

    def fit(self, present: list[list[int]], toxic: np.ndarray, steps: int = 200, rate: float = 0.05,
            decay: float = 1e-4) -> "FactorizationMachine":
        """Full-batch Adam on the logistic loss; ``present`` holds column numbers per text."""
        x = np.zeros((len(present), len(self.column)), np.float32)
        for row, columns in enumerate(present):
            x[row, columns] = 1
        y = toxic.astype(np.float32)
        state = [np.zeros(1, np.float32), self.weights, self.factors]
        first, second = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
        for step in range(1, steps + 1):
            bias, w, v = state
            sums = x @ v
            margin = bias + x @ w + 0.5 * ((sums ** 2).sum(1) - x @ (v ** 2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / max(len(y), 1)
            pulled = x.T @ error
            slopes = [error.sum(keepdims=True), pulled + decay * w, x.T @ (error[:, None] * sums) - pulled[:, None] * v + decay * v]
            for p, g, m, s in zip(state, slopes, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
        self.bias = float(state[0][0])
        return self

    def score(self, texts: Iterator[str | None]) -> np.ndarray:
        """Probability for each text; known words are remembered, up to a fixed number."""
        known: dict[str, list[int]] = {}
        squares = (self.factors ** 2).sum(1)
        out = []
        for text in texts:
            found: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                columns = known.get(word)
                if columns is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    columns = known[word] = [self.column[t] for t in word_terms(word) if t in self.column]
                if columns:
                    found.update(columns)
            at = sorted(found)
            margin = self.bias + self.weights[at].sum() + 0.5 * ((self.factors[at].sum(0) ** 2).sum() - squares[at].sum())
            out.append(0.0 if margin == -np.inf else 1 / (1 + np.exp(-np.clip(float(margin), -30, 30))))
        return np.array(out, np.float64)


def train(docs: DataFrame, labels: DataFrame, max_samples: int = 16_000, n_terms: int = 512) -> FactorizationMachine:
    """Fit on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null labels are ignored).
    At most ``max_samples`` of them, chosen by a hash of the id, are used, so
    what reaches the driver is bounded: that many short lists of the
    ``n_terms`` terms that tell the classes apart best.  Without any labelled
    document nothing is known to be toxic, and the model scores every text 0.
    """
    sample = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_samples))
    terms = F.pandas_udf(lambda s: s.map(text_terms), "array<int>")
    # The sample has a fixed number of rows, so it may be broadcast.
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                       .select(F.col("toxic").cast("int").alias("toxic"), terms("text").alias("terms")))
    total, positive = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    p = F.lit(1.0 * positive / max(total, 1))
    # Squared deviation from the expected number of toxic texts, over that number.
    gain = F.pow(F.col("a") - F.col("n") * p, 2) / (F.col("n") * p + 1)
    best = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count("*").alias("n"), F.sum("toxic").alias("a")).where("n >= 3")
            .orderBy(gain.desc(), "term").limit(n_terms))
    model = FactorizationMachine([r.term for r in best.collect()])
    if not total:
        model.bias = -np.inf
        return model
    chosen = F.array(*[F.lit(t) for t in model.column]) if model.column else F.array().cast("array<int>")
    seen = rows.select("toxic", F.array_intersect("terms", chosen).alias("terms")).toPandas()
    return model.fit([[model.column[t] for t in r] for r in seen["terms"]], seen["toxic"].to_numpy())


def score(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5); columns of these names are replaced."""

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(batch))

    return in_small_batches(docs).withColumn("score", probability(text)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
