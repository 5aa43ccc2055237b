"""Toxicity: a chain of linear classifiers, one per category.

Categories are predicted in a fixed order, and each model sees the
probabilities of the categories before it. While training, those come from
models that did not see the document (out-of-fold predictions), so that later
models learn how far to trust earlier ones. Features are the hashed words and
character n-grams that a text holds, however often; an L1 penalty leaves weight
only on telling ones, so one insult in a long text still counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.features import Features
from cardrisk.llm.training import collect_sample, draw_ids, fit_ftrl


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityChain:
    """``weights``: a column per category; ``links[i]``: bias, then weights on the earlier probabilities;
    ``priors``: what the results' log odds gain to undo the uneven drawing of the sample."""

    features: Features
    categories: list[str]
    weights: np.ndarray
    links: list[np.ndarray]
    priors: np.ndarray

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        total = np.array([self.weights[b].sum(axis=0, dtype=np.float64) for b, _ in self.features.counts(texts)])
        odds = np.zeros((len(texts), len(self.categories)))
        for k, link in enumerate(self.links):
            odds[:, k] = total[:, k] + link[0] + _sigmoid(odds[:, :k]) @ link[1:]
        return _sigmoid(odds + self.priors)


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: list[str], *, per_class: int = 800, folds: int = 2,
                       epochs: int = 3, alpha: float = 0.15, l1: float = 1.0, features: Features | None = None) -> ToxicityChain:
    """Learn from ``labels`` (doc_id, a column of 0 or 1 per category) and the texts of ``docs``.

    ``per_class`` bounds the labelled documents drawn of each combination of categories.
    Rows in which a category is null are passed over. Without rows every probability is 0.5.
    """
    features = features or Features(chars=(4, 5), words=True, bits=18)
    size = 1 << features.bits
    known = labels
    for c in categories:
        known = known.filter(F.col(c).isin(0, 1))
    known = known.select("doc_id", F.concat(*[F.col(c).cast("int").cast("string") for c in categories]).alias("combination"))
    drawn, shares = draw_ids(known, "combination", per_class)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # bounded by per_class
    sample = collect_sample(texts, "combination", shares, features, counted=False) if shares else None
    held = _telling(sample.docs, size) if sample else []
    truth = np.array([[int(x) for x in c] for c in sample.classes])[sample.labels] if sample else np.zeros((0, len(categories)), int)
    weights, links = np.zeros((size, len(categories)), np.float32), []
    earlier = np.zeros((len(truth), 0))
    fold = np.arange(len(truth)) % folds
    for k in range(len(categories)):
        # After the buckets come the bias and the earlier probabilities.
        extra = np.arange(size, size + 1 + k)
        rows = [(np.concatenate([b, extra]), np.concatenate([np.ones(len(b) + 1), earlier[i]]))
                for i, b in enumerate(held)]

        def fit(at: np.ndarray) -> np.ndarray:
            w = fit_ftrl([rows[i] for i in at], truth[at, k], 2, size + 1 + k, epochs=epochs, alpha=alpha, l1=l1)
            return w[:, 1] - w[:, 0]

        ahead = np.zeros(len(truth))
        if k + 1 < len(categories):
            for f in range(folds):
                w = fit(np.flatnonzero(fold != f))
                for i in np.flatnonzero(fold == f):
                    ahead[i] = _sigmoid(rows[i][1] @ w[rows[i][0]])
        w = fit(np.arange(len(truth)))
        weights[:, k], link = w[:size], w[size:]
        links.append(link)
        earlier = np.column_stack([earlier, ahead])
    weights[0] = 0
    # A drawn document stands for 1 / share documents of its combination.
    stands_for = 1 / sample.drawn[sample.labels] if sample else np.zeros(0)
    priors = np.array([np.log(stands_for[y == 1].mean() / stands_for[y == 0].mean()) if 0 < y.sum() < len(y) else 0.0 for y in truth.T])
    return ToxicityChain(features, list(categories), weights, links, priors)


def _telling(docs: list[tuple[np.ndarray, np.ndarray]], size: int) -> list[np.ndarray]:
    """The buckets of each document without those that fewer than 3 or over half of the documents hold."""
    seen = np.zeros(size, dtype=np.int64)
    for b, _ in docs:
        seen[b] += 1
    use = (seen >= 3) & (seen <= len(docs) / 2)
    return [b[use[b]] for b, _ in docs]


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add ``p_<category>`` for every category to every row, from the whole ``text`` alone.

    Null and empty texts get the probabilities of a text without features. Existing
    columns of these names are replaced.
    """
    schema = ", ".join(f"p{k} double" for k in range(len(chain.categories)))

    @F.pandas_udf(schema)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(chain.probabilities(list(texts)), columns=[f"p{k}" for k in range(len(chain.categories))])

    found = docs.withColumn("_p", score(F.col("text").cast("string")))
    return found.withColumns({f"p_{c}": F.col(f"_p.p{k}") for k, c in enumerate(chain.categories)}).drop("_p")
