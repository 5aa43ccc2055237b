"""Quality classifier: supervised subword embeddings.

Words, word pairs and character n-grams are hashed to learned vectors. A
document is the mean of its vectors, a softmax layer turns it into class
probabilities, and numpy stochastic gradient descent trains both on a labelled
sample. As the output is linear in the mean, each bucket's vector is projected
on the classes once, and scoring sums one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.features import Features
from cardrisk.llm.training import Sample, collect_sample, draw_ids, softmax


@dataclass
class QualityModel:
    features: Features
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is of good quality."""
        total, count = self.features.sums(texts, self.weights)
        return 1 / (1 + np.exp(-np.clip(total[:, 0] / np.maximum(count, 1) + self.bias, -40, 40)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, per_class: int = 1000, dim: int = 12, epochs: int = 5,
                      rate: float = 0.5, features: Features | None = None) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs`` (doc_id, text).

    ``per_class`` bounds the labelled documents drawn of each class. With rows of one
    class only, or none, every text gets the share of good rows (0.5 without rows).
    """
    features = features or Features(chars=(3, 4), words=True, lower=False)
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    drawn, shares = draw_ids(known, "quality", per_class)
    if len(shares) < 2:
        bias = 40.0 * (1 if 1 in shares else -1) if shares else 0.0
        return QualityModel(features, np.zeros((1 << features.bits, 1), np.float32), bias)
    # The drawn ids are bounded by per_class, so they are sent to the texts and not the other way round.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = collect_sample(texts, "quality", shares, features)
    vectors, output, bias = _descend(sample, 1 << features.bits, dim, epochs, rate)
    direction = output[:, 1] - output[:, 0]
    prior = np.log(sample.drawn[0] / sample.drawn[1])  # undoes the uneven drawing of the classes
    return QualityModel(features, (vectors @ direction)[:, None].astype(np.float32), float(bias[1] - bias[0] + prior))


def _descend(sample: Sample, buckets: int, dim: int, epochs: int, rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    vectors = rng.uniform(-1 / dim, 1 / dim, (buckets, dim))
    vectors[0] = 0
    output, bias = np.zeros((dim, 2)), np.zeros(2)
    steps, step = epochs * len(sample.docs), 0
    weight = len(sample.labels) / (2 * np.maximum(np.bincount(sample.labels, minlength=2), 1))
    for _ in range(epochs):
        for i in rng.permutation(len(sample.docs)):
            at, n = sample.docs[i]
            now = rate * (1 - step / steps)
            step += 1
            if not len(at):
                continue
            share = n / n.sum()
            mean = share @ vectors[at]
            error = softmax(mean @ output + bias)
            error[sample.labels[i]] -= 1
            error *= min(weight[sample.labels[i]], 10)
            back = output @ error
            output -= now * np.outer(mean, error)
            bias -= 0.1 * now * error
            # A vector moves by its share of the mean; the factor makes up for how small shares are.
            vectors[at] -= now * np.minimum(share * 50, 1)[:, None] * back
    return vectors, output, bias


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) to every row.

    Only ``text`` is read. Null and empty texts get the score of a document without features.
    Existing columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(list(texts)))

    return docs.withColumn("score", score(F.col("text").cast("string"))).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
