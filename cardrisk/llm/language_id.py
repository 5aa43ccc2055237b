"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Inverse document frequencies come from every training text. The regression is
trained with follow-the-regularised-leader and elastic-net penalties on a
sample bounded per language; a held-back part of that sample sets the
temperature that calibrates the probabilities. A text's score is a mean over
its n-grams, so whole texts of any length are read in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.features import Features
from cardrisk.llm.training import collect_sample, draw_ids, fit_ftrl, softmax

UNDETERMINED = "und"
_SCALE = 50.0


@dataclass
class LanguageModel:
    features: Features
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its calibrated probability."""
        total, count = self.features.sums(texts, self.weights)
        p = softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)
        best = p.argmax(axis=1)
        return best, p[np.arange(len(best)), best]


def document_frequencies(texts: DataFrame, features: Features) -> tuple[np.ndarray, int]:
    """Number of texts that hold each feature bucket, over all rows, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << features.bits, dtype=np.int64)
        for pdf in batches:
            for buckets, _ in features.counts(pdf["text"]):
                seen[buckets] += 1
            seen[0] += len(pdf)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": at, "n": seen[at]})

    rows = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(1 << features.bits)
    for r in rows:
        found[r["bucket"]] = r["n"]
    return found, int(found[0])


def fit_language_model(training: DataFrame, *, per_language: int = 500, epochs: int = 3, l1: float = 0.05,
                       l2: float = 0.1, features: Features | None = None) -> LanguageModel | None:
    """Learn from ``training`` (doc_id, text, lang). Rows without text or language are passed over.

    ``per_language`` bounds the documents the regression sees of each language;
    document frequencies always cover all rows. Returns None if nothing can be learned from.
    """
    features = features or Features(chars=(1, 2, 3, 4))
    known = training.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    drawn, shares = draw_ids(known.select("doc_id", "lang", "text"), "lang", per_language)
    if not shares:
        return None
    frequency, texts = document_frequencies(known, features)
    idf = np.log((1 + texts) / (1 + frequency))
    idf[0] = 0
    sample = collect_sample(drawn, "lang", shares, features)
    bias_at = len(idf)
    docs = [(np.append(b, bias_at), np.append(_SCALE * idf[b] * n / max(n.sum(), 1), 1.0)) for b, n in sample.docs]
    held = np.arange(len(docs)) % 5 == 4
    learn = np.flatnonzero(~held)
    w = fit_ftrl([docs[i] for i in learn], sample.labels[learn], len(sample.classes), bias_at + 1,
                 epochs=epochs, l1=l1, l2=l2)
    logits = np.array([x @ w[at] for (at, x), h in zip(docs, held) if h]).reshape(-1, len(sample.classes))
    return LanguageModel(features, sample.classes, (_SCALE * idf[:, None] * w[:-1]).astype(np.float32), w[-1],
                         _temperature(logits, sample.labels[held]))


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on held-back documents, 1 without any."""
    if not len(logits):
        return 1.0
    grid = np.geomspace(0.1, 10, 81)
    rows = np.arange(len(labels))
    return float(min(grid, key=lambda t: -np.log(softmax(logits / t)[rows, labels] + 1e-12).mean() + 1e-6 * abs(np.log(t))))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from ``text`` alone.

    Texts that are null or have no letter get ``und`` and score 0, as does every
    text when there is no model. Existing columns of these names are replaced.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, dtype=object)
        for texts in batches:
            best, score = model.predict(list(texts))
            yield pd.DataFrame({"lang": names[best], "score": score})

    found = docs.withColumn("_lang", predict(F.col("text").cast("string")))
    return found.withColumns({
        "lang_pred": F.when(has_letter, F.col("_lang.lang")).otherwise(UNDETERMINED),
        "score": F.when(has_letter, F.col("_lang.score")).otherwise(0.0),
    }).drop("_lang")
