"""Help for fitting text classifiers: labelled samples as hashed features, and a linear trainer.

Texts are turned into features inside Spark tasks. Only a sample whose size a
parameter bounds reaches the trainer, as at most one number pair per bucket
and document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.features import Features


@dataclass
class Sample:
    """Documents as (buckets, counts) with their class numbers, and the share of each class that was drawn."""

    docs: list[tuple[np.ndarray, np.ndarray]]
    labels: np.ndarray
    classes: list
    drawn: np.ndarray


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """True for the rows kept out of training: crc32 of the id's text is divisible by ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def draw_ids(labelled: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """Rows of ``labelled`` (doc_id, label), about ``per_class`` of each class or all if there are
    fewer, chosen by a hash of the id, and the share drawn of each class."""
    sizes = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = {k: min(1.0, per_class / n) for k, n in sizes.items()}
    place = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    keep = F.lit(False)
    for value, share in shares.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (place < share))
    return labelled.filter(keep), shares


def collect_sample(texts: DataFrame, label: str, shares: dict, features: Features, counted: bool = True) -> Sample:
    """Features of the drawn rows (columns ``doc_id``, ``label``, ``text``), in order of id. Without
    ``counted`` only the buckets are gathered, and every count is 1."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [(b.astype(np.int32).tobytes(), n.astype(np.int32).tobytes() if counted else b"") for b, n in features.counts(pdf["text"])]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "label": pdf["label"],
                                "b": [x[0] for x in found], "n": [x[1] for x in found]})

    chosen = texts.select(F.col("doc_id").cast("string").alias("doc_id"), F.col(label).cast("string").alias("label"), "text")
    got = chosen.mapInPandas(rows, "doc_id string, label string, b binary, n binary").collect()
    got.sort(key=lambda r: (r["doc_id"], r["label"]))
    classes = sorted(shares)
    number = {str(c): i for i, c in enumerate(classes)}
    one = np.ones(1 << features.bits, dtype=np.int32)
    docs = [(b, np.frombuffer(r["n"], np.int32) if counted else one[: len(b)])
            for r in got for b in (np.frombuffer(r["b"], np.int32),)]
    return Sample(docs,
                  np.array([number[r["label"]] for r in got], dtype=np.int64), classes,
                  np.array([shares[c] for c in classes]))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, size: int, *,
             epochs: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.0, l2: float = 0.0,
             seed: int = 1) -> np.ndarray:
    """Weights (size, classes) of a multinomial logistic regression with an elastic-net penalty.

    Follow-the-regularised-leader: each weight is solved in closed form from its summed
    gradients ``z`` and squared gradients ``n``, so that a small ``z`` gives an exact zero.
    Documents are (indexes, values) pairs.
    """
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            at, x = docs[i]
            zi, ni = z[at], n[at]
            w = solve(zi, ni)
            p = softmax(x @ w)
            p[labels[i]] -= 1
            g = x[:, None] * p
            squares = ni + g * g
            z[at] = zi + g - (np.sqrt(squares) - np.sqrt(ni)) / alpha * w
            n[at] = squares
    return solve(z, n)
