"""Bounded samples of labelled documents, and score calibration, for models trained in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import texts


def fold(modulus: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``modulus``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(modulus))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> list[tuple]:
    """Up to ``most`` rows ``(doc_id, text, label)``, chosen by a hash of the id, so always the same.

    Ids are chosen from the narrow ``labels`` (``doc_id, label``) first; only their texts are read.
    Of repeated rows of an id, the one with the smallest text counts.
    """
    chosen = (labels.filter("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (texts(docs)
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect())
    return sorted(((r["doc_id"], r["text"] or "", r["label"]) for r in rows), key=str)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_calibration(scores: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from raw scores to probabilities, by Newton's method."""
    x = np.stack([scores, np.ones(len(scores))])
    w = np.zeros(2)
    for _ in range(rounds):
        p = sigmoid(w @ x)
        slope = x @ (labels - p) - 0.01 * w
        curve = (x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(w[0]), float(w[1])
