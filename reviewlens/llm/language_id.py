"""Language of a text from the average of its subword embeddings."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents, slices, texts
from reviewlens.llm.learning import fold, labelled_sample

LETTER = re.compile(r"[^\W\d_]")
BUCKETS = 1 << 16


def subwords(text: np.ndarray) -> list[np.ndarray]:
    """Hash buckets of all runs of three and of four bytes; entry ``i`` of each starts at byte ``i``."""
    x = text.astype(np.uint32)
    three = x[:-2] * np.uint32(0x10000) + x[1:-1] * np.uint32(0x100) + x[2:]
    four = three[:-1] * np.uint32(0x100) + x[3:]
    return [(h * np.uint32(0x9E3779B1) >> np.uint32(16)) ^ np.uint32(n) for n, h in enumerate((three, four))]


def as_bytes(text: str) -> bytes:
    return f"  {text.lower()}  ".encode()


class LanguageModel:
    """Averaged hashed subword embeddings under a linear softmax, trained by gradient descent.

    A fifth of the rows is kept from training and sets the temperature of the scores and the score
    below which a prediction is rejected, so that accepted ones are right as often as ``precision``.
    """

    def __init__(self, rows: list[tuple], size: int = 16, epochs: int = 6, rate: float = 0.5, precision: float = 0.99):
        self.languages = sorted({label for *_, label in rows}) or ["und"]
        rng = np.random.default_rng(7)
        embeddings = rng.normal(0, 0.1, (BUCKETS, size))
        softmax = rng.normal(0, 0.1, (size, len(self.languages)))
        bags = []
        for _, text, label in rows:
            grams, n = np.unique(np.concatenate(subwords(np.frombuffer(as_bytes(text), np.uint8))), return_counts=True)
            bags.append((grams, n / n.sum(), self.languages.index(label)))
        kept, trained = bags[::5], [b for i, b in enumerate(bags) if i % 5]
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in rng.permutation(len(trained)):
                grams, share, label = trained[i]
                mean = share @ embeddings[grams]
                error = self._probabilities(mean @ softmax)
                error[label] -= 1
                back = softmax @ error
                softmax -= step * np.outer(mean, error)
                embeddings[grams] -= step * len(grams) ** 0.5 * share[:, None] * back
        self.weights = (embeddings @ softmax).astype(np.float32)
        self.temperature, self.accept_from = 1.0, 0.0
        if kept:
            logits = np.array([share @ self.weights[grams] for grams, share, _ in kept])
            truth = np.array([label for *_, label in kept])
            loss = {t: -np.log(self._probabilities(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
                    for t in np.geomspace(0.02, 5, 40)}
            self.temperature = min(loss, key=loss.get)
            scores = self._probabilities(logits / self.temperature)
            best, right = scores.max(axis=1), scores.argmax(axis=1) == truth
            order = np.argsort(-best)
            good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision)
            self.accept_from = float(best[order][good[-1]]) if len(good) else 1.0

    @staticmethod
    def _probabilities(logits):
        p = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return p / p.sum(axis=-1, keepdims=True)

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probabilities of the languages for each text, from all of its subwords."""
        coded = [as_bytes(t) for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(c) for c in coded])])
        totals = np.zeros((len(texts), len(self.languages)))
        for n, grams in enumerate(subwords(np.frombuffer(b"".join(coded), np.uint8)), 3):
            # Runs that reach into the next text are left out.
            inside = np.ones(len(grams), bool)
            for back in range(1, n):
                inside[starts[1:-1] - back] = False
            for k in range(len(self.languages)):
                totals[:, k] += np.add.reduceat(np.where(inside, self.weights[grams, k], 0), starts[:-1], dtype=np.float64)
        sizes = np.diff(starts) * 2 - 5
        return self._probabilities(totals / sizes[:, None] / self.temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows ``doc_id, lang_pred, score, accepted`` for every whole text.

    ``score`` is the probability of ``lang_pred``; ``accepted`` is false where it is below the
    calibrated bound.  A null text, or one without a letter, is ``und`` with a score of 0 and not
    accepted.  Each row gives one row, repeated ones and those without an id too.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        model = shared.value
        for batch in slices(batches, "text", 1 << 20):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            scores = model.predict(texts)
            worded = [bool(LETTER.search(t)) for t in texts]
            best, top = scores.argmax(axis=1), np.where(worded, scores.max(axis=1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([model.languages[b] if w else "und" for b, w in zip(best, worded)]),
                 pa.array(top, pa.float64()), pa.array(worded & (top >= model.accept_from), pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])

    return (texts(docs)
            .mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, accepted boolean"))


def train_language_model(docs: DataFrame, most_rows: int = 4000) -> LanguageModel:
    """A model from up to ``most_rows`` documents with a known ``lang``."""
    return LanguageModel(labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), most_rows))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_documents(spark, folder)
    found = identify_languages(docs, train_language_model(docs.filter(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")
