"""Toxicity by the nearest labelled examples, compared by exact TF-IDF cosine.

The examples lie in an inverted index cut into blocks.  For every term the index knows its largest
weight in a block, which bounds the cosine of all examples there; blocks are visited best bound
first, until none left can hold a nearer example.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents, slices, texts
from reviewlens.llm.learning import fit_calibration, fold, labelled_sample, sigmoid

BLOCK = 64
WORD = re.compile(r"[^\W\d_]+")


def word_terms(run: str) -> list[str]:
    """The terms of a run of text: each word, and its beginnings of four letters or more."""
    return [t for word in WORD.findall(run.lower()) for t in (f"{word} ", *(word[:n] for n in range(4, min(len(word), 9))))]


class NearestExamples:
    """A block-max index of labelled examples over the terms that tell toxic ones.

    Terms are those found in toxic examples clearly more often than their share would give, at
    most ``most_terms``.  All texts also share one common term, so a text with few such terms is
    near to examples that have few.
    """

    def __init__(self, rows: list[tuple], neighbours: int = 15, most_terms: int = 2000):
        self.neighbours, self.known = neighbours, {}
        labels = np.array([int(label) for *_, label in rows], np.float64)
        toxic, clean = Counter(), Counter()
        for of, label in ((toxic, 1), (clean, 0)):
            for (_, text, _), own in zip(rows, labels):
                if own == label:
                    found = {t for run in set(text.split()) for t in word_terms(run)}
                    of.update(found if label else found & toxic.keys())
            if label:
                for term in [t for t, n in of.items() if n < 3]:
                    del of[term]
        share = labels.mean() if len(rows) else 0
        excess = {t: (n - share * (n + clean[t])) / np.sqrt((n + clean[t]) * share * (1 - share) + 1e-9)
                  for t, n in toxic.items() if n > 2 * share * (n + clean[t])}
        kept: set[str] = set()
        for term in sorted((t for t in excess if excess[t] > 5), key=lambda t: (len(t), t)):
            share_of = toxic[term] / (toxic[term] + clean[term])
            # A longer beginning says nothing new unless it is clearly more often toxic.
            if not any(toxic[x] / (toxic[x] + clean[x]) > share_of - 0.1 for n in range(4, len(term)) if (x := term[:n]) in kept):
                kept.add(term)
        terms = sorted(kept, key=lambda t: (-excess[t], t))[:most_terms]
        self.terms = {t: i + 1 for i, t in enumerate(terms)}
        self.idf = np.array([1.0, *(np.log(len(rows) / (toxic[t] + clean[t])) for t in terms)])
        vectors = [self._vector(Counter(text.split())) for _, text, _ in rows]
        # Examples with like terms share a block, which makes the bounds tight.
        order = sorted(range(len(rows)), key=lambda i: (vectors[i][0].tolist(), i))
        self.ids, self.labels = [rows[i][0] for i in order], labels[order] if order else labels
        self.weights = np.zeros((-(-max(len(rows), 1) // BLOCK), len(terms) + 1, BLOCK), np.float32)
        for at, i in enumerate(order):
            self.weights[at // BLOCK, vectors[i][0], at % BLOCK] = vectors[i][1]
        self.bounds = np.ascontiguousarray(self.weights.max(axis=2).T)
        # Evenly spaced examples, each judged by all others, calibrate the score.
        judged = range(0, len(order), max(1, len(order) // 2000))
        votes = np.array([self._vote(*self._nearest(*vectors[order[at]], without=at)) for at in judged])
        self.curve = fit_calibration(votes, self.labels[list(judged)]) if len(rows) else (0.0, -30.0)
        self.known = {}

    def _vector(self, runs: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and TF-IDF weights of a text, as a vector of length one."""
        found: Counter = Counter({0: 1})
        for run, n in runs.items():
            if (own := self.known.get(run)) is None:
                if len(self.known) > 150_000:
                    self.known.clear()
                own = self.known[run] = tuple(self.terms[t] for t in word_terms(run) if t in self.terms)
            for term in own:
                found[term] += n
        at = np.array(sorted(found))
        weights = (1 + np.log([found[t] for t in at])) * self.idf[at]
        return at, (weights / np.linalg.norm(weights)).astype(np.float32)

    def _nearest(self, at, weights, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, exactly."""
        bounds = weights @ self.bounds[at]
        best, near = np.empty(0, np.float32), np.empty(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            if len(best) == self.neighbours and bounds[block] <= best[-1]:
                break
            own = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
            kept = own != without
            cosines = weights @ self.weights[block, at]
            best, near = np.concatenate([best, cosines[:len(own)][kept]]), np.concatenate([near, own[kept]])
            order = np.argsort(-best, kind="stable")[:self.neighbours]
            best, near = best[order], near[order]
        return near, best

    def _vote(self, near, cosines) -> float:
        """The toxic share of the nearest examples, each weighted by its nearness."""
        weights = 1 / (1.05 - np.minimum(cosines, 1))
        return float(weights @ self.labels[near] / weights.sum()) if len(near) else 0.0

    def score(self, text: str, cache: dict) -> tuple[float, list, list[str]]:
        """Probability of being toxic, the ids of the nearest examples and the terms found."""
        at, weights = self._vector(Counter(text.split()))
        key = (at.tobytes(), weights.tobytes())
        if key not in cache:
            if len(cache) > 50_000:
                cache.clear()
            near, cosines = self._nearest(at, weights)
            names = list(self.terms)
            cache[key] = (float(sigmoid(self.curve[0] * self._vote(near, cosines) + self.curve[1])),
                          [self.ids[i] for i in near[:3]], [names[i - 1].strip() for i in at if i])
        return cache[key]


def score_toxicity(docs: DataFrame, examples: NearestExamples, threshold: float = 0.7) -> DataFrame:
    """Rows ``doc_id, score, predicted, nearest, terms`` for every whole text.

    ``nearest`` has the ids of the three nearest examples and ``terms`` what links the text to
    them: the evidence of a decision.  Null and empty texts are scored like texts without such
    terms.  Each row gives one row, repeated ones and those without an id too.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def score(batches):
        index, cache = shared.value, {}
        for batch in slices(batches, "text"):
            found = [index.score(x.as_py() or "", cache) for x in batch.column("text")]
            scores, nearest, terms = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32()),
                 pa.array([[str(i) for i in x] for x in nearest], pa.list_(pa.string())), pa.array(terms, pa.list_(pa.string()))],
                ["doc_id", "score", "predicted", "nearest", "terms"])
        index.known.clear()  # the worker lives on after the task

    return (texts(docs).mapInArrow(
        score, f"doc_id {kind}, score double, predicted int, nearest array<string>, terms array<string>"))


def drop_toxic(docs: DataFrame, examples: NearestExamples, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all columns, whose score stays under ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def keep(batches):
        index, cache = shared.value, {}
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.string())
            yield batch.filter(pa.array([index.score(x.as_py() or "", cache)[0] < threshold for x in texts], pa.bool_()))
        index.known.clear()  # the worker lives on after the task

    return docs.mapInArrow(keep, docs.schema)


def train_examples(docs: DataFrame, labels: DataFrame, most_examples: int = 6000) -> NearestExamples:
    """An index of up to ``most_examples`` documents that ``labels`` (``doc_id, toxic``) marks."""
    return NearestExamples(labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), most_examples))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    scored = score_toxicity(docs, train_examples(docs, labels.filter(fold(3) != 1)))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted", "nearest", "terms")
