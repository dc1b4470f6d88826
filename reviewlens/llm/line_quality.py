"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents, slices, texts
from reviewlens.llm.learning import fit_calibration, fold, labelled_sample, sigmoid

#: Kinds of bytes whose share of a line is a feature.
KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:'\"-", "mark": b"!?",
         "sign": b"#$%&*+/<=>@\\^_`|~()[]{}", "space": b" \t", "beyond": bytes(range(128, 256))}


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of the texts, the bytes of each line, and the number of lines of each text.

    A line is described by its kinds of bytes, its length, its words and whether its text had it
    before; then come the same values of the line before and the line after.
    """
    lines = [text.split(b"\n") for text in texts]
    counts = np.array([len(x) for x in lines])
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    sizes = np.array([len(x) + 1 for own in lines for x in own])  # with the line feed
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    columns = []
    for kind in KINDS.values():
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        columns.append(np.add.reduceat(table[joined], starts, dtype=np.int64) / sizes)
    words = np.empty((3, len(sizes)))
    at = 0
    for own in lines:
        seen = set()
        for line in own:
            parts = line.split()
            n = max(len(parts), 1)
            words[:, at] = len(set(parts)) / n, min(len(line) / n, 40) / 10, line in seen and len(line) > 3
            seen.add(line)
            at += 1
    own = np.column_stack([*columns, *words, np.minimum(np.log(sizes), 8) / 4, sizes < 5])
    padded = np.vstack([np.zeros(own.shape[1]), own, np.zeros(own.shape[1])])
    before, after = padded[:-2].copy(), padded[2:].copy()
    ends = np.cumsum(counts)
    before[ends - counts], after[ends - 1] = 0, 0
    return np.column_stack([own, before, after, np.ones(len(own))]), sizes, counts


class LineChain:
    """A chain with the labels bad and good for every line of a document."""

    def __init__(self, width: int):
        self.weights, self.moves = np.zeros(width), np.zeros((2, 2))
        self.curve = (1.0, 0.0)

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Chance of each line to be good, expected label changes, and the log of the normaliser.

        All chains go forward and backward together, longest first, so a step handles every
        document that has so many lines.
        """
        order = np.argsort(-counts, kind="stable")
        first, longest = (np.cumsum(counts) - counts)[order], int(counts.max())
        active = np.searchsorted(-counts[order], -np.arange(1, longest + 1), side="right")
        scores = np.zeros((len(features), 2))
        scores[:, 1] = features @ self.weights
        ahead, norm = np.empty_like(scores), 0.0
        for t, n in enumerate(active):
            now = scores[first[:n] + t]
            if t:
                before = ahead[first[:n] + t - 1]
                now = now + np.logaddexp(before[:, :1] + self.moves[0], before[:, 1:] + self.moves[1])
            ahead[first[:n] + t] = now
        last = np.cumsum(counts) - 1
        total = np.logaddexp(ahead[last, 0], ahead[last, 1])
        of_line, norm = np.repeat(total, counts), float(total.sum())
        back, changes = np.zeros_like(scores), np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            n = active[t + 1]
            here = first[:n] + t
            onward = scores[here + 1] + back[here + 1]
            joint = ahead[here][:, :, None] + self.moves + onward[:, None, :]
            changes += np.exp(joint - of_line[here][:, None, None]).sum(axis=0)
            back[here] = np.logaddexp(self.moves[:, 0] + onward[:, :1], self.moves[:, 1] + onward[:, 1:])
        return np.exp(ahead[:, 1] + back[:, 1] - of_line), changes, norm

    def fit(self, features, counts, labels, rounds: int = 150, rate: float = 0.1, ridge: float = 0.01) -> None:
        """Maximise the likelihood of the labels by gradient steps of adaptive size."""
        truth = np.repeat(labels, counts).astype(np.float64)
        inner = np.maximum(counts - 1, 0)
        moves = np.diag([float(inner[labels == 0].sum()), float(inner[labels == 1].sum())])
        # Documents count alike, however many lines they have.
        speed = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        power = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for step in range(1, rounds + 1):
            good, changes, _ = self.marginals(features, counts)
            slopes = (features.T @ (truth - good) / len(truth) - ridge * self.weights / 10,
                      (moves - changes) / len(truth) - ridge * self.moves)
            for values, slope, v, p in zip((self.weights, self.moves), slopes, speed, power):
                v += 0.1 * (slope - v)
                p += 0.01 * (slope ** 2 - p)
                values += rate * (v / (1 - 0.9 ** step)) / (np.sqrt(p / (1 - 0.99 ** step)) + 1e-8)

    def raw_scores(self, texts: list[bytes]) -> np.ndarray:
        """The chance of lines to be good, averaged over a document by the lengths of its lines."""
        features, sizes, counts = line_features(texts)
        good = self.marginals(features, counts)[0]
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.curve[0] * self.raw_scores(texts) + self.curve[1])


def train_line_chain(docs: DataFrame, labels: DataFrame, most_rows: int = 3000) -> LineChain:
    """A chain from up to ``most_rows`` documents that ``labels`` (``doc_id, quality``) marks.

    Every line takes the label of its document.  The last fifth of the rows calibrates the score.
    """
    rows = labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), most_rows)
    texts, marks = [text.encode() for _, text, _ in rows], np.array([int(label) for *_, label in rows])
    if not rows:
        return LineChain(line_features([b""])[0].shape[1])
    cut = max(1, len(rows) * 4 // 5)
    features, _, counts = line_features(texts[:cut])
    chain = LineChain(features.shape[1])
    chain.fit(features, counts, marks[:cut])
    if len(rows) > cut:
        chain.curve = fit_calibration(chain.raw_scores(texts[cut:]), marks[cut:])
    return chain


def score_quality(docs: DataFrame, chain: LineChain, threshold: float = 0.7) -> DataFrame:
    """Rows ``doc_id, score, predicted`` for every whole text; a higher score means better.

    A null text counts as one empty line.  Each row gives one row, repeated ones and those without
    an id too.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches):
        for batch in slices(batches, "text"):
            scores = shared.value.score([x.as_py() or b"" for x in batch.column("text").cast(pa.binary())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return (texts(docs)
            .mapInArrow(score, f"doc_id {kind}, score double, predicted int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    scored = score_quality(docs, train_line_chain(docs, labels.filter(fold(4) != 2)))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")
