"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  Its evidence is a weighted sum of simple
features (length, letter case, symbols, digits, punctuation, repetition) of
the line and of its neighbours, and neighbouring lines are tied by a learned
weight for having the same label.  Forward-backward passes give each line's
probability of being good; weighted by line length they make the document's
score.  The model is learned from documents labelled as a whole: each of
their lines takes the document's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import map_texts, word_hashes

# Bounds of the sample that the model is fitted on: documents, and lines of each.
TRAIN_DOCUMENTS = 6_000
TRAIN_LINES = 32
THRESHOLD = 0.3

_CLASSES = [
    np.isin(np.arange(256), np.frombuffer(c, np.uint8))
    for c in (
        b"abcdefghijklmnopqrstuvwxyz",
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b"#$%&*+/<=>@[\\]^_{|}~",
        b".,;:",
        b"!?",
        b" \t",
    )
] + [np.arange(256) >= 128]
N_FEATURES = len(_CLASSES) + 5


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of all texts, the line counts per text and the line lengths in bytes."""
    texts = [t or "" for t in texts]
    counts = np.array([t.count("\n") + 1 for t in texts], np.int64)
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    sizes = ends - starts
    total = np.maximum(sizes, 1)
    columns = [np.add.reduceat(c[data], starts, dtype=np.int64) / total for c in _CLASSES]
    words, at = word_hashes(data)
    line = np.searchsorted(ends, at)
    n_words = np.bincount(line, minlength=len(ends))
    again = np.zeros(len(words), bool)
    for back in (1, 2, 3):
        again[back:] |= (words[back:] == words[:-back]) & (line[back:] == line[:-back])
    columns += [
        np.bincount(line[again], minlength=len(ends)) / np.maximum(n_words, 1),
        np.log1p(sizes) / 5,
        np.minimum(sizes / np.maximum(n_words, 1), 30) / 10,
        (sizes == 0).astype(float),
        np.ones(len(ends)),
    ]
    return np.stack(columns, 1), counts, sizes


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its text (zeros at the ends)."""
    first = np.cumsum(counts) - counts
    before, after = np.roll(features, 1, 0), np.roll(features, -1, 0)
    before[first], after[first + counts - 1] = 0, 0
    return np.concatenate([features, before, after], 1)


def _pass(logit: np.ndarray, tie: float) -> np.ndarray:
    """The log-odds that a neighbour with log-odds ``logit`` lends across a tie."""
    return np.logaddexp(logit + tie, 0) - np.logaddexp(logit, tie)


def forward_backward(evidence: np.ndarray, counts: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each line given the lines up to it, and what the lines after it add.

    All texts advance together, a line at a time.
    """
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, ends = first[order], (first + counts - 1)[order]
    longer = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=1)), "left")
    for i, n in enumerate(longer.tolist(), 1):
        at = first[:n] + i
        forward[at] += _pass(forward[at - 1], tie)
        at = ends[:n] - i
        backward[at] = _pass(evidence[at + 1] + backward[at + 1], tie)
    return forward, backward


@dataclass
class LineModel:
    """Weights of the evidence and of the tie between neighbouring lines."""

    weights: np.ndarray
    tie: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The length-weighted mean probability of being good over the lines of each text."""
        features, counts, sizes = line_features(texts)
        forward, backward = forward_backward(with_neighbours(features, counts) @ self.weights, counts, self.tie)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        first = np.cumsum(counts) - counts
        return np.add.reduceat(good * (sizes + 1), first) / np.add.reduceat(sizes + 1.0, first)


def fit_lines(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 150) -> LineModel:
    """Maximize the likelihood of line labels by gradient ascent; both labels weigh the same."""
    x = with_neighbours(features, counts)
    model = LineModel(np.zeros(x.shape[1]), 0.0)
    if not len(labels):
        return model
    y = np.repeat(labels, counts).astype(float)
    share = np.clip(labels.mean(), 0.02, 0.98)
    weight = np.repeat(np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / counts, counts)
    weight /= weight.sum()
    follows = np.ones(len(x), bool)
    follows[np.cumsum(counts) - counts] = False
    later = np.flatnonzero(follows)
    theta, speed, size = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        evidence, tie = x @ theta[:-1], theta[-1]
        forward, backward = forward_backward(evidence, counts, tie)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        a, b = forward[later - 1], evidence[later] + backward[later]
        agree = np.logaddexp(a + b, 0) + tie
        same = 1 / (1 + np.exp(np.clip(np.logaddexp(a, b) - agree, -50, 50)))
        slope = np.append(x.T @ (weight * (y - good)), (weight[later] * (1 - same)).sum()) - 1e-3 * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta = theta + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-1], float(theta[-1]))


def line_run(text: str | None, place: int, lines: int) -> str:
    """``lines`` consecutive lines of a text, from the one that the hash ``place`` picks; all of a shorter text."""
    every = (text or "").split("\n")
    start = place % max(len(every) - lines + 1, 1)
    return "\n".join(every[start : start + lines])


def learn_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, documents: int = TRAIN_DOCUMENTS, lines: int = TRAIN_LINES
) -> LineModel:
    """Fit a model on ``labels`` (doc_id, quality) where ``usable`` holds.

    The sample is bounded: at most ``documents`` labelled documents, chosen by
    a hash of their id, and ``lines`` lines of each.  They are a run from a
    hashed place in the whole text, so all parts of texts are learned from.
    """
    chosen = labels.filter(usable & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    chosen = chosen.groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = docs.select("text", "doc_id").join(F.broadcast(chosen), "doc_id")
    sample = sample.select("text", F.col("label").cast("int"), F.xxhash64(F.lit("place"), "doc_id").alias("place"))

    def convert(part: pa.RecordBatch) -> dict:
        runs = [line_run(t, place, lines) for t, place in zip(part.column(0).to_pylist(), part.column(2).to_pylist())]
        features, counts, _ = line_features(runs)
        cut = np.split(features.astype(np.float32), np.cumsum(counts)[:-1])
        return {"features": [c.tobytes() for c in cut], "label": part.column(1)}

    rows = map_texts(sample, convert, "features binary, label int").collect()
    parts = [np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES) for r in rows]
    features = np.concatenate([np.zeros((0, N_FEATURES)), *parts])
    return fit_lines(features, np.array([len(p) for p in parts], np.int64), np.array([r.label for r in rows], np.int64))


def score_quality(docs: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``quality_score`` (0 to 1), which replaces a column of that name.

    Whole texts are scored; a null text counts as one empty line.
    """
    docs = docs.drop("quality_score")
    rest = [c for c in docs.columns if c != text]
    schema = docs.select(text, *rest).schema.add("quality_score", "double")

    def convert(part: pa.RecordBatch) -> dict:
        columns = dict(zip(part.schema.names, part.columns))
        return columns | {"quality_score": model.score(part.column(0).to_pylist())}

    return map_texts(docs.select(text, *rest), convert, schema).select(*docs.columns, "quality_score")
