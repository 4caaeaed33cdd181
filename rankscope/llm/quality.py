"""Text quality by a small convolutional network over raw bytes, trained and run in NumPy.

Filters look at overlapping chunks of bytes along the whole text. Each filter keeps its strongest
response anywhere in the text, and a logistic unit combines these into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.labelled import fold, training_sample
from rankscope.llm.texts import measure_texts

WIDTH, STRIDE, FILTERS = 8, 4, 16


def chunks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with zero bytes between them, where each chunk begins, and each text's first chunk."""
    sizes = np.diff(starts)
    counts = np.maximum(1, -(-(sizes - WIDTH) // STRIDE) + 1)
    begins = starts[:-1] + 2 * WIDTH * np.arange(len(sizes))
    padded = np.zeros(len(data) + 2 * WIDTH * len(sizes), np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins - starts[:-1], sizes)] = data
    first = np.cumsum(counts) - counts
    at = np.repeat(begins - STRIDE * first, counts) + STRIDE * np.arange(counts.sum())
    return padded, at, first


@dataclass
class ByteFilters:
    """Weights by chunk offset, byte and filter, and the logistic unit over pooled responses."""

    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float

    def pooled(self, padded: np.ndarray, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest response per filter, and all responses."""
        found = self.filters[0][padded[at]]
        for k in range(1, WIDTH):
            found += self.filters[k][padded[at + k]]
        return np.maximum(np.maximum.reduceat(found, first, axis=0) + self.shift, 0), found

    def score(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        top, _ = self.pooled(*chunks(data, starts))
        return 1 / (1 + np.exp(-(top.astype(np.float64) @ self.weights + self.bias)))


def train(texts: list[bytes], labels: np.ndarray, passes: int = 12, batch: int = 64,
          rate: float = 0.01, seed: int = 5) -> ByteFilters:
    """Fit the network by Adam on batches of whole texts; the same rows give the same weights.

    Without rows of both labels the score is the labels' mean (0.5 without rows).
    """
    chance = np.random.default_rng(seed)
    mean = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    net = ByteFilters(chance.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                      np.zeros(FILTERS, np.float32), np.zeros(FILTERS), float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return net
    net.weights = chance.normal(0, 0.3, FILTERS)
    values = [net.filters, net.shift, net.weights, np.array([net.bias])]
    moments = [(np.zeros_like(v, np.float32), np.zeros_like(v, np.float32)) for v in values]
    step = 0
    for turn in range(passes):
        order = chance.permutation(len(texts))
        for low in range(0, len(order), batch):
            rows = order[low:low + batch]
            chosen = [texts[r] for r in rows]
            starts = np.concatenate([[0], np.cumsum([len(t) for t in chosen])])
            padded, at, first = chunks(np.frombuffer(b"".join(chosen), np.uint8), starts)
            top, found = net.pooled(padded, at, first)
            miss = 1 / (1 + np.exp(-(top @ net.weights + values[3][0]))) - labels[rows]
            back = np.outer(miss, net.weights) * (top > 0) / len(rows)
            ends = np.append(first[1:], len(at))
            strongest = np.array([a + found[a:b].argmax(0) for a, b in zip(first, ends)])
            slopes = np.zeros_like(net.filters)
            lane = np.broadcast_to(np.arange(FILTERS), strongest.shape)
            for k in range(WIDTH):
                np.add.at(slopes[k], (padded[at[strongest] + k], lane), back)
            step += 1
            for value, slope, (m, v) in zip(values, [slopes, back.sum(0), miss @ top / len(rows),
                                                     np.array([miss.mean()])], moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                pace = rate * (1 - turn / passes)
                value -= (pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(value.dtype)
    net.bias = float(values[3][0])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, folds: int = 4,
                  held_out: int = 2, threshold: float = 0.7) -> DataFrame:
    """One row (doc_id, held_out, score, predicted) for every document.

    The network learns ``labels.quality`` from about ``sample_rows`` labelled documents outside
    the held-out fold and scores every whole text; empty and null texts get a score as well.
    A null doc_id has a null held_out.
    """
    rows = training_sample(docs, labels, "quality", folds, held_out, sample_rows).collect()
    rows.sort(key=lambda r: (r.text, r.label))
    net = train([r.text.encode() for r in rows], np.array([r.label for r in rows]))
    scored = measure_texts(docs, lambda: lambda data, starts: [net.score(data, starts)], "score double", ["doc_id"])
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
