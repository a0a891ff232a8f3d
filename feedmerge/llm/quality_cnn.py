"""Quality classifier: a small convolutional network over the bytes of a text.

Each byte has a learned vector.  Learned filters read overlapping chunks of bytes from the
first to the last byte of the document; the strongest response of each filter anywhere in
the text is kept and all of them combine into one probability.  The network is fitted with
numpy on a bounded sample of labelled documents and scores all others inside Spark tasks,
a block of chunks at a time, so memory does not grow with a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.labelled import labelled_texts, sample_per_class
from feedmerge.sinks.shipping import ship_packages

#: Bytes of a chunk, and from one chunk's start to the next.
CHUNK, STRIDE = 32, 8
#: Chunks that the filters read at a time.
BLOCK = 8192


def chunk_bytes(text: str | None) -> np.ndarray:
    """``(chunks, CHUNK)`` byte values; short texts and the last chunk are filled up with zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    n = max(1, -(-(len(data) - CHUNK) // STRIDE) + 1)
    padded = np.zeros((n - 1) * STRIDE + CHUNK, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


@dataclass
class ByteNetwork:
    """Byte vectors, filters with biases, and the weights that combine the filters."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls, vector_size: int, filters: int, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(256, vector_size, scale=0.5), draw(CHUNK * vector_size, filters, scale=(CHUNK * vector_size) ** -0.5),
                   np.zeros(filters, np.float32), draw(filters, scale=0.1), np.zeros(1, np.float32))

    def pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response, at least 0, and the chunk it comes from."""
        best, at = np.zeros(len(self.bias), np.float32), np.zeros(len(self.bias), np.int64)
        for start in range(0, len(chunks), BLOCK):
            block = chunks[start:start + BLOCK]
            out = self.vectors[block].reshape(len(block), -1) @ self.filters
            top = out.argmax(axis=0)
            value = out[top, np.arange(len(top))] + self.bias
            at = np.where(value > best, top + start, at)
            best = np.maximum(value, best)
        return best, at

    def score(self, text: str | None) -> float:
        best, _ = self.pool(chunk_bytes(text))
        return float(1 / (1 + np.exp(-np.clip(best @ self.weights + self.offset[0], -30, 30))))

    def fit(self, texts: list[str], labels: list[int], epochs: int, rate: float, seed: int, batch: int = 32) -> ByteNetwork:
        """Adam on the log loss.  Only the chunk that gave a filter's strongest response learns."""
        params = [self.vectors, self.filters, self.bias, self.weights, self.offset]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        rng, step = np.random.default_rng(seed), 0
        chunks = [chunk_bytes(t) for t in texts]
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                grads = [np.zeros_like(p) for p in params]
                chosen = order[start:start + batch]
                for k in chosen:
                    best, at = self.pool(chunks[k])
                    error = 1 / (1 + np.exp(-np.clip(best @ self.weights + self.offset[0], -30, 30))) - labels[k]
                    back = error * self.weights * (best > 0)
                    seen = chunks[k][at]
                    grads[0] += np.stack([np.bincount(seen.ravel(), w.ravel(), 256) for w in np.moveaxis(
                        (back * self.filters).T.reshape(len(back), CHUNK, -1), 2, 0)], axis=1)
                    grads[1] += self.vectors[seen].reshape(len(back), -1).T * back
                    grads[2] += back
                    grads[3] += error * best
                    grads[4] += error
                step += 1
                for p, g, (m, v) in zip(params, grads, moments):
                    g /= len(chosen)
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    per_class: int = 1500, vector_size: int = 6, filters: int = 24, epochs: int = 10, rate: float = 0.005, seed: int = 1,
) -> ByteNetwork:
    """A network that tells label 1 from label 0, fitted on about ``per_class`` documents of each.

    Without labelled texts the network is untrained; with one class only it leans to that class.
    """
    sample = labelled_texts(docs, sample_per_class(labels, id_col, label_col, per_class), id_col, text_col)
    network = ByteNetwork.new(vector_size, filters, seed)
    return network.fit([t for t, _ in sample], [int(y) for _, y in sample], epochs, rate, seed) if sample else network


def score_quality(docs: DataFrame, network: ByteNetwork, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with column ``name``: the probability (0 to 1) of good quality, from the whole text.

    NULL reads as an empty text, which has a score like any other.  An existing column of
    that name is replaced; repeated rows score alike.
    """
    ship_packages(docs.sparkSession, "feedmerge")

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([network.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(text_col))


def drop_poor_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those more likely of poor than of good quality."""
    scored = score_quality(docs, fit_quality(docs, labels, id_col, text_col), text_col, "_quality")
    return scored.filter(F.col("_quality") >= 0.5).select(docs.columns)
