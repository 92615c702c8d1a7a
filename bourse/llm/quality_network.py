"""Text quality by a convolutional network over bytes, trained and run in NumPy.

Learned filters slide over overlapping chunks that cover the whole text.  The strongest
answer of each filter in a chunk goes through a small hidden layer, and the mean of the
hidden layer over all chunks gives one probability for the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.words import groups

# Filters see WIDTH bytes; chunks of CHUNK bytes overlap by at least WIDTH - 1, so no place is missed.
WIDTH = 5
CHUNK = 256
# The network is fitted on at most this many labelled documents, and on at most this many
# chunks of each, spread evenly over the text.
MAX_LABELLED = 6_000
CHUNKS_PER_DOCUMENT = 12
# Chunks that are filtered at once; their answers fit the processor's cache.
BLOCK = 64


@dataclass
class Network:
    """``filters`` (place in the window x byte x filter) holds what each byte adds to each filter."""

    filters: np.ndarray
    lift: np.ndarray
    hidden: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, n_filters: int, n_hidden: int, seed: int) -> Network:
        draw = np.random.default_rng(seed)
        normal = lambda scale, *shape: draw.normal(0, scale, shape).astype(np.float32)
        zeros = lambda n: np.zeros(n, dtype=np.float32)
        return cls(
            normal(0.4, WIDTH, 256, n_filters), zeros(n_filters), normal(n_filters**-0.5, n_filters, n_hidden), zeros(n_hidden),
            normal(n_hidden**-0.5, n_hidden), zeros(1),
        )

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def answers(self, chunks: np.ndarray) -> np.ndarray:
        """What each filter says at each place of each chunk (chunk x place x filter)."""
        span = CHUNK - WIDTH + 1
        total = np.take(self.filters[0], chunks[:, :span], axis=0)
        for k in range(1, WIDTH):
            total += np.take(self.filters[k], chunks[:, k : k + span], axis=0)
        return total

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """The strongest answer of each filter in each chunk."""
        return np.concatenate([self.answers(chunks[i : i + BLOCK]).max(axis=1) for i in range(0, len(chunks), BLOCK)])

    def chances(self, chunks: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """The probability of good quality of ``n`` documents, from the chunks that each one owns."""
        inner = np.maximum(np.tanh(self.pooled(chunks) + self.lift) @ self.hidden + self.shift, 0) @ self.out
        mean = np.bincount(owner, inner, n) / np.maximum(1, np.bincount(owner, minlength=n))
        return 1 / (1 + np.exp(-np.clip(mean + self.bias[0], -30, 30)))

    def slopes(self, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy over documents."""
        n, per_document = len(labels), np.bincount(owner, minlength=len(labels))
        best = np.concatenate([self.answers(chunks[i : i + BLOCK]).argmax(axis=1) for i in range(0, len(chunks), BLOCK)])
        row, column = np.arange(len(chunks))[:, None], np.arange(best.shape[1])
        strongest = sum(self.filters[k][chunks[row, best + k], column] for k in range(WIDTH))
        seen = np.tanh(strongest + self.lift)
        inner = np.maximum(seen @ self.hidden + self.shift, 0)
        score = np.bincount(owner, inner @ self.out, n) / per_document + self.bias[0]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / n
        per_chunk = (error / per_document)[owner].astype(np.float32)
        d_inner = per_chunk[:, None] * self.out * (inner > 0)
        d_strongest = (d_inner @ self.hidden.T) * (1 - seen**2)
        d_filters = np.zeros_like(self.filters)
        for k in range(WIDTH):
            cell = chunks[row, best + k].astype(np.int64) * best.shape[1] + column
            d_filters[k] = np.bincount(cell.ravel(), d_strongest.ravel(), 256 * best.shape[1]).reshape(256, -1)
        return [d_filters, d_strongest.sum(axis=0), seen.T @ d_inner, d_inner.sum(axis=0), per_chunk @ inner, error.sum(keepdims=True)]


def cut_chunks(texts: list[bytes], most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks that cover each text, and the text of each chunk.

    The last chunk ends with the text; a text shorter than a chunk is filled up with
    zero bytes.  ``most`` takes only so many chunks of a text, evenly spread.
    """
    parts, owner = [], []
    for i, text in enumerate(texts):
        last = max(0, len(text) - CHUNK)
        starts = [*range(0, last, CHUNK - WIDTH + 1), last]
        if most is not None and len(starts) > most:
            starts = [starts[round(k * (len(starts) - 1) / (most - 1))] for k in range(most)]
        parts.extend(text[s : s + CHUNK].ljust(CHUNK, b"\0") for s in starts)
        owner.extend([i] * len(starts))
    return np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, CHUNK), np.array(owner, dtype=np.int64)


def fit_network(
    chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray, n_filters: int = 16, n_hidden: int = 16, passes: int = 12,
    batch: int = 32, rate: float = 0.01, seed: int = 1,
) -> Network:
    """Train on the chunks of labelled documents (0 or 1) with Adam steps over shuffled batches."""
    network, draw = Network.fresh(n_filters, n_hidden, seed), np.random.default_rng(seed)
    weights = network.weights()
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    bounds = np.searchsorted(owner, np.arange(len(labels) + 1))
    total = passes * -(-len(labels) // batch)
    for _ in range(passes):
        order = draw.permutation(len(labels))
        for low in range(0, len(order), batch):
            step, part = step + 1, order[low : low + batch]
            picked = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in part])
            within = np.repeat(np.arange(len(part)), bounds[part + 1] - bounds[part])
            now = rate * (1 - 0.95 * step / total)
            for w, m, v, g in zip(weights, first, second, network.slopes(chunks[picked], within, labels[part])):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def labelled_chunks(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks, their documents and the labels of at most ``max_labelled`` labelled documents.

    The sample is chosen by a hash of the id, so it does not depend on the row order.
    Its size is fixed, so its ids are broadcast and no text is shuffled.
    """
    sample = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .dropna().orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled)
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in groups(batches, "text"):
            chunks, owner = cut_chunks(texts, CHUNKS_PER_DOCUMENT)
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            joined = [chunks[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(joined, pa.binary())], names=["label", "chunks"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    got = sorted((bytes(r.chunks), r.label) for r in texts.select("label", "text").mapInArrow(task, "label double, chunks binary").collect())
    chunks = np.frombuffer(b"".join(c for c, _ in got), dtype=np.uint8).reshape(-1, CHUNK)
    return chunks, np.repeat(np.arange(len(got)), [len(c) // CHUNK for c, _ in got]), np.array([label for _, label in got])


def score_texts(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability (``score``) that each text is of good quality, over its whole length.

    A missing text counts as an empty one, which is scored like any other.  Texts of any
    length are cut into chunks that are filtered block by block.  Repeated rows get equal
    scores, other columns are ignored, and an empty table gives an empty result.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in groups(batches, "text"):
            score = network.chances(*cut_chunks(texts), len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score, pa.float64())], names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(task, f"id {kind}, score double").withColumnRenamed("id", id_col)
