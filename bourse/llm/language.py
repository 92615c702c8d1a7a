"""Language identification by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.words import groups

# Texts are read in pieces of this many bytes; every byte gets a label.
PIECE = 64
# The network is fitted on at most this many distinct documents of each language, and on
# at most this many pieces of each, spread evenly over the text.
DOCUMENTS_PER_LANGUAGE = 400
PIECES_PER_DOCUMENT = 8
# Pieces that are read side by side; their states fit the processor's cache.
BLOCK = 2048
UNKNOWN = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign, x / (1 + |x|), in place: the cheaper of the usual squashing functions."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


@dataclass
class Network:
    """One gated unit layer per direction, and a softmax over both at every position.

    ``inputs`` (3 units x bytes) holds what each byte adds to the update gate, the
    reset gate and the candidate; ``inner`` the same for each unit of the last
    state.  Arrays keep pieces on the last axis, where NumPy is fastest.
    """

    languages: list[str]
    inputs: list[np.ndarray]
    inner: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], units: int, seed: int) -> Network:
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        return cls(
            languages, [normal(3 * units, 256) for _ in "fb"], [normal(3 * units, units) for _ in "fb"],
            normal(len(languages), 2 * units), np.zeros((len(languages), 1), dtype=np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.inner, self.out, self.bias]

    def states(self, way: int, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states (position, unit, piece) of one direction over byte codes (position, piece).

        ``keep`` collects what training needs.
        """
        inputs, inner = self.inputs[way], self.inner[way]
        units = inner.shape[1]
        last = np.zeros((units, codes.shape[1]), dtype=np.float32)
        out = np.empty((len(codes), *last.shape), dtype=np.float32)
        for t in range(len(codes)) if way == 0 else range(len(codes) - 1, -1, -1):
            add, own = np.take(inputs, codes[t], axis=1, mode="clip"), inner @ last
            gates = add[: 2 * units]
            gates += own[: 2 * units]
            _squash(gates)
            gates += 1
            gates *= 0.5
            update, reset, own = gates[:units], gates[units:], own[2 * units :]
            fresh = reset * own
            fresh += add[2 * units :]
            _squash(fresh)
            if keep is not None:
                keep.append((t, last, update, reset, own, fresh))
            last = last - fresh
            last *= update
            last += fresh
            out[t] = last
        return out

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities at every position: (position, language, piece)."""
        units = self.inner[0].shape[1]
        score = self.out[:, :units] @ self.states(0, codes)
        score += self.out[:, units:] @ self.states(1, codes)
        return _softmax(score + self.bias)

    def slopes(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy at all positions, by backpropagation through time."""
        units = self.inner[0].shape[1]
        kept: list[list] = [[], []]
        states = np.concatenate([self.states(way, codes, kept[way]) for way in (0, 1)], axis=1)
        error = _softmax(self.out @ states + self.bias)
        error[:, labels, np.arange(codes.shape[1])] -= 1
        error /= codes.size
        d_out = (error @ states.transpose(0, 2, 1)).sum(axis=0)
        d_states = self.out.T @ error
        d_inputs, d_inner = [], []
        for way in (0, 1):
            back = np.zeros((units, codes.shape[1]), dtype=np.float32)
            inner = np.zeros_like(self.inner[way])
            adds = np.empty((3 * units, *codes.shape), dtype=np.float32)
            for t, last, update, reset, own, fresh in reversed(kept[way]):
                back = back + d_states[t, way * units : (way + 1) * units]
                d_fresh = back * (1 - update) * (1 - np.abs(fresh)) ** 2
                d_update = back * (last - fresh) * _gate_slope(update)
                d_reset = d_fresh * own * _gate_slope(reset)
                through = np.concatenate([d_update, d_reset, d_fresh * reset])
                inner += through @ last.T
                back = back * update + self.inner[way].T @ through
                adds[:, t] = np.concatenate([d_update, d_reset, d_fresh])
            flat = codes.reshape(-1)
            d_inputs.append(np.stack([np.bincount(flat, add.reshape(-1), 256) for add in adds]))
            d_inner.append(inner)
        return [*d_inputs, *d_inner, d_out, error.sum(axis=(0, 2))[:, None]]


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


def _softmax(score: np.ndarray) -> np.ndarray:
    """Probabilities over the languages, on the second axis from the end."""
    # States lie between -1 and 1, so the scores are small and exp cannot overflow.
    np.exp(score, out=score)
    score /= score.sum(axis=-2, keepdims=True)
    return score


def fit_network(
    pieces: np.ndarray, labels: list[str], units: int = 6, passes: int = 4, batch: int = 256, rate: float = 0.02, seed: int = 1
) -> Network:
    """Train on pieces (n x PIECE bytes) with a language each, with Adam steps over shuffled batches."""
    languages = sorted(set(labels))
    network = Network.fresh(languages, units, seed)
    index = np.searchsorted(languages, labels)
    draw = np.random.default_rng(seed)
    weights = network.weights()
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    total = passes * -(-len(pieces) // batch)
    for _ in range(passes if len(languages) > 1 else 0):
        order = draw.permutation(len(pieces))
        for low in range(0, len(order), batch):
            step += 1
            part = order[low : low + batch]
            now = rate * (1 - 0.9 * step / total)
            for w, m, v, g in zip(weights, first, second, network.slopes(pieces[part].T.astype(np.int64), index[part])):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def cut_pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces padded with spaces; returns them, the text of each and the bytes used in each."""
    counts = np.array([-(-len(t) // PIECE) for t in texts], dtype=np.int64)
    padded = b"".join(t.ljust(n * PIECE, b" ") for t, n in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    used = np.full(len(owner), PIECE)
    ends = np.cumsum(counts)[counts > 0] - 1
    used[ends] = [len(t) - (n - 1) * PIECE for t, n in zip(texts, counts.tolist()) if n]
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, PIECE), owner, used


def labelled_pieces(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", by: Column | None = None) -> tuple[np.ndarray, list[str]]:
    """Pieces of up to ``DOCUMENTS_PER_LANGUAGE`` distinct documents of each language.

    The documents with the lowest hashes of ``by`` (the text by default) are chosen,
    so the sample does not depend on the row order.  Documents equal in ``by`` count
    as one.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), (by if by is not None else F.col(text_col)).alias("by"))
    rows = rows.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("by").alias("draw"))
    distinct = rows.select("lang", "draw").distinct()
    counts = dict(distinct.groupBy("lang").count().collect())
    if not counts:
        return np.zeros((0, PIECE), dtype=np.uint8), []
    # Twice the share that is wanted holds the lowest hashes of every language.
    limits = {k: min(2**63 - 1, int(2 * DOCUMENTS_PER_LANGUAGE / n * 2**64) - 2**63) for k, n in counts.items()}
    by_lang = lambda values: F.create_map(*[F.lit(x).cast(kind) for k, n in sorted(values.items()) for x, kind in ((k, "string"), (n, "long"))])
    lowest: dict[str, list[int]] = {}
    for lang, draw in distinct.where(F.col("draw") <= by_lang(limits)[F.col("lang")]).collect():
        lowest.setdefault(lang, []).append(draw)
    last = by_lang({k: sorted(draws)[:DOCUMENTS_PER_LANGUAGE][-1] for k, draws in lowest.items()})
    chosen = rows.where(F.col("draw") <= last[F.col("lang")]).groupBy("lang", "draw").agg(F.min("text").alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in groups(batches, "text"):
            pieces, owner, _ = cut_pieces(texts)
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            langs, out = [], []
            for lang, a, b in zip(batch.column("lang").to_pylist(), bounds[:-1], bounds[1:]):
                for i in np.unique(np.linspace(a, b - 1, PIECES_PER_DOCUMENT).astype(int)) if b > a else []:
                    langs.append(lang)
                    out.append(pieces[i].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(out, pa.binary())], names=["lang", "piece"])

    got = chosen.select("text", "lang").mapInArrow(task, "lang string, piece binary").collect()
    got = sorted((bytes(r.piece), r.lang) for r in got)
    return np.frombuffer(b"".join(p for p, _ in got), dtype=np.uint8).reshape(-1, PIECE), [lang for _, lang in got]


def identify_languages(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: ``lang_pred`` and ``score``, the mean probability over its bytes.

    A missing text, or one without a letter, is ``und`` with score 0, as is every
    text when the network knows no language.  Repeated rows give equal results,
    and other columns are ignored.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in groups(batches, "text"):
            pieces, owner, used = cut_pieces(texts)
            total = np.zeros((len(texts), max(1, len(network.languages))))
            for low in range(0, len(pieces) if network.languages else 0, BLOCK):
                part = slice(low, low + BLOCK)
                chances = network.chances(pieces[part].T.astype(np.int64))
                chances *= (np.arange(PIECE)[:, None] < used[part])[:, None, :]
                np.add.at(total, owner[part], chances.sum(axis=0).T)
            total /= np.maximum(1, [len(t) for t in texts])[:, None]
            best = total.argmax(axis=1)
            known = [bool(network.languages and any(map(str.isalpha, t.decode("utf-8", "replace")))) for t in texts]
            names = [network.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
            scores = np.clip(np.where(known, total.max(axis=1), 0.0), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], names=["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(task, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
