"""Quality rules: document statistics scored by gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.boosting import TreeModel, fit
from bourse.llm.words import groups, runs, words_of

# At most this many labelled documents are read to fit the trees.
MAX_LABELLED = 20_000
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# How the score may move as the feature grows: -1 only down, 0 freely.
FEATURES = {
    "log_words": 0,
    "mean_word_length": 0,
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": 0,
    "digit_share": 0,
    "exclamation_share": -1,
    "words_per_line": 0,
    "distinct_word_share": 0,
}


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _marks("#*$%&|<>")
_CAPITALS = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _marks("0123456789")
_BREAKS = _marks("\n")
_SPACES = _marks(" \t\n\v\f\r")


def _repeated(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which entries have an equal hash elsewhere in the same text."""
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    out = np.zeros(len(hashes), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` and the ``FEATURES`` of each text, a row for each."""
    words = words_of(texts)
    per_text = lambda mask: np.add.reduceat(mask, words.bounds[:-1], dtype=np.int64)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), n_words)

    windows = runs(words.hashes, WINDOW)
    inside = owner[: len(windows)] == owner[WINDOW - 1 :] if len(windows) else np.zeros(0, dtype=bool)
    begin = np.flatnonzero(inside)
    begin = begin[_repeated(windows[begin], owner[begin])]
    cover = np.zeros(len(owner) + WINDOW, dtype=np.int64)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + WINDOW, -1)
    repeated = np.bincount(owner, np.cumsum(cover)[: len(owner)] > 0, len(texts)).astype(np.int64)

    again = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()]
        again.append(len(lines) - len(set(lines)))
    order = np.lexsort((words.hashes, owner))
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order], fresh, len(texts))

    data = words.data
    chars = per_text(((data & 0xC0) != 0x80) & ~_SPACES[data])
    symbols, dup_lines = per_text(_SYMBOLS[data]), np.array(again, dtype=np.int64)
    lines = per_text(_BREAKS[data])
    counts = np.stack([n_words, chars, symbols, dup_lines, repeated], axis=1)
    w, c = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = [
        np.log1p(n_words), chars / w, symbols / c, dup_lines / lines, repeated / w, per_text(_CAPITALS[data]) / c,
        per_text(_DIGITS[data]) / c, per_text(data == ord("!")) / c, w / lines, distinct / w,
    ]
    return counts, np.stack(features, axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in groups(batches, "text"):
        rows = [pa.array(x, pa.float64()) for x in statistics(texts)[1].T]
        yield pa.RecordBatch.from_arrays([batch.column("label"), *rows], names=["label", *FEATURES])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", max_labelled: int = MAX_LABELLED,
) -> TreeModel:
    """Fit the trees on at most ``max_labelled`` labelled documents.

    The sample is chosen by a hash of the id, so it does not depend on the row
    order.  Its size is fixed, so its ids are broadcast and no text is shuffled.
    """
    sample = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = "label double, " + ", ".join(f"{f} double" for f in FEATURES)
    got = texts.join(F.broadcast(sample), "id").select("label", "text").mapInArrow(_features, schema).toPandas()
    got = got.sort_values(list(got.columns))
    return fit(got[list(FEATURES)].to_numpy(), got["label"].to_numpy(), np.array(list(FEATURES.values())))


def score_quality(
    docs: DataFrame, model: TreeModel, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Count, check and score every document.

    Returns the id, the columns named in ``keep``, the ``COUNTS``, ``base_failed`` (fewer than 10 words, or more
    than 20 % of them in repeated five-word windows), ``score`` (probability of
    good quality) and ``kept`` (not failed, and a score of at least one half).
    A missing or empty text has no words and fails.  Repeated rows are scored
    alike, and other columns are ignored.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in groups(batches, "text"):
            counts, features = statistics(texts)
            failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
            score = 1 / (1 + np.exp(-model.scores(features)))
            columns = [*batch.columns[1:], *map(pa.array, counts.T), pa.array(failed), pa.array(score)]
            columns.append(pa.array(~failed & (score >= 0.5)))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], *COUNTS, "base_failed", "score", "kept"])

    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"), *kept)
    passed = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema[1:])
    counts = ", ".join(f"{c} long" for c in COUNTS)
    scored = texts.mapInArrow(task, f"{passed}, {counts}, base_failed boolean, score double, kept boolean")
    return scored.toDF(id_col, *keep, *COUNTS, "base_failed", "score", "kept")
