"""Benchmark decontamination by latent semantic retrieval.

Passages become TF-IDF vectors over hashed terms, weighed by their frequency in
all documents.  A randomised singular value decomposition of the benchmark's
passages, computed on Spark, gives a latent space in which every window of every
document is compared with the benchmark items by cosine.  Short or much altered
items have a low cosine in any window, so windows that hold enough of an item's
rare words in their places are candidates too.  Candidates are then checked word by
word: by their longest common subsequence with the item and by the item's rare
words, which stand for its answer.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.words import Words, groups, words_of

TERMS = 1 << 14
DIMENSIONS = 64
# Windows start every so many words and hold whole multiples of it.
STEP = 16
COSINE = 0.4
# Shares of an item's words, in order, and of its rare words that a match must have.
COMMON = 0.6
ANSWER = 0.5
# By so many words an item may have grown before one of its rare words.
GROWTH = 8
MARK_BITS = 20
# Benchmark items are searched for in blocks of this size.
BLOCK_ITEMS = 20_000

_DROP = string.punctuation.encode()


def plain_words(texts: list[bytes]) -> Words:
    """Words in lower case without punctuation."""
    lower = [t.lower() if t.isascii() else t.decode("utf-8", "replace").lower().encode() for t in texts]
    return words_of([t.translate(None, _DROP) for t in lower])


def _terms(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(40)).astype(np.int64) % TERMS


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the task each term occurs; term -1 counts the texts."""
    total, n = np.zeros(TERMS, dtype=np.int64), 0
    for _, texts in groups(batches, "text"):
        words = plain_words(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        for low in range(0, len(texts), 64):
            a, b = words.first[low], words.first[min(low + 64, len(texts))]
            seen = np.zeros((min(64, len(texts) - low), TERMS), dtype=bool)
            seen[owner[a:b] - low, _terms(words)[a:b]] = True
            total += seen.sum(axis=0)
        n += len(texts)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1, *found], pa.int64()), pa.array([n, *total[found]], pa.int64())], names=["term", "n"]
    )


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Weight of every hashed term from the number of texts that have it."""
    rows = texts.mapInArrow(_text_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(TERMS + 1)
    for term, n in rows:
        counts[term] = n
    return np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + 0.1


def latent_space(passages: DataFrame, weights: np.ndarray, rounds: int = 4) -> np.ndarray:
    """An orthogonal basis (terms x dimensions) of the leading singular directions of TF-IDF passages.

    Randomised subspace iteration: each round multiplies the passage matrix and its
    transpose with the current basis, in parallel over the partitions, and makes
    the summed product orthogonal again.
    """
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(TERMS, DIMENSIONS)))[0].astype(np.float32)
    passages = passages.coalesce(8)  # each partition returns a product of fixed size
    for _ in range(rounds):

        def task(batches: Iterator[pa.RecordBatch], basis=basis) -> Iterator[pa.RecordBatch]:
            out = np.zeros((TERMS, DIMENSIONS), dtype=np.float32)
            for _, texts in groups(batches, "text"):
                words = plain_words(texts)
                terms, owner = _terms(words), np.repeat(np.arange(len(texts)), np.diff(words.first))
                if not len(terms):
                    continue
                weight = weights[terms]
                norm = np.sqrt(np.bincount(owner, weight**2, len(texts)))[owner]
                starts = words.first[:-1][np.diff(words.first) > 0]
                rows = np.add.reduceat((weight / norm)[:, None] * basis[terms], starts)
                sizes = np.diff(np.append(starts, len(terms)))
                np.add.at(out, terms, (weight / norm)[:, None] * np.repeat(rows, sizes, axis=0))
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["part"])

        parts = [np.frombuffer(r.part, dtype=np.float32) for r in passages.mapInArrow(task, "part binary").collect()]
        total = np.sum(parts, axis=0) if parts else np.zeros(0)
        if not np.any(total):
            break
        basis = np.linalg.qr(total.reshape(TERMS, DIMENSIONS))[0].astype(np.float32)
    return basis


def common_words(one: np.ndarray, two: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``one``."""
    places: dict[int, int] = {}
    for i, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(one)) - 1
    row = full
    for word in two.tolist():
        hit = row & places.get(word, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return len(one) - row.bit_count()


@dataclass
class Items:
    """A block of benchmark items: ids, words, rare words, and latent vectors by window length.

    A latent vector is scaled so that its product with that of a window of unit
    length estimates the cosine of the full TF-IDF vectors, however much of the item
    the latent space covers.  ``places`` has the hash, item and offset of every rare
    word, by hash, and ``marks`` tells by a hash's first bits whether it may be one.
    """

    ids: list
    words: list[np.ndarray]
    rare: list[list[int]]
    by_steps: dict[int, tuple[np.ndarray, np.ndarray]]
    places: tuple[np.ndarray, np.ndarray, np.ndarray]
    marks: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[object, str | None]], space: np.ndarray, weights: np.ndarray) -> Items:
        words = plain_words([(text or "").encode() for _, text in rows])
        terms = _terms(words)
        ids, each, rare, steps, vectors = [], [], [], [], []
        for (item, _), a, b in zip(rows, words.first[:-1], words.first[1:]):
            if a == b:
                continue
            ids.append(item)
            each.append(words.hashes[a:b])
            order = np.argsort(-weights[terms[a:b]], kind="stable")[: max(1, (b - a) // 4)]
            rare.append(sorted(set(words.hashes[a:b][order].tolist())))
            steps.append(-(-(b - a) // STEP) + 1)
            weight = weights[terms[a:b]]
            vector = weight @ space[terms[a:b]]
            vectors.append(vector * np.linalg.norm(weight) / max(vector @ vector, 1e-12))
        by = {
            n: (np.flatnonzero(np.array(steps) == n), np.array(vectors)[np.array(steps) == n]) for n in sorted(set(steps))
        }
        found = [np.flatnonzero(np.isin(w, np.array(r, dtype=np.uint64))) for w, r in zip(each, rare)]
        hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *[w[f] for w, f in zip(each, found)]])
        order = np.argsort(hashes, kind="stable")
        item = np.repeat(np.arange(len(each)), [len(f) for f in found])
        offset = np.concatenate([np.zeros(0, dtype=np.int64), *found])
        marks = np.zeros(1 << MARK_BITS, dtype=bool)
        marks[hashes >> np.uint64(64 - MARK_BITS)] = True
        return cls(ids, each, rare, by, (hashes[order], item[order], offset[order]), marks)

    def by_rare_words(self, words: Words, first_step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(step, item) of the windows that hold enough rare words of an item where they would stand in it."""
        hashes, items, offsets = self.places
        at = np.flatnonzero(self.marks[words.hashes >> np.uint64(64 - MARK_BITS)])
        low, high = (np.searchsorted(hashes, words.hashes[at], side) for side in ("left", "right"))
        n = high - low
        place = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        at = np.repeat(at, n)
        text = np.searchsorted(words.first, at, side="right") - 1
        begin = np.maximum(at - words.first[text] - offsets[place] - GROWTH, 0)
        steps = int(first_step[-1]) + 2
        cells, votes = np.unique(items[place] * steps + first_step[text] + begin // STEP, return_counts=True)
        following = np.append(np.where(np.diff(cells) == 1, votes[1:], 0), 0)[: len(cells)]
        item = cells // steps
        enough = votes + following >= ANSWER * np.array([len(r) for r in self.rare] or [0])[item]
        return cells[enough] % steps, item[enough]


def _matches(words: Words, space: np.ndarray, weights: np.ndarray, items: Items) -> Iterator[tuple[int, int, float, float]]:
    """(text, item, cosine, share of common words) of the matches in a group of texts."""
    if not len(words.hashes):
        return
    # Word places in steps, each text filled up to whole steps with a term of no weight.
    counts = -(-np.diff(words.first) // STEP)
    owner = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = words.first[owner] + within * STEP
    places = starts[:, None] + np.arange(STEP)
    terms = np.where(places < words.first[owner + 1][:, None], np.append(_terms(words), 0)[np.minimum(places, len(words.hashes))], TERMS)
    steps_sum = space[terms[:, 0]]
    for j in range(1, STEP):
        steps_sum += space[terms[:, j]]
    sums, lengths = np.zeros((len(starts) + 1, DIMENSIONS)), np.zeros(len(starts) + 1)
    np.cumsum(steps_sum, axis=0, out=sums[1:])
    np.cumsum((weights[terms] ** 2).sum(axis=1), out=lengths[1:])
    text_end = np.searchsorted(owner, owner, side="right")
    best: dict[tuple[int, int], tuple[float, float]] = {}

    def check(at: int, item: int, steps: int, cosine: float) -> None:
        a, b = starts[at], words.first[owner[at] + 1]
        found = words.hashes[a : min(b, a + (steps + 1) * STEP)]
        wanted = items.words[item]
        seen, rare = set(found.tolist()), items.rare[item]
        if sum(word in seen for word in rare) < ANSWER * len(rare):
            return
        share = common_words(wanted, found) / len(wanted)
        if share >= COMMON:
            key = (int(owner[at]), item)
            best[key] = max(best.get(key, (0.0, 0.0)), (share, cosine))

    near, near_items = items.by_rare_words(words, np.append(0, np.cumsum(counts)))
    for steps, (index, vectors) in items.by_steps.items():
        end = np.minimum(np.arange(len(starts)) + steps, text_end)
        windows = (sums[end] - sums[:-1]).astype(np.float32)
        windows /= np.sqrt(lengths[end] - lengths[:-1]).astype(np.float32)[:, None]
        for low in range(0, len(windows), 8192):
            cosines = windows[low : low + 8192] @ vectors.T
            for window, i in zip(*np.nonzero(cosines >= COSINE)):
                check(low + int(window), int(index[i]), steps, float(cosines[window, i]))
        own = np.isin(near_items, index)
        for at, item in zip(near[own].tolist(), near_items[own].tolist()):
            check(at, item, steps, float(windows[at] @ vectors[np.searchsorted(index, item)]))
    for (text, item), (share, cosine) in best.items():
        yield text, item, cosine, share


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, also with some words changed.

    Returns one row per document row and item found in it: the document's id, the
    item's id, ``common`` (share of the item's words found in order) and
    ``cosine`` in the latent space.  Case and punctuation do not count.  Missing
    or empty texts and items match nothing.  Repeated rows and repeated items are
    reported each, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    filled = texts.where("text is not null").select("text")
    weights = inverse_frequencies(filled)
    passages = benchmark.select(F.col(item_text_col).alias("text")).where("text is not null")
    space = latent_space(passages, weights)
    nothing = np.zeros((1, DIMENSIONS), dtype=np.float32)
    sent = spark.sparkContext.broadcast((np.append(weights[:, None] * space, nothing, axis=0), np.append(weights, np.float32(0))))
    kinds = [texts.schema["id"].dataType, benchmark.schema[item_col].dataType]
    schema = f"id {kinds[0].simpleString()}, item {kinds[1].simpleString()}, common double, cosine double"

    def search(rows: list[tuple]) -> DataFrame:
        items = spark.sparkContext.broadcast(Items.of(rows, space, weights))

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, group in groups(batches, "text"):
                found = list(_matches(plain_words(group), *sent.value, items.value))
                if found:
                    text, item, cosine, common = zip(*found)
                    ids = batch.column("id").take(pa.array(text))
                    names = pa.array([items.value.ids[i] for i in item])
                    yield pa.RecordBatch.from_arrays(
                        [ids, names, pa.array(common), pa.array(cosine)], names=["id", "item", "common", "cosine"]
                    )

        return texts.mapInArrow(task, schema)

    found, block = None, []
    for row in benchmark.select(item_col, item_text_col).toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            found = search(block) if found is None else found.union(search(block))
            block = []
    if block or found is None:
        found = search(block) if found is None else found.union(search(block))
    return found.toDF(id_col, item_col, "common", "cosine")
