"""Vector codes against plain nearest-entry search."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from bourse.llm.vector_codes import Slices, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: np.ndarray, entries: int = 16, rounds: int = 6) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Codes, errors and codebooks of whole-numbered vectors in the order of their ids."""
    codes, errors, books = [], np.zeros(len(vectors), dtype=np.int64), []
    for part in np.split(vectors, 8, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            code = distance.argmin(axis=1)
            if step < rounds:
                for entry in range(len(book)):
                    if (code == entry).any():
                        book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
        codes.append(code)
        errors += distance.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, books


def test_slices_find_the_first_of_the_nearest_entries():
    draw = np.random.default_rng(3)
    for n in (1, 7, 64, 150):
        entries, points = draw.integers(-9, 9, (n, 4)), draw.integers(-20, 20, (500, 4))
        distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        code, least = Slices(entries).nearest(points)
        assert (code == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_codes_equal_a_plain_search_and_odd_vectors_go(spark):
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(0, 0.2, (300, 24)), 2).astype(np.float32)
    vectors[50:60] = vectors[0]
    labels = [None if i % 7 == 0 else i % 3 for i in range(300)]
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(-1, None, 1, "x"), (-2, [math.nan] * 24, 1, "x"), (-3, [math.inf] + [0.0] * 23, 1, "x"), (-4, [None] + [0.0] * 23, None, "x")]
    got = {r.vec_id: r for r in compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(4)).collect()}
    codes, errors, books = plain_codes(np.floor(vectors.astype(np.float64) * 4096).astype(np.int64))
    assert sorted(got) == list(range(300))
    assert [got[i].code for i in range(300)] == [c.astype(np.uint8).tobytes().hex() for c in codes]
    assert [got[i].error for i in range(300)] == errors.tolist()
    by_label = {k: sum(int(e) for e, x in zip(errors, labels) if x == k) for k in set(labels)}
    assert all(got[i].label_error == by_label[labels[i]] for i in range(300))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_few_short_huge_and_no_vectors(spark):
    rows = [(1, [0.5] * 3, 1, "x"), (2, [1e30] * 9, 1, "x"), (2, [1e30] * 9, 1, "x"), (None, [], None, "x")]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.vec_id for r in got].count(2) == 2 and len(got) == 4 and all(r.error == 0 for r in got)
    assert compress_vectors(spark.createDataFrame(rows[:0], SCHEMA)).count() == 0
