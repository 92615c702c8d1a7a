"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  Per dimension, the coordinates of
the entries are sorted, and each prefix of that order has a bit mask of the entries in it.
A range of coordinates is then the difference of two prefix masks, and the ranges of all
dimensions intersect by AND.  With the distance to any one entry as the radius, what is
left holds all nearest entries, so comparing those few is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components become whole multiples of 1 / SCALE, and stay within LIMIT so that sums of squares fit 64 bits.
SCALE = 4096
LIMIT = 2**26


class Slices:
    """Finds the nearest of some entries (entries x dimensions, whole numbers) for many points."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        n, dims = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        # One bit per entry, in as many 64-bit words as needed.
        self.prefixes = np.zeros((dims, n + 1, -(-n // 64)), dtype=np.uint64)
        bit = np.uint64(1) << (order % 64).astype(np.uint64)
        for dim in range(dims):
            self.prefixes[dim, np.arange(1, n + 1), order[:, dim] // 64] = bit[:, dim]
        np.bitwise_or.accumulate(self.prefixes, axis=1, out=self.prefixes)

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks (points x words) of the entries within ``radius`` of each point in every dimension."""
        masks = np.full((len(points), self.prefixes.shape[2]), ~np.uint64(0))
        for dim, prefixes in enumerate(self.prefixes):
            low = np.searchsorted(self.sorted[:, dim], points[:, dim] - radius, "left")
            high = np.searchsorted(self.sorted[:, dim], points[:, dim] + radius, "right")
            masks &= prefixes[high] ^ prefixes[low]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equally near ones, and its squared distance."""
        # The first guess is the entry next to the point in the dimension in which entries differ most.
        wide = int(np.argmax(self.sorted[-1] - self.sorted[0])) if self.sorted.shape[1] else 0
        place = np.searchsorted(self.sorted[:, wide], points[:, wide]).clip(0, len(self.entries) - 1)
        guess = np.argsort(self.entries[:, wide], kind="stable")[place]
        reach = np.square(points - self.entries[guess]).sum(axis=1)
        masks = self.candidates(points, np.sqrt(reach).astype(np.int64) + 1)
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        row, entry = np.nonzero(bits)
        distance = np.square(points[row] - self.entries[entry]).sum(axis=1)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(distance, first) if len(first) else distance
        hits = np.flatnonzero(distance == least[row])
        hits = hits[np.diff(row[hits], prepend=-1) > 0]
        return entry[hits], least


def _points(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as whole numbers (rows x PARTS x width), short ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), PARTS * width), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out.reshape(len(column), PARTS, width)


def _sums(points: DataFrame, books: np.ndarray) -> np.ndarray:
    """For each entry of each part, how many parts are nearest to it (first) and their sum."""
    shape = (*books.shape[:2], books.shape[2] + 1)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, total = [Slices(book) for book in books], np.zeros(shape, dtype=np.int64)
        for batch in batches:
            vectors = _points(batch.column("vector"), books.shape[2])
            for part, slice_ in enumerate(slices):
                code, _ = slice_.nearest(vectors[:, part])
                np.add.at(total[part, :, 0], code, 1)
                np.add.at(total[part, :, 1:], code, vectors[:, part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = points.select("vector").mapInArrow(task, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros(shape, dtype=np.int64)
    for cell, total in cells.collect():
        out.flat[cell] = total
    return out


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    entries: int = ENTRIES, rounds: int = ROUNDS,
) -> DataFrame:
    """Learn a codebook for each of ``PARTS`` equal parts and give every vector its code.

    The codebooks start as the vectors with the ``entries`` lowest ids (at most 256) and improve for ``rounds``
    rounds, each over all vectors.  Returns the id, ``code`` (two hex digits for each part), ``error`` (squared
    distance between vector and code, in units of 1 / SCALE squared), ``label_error`` (the error of all vectors with
    the same label, null if it exceeds a long) and ``codebooks_sha256`` (digest of all entries).

    Vectors that are missing or hold a missing, infinite or NaN component are left out.  Vectors shorter than the
    longest one, or not divisible into equal parts, are filled up with zeros.  Components beyond LIMIT / SCALE count
    as that bound.  Repeated rows count as often as they occur, and missing labels are one label.  Fewer vectors than
    ``entries`` give as many entries as there are vectors; no vectors give no rows.  Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LIMIT)), F.lit(-LIMIT))).cast("int"))
    points = stored(
        vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
        .where(F.col("vector").isNotNull() & finite).withColumn("vector", whole),
        "vectors",
    )
    width = -(-(points.agg(F.max(F.size("vector"))).first()[0] or 1) // PARTS)
    first = points.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()
    books = _points(first.column("vector").combine_chunks(), width).transpose(1, 0, 2)
    for _ in range(rounds if books.shape[1] else 0):
        sums = _sums(points, books)
        books = np.where(sums[..., :1] > 0, sums[..., 1:] // np.maximum(1, sums[..., :1]), books)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books]
        for batch in batches:
            parts = _points(batch.column("vector"), width)
            found = [slice_.nearest(parts[:, part]) for part, slice_ in enumerate(slices)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            columns = [batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "code", "error"])

    kind = {f.name: f.dataType.simpleString() for f in points.schema}
    coded = stored(points.mapInArrow(task, f"id {kind['id']}, label {kind['label']}, code string, error long"), "codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
