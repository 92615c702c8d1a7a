"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold.  The search runs in four steps:

1. Each text gets a MinHash signature of ``CHUNKS * WIDTH`` symbols of 16 bits.
   Texts with equal shingle sets form a class, of which one goes on.
2. Signatures are cut into chunks.  If two differ in at most ``SURE_DISTANCE``
   symbols, then some chunk differs in at most one (pigeonhole), so they
   share one of the keys that leave out one symbol of a chunk.
3. Members of a key are compared with its first member.  Where a key then still
   has members of several components, they are compared with the one that is most like the
   others, its centre.  A member that is not linked with the centre can only be
   linked with those that differ from the centre in some of the same shingles,
   so texts meet on such shingles instead of all meeting all others.
4. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.components import connected_components
from bourse.llm.id_filter import id_filter, passing
from bourse.llm.words import groups, mix, runs, words_of
from bourse.session import stored

CHUNKS = 12
WIDTH = 5
# Two signatures within this many differing symbols always meet in a key, and most
# others up to ``MAX_DISTANCE`` do.  At similarity 0.75 a pair differs in 15 of 60
# symbols on average; about one such pair in 150,000 meets in no key, and fewer
# differ in more than ``MAX_DISTANCE``.
SURE_DISTANCE = 2 * CHUNKS - 1
MAX_DISTANCE = 31
# Parities of a set's shingles by bucket fill this many 64-bit values.  Two sets differ
# in at least as many shingles as their parities do.
SKETCH = 8
# How many earlier differences go with each one, to tell whether two texts have met before.
EARLIER = 16

_RANDOM = np.random.default_rng(2024)
_XOR = _RANDOM.integers(0, 2**63, CHUNKS * WIDTH, dtype=np.uint64)
_TIMES = _RANDOM.integers(0, 2**63, CHUNKS * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(CHUNKS * WIDTH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for low in range(0, len(shingles), 4096):
        part = (shingles[None, low : low + 4096] ^ _XOR[:, None]) * _TIMES[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype("<u2")


def _sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted shingle set of each text."""
    words = words_of(texts, lower=True)
    shingles = runs(words.hashes, width)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= width:
            yield np.unique(shingles[a : b - width + 1])
        elif b > a:
            yield runs(words.hashes[a:b], int(b - a)) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, dtype=np.uint64)


def _long(values: np.ndarray | list) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))


def _describe(width: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in groups(batches, "text"):
            sizes, one, two, signatures = [], [], [], []
            for s in _sets(texts, width):
                sizes.append(len(s))
                one.append(s.sum(dtype=np.uint64))
                two.append(mix(s + np.uint64(1)).sum(dtype=np.uint64))
                signatures.append(_signature(s).tobytes() if len(s) else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), _long(one), _long(two), pa.array(signatures, pa.binary())],
                names=["id", "size", "digest_1", "digest_2", "signature"],
            )

    return task


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and key: a chunk of the signature without one of its symbols."""
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype="<u2")
        symbols = symbols.reshape(len(ids), CHUNKS, WIDTH).astype(np.uint64)
        for left_out in range(WIDTH):
            key = np.arange(CHUNKS, dtype=np.uint64)[None, :] * np.uint64(WIDTH) + np.uint64(left_out)
            for place in range(WIDTH):
                if place != left_out:
                    key = mix((key << np.uint64(16)) ^ symbols[:, :, place] ^ (key >> np.uint64(48)))
            yield pa.RecordBatch.from_arrays(
                [_long(key.reshape(-1)), pa.array(np.repeat(ids, CHUNKS))], names=["key", "id"]
            )


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures are within the distance."""
    for batch in batches:
        if not len(batch):
            continue
        one, two = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u2").reshape(len(batch), -1)
            for c in ("signature_a", "signature_b")
        )
        near = (one != two).sum(axis=1) <= MAX_DISTANCE
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _shingle_sets(width: int, wanted: Broadcast):
    """The set of each wanted text, its digest (``part``) and the parities of its shingles by bucket (``sketch``)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picked = (b.filter(pa.array(passing(wanted.value, b.column("id").to_numpy()))) for b in batches if len(b))
        for batch, texts in groups(picked, "text"):
            sets = list(_sets(texts, width))
            ends = np.cumsum([0, *map(len, sets)])
            shingles = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), _long(np.concatenate(sets)))
            odd = [np.packbits(np.bincount((mix(s) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1) for s in sets]
            sketches = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(odd).view(np.int64)), SKETCH)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), _long([s.sum(dtype=np.uint64) for s in sets]), pa.array(np.diff(ends), pa.int64()),
                    sketches.cast(pa.list_(pa.int64())), shingles.cast(pa.list_(pa.int64())),
                ],
                names=["id", "part", "size", "sketch", "shingles"],
            )

    return task


def _sets_of(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the texts with these ids, made where the texts are read."""
    found = texts.where("id is not null").mapInArrow(
        _shingle_sets(width, id_filter(ids)), "id long, part long, size long, sketch array<long>, shingles array<long>"
    )
    return stored(found.join(ids, "id", "left_semi"), "sets")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, as ``a`` < ``b``."""
    one, two = pairs.columns
    return pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()


def _with_unshared(sets: DataFrame, percent: int) -> DataFrame:
    """The sets with how many of their shingles no other has (``alone``), without those that this keeps from any link."""
    owners = sets.select("id", "part", F.explode("shingles").alias("shingle")).groupBy("shingle")
    owners = owners.agg(F.min("id").alias("id"), F.min("part").alias("part"), F.count("*").alias("n")).where("n = 1")
    alone = owners.groupBy("id", "part").agg(F.count("*").alias("alone"))
    counted = sets.join(alone, ["id", "part"], "left").withColumn("alone", F.coalesce("alone", F.lit(0)))
    return stored(counted.where(100 * (F.col("size") - F.col("alone")) >= percent * F.col("size")), "counted")


def _compared_with_centres(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """In which shingles each member differs from the centre of its key, and whether the two are linked (``near``).

    The centre is the member with the largest part in common with others.
    """
    ranked = members.join(sets.select("id", (1 - F.col("alone") / F.col("size")).alias("part_shared")), "id")
    centres = ranked.groupBy("key").agg(F.max_by("id", F.struct("part_shared", "id")).alias("centre"))
    middle = sets.select(
        F.col("id").alias("centre"), F.col("part").alias("middle"), F.col("size").alias("middle_size"),
        F.col("shingles").alias("middle_shingles"),
    )
    pairs = ranked.join(centres, "key").select("id", "centre").distinct().join(sets, "id").join(middle, "centre")
    both = [F.col("shingles"), F.col("middle_shingles")]
    differ = F.concat(F.array_except(*both), F.array_except(*both[::-1]))
    pairs = pairs.select("id", "centre", "middle", "size", "alone", "sketch", "middle_size", differ.alias("differ"))
    near = (100 + percent) * F.size("differ") <= (100 - percent) * (F.col("size") + F.col("middle_size"))
    return stored(pairs.withColumn("near", near).drop("middle_size"), "compared")


def _sharing_differences(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from several components that may be linked though one is not linked with their centre.

    If two sets differed from the centre in separate shingles, each would be closer
    to the centre than to the other.  So linked ones, of which one is not linked
    with the centre, share differences: over (1 - d) / (2 - d) of those of either
    linked one, for the largest distance d, and all but as many as may lie between it and
    another set, given the shingles that no other set has.  In any fixed order, the first of them then is
    among as many first differences as can be missing, and one.  Texts meet on each
    difference they share, which for long texts are many.  Only the first one counts, so
    those with a shared one among the ``EARLIER`` before them are passed over.
    """
    d = (100 - percent) / 100
    differences, size = F.size("differ"), F.col("size")
    between = d * (size + (d * size - F.col("alone")) / (1 - d))
    least = F.ceil(differences - between - 1e-6)
    common = F.when(F.col("near"), F.greatest(least, F.floor(differences * (1 - d) / (2 - d)) + 1)).otherwise(least)
    first = F.slice(F.array_sort("differ"), 1, F.greatest(F.lit(0), differences - F.greatest(F.lit(1), common) + 1).cast("int"))
    one = compared.select("centre", "middle", "id", "component", "near", "size", "sketch", first.alias("first"))
    one = one.select("*", F.posexplode("first").alias("place", "item"))
    start = F.greatest(F.lit(0), F.col("place") - EARLIER)
    one = one.withColumn("earlier", F.slice("first", start + 1, F.col("place") - start)).drop("first", "place")
    two = one.toDF(*[f"{c}_b" for c in one.columns])
    apart = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH)), F.lit(0))
    pairs = one.where("not near").join(
        two,
        (F.col("item") == F.col("item_b")) & (F.col("centre") == F.col("centre_b")) & (F.col("middle") == F.col("middle_b"))
        & (F.col("component") != F.col("component_b")) & (F.col("near_b") | (F.col("id") < F.col("id_b")))
        & ((100 + percent) * apart <= (100 - percent) * (size + F.col("size_b")))
        & ~F.arrays_overlap("earlier", "earlier_b"),
    )
    return _ordered(pairs.select("id", "id_b"))


def _near_signatures(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and signatures allow a link."""
    for side in "ab":
        named = classes.select(
            F.col("id").alias(side), F.col("size").alias(f"size_{side}"), F.col("signature").alias(f"signature_{side}")
        )
        pairs = pairs.join(named, side)
    fits = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return stored(pairs.where(fits).mapInArrow(_close, "a long, b long"), "candidates")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least ``percent`` % of their union in common."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return stored(pairs.where(100 * common >= percent * union).select("a", "b"), "links")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % of their union in common.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id that can be reached over links) and ``kept`` (true for that
    document).  Words are compared with A-Z in lower case.  A text with fewer
    than ``width`` words has one shingle, its whole word sequence.  A missing
    text, or one without words, has none and is linked with nothing.  Rows with
    the same id are one document for the links, and each is returned.  A row
    without an id stays alone.  Other columns are ignored; an empty table gives
    an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(
        texts.mapInArrow(
            _describe(width), "id long, size long, digest_1 long, digest_2 long, signature binary"
        ),
        "signatures",
    )
    same = ["size", "digest_1", "digest_2"]
    filled = described.where("size > 0 and id is not null")
    classes = stored(
        filled.groupBy(*same).agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "classes"
    )
    # Dealt out by key once, for the aggregate and for the join.
    keys = classes.select("id", "signature").mapInArrow(_keys, "key long, id long").repartition("key")
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = stored(keys.join(shared.select("key", "first"), "key"), "members")

    star = _near_signatures(_ordered(members.where("id <> first").select("first", "id")), classes, percent)
    wanted = stored(star.select(F.col("a").alias("id")).union(star.select("b")).distinct(), "wanted")
    links = _links(star, _sets_of(texts, wanted, width), percent)
    joined = connected_components(links)
    placed = members.join(joined, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_keys = stored(placed.join(split.where("low < high").select("key"), "key").select("key", "id"), "open")

    sets = _with_unshared(_sets_of(texts, stored(open_keys.select("id").distinct(), "open-ids"), width), percent)
    compared = _compared_with_centres(open_keys, sets, percent)
    links = links.union(_ordered(compared.where("near and id <> centre").select("id", "centre")))
    joined = connected_components(links)
    compared = compared.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    links = links.union(_links(stored(_sharing_differences(compared, percent), "across"), sets, percent))
    joined = connected_components(links).select(F.col("id").alias("class"), "component")

    by_class = (
        filled.select("id", *same)
        .join(classes.select(*same, F.col("id").alias("class")), same)
        .join(joined, "class", "left")
        .select("id", F.coalesce("component", "class").alias("component"))
        .distinct()
    )
    # A repeated id may carry different texts; its rows share the smallest component.
    by_class = by_class.groupBy("id").agg(F.min("component").alias("component"))
    return described.join(by_class, "id", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"),
    )
