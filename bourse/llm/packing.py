"""Packing of tokenised documents into training sequences by multiway differencing."""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Documents are balanced in groups that fill about this many sequences.
GROUP_SEQUENCES = 24
# Each Python worker remembers the token ids of at least this many units of text,
# and of at most twice as many; longer units than these are not remembered.
REMEMBERED_UNITS = 150_000
REMEMBERED_LENGTH = 64
ID_BYTES = 4

# White space that str.split and the tokenizer treat differently.
_UNUSUAL_SPACE = re.compile("[\x1c-\x1f]")
_BEYOND_LATIN_1 = re.compile("[^\x00-\xff]").search
# The units that the tokenizer encodes by themselves, in lower-case text of Latin-1 characters.
_LETTERS, _NUMBERS, _SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_units = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}{_SPACE}]+"
).findall
# A byte-level vocabulary writes the bytes that do not print as characters from 256 on.
_UNPRINTED = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_UNPRINTED)}


class WordTokens(dict):
    """Token ids of texts as little-endian 32-bit numbers, remembered by unit.

    The tokenizer folds case and cuts a text into runs of letters, single digits and
    runs of other characters before it encodes each of these units by itself.  So
    the ids of a text are those of its units in turn, and a frequent unit is encoded
    once.  A word with characters beyond Latin-1 is a unit as a whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.earlier: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, unit: str) -> bytes:
        ids = self.earlier.get(unit)
        if ids is None:
            if _BEYOND_LATIN_1(unit):
                ids = self._encode(unit)
            else:
                written = unit if unit.isalpha() and unit.isascii() else (
                    unit.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                )
                ids = b"".join([t.id.to_bytes(ID_BYTES, "little") for t in self.model.tokenize(written)])
        if len(unit) <= REMEMBERED_LENGTH:
            self[unit] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a text."""
        if len(self) > REMEMBERED_UNITS:
            # Units still in use come back from the earlier ones.
            self.earlier = dict(self)
            self.clear()
        if any(token in text for token in self.special):
            return self._encode(text)
        if not _BEYOND_LATIN_1(text):
            units = _units(text.lower())
        elif _UNUSUAL_SPACE.search(text):
            return self._encode(text)
        else:
            units = [u for w in text.split() for u in ([w] if _BEYOND_LATIN_1(w) else _units(w.lower()))]
        return b"".join(map(self.__getitem__, units))


@cache
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a file, shared by the tasks of a Python worker."""
    return WordTokens(path)


@dataclass
class Piece:
    """Consecutive ids of one document."""

    doc: object
    start: int
    ids: memoryview
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, n: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: n * ID_BYTES], self.ids[n * ID_BYTES :]
        return Piece(self.doc, self.start, head, self.doc_tokens), Piece(self.doc, self.start + n, tail, self.doc_tokens)


def balance(sizes: list[int], ways: int) -> list[list[int]]:
    """Split items into ``ways`` bins with near-equal sums (Karmarkar-Karp differencing).

    Every item starts as a partition with one filled bin.  The two partitions with
    the largest imbalance are merged, the fullest bins of one with the emptiest
    of the other, until a single partition is left.  Returns item indexes by bin.
    """
    heap = [(-size, i, [(0, ())] * (ways - 1) + [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, one = heapq.heappop(heap)
        _, _, two = heapq.heappop(heap)
        merged = sorted((a + b, (x, y)) for (a, x), (b, y) in zip(one, reversed(two)))
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], i, merged))
    bins = []
    for _, tree in heap[0][2] if heap else [(0, ())] * ways:
        items, open_ = [], [tree]
        while open_:
            node = open_.pop()
            if len(node) == 1:
                items.append(node[0])
            else:
                open_.extend(node)
        bins.append(items)
    return bins


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balance items over as few windows as differencing fits into the capacity."""
    ways = max(1, -(-sum(sizes) // capacity))
    while True:
        bins = balance(sizes, ways)
        if max(sum(sizes[i] for i in b) for b in bins) <= capacity:
            return [b for b in bins if b]
        ways += 1


@dataclass
class Packer:
    """Fills sequences group by group.

    Documents shorter than a sequence stay whole where possible and are balanced
    over windows.  The gaps that windows keep are filled from ``stock``: longer
    documents, which have to be cut anyway, and the emptiest windows, opened
    again when there are none.
    """

    capacity: int
    stock: list[Piece] = field(default_factory=list)

    def _take(self, n: int) -> Iterator[Piece]:
        while n and self.stock:
            piece = self.stock.pop()
            if len(piece) > n:
                piece, rest = piece.cut(n)
                self.stock.append(rest)
            n -= len(piece)
            yield piece

    def pack(self, pieces: list[Piece], last: bool = False) -> Iterator[list[Piece]]:
        """The sequences of one group; what is left over stays in stock unless it is the ``last``."""
        short = [p for p in pieces if len(p) < self.capacity]
        self.stock += [p for p in pieces if len(p) >= self.capacity]
        bins = [[short[i] for i in b] for b in windows([len(p) for p in short], self.capacity)] if short else []
        load = lambda b: sum(map(len, b))
        bins.sort(key=load)
        held = sum(map(len, self.stock))
        gaps = sum(self.capacity - load(b) for b in bins)
        while bins and held < gaps:
            opened = bins.pop(0)
            gaps -= self.capacity - load(opened)
            held += load(opened)
            self.stock += opened
        for b in bins:
            yield b + list(self._take(self.capacity - load(b)))
        held = sum(map(len, self.stock))
        while held >= self.capacity:
            yield list(self._take(self.capacity))
            held -= self.capacity
        while last and held:
            # Sequences whose length is a power of two need no padding.
            n = 1 << (held.bit_length() - 1)
            yield list(self._take(n))
            held -= n


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = 2048, end_id: int = 1, with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and pack their ids into sequences of at most ``capacity``.

    ``end_id`` follows the ids of each document.  Returns one row per piece: the
    document's id, ``start`` and ``length`` within its ids, ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` unless ``with_ids`` is false, for those who
    need only the layout.  Every id lies in exactly one piece.  Only the last sequences of a task are shorter, by powers of two.  A
    missing or empty text has only its end id; repeated rows are packed one by one.

    Tasks pack their own rows, so nothing is shuffled.  The file at
    ``tokenizer_path`` must be readable on every executor.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = word_tokens(tokenizer_path), Packer(capacity)
        sequence = TaskContext.get().partitionId() << 40
        group: list[Piece] = []
        rows: list[tuple] = []

        def add(sequences: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    row = p.doc, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence, offset
                    rows.append((*row, p.ids) if with_ids else row)
                    offset += len(p)
                sequence += 1

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            rows.clear()
            return out

        held = 0
        for batch in batches:
            types = [batch.schema.field("id").type, *[pa.int64()] * 6, *[pa.binary()] * with_ids]
            for low in range(0, len(batch), 64):
                part = batch.slice(low, 64)
                for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    ids = tokens.ids(text or "") + end
                    group.append(Piece(doc, 0, memoryview(ids), len(ids) // ID_BYTES))
                    held += len(group[-1])
                    if held >= GROUP_SEQUENCES * capacity:
                        add(packer.pack(group))
                        group, held = [], 0
                if len(rows) > 2000:
                    yield flush()
        add(packer.pack(group, last=True))
        if rows:
            yield flush()

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    kinds = ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in names[1:])
    return texts.mapInArrow(task, f"id {kind}, {kinds}").withColumnRenamed("id", id_col)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
