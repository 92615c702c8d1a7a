"""A Bloom filter over document ids, so that a scan can pass over texts that nobody needs.

It has a fixed size, which bounds what is broadcast.  Ids that were never added
may pass, more of them the more ids were added, so an exact join has to follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.words import mix

# 2**26 bits, 8 MB: of ids that were not added, one in 500 passes after 1.5 million
# ids and one in 12 after 12 million.
WORDS = 1 << 20


def _places(ids: np.ndarray) -> np.ndarray:
    """The two bits of each id."""
    mixed = mix(ids.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return np.stack([mixed >> np.uint64(38), mixed & np.uint64(WORDS * 64 - 1)])


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = _places(batch.column(0).to_numpy(zero_copy_only=False)).reshape(-1)
        bits = np.uint64(1) << (places & np.uint64(63))
        yield pa.RecordBatch.from_arrays(
            [pa.array((places >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))], names=["word", "bits"]
        )


def id_filter(ids: DataFrame) -> Broadcast:
    """The filter of all ids in the only column of ``ids``, which holds no NULL."""
    found = ids.mapInArrow(_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(WORDS, dtype=np.uint64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return ids.sparkSession.sparkContext.broadcast(words)


def passing(words: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may have been added; all that were are among them."""
    places = _places(ids)
    return ((words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=0)
