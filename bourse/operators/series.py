"""Ordered series on a cluster: positions and windows that never collapse onto one task.

A plain ``Window.partitionBy(series).orderBy(...)`` puts a whole series in one
task, and the global series of the daily job (no partition key at all) puts the
whole table there.  Every frame the jobs use is bounded (at most 31 rows back
and 15 forward), so the work splits cleanly:

1. ``number_rows`` range-partitions the rows on (series, order), sorts each
   range, and stores it once as a table in the shared folder.  Per (series,
   range) it counts rows; a running total over that small table gives each
   range's offset, so a row's position is offset + rank inside its range.  No
   step sees more than one range of rows.
2. ``over_blocks`` cuts each series into blocks of ``block_rows`` positions
   and copies the few rows a frame reaches across a block edge into the
   neighbouring block.  Window functions then run per (series, block), and the
   copies are dropped.  A block holds at most ``block_rows`` plus the halo, so a
   series that holds a third of the table is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bourse.session import join_side_table, stored

# Most positions per block in ``over_blocks``; a block plus its halo must fit in one task.
DEFAULT_BLOCK_ROWS = 200_000
# Fewest positions per block when the size is chosen from the data, as a
# multiple of the frame reach, so halo copies stay a small share of the rows.
MIN_BLOCK_REACHES = 32

_BUCKET = "__bucket"
_ROW = "__row"
_FIRST = "__first"
_OFFSET = "__offset"
_BLOCK = "__block"
_HALO = "__halo"


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, the natural number of ranges."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    position: str = "position",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add a 0-based ``position`` within each series, in ``order_by`` order.

    ``partition_by`` names the series columns (empty: the whole table is one
    series); NULL keys form one series.  Ties in ``order_by`` get consecutive
    positions in an unspecified order, so pass a total order when ties are not
    identical rows.  The sorted rows are stored as a table, so they survive lost
    executors and later steps read only the columns they need.
    """
    n = num_ranges or shuffle_partitions(df)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    ranged = stored(ranged, "numbered")
    stats = ranged.groupBy(*partition_by, _BUCKET).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_ROW).alias(_FIRST)
    )
    before = (
        Window.partitionBy(*partition_by)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = stats.withColumn(_OFFSET, F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    joined = join_side_table(ranged, stats, list(partition_by) + [_BUCKET], how="inner")
    return joined.withColumn(
        position, (F.col(_OFFSET) + F.col(_ROW) - F.col(_FIRST)).cast("bigint")
    ).drop(_BUCKET, _ROW, _FIRST, _OFFSET)


def fitted_block_rows(
    df: DataFrame,
    position: str = "position",
    reach: int = 1,
    max_rows: int = DEFAULT_BLOCK_ROWS,
) -> int:
    """A block size that gives about one block per shuffle partition.

    The longest series (its largest position, one aggregate over ``df``) is cut
    into as many blocks as the session has shuffle partitions, never below
    ``MIN_BLOCK_REACHES`` frame reaches and never above ``max_rows``.  Short
    series then still spread over every core, and long ones stay bounded.
    """
    longest = df.agg(F.max(position)).first()[0]
    floor = max(1, reach) * MIN_BLOCK_REACHES
    if longest is None:
        return floor
    per_partition = -(-(int(longest) + 1) // shuffle_partitions(df))
    return max(floor, min(max_rows, per_partition))


def over_blocks(
    df: DataFrame,
    partition_by: Sequence[str],
    compute: Callable[[WindowSpec], dict[str, Column]],
    position: str = "position",
    before: int = 0,
    after: int = 0,
    block_rows: int | None = None,
) -> DataFrame:
    """Evaluate window columns per series in row blocks with halos.

    ``compute`` receives the window specification (series and block, ordered
    by position) and returns the new columns by name.  Frames may reach at most
    ``before`` rows back and ``after`` rows forward; results equal those of one
    window over the whole series.  ``block_rows=None`` fits the block size to
    the data (see ``fitted_block_rows``).
    """
    if block_rows is None:
        block_rows = fitted_block_rows(df, position, max(before, after, 1))
    if block_rows < max(before, after, 1):
        raise ValueError("block_rows must cover the largest frame reach")
    pos = F.col(position)
    block = F.floor(pos / F.lit(block_rows)).cast("bigint")
    offset = pos - block * F.lit(block_rows)
    copies = [F.struct(block.alias(_BLOCK), F.lit(False).alias(_HALO))]
    if before > 0:
        copies.append(
            F.when(
                offset >= F.lit(block_rows - before),
                F.struct((block + 1).alias(_BLOCK), F.lit(True).alias(_HALO)),
            )
        )
    if after > 0:
        copies.append(
            F.when(
                (offset < F.lit(after)) & (block > 0),
                F.struct((block - 1).alias(_BLOCK), F.lit(True).alias(_HALO)),
            )
        )
    spread = df.select("*", F.inline(F.array_compact(F.array(*copies))))
    spec = Window.partitionBy(*partition_by, _BLOCK).orderBy(position)
    out = spread.withColumns(compute(spec))
    return out.where(~F.col(_HALO)).drop(_BLOCK, _HALO)


def series_order(df: DataFrame, leading: str = "Date", skip: Sequence[str] = ()) -> list[Column]:
    """Ascending, NULL-first order on ``leading`` then every other column in schema order.

    Spark ranks NaN above every number and compares text by code point, which
    is the order the jobs document.
    """
    rest = [c for c in df.columns if c != leading and c not in skip]
    return [F.col(c).asc_nulls_first() for c in [leading, *rest]]
