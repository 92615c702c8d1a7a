"""Shared-storage helpers: checkpoint folder, lineage cuts, size-checked joins."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A side table is broadcast only when it holds at most this many rows;
# larger sides use a shuffled join.
DEFAULT_BROADCAST_ROWS = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """The configured folder that the driver and all executors share.

    This is ``spark.checkpoint.dir`` as set for the session or the application,
    else a folder under the SQL warehouse.  It is the same in every session
    with the same settings, unlike ``SparkContext.getCheckpointDir``, to which
    Spark adds a random part.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/bourse-shared"


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder of this session's lineage cuts, set from ``shared_folder`` when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for intermediate tables."""
    return f"{shared_folder(spark)}/bourse-scratch/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as an intermediate Parquet table and read it back.

    The table outlives lost executors and later readers fetch only the columns they use.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession, name: str, source: str) -> str:
    """A job's own output and state folder for one input folder.

    It stays the same between sessions with the same settings, so a restarted
    job finds its earlier commits, and two inputs never share it.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_folder(spark)}/bourse-outputs/{name}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The result keeps the physical partitions of ``df``, so
    ``spark_partition_id`` and ``monotonically_increasing_id`` are stable on it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_side_table(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Join a per-key summary onto ``big`` with NULL-safe key equality.

    The summary is broadcast only when its row count is known to be at most
    ``max_broadcast_rows``; otherwise Spark shuffles both sides.  ``small`` must
    not carry non-key columns that clash with ``big``.
    """
    if not keys:
        # A summary without keys is a single row: attach its values as literals.
        got = small.limit(2).collect()
        if len(got) > 1:
            raise ValueError("a side table without keys must hold at most one row")
        values = got[0].asDict() if got else {f.name: None for f in small.schema.fields}
        return big.withColumns(
            {f.name: F.lit(values[f.name]).cast(f.dataType) for f in small.schema.fields}
        )
    rows = known_rows if known_rows is not None else small.count()
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__k_{k}")
    side = F.broadcast(renamed) if rows <= max_broadcast_rows else renamed
    cond: Column | None = None
    for k in keys:
        c = big[k].eqNullSafe(side[f"__k_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(side, on=cond, how=how)
    return joined.drop(*[f"__k_{k}" for k in keys])
