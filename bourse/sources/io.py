"""Reading and writing the feeds: Parquet tables, header CSV, ordered CSV, vendor export."""

from __future__ import annotations

import csv
import io
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions import parse_number
from bourse.schema import CANONICAL_COLUMNS, feed_schema
from bourse.session import scratch_path

# CSV options that keep text byte for byte: no trimming, NULL as an empty field, the
# empty string as a quoted empty field, and quoted values that may hold line breaks.
_CSV_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
    "multiLine": "true",
}
# Since a value may hold line breaks, a reader takes each part in one task; small parts keep reading parallel.
CSV_PART_ROWS = 200_000
# Spark reads a quoted empty field as NULL too unless it stands for a text of its own.
_EMPTY = "\x01empty\x01"


def table_path(root: str, name: str) -> str:
    """Path of a stored table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a folder, with a declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write unpartitioned Parquet, replacing earlier output.

    A stopped run never leaves a table that looks complete, but it may leave none.
    Write into a new version (``new_version``) to keep the earlier table until then.
    """
    df.write.mode("overwrite").parquet(path)


class Folders:
    """Folders in any store that Spark reads."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def names(self, folder: str) -> list[str]:
        """What lies in the folder; nothing if it does not exist."""
        path = self._path(folder)
        store = path.getFileSystem(self._conf)
        return [found.getPath().getName() for found in store.listStatus(path)] if store.exists(path) else []

    def move(self, folder: str, to: str) -> None:
        """Give a folder another name, which must be free."""
        path, target = self._path(folder), self._path(to)
        store = path.getFileSystem(self._conf)
        store.mkdirs(target.getParent())
        if store.exists(target) or not store.rename(path, target):
            raise OSError(f"cannot move {folder} to {to}")

    def remove(self, folder: str) -> None:
        """Remove a folder, which the caller must have made in the same run."""
        path = self._path(folder)
        path.getFileSystem(self._conf).delete(path, True)


def new_version(root: str) -> str:
    """A fresh folder for the outputs of one run under ``root``."""
    return f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a complete version the current one.

    This appends one row to a small table, so a run stopped at any point leaves the
    earlier version current and whole.
    """
    row = spark.createDataFrame([(version, time.time_ns())], "version string, published long")
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the version under ``root`` that was published last."""
    published = spark.read.parquet(f"{root.rstrip('/')}/published")
    return published.agg(F.max_by("version", "published")).first()[0]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV; a schema skips type inference, else types are inferred."""
    reader = spark.read.options(**_CSV_TEXT, emptyValue=_EMPTY)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path).replace(_EMPTY, "")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of header CSV parts, replacing earlier output.

    Parts hold at most ``CSV_PART_ROWS`` rows.  Read in name order, they give the
    rows of a sorted table in their order.
    """
    df.write.mode("overwrite").options(**_CSV_TEXT, maxRecordsPerFile=CSV_PART_ROWS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a sorted table as one header CSV file in the folder ``path``, replacing earlier output.

    Rows are first written as parts by all tasks.  One task then joins the parts,
    whole part by whole part, so it never holds or sorts single rows.
    """
    spark = df.sparkSession
    parts = scratch_path(spark, "csv-parts")
    df.write.options(**_CSV_TEXT | {"header": "false"}, maxRecordsPerFile=CSV_PART_ROWS // 10).csv(parts)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    texts = spark.read.text(parts, wholetext=True).select(F.col("_metadata.file_name").alias("part"), "value")
    texts = spark.createDataFrame([("", header.getvalue())], texts.schema).union(texts.where("value <> ''"))
    # The writer ends each part with a line break of its own.
    whole = texts.repartition(1).sortWithinPartitions("part").select(F.expr("left(value, length(value) - 1)"))
    whole.write.mode("overwrite").text(path)


def text_csv_schema(names: Sequence[str] = CANONICAL_COLUMNS) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in names])


def with_csv_order(df: DataFrame, name: str = "file_order") -> DataFrame:
    """A sortable file-order key for rows of a CSV folder just read.

    Orders by file, then split, then row within the split.
    """
    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )


def type_feed(df: DataFrame) -> DataFrame:
    """Type a canonical feed held as text: numbers parsed, Date and index kept as text.

    Each number is read from its trimmed text: 'NaN' in any case is NaN, a
    plain decimal is its value, a volume with comma thousands separators is
    the same number without them, and anything else is NULL.
    """
    target = feed_schema()
    out: dict[str, Column] = {}
    for field in target.fields[2:]:
        out[field.name] = parse_number(
            field.name, field.dataType, allow_thousands=field.name == "Trading_Volume"
        )
    return df.withColumns(out)
