"""The vendor export path: standardize its header, type it, then clean and enrich it.

The export carries the 24 canonical fields under the vendor's own names and
as text.  Standardizing renames them by position and writes header CSV in
the export's file order; typing parses the number text with a declared
schema, never by inference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions import iso_text
from bourse.operators.cleaning import FILE_POSITION, rename_by_position, with_file_position
from bourse.plans.daily import enrich
from bourse.schema import CANONICAL_COLUMNS
from bourse.session import output_root
from bourse.sources.io import (
    new_version,
    publish_version,
    read_csv,
    read_parquet,
    read_table,
    text_csv_schema,
    type_feed,
    with_csv_order,
    write_csv,
    write_parquet,
    write_single_csv,
)

# How vendors write dates; a time of day may follow.
EXPORT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy")


def standardize(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Rename a freshly read export by position and write it as ordered header CSV.

    Fails before writing when the export does not have 24 columns.  Values
    stay text byte for byte, line breaks included.  Rows are range-partitioned on
    their file position, so the part files, read in name order, give the input
    order; ``single_file`` joins them into one file.
    Returns the written CSV read back as text, in the same order.
    """
    renamed = rename_by_position(df, CANONICAL_COLUMNS)
    ordered = with_file_position(renamed).orderBy(FILE_POSITION).drop(FILE_POSITION)
    (write_single_csv if single_file else write_csv)(ordered, path)
    written = with_csv_order(read_csv(df.sparkSession, path, text_csv_schema()), FILE_POSITION)
    return written.orderBy(FILE_POSITION).drop(FILE_POSITION)


def standardize_export(spark: SparkSession, root: str) -> DataFrame:
    """The vendor export under the canonical names, written as header CSV."""
    out = output_root(spark, "standardize_export", root)
    return standardize(read_table(spark, root, "market_export_raw"), f"{out}/standardized_csv")


def typed_export(df: DataFrame) -> DataFrame:
    """The standardized export with canonical types; unusable number text is NULL."""
    return type_feed(rename_by_position(df, CANONICAL_COLUMNS))


def load_export_typed(spark: SparkSession, root: str) -> DataFrame:
    """The vendor export, whatever its header says, with the canonical column types."""
    return typed_export(read_table(spark, root, "market_export_raw"))


def ingest(feed: DataFrame, export: DataFrame, out_dir: str) -> DataFrame:
    """Add the records of an export that ``feed`` lacks; returns the extended feed as stored.

    The export may come from any source and under any header, but must have 24
    columns.  Its dates are rewritten as YYYY-MM-DD.  Rows without a usable date go
    to the table ``quarantine.parquet`` with their texts unchanged.  The other records
    are added once each, unless the feed holds an equal row (missing equals missing,
    NaN equals NaN), so taking in the same export again adds nothing.  The extended
    feed is a new version under ``out_dir``, which replaces the earlier one when complete.
    """
    spark, version = feed.sparkSession, new_version(out_dir)
    texts = rename_by_position(export, CANONICAL_COLUMNS)
    date = iso_text("Date", EXPORT_DATE_FORMATS)
    write_parquet(texts.where(date.isNull()), f"{version}/quarantine.parquet")
    records = type_feed(texts.where(date.isNotNull()).withColumn("Date", date)).distinct()
    # Only feed rows that equal a record are compared again, so the feed itself is not
    # shuffled while the export is small enough to broadcast.
    same = [F.col(f"feed.{c}").eqNullSafe(F.col(f"export.{c}")) for c in CANONICAL_COLUMNS]
    known = feed.alias("feed").join(records.alias("export"), reduce(Column.__and__, same), "left_semi")
    write_parquet(feed.select(*CANONICAL_COLUMNS).unionByName(records.subtract(known.select(*CANONICAL_COLUMNS))), f"{version}/feed.parquet")
    publish_version(spark, out_dir, version)
    return read_parquet(spark, f"{version}/feed.parquet")


def ingest_export(spark: SparkSession, root: str) -> DataFrame:
    """The daily feed with the usable records of the vendor export that it lacked."""
    out = output_root(spark, "ingest_export", root)
    return ingest(read_table(spark, root, "market_daily"), read_table(spark, root, "market_export_raw"), out)


def enrich_export(spark: SparkSession, root: str) -> DataFrame:
    """End to end: standardize the export, type it, clean and enrich it, store it."""
    out = output_root(spark, "enrich_export", root)
    text = standardize(read_table(spark, root, "market_export_raw"), f"{out}/standardized_csv")
    enriched = enrich(typed_export(text))
    write_parquet(enriched, f"{out}/enriched.parquet")
    return spark.read.parquet(f"{out}/enriched.parquet").select(
        *[F.col(c) for c in enriched.columns]
    )


# Reference SQL (DuckDB) for the daily feed extended by the vendor export.
_NUMBER = r"regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"


def _typed_sql(position: int, name: str, kind: str) -> str:
    text = f"trim(c{position}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    if kind == "DOUBLE":
        return f"CASE WHEN lower({text}) = 'nan' THEN 'NaN'::DOUBLE WHEN {_NUMBER.format(t=text)} THEN try_cast({text} AS DOUBLE) END AS \"{name}\""
    if name == "Trading_Volume":
        text = f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+') THEN replace({text}, ',', '') ELSE {text} END"
    return f"CASE WHEN {_NUMBER.format(t=text)} THEN try_cast({text} AS {kind}) END AS \"{name}\""


_KINDS = {"Trading_Volume": "BIGINT", "Mergers_Acquisitions_Deals": "INTEGER"}
INGEST_EXPORT_SQL = f"""WITH texts AS (
  SELECT * FROM market_export_raw AS t({', '.join(f'c{i}' for i in range(24))})
), dated AS (
  SELECT *, CASE
    WHEN regexp_full_match(trim(c0), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9:]{{8}})?') THEN trim(c0)
    WHEN regexp_full_match(trim(c0), '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}( [0-9:]{{8}})?') THEN replace(trim(c0), '/', '-')
    WHEN regexp_full_match(trim(c0), '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}( [0-9:]{{8}})?')
      THEN substr(trim(c0), 7, 4) || '-' || substr(trim(c0), 4, 2) || '-' || substr(trim(c0), 1, 2) || substr(trim(c0), 11)
    END AS day FROM texts
), records AS (
  SELECT DISTINCT day AS "Date", c1 AS "Stock_Index",
    {', '.join(_typed_sql(i, c, _KINDS.get(c, 'DOUBLE')) for i, c in enumerate(CANONICAL_COLUMNS) if i > 1)}
  FROM dated WHERE try_cast(day AS TIMESTAMP) IS NOT NULL
)
SELECT * FROM market_daily UNION ALL (SELECT * FROM records EXCEPT SELECT * FROM market_daily)"""
