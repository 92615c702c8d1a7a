"""Table cleaning: header by position, duplicates, column pruning, imputation, validation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions import as_date, iso_datetime_text, nan_to_null
from bourse.operators.profiling import (
    FLOATING,
    approx_median_values,
    distinct_counts,
    distinct_screen,
    exact_median_values,
    select_by_type,
)
from bourse.operators.series import number_rows
from bourse.session import join_side_table, stored
from bourse.sources.io import with_csv_order

# Pruning limits of the daily job: fewer than MIN_UNIQUE distinct values, or
# text with more than MAX_CARDINALITY_PCT distinct values per 100 rows.
MIN_UNIQUE = 20
MAX_CARDINALITY_PCT = 1.0

FILE_POSITION = "file_position"


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position; a different column count is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def with_date(df: DataFrame, column: str = "Date") -> DataFrame:
    """Replace the Date text by its day (ISO date, optional time); other text gives NULL."""
    return df.withColumn(column, as_date(column))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in all columns (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


def with_file_position(df: DataFrame, name: str = FILE_POSITION) -> DataFrame:
    """Add the 0-based row number in file order to a freshly read table.

    Files are taken in path order and rows in their stored order.  Parquet keeps
    row numbers, so a small count per file gives the offsets; rows of other
    formats, such as CSV, are numbered by file, place of the split and row in it.
    """
    if "row_index" not in df.select("_metadata").schema[0].dataType.names:
        placed = with_csv_order(df, "__place")
        return number_rows(placed, [F.col("__place").asc()], position=name).drop("__place")
    meta = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__idx"))
    files = meta.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    files = files.withColumn(
        "__start",
        F.coalesce(
            F.sum("__rows").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("__rows")
    out = join_side_table(meta, files, ["__file"], how="inner")
    return out.withColumn(name, (F.col("__start") + F.col("__idx")).cast("bigint")).drop("__file", "__idx", "__start")


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= 2)
        .withColumn(count_name, F.col(count_name).cast("bigint"))
    )


def dedup_keep_first(df: DataFrame, position: str = FILE_POSITION) -> DataFrame:
    """Keep the first copy, by ``position``, of rows equal in all other columns.

    The result is sorted by ``position``, which is the input's file order.
    """
    data = [c for c in df.columns if c != position]
    first = df.groupBy(*data).agg(F.min(position).alias(position))
    return first.select(*df.columns).orderBy(position)


def prune_report(
    df: DataFrame,
    min_unique: int = MIN_UNIQUE,
    max_cardinality_pct: float = MAX_CARDINALITY_PCT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """(column_name, n_distinct, low_distinct, high_cardinality, dropped) per column.

    low_distinct: fewer than ``min_unique`` distinct values (NULL and NaN count);
    high_cardinality: a text column with more than ``max_cardinality_pct``
    distinct values per 100 rows.  Columns in ``keep`` are never dropped.
    """
    strings = set(select_by_type(df, "string"))
    counts = distinct_counts(df)
    rows = df.count()
    is_text = F.col("column_name").isin(list(strings)) if strings else F.lit(False)
    pct = F.try_divide(F.col("n_distinct") * F.lit(100.0), F.lit(rows))
    high = is_text & F.coalesce(pct > F.lit(float(max_cardinality_pct)), F.lit(False))
    low = F.col("n_distinct") < F.lit(min_unique)
    kept = F.col("column_name").isin(list(keep)) if keep else F.lit(False)
    return counts.select(
        "column_name",
        "n_distinct",
        low.alias("low_distinct"),
        high.alias("high_cardinality"),
        ((low | high) & ~kept).alias("dropped"),
    )


def columns_to_prune(
    df: DataFrame,
    min_unique: int = MIN_UNIQUE,
    max_cardinality_pct: float = MAX_CARDINALITY_PCT,
    keep: Sequence[str] = (),
) -> list[str]:
    """Names of the columns the pruning rule drops, decided cheaply.

    A distinct-count sketch settles columns far from both limits; only columns
    near a limit are counted exactly, and once, so high-cardinality columns never go
    through an exact distinct count.  Columns in ``keep`` are not counted at all.
    """
    candidates = [c for c in df.columns if c not in keep]
    if not candidates:
        return []
    screen = distinct_screen(
        df.select(*candidates),
        low_band=(min_unique / 2.0, min_unique * 2.0),
        pct_band=(max_cardinality_pct / 2.0, max_cardinality_pct * 2.0),
        exact_below=0,
    ).collect()
    strings = set(select_by_type(df, "string"))
    rows = None
    decided: dict[str, bool] = {}
    unsure: list[str] = []
    for r in screen:
        c = r["column_name"]
        if r["near_limit"]:
            unsure.append(c)
            continue
        total = r["est_distinct"] + (1 if r["has_null"] else 0)
        if total < min_unique:
            decided[c] = True
        elif c in strings:
            rows = rows if rows is not None else df.count()
            decided[c] = rows > 0 and total * 100.0 / rows > max_cardinality_pct
        else:
            decided[c] = False
    if unsure:
        rows = rows if rows is not None else df.count()
        exact = {r["column_name"]: r["n_distinct"] for r in distinct_counts(df, unsure).collect()}
        for c in unsure:
            n = exact[c]
            high = c in strings and rows > 0 and n * 100.0 / rows > max_cardinality_pct
            decided[c] = n < min_unique or high
    return [c for c in df.columns if decided.get(c, False)]


def prune_columns(
    df: DataFrame,
    min_unique: int = MIN_UNIQUE,
    max_cardinality_pct: float = MAX_CARDINALITY_PCT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop the columns with too few distinct values or too many distinct texts."""
    return df.drop(*columns_to_prune(df, min_unique, max_cardinality_pct, keep))


def impute_nan(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int | None = 1000) -> DataFrame:
    """Replace NaN (only NaN; NULL stays) by the column's median.

    The median is approximate within ``accuracy``, or exact for None; then a column
    without any present value keeps its NaN.
    """
    cols = list(columns) if columns is not None else select_by_type(df, "floating")
    if accuracy is None:
        medians = {c: math.nan if m is None else m for c, (_, m) in exact_median_values(df, cols).items()}
    else:
        medians = approx_median_values(df, cols, accuracy)
    return df.withColumns(
        {
            c: F.when(F.isnan(c), F.lit(medians[c]).cast(df.schema[c].dataType)).otherwise(F.col(c))
            for c in cols
        }
    )


def impute_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast numeric columns to double and fill NULL and NaN with exact medians.

    A column without any present value stays missing (NULL).
    """
    cols = list(columns) if columns is not None else select_by_type(df, "numeric")
    medians = exact_median_values(df, cols)
    out: dict[str, Column] = {}
    for c in cols:
        m = medians[c][1]
        out[c] = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(m).cast("double"))
    return df.withColumns(out)


def date_problem(c: Column | str = "Date") -> Column:
    """True when the Date is NULL or its trimmed text is no ISO date (and time)."""
    return iso_datetime_text(c).isNull()


def price_problem(c: str) -> Column:
    """True when a price is NULL or NaN."""
    col = F.col(c)
    return col.isNull() | F.isnan(col)


def with_reasons(df: DataFrame, prices: Sequence[str] = ("Open_Price", "Close_Price", "Daily_High", "Daily_Low")) -> DataFrame:
    """Add ``reasons``: the failed checks of the required columns, in column order."""
    checks = [F.when(date_problem("Date"), F.lit("Date"))]
    checks += [F.when(price_problem(p), F.lit(p)) for p in prices]
    return df.withColumn("reasons", F.array_compact(F.array(*checks)))


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING)]


def cast_numbers(df: DataFrame, columns: Sequence[str], to: T.DataType = T.DoubleType()) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(to) for c in columns})


def clean(
    df: DataFrame,
    min_unique: int = MIN_UNIQUE,
    max_cardinality_pct: float = MAX_CARDINALITY_PCT,
    keep: Sequence[str] = ("Date", "Open_Price", "Close_Price", "Daily_High", "Daily_Low"),
    accuracy: int | None = 1000,
) -> DataFrame:
    """The daily job's cleaning: cast Date, drop repeated rows, prune, fill NaN.

    NaN becomes the column's median, approximate within ``accuracy`` or exact for None.

    The deduplicated table is stored once in the shared folder, because the
    profile, the medians and the caller all read it, each only the columns it needs.
    """
    deduped = stored(drop_duplicate_rows(with_date(df)), "deduplicated")
    pruned = prune_columns(deduped, min_unique, max_cardinality_pct, keep)
    return impute_nan(pruned, floating_columns(pruned), accuracy)
