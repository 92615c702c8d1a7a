"""Profiles and inspections of the stored feeds, as ``(spark, root)`` queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import cleaning, profiling
from bourse.operators.analysis import correlation_matrix
from bourse.operators.cleaning import FILE_POSITION, with_file_position, with_reasons
from bourse.schema import CANONICAL_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS
from bourse.session import output_root
from bourse.sources.io import read_parquet, read_table, write_parquet

FEEDS = ("market_daily", "market_updates", "market_export_raw")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_daily")


def column_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values per column of the daily feed (NULL counts as one)."""
    return profiling.distinct_counts(_daily(spark, root))


def string_cardinality(spark: SparkSession, root: str, table: str = "market_daily") -> DataFrame:
    """Distinct values per 100 rows of each text column of a feed."""
    return profiling.cardinality_ratios(read_table(spark, root, table))


def prune_report(spark: SparkSession, root: str) -> DataFrame:
    """Which columns the daily job's pruning drops, and why."""
    return cleaning.prune_report(_daily(spark, root), keep=REQUIRED_COLUMNS)


def approx_distinct_screen(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct counts flagging the columns near the pruning limits."""
    return profiling.distinct_screen(_daily(spark, root))


def approx_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median of every double column of the daily feed."""
    return profiling.approx_medians(_daily(spark, root))


def exact_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of every numeric column of the daily feed."""
    return profiling.exact_medians(_daily(spark, root))


def fill_missing_exact(spark: SparkSession, root: str) -> DataFrame:
    """The daily feed with numeric gaps filled by exact column medians."""
    return cleaning.impute_missing(_daily(spark, root), NUMERIC_COLUMNS)


def null_counts(spark: SparkSession, root: str, table: str = "market_daily") -> DataFrame:
    """NULL and NaN counts per column of a feed."""
    if table not in FEEDS:
        raise ValueError(f"table must be one of {', '.join(FEEDS)}")
    return profiling.null_counts(read_table(spark, root, table))


def missing_rows(df: DataFrame, column: str = "Close_Price") -> DataFrame:
    """Rows whose ``column`` is NULL; NaN does not match."""
    return df.where(F.col(column).isNull())


def missing_close_rows(spark: SparkSession, root: str, column: str = "Close_Price") -> DataFrame:
    """Rows of the daily feed whose close (or ``column``) is missing."""
    return missing_rows(_daily(spark, root), column)


def market_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations between the 22 numeric columns of the raw daily feed."""
    return correlation_matrix(_daily(spark, root), NUMERIC_COLUMNS)


def repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily feed occurring more than once, with their copies."""
    return cleaning.repeated_rows(_daily(spark, root))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row deduplication keeping the first copy in file order."""
    return cleaning.dedup_keep_first(with_file_position(_daily(spark, root)), FILE_POSITION)


def quarantine(df: DataFrame, validated_path: str, quarantine_path: str) -> DataFrame:
    """Split a feed into validated rows and rows failing a required column.

    Validated rows are written unchanged; failing rows are written with
    ``reasons``.  Each row goes to exactly one side.  Returns the stored
    quarantine table.
    """
    checked = with_reasons(df)
    passed = F.size("reasons") == 0
    write_parquet(checked.where(passed).drop("reasons"), validated_path)
    write_parquet(checked.where(~passed), quarantine_path)
    return read_parquet(df.sparkSession, quarantine_path)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily feed lacking a usable date or price, with the reasons."""
    out = output_root(spark, "quarantine_bad_rows", root)
    stored = quarantine(_daily(spark, root), f"{out}/validated.parquet", f"{out}/quarantine.parquet")
    return stored.select(*CANONICAL_COLUMNS, "reasons")



def _quoted(c: str) -> str:
    return '"' + c + '"'


def _union_per_column(select_for: "callable", columns: list[str]) -> str:
    parts = [select_for(i, c) for i, c in enumerate(columns)]
    return "SELECT * EXCLUDE (o) FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) ORDER BY o"


def _float(c: str) -> bool:
    return c not in ("Date", "Stock_Index", "Trading_Volume", "Mergers_Acquisitions_Deals")


# Reference SQL (DuckDB, tables as views under their names) for the profile queries.
NULL_COUNTS_SQL = _union_per_column(
    lambda i, c: (
        f"SELECT {i} AS o, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {_quoted(c)} IS NULL)::BIGINT AS n_null, "
        + (f"count(*) FILTER (WHERE isnan({_quoted(c)}))::BIGINT" if _float(c) else "0::BIGINT")
        + " AS n_nan, count(*)::BIGINT AS n_rows FROM market_daily"
    ),
    CANONICAL_COLUMNS,
)

COLUMN_DISTINCT_COUNTS_SQL = _union_per_column(
    lambda i, c: (
        f"SELECT {i} AS o, '{c}' AS column_name, "
        f"(count(DISTINCT {_quoted(c)}) + max(CASE WHEN {_quoted(c)} IS NULL THEN 1 ELSE 0 END))::BIGINT"
        " AS n_distinct FROM market_daily"
    ),
    CANONICAL_COLUMNS,
)

STRING_CARDINALITY_SQL = _union_per_column(
    lambda i, c: (
        f"SELECT {i} AS o, '{c}' AS column_name, "
        f"(count(DISTINCT {_quoted(c)}) + max(CASE WHEN {_quoted(c)} IS NULL THEN 1 ELSE 0 END))::BIGINT"
        " AS n_distinct, count(*)::BIGINT AS n_rows, "
        f"(count(DISTINCT {_quoted(c)}) + max(CASE WHEN {_quoted(c)} IS NULL THEN 1 ELSE 0 END)) * 100.0"
        " / nullif(count(*), 0) AS distinct_pct FROM market_daily"
    ),
    ["Date", "Stock_Index"],
)

PRUNE_REPORT_SQL = (
    "WITH d AS ("
    + COLUMN_DISTINCT_COUNTS_SQL.replace(" ORDER BY o", "")
    + "), r AS (SELECT count(*) AS n FROM market_daily) "
    "SELECT column_name, n_distinct, n_distinct < 20 AS low_distinct, "
    "(column_name IN ('Date', 'Stock_Index') AND coalesce(n_distinct * 100.0 / nullif(r.n, 0) > 1, false))"
    " AS high_cardinality, "
    "((n_distinct < 20 OR (column_name IN ('Date', 'Stock_Index') AND "
    "coalesce(n_distinct * 100.0 / nullif(r.n, 0) > 1, false))) AND column_name NOT IN "
    "('Date', 'Open_Price', 'Close_Price', 'Daily_High', 'Daily_Low')) AS dropped FROM d, r"
)

MISSING_CLOSE_ROWS_SQL = "SELECT * FROM market_daily WHERE Close_Price IS NULL"

REPEATED_ROWS_SQL = (
    "SELECT *, count(*)::BIGINT AS copies FROM market_daily GROUP BY ALL HAVING count(*) >= 2"
)


def _present(c: str) -> str:
    return f"CASE WHEN isnan({_quoted(c)}::DOUBLE) THEN NULL ELSE {_quoted(c)}::DOUBLE END"


EXACT_MEDIANS_SQL = _union_per_column(
    lambda i, c: (
        f"SELECT {i} AS o, '{c}' AS column_name, count({_present(c)})::BIGINT AS n, "
        f"quantile_cont({_present(c)}, 0.5)::DOUBLE AS median FROM market_daily"
    ),
    NUMERIC_COLUMNS,
)

FILL_MISSING_EXACT_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"quantile_cont({_present(c)}, 0.5)::DOUBLE AS {_quoted('m_' + c)}" for c in NUMERIC_COLUMNS)
    + " FROM market_daily) SELECT \"Date\", Stock_Index, "
    + ", ".join(f"coalesce({_present(c)}, m.{_quoted('m_' + c)}) AS {_quoted(c)}" for c in NUMERIC_COLUMNS)
    + " FROM market_daily, m"
)


def _pair_sql(group: str | None) -> str:
    cols = NUMERIC_COLUMNS
    present = ", ".join(f"{_present(c)} AS {_quoted(c)}" for c in cols)
    g = f"{group}, " if group else ""
    parts = []
    for x in cols:
        for y in cols:
            qx, qy = _quoted(x), _quoted(y)
            defined = f"regr_count({qy}, {qx}) >= 2 AND regr_sxx({qy}, {qx}) > 0 AND regr_syy({qy}, {qx}) > 0"
            value = (
                "1.0" if x == y else f"regr_sxy({qy}, {qx}) / sqrt(regr_sxx({qy}, {qx}) * regr_syy({qy}, {qx}))"
            )
            parts.append(
                f"SELECT {g}'{x}' AS col_x, '{y}' AS col_y, CASE WHEN {defined} THEN {value} END AS corr, "
                f"regr_count({qy}, {qx})::BIGINT AS n FROM t" + (f" GROUP BY {group}" if group else "")
            )
    return f"WITH t AS (SELECT {g}{present} FROM market_daily) " + "\nUNION ALL\n".join(parts)


MARKET_CORRELATIONS_SQL = _pair_sql(None)
CORRELATIONS_BY_INDEX_SQL = _pair_sql("Stock_Index")
