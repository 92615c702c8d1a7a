"""Per-index views of the daily feed: one ordered series per Stock_Index text.

Every function here takes ``(spark, root)``, where ``root`` is the folder of
Parquet tables holding ``market_daily``, and returns a DataFrame.  Series are
keyed by the index text exactly as stored (NULL is one series) and ordered by
the cast Date, then by every other column; the composite index that carries a
large share of the rows is spread over many tasks by the blocked windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.functions import daily_volatility, iso_datetime_text, nan_to_null
from bourse.operators.analysis import correlation_matrix, decompose
from bourse.operators.cleaning import with_date
from bourse.operators.indicators import (
    rsi_by_series,
    with_regime,
    with_row_features,
    with_series_indicators,
)
from bourse.operators.profiling import quantiles_by_group
from bourse.operators.series import number_rows, series_order
from bourse.schema import CANONICAL_COLUMNS, NUMERIC_COLUMNS
from bourse.sources.io import read_table

SERIES = ["Stock_Index"]


def daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_daily")


def positioned_by_index(df: DataFrame) -> DataFrame:
    """The feed with Date cast to a day and a 0-based position per index series."""
    dated = with_date(df)
    return number_rows(dated, series_order(dated, skip=SERIES), SERIES)


def index_features(df: DataFrame, moving_min_periods: int = 1) -> DataFrame:
    """Row and window indicators of every row, per index series (with position)."""
    positioned = positioned_by_index(df)
    featured = with_series_indicators(
        with_row_features(positioned), SERIES, moving_min_periods=moving_min_periods
    )
    return with_regime(featured)


def price_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily range, return, 7-row moving average, change, gain, loss and regime per index."""
    out = index_features(daily(spark, root))
    return out.select(
        *CANONICAL_COLUMNS,
        "Daily_Volatility",
        "Daily_Return_Pct",
        "7D_MA_Close",
        "Price_Change",
        "Gain",
        "Loss",
        "Market_Regime",
    )


def rolling_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """31-row rolling mean, sample deviation, z-score and anomaly flag per index."""
    positioned = positioned_by_index(daily(spark, root))
    out = with_series_indicators(
        positioned, SERIES, columns=("Rolling_Mean", "Rolling_Std", "Z_Score", "Is_Anomaly")
    )
    return out.select(*CANONICAL_COLUMNS, "Rolling_Mean", "Rolling_Std", "Z_Score", "Is_Anomaly")


def anomaly_rows(df: DataFrame, z: str = "Z_Score", threshold: float = 3.0) -> DataFrame:
    """Rows whose absolute z-score is above the threshold (NULL never qualifies)."""
    return df.where(F.abs(F.col(z)) > F.lit(threshold))


def index_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an index closed more than three deviations from its 31-row mean."""
    positioned = with_row_features(positioned_by_index(daily(spark, root)))
    scored = with_regime(with_series_indicators(positioned, SERIES, columns=("Z_Score",)))
    return anomaly_rows(scored).select(*CANONICAL_COLUMNS, "Daily_Return_Pct", "Z_Score", "Market_Regime")


def anomaly_counts(scored: DataFrame) -> DataFrame:
    """Per series: rows, rows with a z-score, and anomalous rows."""
    z = F.col("Z_Score")
    return scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(z).cast("bigint").alias("n_scored"),
        F.count_if(F.abs(z) > F.lit(3.0)).cast("bigint").alias("n_anomalies"),
    )


def anomaly_counts_by_index(spark: SparkSession, root: str) -> DataFrame:
    """How many anomalous closes each index had."""
    positioned = positioned_by_index(daily(spark, root))
    scored = with_series_indicators(positioned, SERIES, columns=("Z_Score",))
    return anomaly_counts(scored).select("Stock_Index", "n_rows", "n_scored", "n_anomalies")


def top_anomalous_indices(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` indices with the most anomalous closes (ties by index, NULL last)."""
    counts = anomaly_counts_by_index(spark, root)
    order = [F.col("n_anomalies").desc(), F.col("Stock_Index").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one window is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "Stock_Index", "n_rows", "n_anomalies")


def regime_counts_by_index(spark: SparkSession, root: str) -> DataFrame:
    """Rows per market regime for each index, from each row's own return."""
    featured = with_regime(with_row_features(daily(spark, root)))
    return featured.groupBy("Stock_Index", "Market_Regime").agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )


def rsi_by_index(spark: SparkSession, root: str) -> DataFrame:
    """Relative strength per index: one value from its mean gain and mean loss."""
    positioned = positioned_by_index(daily(spark, root))
    gained = with_series_indicators(positioned, SERIES, columns=("Gain", "Loss"))
    return rsi_by_series(gained, SERIES).select(
        "Stock_Index", F.col("n_rows").cast("bigint").alias("n_rows"), "avg_gain", "avg_loss", "RSI"
    )


def strict_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row moving close per index, NULL until seven closes are present."""
    positioned = positioned_by_index(daily(spark, root))
    out = with_series_indicators(positioned, SERIES, moving_min_periods=7, columns=("7D_MA_Close",))
    return out.select(*CANONICAL_COLUMNS, "7D_MA_Close")


def decompose_by_index(spark: SparkSession, root: str) -> DataFrame:
    """Additive decomposition (period 30) of each index's close."""
    rows, _ = decompose(positioned_by_index(daily(spark, root)), SERIES)
    return rows.select(
        "Stock_Index", "position", "Date", "Close_Price", "observed", "trend", "seasonal", "resid"
    )


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """The 30 seasonal offsets of each usable index series."""
    _, profile = decompose(positioned_by_index(daily(spark, root)), SERIES)
    return profile.select("Stock_Index", "phase", "seasonal", "n")


def correlations_by_index(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation matrix of the 22 numeric columns within each index."""
    return correlation_matrix(daily(spark, root), NUMERIC_COLUMNS, group_by=SERIES)


def close_quantiles_by_index(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and median of each index's close price."""
    return quantiles_by_group(daily(spark, root), SERIES, "Close_Price")


def monthly_summary(feed: DataFrame) -> DataFrame:
    """Per index and calendar month: days, first and last close, return, range, volume.

    Each trading day counts once.  Its close and volume are those of its last
    snapshot, since volumes add up over the day, and its range spans all of them.
    Of rows with equal times the largest in the other columns counts, so copies
    change nothing.  Rows without a usable Date belong to no month and are left out.
    """
    order = F.struct("time", *[c for c in feed.columns if c not in ("Date", *SERIES)])
    high, low = nan_to_null("Daily_High"), nan_to_null("Daily_Low")
    snapshots = feed.withColumn("time", iso_datetime_text("Date")).where("time is not null")
    days = snapshots.groupBy("Stock_Index", F.to_date("time").alias("day")).agg(
        F.max_by(F.struct(nan_to_null("Close_Price").alias("close"), F.col("Trading_Volume").alias("volume")), order).alias("last"),
        F.max(high).alias("high"),
        F.min(low).alias("low"),
    )
    summary = days.groupBy("Stock_Index", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.min_by("last.close", "day").alias("first_close"),
        F.max_by("last.close", "day").alias("last_close"),
        F.avg(daily_volatility("high", "low")).alias("avg_daily_range"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.sum("last.volume").cast("bigint").alias("total_volume"),
    )
    change = F.try_divide(F.col("last_close") - F.col("first_close"), F.col("first_close"))
    return summary.withColumn("month_return_pct", change * F.lit(100.0)).select(
        "Stock_Index",
        "month",
        "n_days",
        "first_close",
        "last_close",
        "month_return_pct",
        "avg_daily_range",
        "max_high",
        "min_low",
        "total_volume",
    )


def monthly_index_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars of every index: first and last close, return, mean range, extremes, volume."""
    return monthly_summary(daily(spark, root))


def series_positions(spark: SparkSession, root: str) -> DataFrame:
    """The global order behind the daily job's windows, as a 0-based position."""
    dated = with_date(daily(spark, root))
    return number_rows(dated, series_order(dated), ()).select(*CANONICAL_COLUMNS, "position")


def _q(c: str) -> str:
    return '"' + c + '"'


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({_q(c)}) THEN NULL ELSE {_q(c)} END"


# Reference SQL (DuckDB) for the per-index queries.  The Date text becomes a
# day when it is an ISO date with an optional time; each series is ordered by
# that day and then every other column, NULL first.
_TIME_SQL = (
    "CASE WHEN regexp_full_match(trim(\"Date\"), '"
    + r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
    + "') THEN try_cast(trim(\"Date\") AS TIMESTAMP) END"
)
_DATE_SQL = f"({_TIME_SQL})::DATE"
_ORDER_SQL = ", ".join(f"{_q(c)} ASC NULLS FIRST" for c in CANONICAL_COLUMNS if c != "Stock_Index")
_FEATURES_SQL = f"""WITH d AS (
  SELECT {_DATE_SQL} AS "Date", {", ".join(_q(c) for c in CANONICAL_COLUMNS[1:])} FROM market_daily
), f AS (
  SELECT *,
    {_no_nan("Daily_High")} - {_no_nan("Daily_Low")} AS Daily_Volatility,
    ({_no_nan("Close_Price")} - {_no_nan("Open_Price")}) / nullif({_no_nan("Open_Price")}, 0) * 100 AS Daily_Return_Pct,
    avg({_no_nan("Close_Price")}) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS "7D_MA_Close",
    CASE WHEN count({_no_nan("Close_Price")}) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) >= 7
      THEN avg({_no_nan("Close_Price")}) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS Strict_MA,
    {_no_nan("Close_Price")} - lag({_no_nan("Close_Price")}) OVER w AS Price_Change,
    avg({_no_nan("Close_Price")}) OVER (w ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS Rolling_Mean,
    stddev_samp({_no_nan("Close_Price")}) OVER (w ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS Rolling_Std
  FROM d WINDOW w AS (PARTITION BY Stock_Index ORDER BY {_ORDER_SQL})
), g AS (
  SELECT *,
    CASE WHEN Price_Change > 0 THEN Price_Change ELSE 0.0 END AS Gain,
    CASE WHEN Price_Change < 0 THEN -Price_Change ELSE 0.0 END AS Loss,
    CASE WHEN Daily_Return_Pct > 0.5 THEN 'Bullish' WHEN Daily_Return_Pct < -0.5 THEN 'Bearish'
      ELSE 'Neutral' END AS Market_Regime,
    ({_no_nan("Close_Price")} - Rolling_Mean) / nullif(Rolling_Std, 0) AS Z_Score
  FROM f
)"""
_CANON_SQL = ", ".join(_q(c) for c in CANONICAL_COLUMNS)

PRICE_FEATURES_SQL = (
    _FEATURES_SQL
    + f"""
SELECT {_CANON_SQL}, Daily_Volatility, Daily_Return_Pct, "7D_MA_Close", Price_Change, Gain, Loss, Market_Regime
FROM g"""
)
ROLLING_ANOMALIES_SQL = (
    _FEATURES_SQL
    + f"""
SELECT {_CANON_SQL}, Rolling_Mean, Rolling_Std, Z_Score,
  CASE WHEN abs(Z_Score) > 3 THEN 1 ELSE 0 END AS Is_Anomaly
FROM g"""
)
STRICT_MOVING_AVERAGE_SQL = _FEATURES_SQL + f'\nSELECT {_CANON_SQL}, Strict_MA AS "7D_MA_Close" FROM g'
INDEX_ANOMALY_DAYS_SQL = (
    _FEATURES_SQL
    + f"\nSELECT {_CANON_SQL}, Daily_Return_Pct, Z_Score, Market_Regime FROM g WHERE abs(Z_Score) > 3"
)
ANOMALY_COUNTS_BY_INDEX_SQL = (
    _FEATURES_SQL
    + """
SELECT Stock_Index, count(*)::BIGINT AS n_rows, count(Z_Score)::BIGINT AS n_scored,
  count(*) FILTER (WHERE abs(Z_Score) > 3)::BIGINT AS n_anomalies
FROM g GROUP BY Stock_Index"""
)
TOP_ANOMALOUS_INDICES_SQL = (
    "SELECT row_number() OVER (ORDER BY n_anomalies DESC, Stock_Index ASC NULLS LAST)::INTEGER AS rank, "
    "Stock_Index, n_rows, n_anomalies FROM ("
    + ANOMALY_COUNTS_BY_INDEX_SQL
    + ") ORDER BY n_anomalies DESC, Stock_Index ASC NULLS LAST LIMIT 10"
)
REGIME_COUNTS_BY_INDEX_SQL = (
    _FEATURES_SQL
    + "\nSELECT Stock_Index, Market_Regime, count(*)::BIGINT AS count FROM g GROUP BY Stock_Index, Market_Regime"
)
RSI_BY_INDEX_SQL = (
    _FEATURES_SQL
    + """
SELECT Stock_Index, count(*)::BIGINT AS n_rows, avg(Gain) AS avg_gain, avg(Loss) AS avg_loss,
  CASE WHEN avg(Loss) = 0 THEN 0.0 ELSE 100 - 100 / (1 + avg(Gain) / avg(Loss)) END AS RSI
FROM g GROUP BY Stock_Index"""
)
SERIES_POSITIONS_SQL = f"""WITH d AS (
  SELECT {_DATE_SQL} AS "Date", {", ".join(_q(c) for c in CANONICAL_COLUMNS[1:])} FROM market_daily
)
SELECT *, (row_number() OVER (ORDER BY "Date" ASC NULLS FIRST,
  {", ".join(f"{_q(c)} ASC NULLS FIRST" for c in CANONICAL_COLUMNS[1:])}) - 1)::BIGINT AS position FROM d"""

# Monthly bars: first and last close of each index month in series order.
MONTHLY_INDEX_SUMMARY_SQL = f"""WITH t AS (
  SELECT * EXCLUDE ("Date"), {_TIME_SQL} AS time FROM market_daily
), s AS (
  SELECT *, time::DATE AS day, row_number() OVER (PARTITION BY Stock_Index, time::DATE ORDER BY time DESC,
      {", ".join(f"{_q(c)} DESC NULLS LAST" for c in CANONICAL_COLUMNS[2:])}) AS latest
  FROM t WHERE time IS NOT NULL
), d AS (
  SELECT Stock_Index, day, max({_no_nan("Close_Price")}) FILTER (WHERE latest = 1) AS close,
    max(Trading_Volume) FILTER (WHERE latest = 1) AS volume,
    max({_no_nan("Daily_High")}) AS high, min({_no_nan("Daily_Low")}) AS low
  FROM s GROUP BY ALL
), m AS (
  SELECT Stock_Index, date_trunc('month', day)::DATE AS month, count(*)::BIGINT AS n_days,
    arg_min_null(close, day) AS first_close, arg_max_null(close, day) AS last_close,
    avg(high - low) AS avg_daily_range, max(high) AS max_high, min(low) AS min_low, sum(volume)::BIGINT AS total_volume
  FROM d GROUP BY ALL
)
SELECT Stock_Index, month, n_days, first_close, last_close,
  (last_close - first_close) / nullif(first_close, 0) * 100 AS month_return_pct,
  avg_daily_range, max_high, min_low, total_volume
FROM m"""
