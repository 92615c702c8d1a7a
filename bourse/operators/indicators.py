"""Price indicators over ordered series: moving averages, changes, rolling z-scores, RSI.

Window columns run through ``series.over_blocks`` so no series, however
large, lands in one task.  NaN closes count as missing throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from bourse.functions import (
    anomaly_flag,
    daily_return_pct,
    daily_volatility,
    gain,
    loss,
    market_regime,
    nan_to_null,
)
from bourse.operators.series import over_blocks
from bourse.session import join_side_table

# Frame lengths of the daily job, in rows: the short moving average and the
# rolling statistics behind the z-score.
SHORT_ROWS = 7
ROLLING_ROWS = 31
ANOMALY_THRESHOLD = 3.0
REGIME_BAND = 0.5


def with_row_features(
    df: DataFrame,
    open_: str = "Open_Price",
    close: str = "Close_Price",
    high: str = "Daily_High",
    low: str = "Daily_Low",
) -> DataFrame:
    """Add Daily_Volatility and Daily_Return_Pct, each from one row (NaN as NULL)."""
    return df.withColumns(
        {
            "Daily_Volatility": daily_volatility(nan_to_null(high), nan_to_null(low)),
            "Daily_Return_Pct": daily_return_pct(nan_to_null(open_), nan_to_null(close)),
        }
    )


def moving_average(value: Column, spec: WindowSpec, rows: int = SHORT_ROWS, min_periods: int = 1) -> Column:
    """Mean of the present values among this row and the ``rows - 1`` before it.

    ``min_periods=1`` gives the partial leading frames of the daily job;
    ``min_periods=rows`` stays NULL until every row of a full frame holds a value.
    """
    frame = spec.rowsBetween(-(rows - 1), 0)
    mean = F.avg(value).over(frame)
    if min_periods <= 1:
        return mean
    return F.when(F.count(value).over(frame) >= F.lit(min_periods), mean)


def price_change(value: Column, spec: WindowSpec, offset: int = 1) -> Column:
    """This row's value minus the value ``offset`` rows earlier; NULL at a series start."""
    return value - F.lag(value, offset).over(spec)


def rolling_mean(value: Column, spec: WindowSpec, rows: int = ROLLING_ROWS) -> Column:
    """Mean of the present values in this row and the ``rows - 1`` before it."""
    return F.avg(value).over(spec.rowsBetween(-(rows - 1), 0))


def rolling_std(value: Column, spec: WindowSpec, rows: int = ROLLING_ROWS) -> Column:
    """Sample standard deviation on the rolling frame; NULL under two values."""
    return F.stddev_samp(value).over(spec.rowsBetween(-(rows - 1), 0))


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """(value - mean) / std; NULL when any operand is NULL or std is 0."""
    return F.try_divide(value - mean, std)


def with_series_indicators(
    df: DataFrame,
    partition_by: Sequence[str],
    position: str = "position",
    close: str = "Close_Price",
    moving_min_periods: int = 1,
    block_rows: int | None = None,
    columns: Sequence[str] = (
        "7D_MA_Close",
        "Price_Change",
        "Gain",
        "Loss",
        "Rolling_Mean",
        "Rolling_Std",
        "Z_Score",
        "Is_Anomaly",
    ),
) -> DataFrame:
    """Add the window indicators of the daily job over positioned series.

    ``df`` must carry ``position`` (see ``series.number_rows``).  Only the
    requested ``columns`` are kept; all are computed in one blocked window pass.
    """
    x = nan_to_null(close)

    def compute(spec: WindowSpec) -> dict[str, Column]:
        out = {
            "7D_MA_Close": moving_average(x, spec, SHORT_ROWS, moving_min_periods),
            "Price_Change": price_change(x, spec),
            "Rolling_Mean": rolling_mean(x, spec),
            "Rolling_Std": rolling_std(x, spec),
        }
        return {k: v for k, v in out.items() if _needs(k, columns)}

    windowed = over_blocks(
        df, partition_by, compute, position=position, before=ROLLING_ROWS - 1, block_rows=block_rows
    )
    derived: dict[str, Column] = {}
    if "Gain" in columns:
        derived["Gain"] = gain("Price_Change")
    if "Loss" in columns:
        derived["Loss"] = loss("Price_Change")
    if "Z_Score" in columns or "Is_Anomaly" in columns:
        derived["Z_Score"] = zscore(x, F.col("Rolling_Mean"), F.col("Rolling_Std"))
    out = windowed.withColumns(derived)
    if "Is_Anomaly" in columns:
        out = out.withColumn("Is_Anomaly", anomaly_flag("Z_Score", ANOMALY_THRESHOLD))
    helpers = [c for c in ("Price_Change", "Rolling_Mean", "Rolling_Std", "Z_Score") if c not in columns]
    return out.drop(*[c for c in helpers if c in out.columns])


def _needs(name: str, columns: Sequence[str]) -> bool:
    if name in columns:
        return True
    if name == "Price_Change":
        return "Gain" in columns or "Loss" in columns
    if name in ("Rolling_Mean", "Rolling_Std"):
        return "Z_Score" in columns or "Is_Anomaly" in columns
    return False


def with_regime(df: DataFrame, return_col: str = "Daily_Return_Pct") -> DataFrame:
    """Add Market_Regime from the row's return (NULL is Neutral)."""
    return df.withColumn("Market_Regime", market_regime(return_col, REGIME_BAND))


def rsi_value(avg_gain: Column, avg_loss: Column) -> Column:
    """100 - 100 / (1 + avg_gain / avg_loss), and 0 when avg_loss is 0.

    This is the daily job's definition: one value from the means over a whole
    series, not a 14-period indicator, and 0 rather than 100 when nothing fell.
    """
    return F.when(avg_loss == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss)
    )


def rsi_by_series(df: DataFrame, partition_by: Sequence[str], gain_col: str = "Gain", loss_col: str = "Loss") -> DataFrame:
    """One row per series: n_rows, avg_gain, avg_loss and RSI."""
    agg = df.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(gain_col).alias("avg_gain"),
        F.avg(loss_col).alias("avg_loss"),
    )
    return agg.withColumn("RSI", rsi_value(F.col("avg_gain"), F.col("avg_loss")))


def with_rsi(df: DataFrame, partition_by: Sequence[str], gain_col: str = "Gain", loss_col: str = "Loss") -> DataFrame:
    """Attach each series' RSI to its rows (a constant per series).

    For the global series the one-row aggregate is fetched as a scalar; per
    series the summary is joined back, broadcast only when its size allows.
    """
    summary = rsi_by_series(df, partition_by, gain_col, loss_col)
    if not partition_by:
        row = summary.first()
        value = None if row is None else row["RSI"]
        return df.withColumn("RSI", F.lit(value).cast("double"))
    return join_side_table(df, summary.select(*partition_by, "RSI"), list(partition_by))
