"""Positions, blocked windows and decomposition equal their single-task forms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from bourse.operators.cleaning import with_date
from bourse.operators.indicators import with_row_features, with_series_indicators
from bourse.operators.series import number_rows, series_order
from tests.conftest import assert_same_rows

INDICATORS = ("7D_MA_Close", "Price_Change", "Gain", "Loss", "Rolling_Mean", "Rolling_Std", "Z_Score", "Is_Anomaly")


@pytest.fixture(scope="module")
def dated(spark, data_root):
    return with_date(spark.read.parquet(f"{data_root}/odd/market_daily.parquet"))


@pytest.mark.parametrize("series", [[], ["Stock_Index"]])
def test_positions_equal_row_number(dated, series):
    order = series_order(dated, skip=series)
    got = number_rows(dated, order, series, num_ranges=5)
    plain = dated.withColumn("position", F.row_number().over(Window.partitionBy(*series).orderBy(*order)) - 1)
    cols = dated.columns + ["position"]
    assert_same_rows(
        [tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in plain.select(*cols).collect()]
    )


@pytest.mark.parametrize("series", [[], ["Stock_Index"]])
def test_blocked_windows_equal_one_block(dated, series):
    positioned = with_row_features(number_rows(dated, series_order(dated, skip=series), series))
    small = with_series_indicators(positioned, series, block_rows=37)
    whole = with_series_indicators(positioned, series, block_rows=10_000_000)
    cols = [*series, "position", *INDICATORS]
    assert_same_rows(
        [tuple(r) for r in small.select(*cols).collect()], [tuple(r) for r in whole.select(*cols).collect()]
    )


def numpy_decomposition(x: np.ndarray, period: int = 30):
    """Centred moving average with half-weight ends, then phase means centred on their mean."""
    weights = np.r_[0.5, np.ones(period - 1), 0.5] / period
    half = period // 2
    trend = np.full(len(x), np.nan)
    trend[half : len(x) - half] = np.convolve(x, weights, mode="valid")
    detrended = x - trend
    means = np.array([np.nanmean(detrended[k::period]) for k in range(period)])
    seasonal = (means - means.mean())[np.arange(len(x)) % period]
    return trend, seasonal, x - trend - seasonal
