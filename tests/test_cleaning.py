"""Column functions, cleaning steps and the enrichment on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions import as_date, market_regime, parse_number
from bourse.operators.cleaning import clean, dedup_keep_first, impute_missing
from bourse.operators.indicators import rsi_value
from bourse.plans.daily import enrich, explore
from bourse.plans.export import typed_export
from bourse.schema import CANONICAL_COLUMNS, feed_schema


def test_date_text(spark):
    texts = ["2011-02-28", " 2011-02-28 ", "2011-02-28 13:45:00", "2011-02-30", "31.12.2009", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(as_date("d")).collect()]
    day = dt.date(2011, 2, 28)
    assert got == [day, day, day, None, None, None, None, None]


def test_number_text(spark):
    texts = [" 12.5 ", "NaN", "nan", "n/a", "-", "", None, "1,234,567", "1e3", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r for r in df.select(parse_number("x", T.DoubleType(), False), parse_number("x", T.LongType())).collect()]
    doubles = [r[0] for r in got]
    assert doubles[0] == 12.5 and math.isnan(doubles[1]) and math.isnan(doubles[2])
    assert doubles[3:] == [None, None, None, None, None, None, None]
    assert [r[1] for r in got][7] == 1234567


def test_regime_edges(spark):
    df = spark.createDataFrame([(0.5,), (-0.5,), (0.51,), (-0.51,), (None,)], "r double")
    assert [r[0] for r in df.select(market_regime("r")).collect()] == [
        "Neutral", "Neutral", "Bullish", "Bearish", "Neutral"
    ]


def test_rsi_is_zero_without_losses(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 1.0)], "g double, l double")
    assert [r[0] for r in df.select(rsi_value(F.col("g"), F.col("l"))).collect()] == [0.0, 50.0]


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, feed_schema())


def row(date, index, close, open_=100.0, volume=10, macro=1.0):
    values = [date, index, open_, close, open_ + 500.0, open_ - 50.0, volume] + [macro] * 14 + [3] + [macro] * 2
    return tuple(values)


def test_clean_keeps_required_columns_and_fills_nan_only(spark):
    # Made-up feed: 30 days of one index, one NaN close, one NULL close and a repeated row.
    rows = [row(f"2020-01-{d:02d}", "ABC", 100.0 + d) for d in range(1, 31)]
    rows[3] = row("2020-01-04", "ABC", float("nan"))
    rows[4] = row("2020-01-05", "ABC", None)
    rows.append(rows[0])
    cleaned = clean(feed_rows(spark, rows))
    # Constant and low-distinct columns go; the required ones stay.
    assert "GDP_Growth_Pct" not in cleaned.columns
    for required in ("Date", "Open_Price", "Close_Price", "Daily_High", "Daily_Low"):
        assert required in cleaned.columns
    got = {r["Date"]: r["Close_Price"] for r in cleaned.collect()}
    assert len(got) == 30
    assert got[dt.date(2020, 1, 5)] is None
    filled = got[dt.date(2020, 1, 4)]
    present = sorted(v for k, v in got.items() if k not in (dt.date(2020, 1, 4), dt.date(2020, 1, 5)))
    assert filled in present
    rank = present.index(filled) + 1
    assert abs(rank - math.ceil(len(present) / 2)) <= 0.01 * len(present) + 1


def test_exact_median_fill_keeps_fractions(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "n int")
    got = [r[0] for r in impute_missing(df, ["n"]).collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 2.5]


def test_keep_first_copy_in_order(spark):
    df = spark.createDataFrame(
        [("b", 0), ("a", 1), ("b", 2), ("c", 3), ("a", 4)], "v string, file_position bigint"
    )
    assert [tuple(r) for r in dedup_keep_first(df).collect()] == [("b", 0), ("a", 1), ("c", 3)]


def test_explore_fails_on_unparsable_dates(spark):
    rows = [row("2020-01-01", "ABC", 1.0), row("TBD", "ABC", 2.0)]
    with pytest.raises(ValueError):
        explore(feed_rows(spark, rows))


def test_enrich_single_series_by_date(spark):
    # Made-up closes that rise for 40 days, then one jump.
    rows = [row((dt.date(2020, 1, 1) + dt.timedelta(days=d)).isoformat(), "ABC", 100.0 + d, volume=d)
            for d in range(40)]
    rows.append(row("2020-02-10", "XYZ", 500.0, volume=99))
    out = enrich(feed_rows(spark, rows)).orderBy("Date").collect()
    assert out[0]["Price_Change"] is None and out[1]["Price_Change"] == 1.0
    assert out[0]["7D_MA_Close"] == 100.0
    assert out[6]["7D_MA_Close"] == pytest.approx(103.0)
    assert out[-1]["Is_Anomaly"] == 1 and out[-1]["Z_Score"] > 3
    assert len({r["RSI"] for r in out}) == 1


def test_export_typing(spark):
    texts = [tuple(["2020-01-01", "ABC"] + [" 1.5 "] * 4 + ["1,234"] + ["n/a"] * 14 + ["7"] + ["NaN", ""])]
    df = spark.createDataFrame(texts, ", ".join(f"c{i} string" for i in range(24)))
    out = typed_export(df.toDF(*CANONICAL_COLUMNS)).collect()[0]
    assert out["Open_Price"] == 1.5 and out["Trading_Volume"] == 1234
    assert out["GDP_Growth_Pct"] is None and out["Mergers_Acquisitions_Deals"] == 7
    assert math.isnan(out["Venture_Capital_Funding_B_USD"]) and out["Consumer_Spending_B_USD"] is None
