"""Results that must not depend on how a table is spread over tasks and files."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from bourse.operators.cleaning import columns_to_prune, prune_report, with_file_position
from bourse.operators.profiling import distinct_screen
from bourse.plans import daily
from bourse.plans.export import standardize, typed_export
from bourse.plans.indices import monthly_summary
from bourse.schema import CANONICAL_COLUMNS, feed_schema


def feed(spark, rows):
    """A feed with the given leading columns; the others are missing."""
    width = len(CANONICAL_COLUMNS)
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], feed_schema())


def test_screen_counts_nan_once(spark):
    rows = [(float(i % 3),) for i in range(50)] + [(math.nan,)] * 100
    df = spark.createDataFrame(rows, "x double").repartition(5)
    assert distinct_screen(df).first()["est_distinct"] == 4
    dropped = [r.column_name for r in prune_report(df).where("dropped").collect()]
    assert columns_to_prune(df) == dropped == ["x"]


def test_standardized_csv_keeps_text_and_order(spark, tmp_path):
    texts = ["", None, " padded ", "n/a", "1,234", 'with "quotes"', "NaN"]
    rows = [(f"day {i}", *[texts[(i + j) % len(texts)] for j in range(23)]) for i in range(300)]
    export = spark.createDataFrame(rows, ", ".join(f"other_{i} string" for i in range(24)))
    export.coalesce(1).write.parquet(str(tmp_path / "export"))
    out = standardize(spark.read.parquet(str(tmp_path / "export")), str(tmp_path / "csv"))
    assert out.columns == list(CANONICAL_COLUMNS)
    assert [tuple(r) for r in out.collect()] == rows
    # A CSV source gives the same rows again, and any header can be typed.
    again = standardize(spark.read.option("header", True).csv(str(tmp_path / "csv")), str(tmp_path / "again"))
    assert [r.Date for r in again.collect()] == [r[0] for r in rows]
    assert typed_export(export).where("Stock_Index is null").count() < len(rows)
    with pytest.raises(ValueError, match="24 columns"):
        standardize(export.drop("other_3"), str(tmp_path / "bad"))
    assert not (tmp_path / "bad").exists()


def test_positions_of_csv_rows_follow_the_file(spark, tmp_path):
    spark.range(500).coalesce(1).write.csv(str(tmp_path / "numbers"), header=True)
    numbers = with_file_position(spark.read.csv(str(tmp_path / "numbers"), header=True))
    assert numbers.where(F.col("id") != F.col("file_position").cast("string")).count() == 0


def test_months_count_each_day_once(spark):
    rows = [
        ("2020-03-02 10:00:00", "A", 1.0, 10.0, 11.0, 9.0, 100),
        ("2020-03-02 16:00:00", "A", 1.0, 12.0, 13.0, 8.0, 250),
        ("2020-03-02 16:00:00", "A", 1.0, 12.0, 13.0, 8.0, 250),
        ("2020-03-03", "A", 1.0, 15.0, 16.0, 14.0, 50),
        ("TBD", "A", 1.0, 99.0, 99.0, 99.0, 99),
    ]
    (month,) = monthly_summary(feed(spark, rows).repartition(3)).collect()
    assert (month.n_days, month.first_close, month.last_close, month.total_volume) == (2, 12.0, 15.0, 300)
    assert (month.month_return_pct, month.avg_daily_range, month.max_high) == (25.0, 3.5, 16.0)


def test_explored_history(spark, data_root):
    history = f"{data_root}/sf0.001"
    out = daily.explore_market(spark, history)
    assert out.columns[-3:] == ["Daily_Volatility", "Daily_Return_Pct", "7D_MA_Close"]
    filled = out.select(F.count_if(F.col("Close_Price").isNull() | F.isnan("Close_Price")).alias("n"), F.count("*").alias("all")).first()
    source = spark.read.parquet(f"{history}/market_history.parquet")
    assert filled.n == 0 and 0 < filled["all"] <= source.count()
    assert out.limit(7).select("7D_MA_Close").collect()[5][0] is None
    with pytest.raises(ValueError, match="unparsable Date"):
        daily.explore(spark.read.parquet(f"{history}/market_daily.parquet"))


def test_quality_report_is_stored_and_adds_up(spark, data_root):
    report = {(r.section, r.item): r.value for r in daily.quality_report(spark, f"{data_root}/sf0.001").collect()}
    rows = sum(v for (section, _), v in report.items() if section == "market_regime_distribution")
    assert rows > 0 and report[("missing_values", "Close_Price")] <= rows
    assert 0 <= report[("anomaly_count", "Z_Score")] <= rows


def test_exact_enrichment_ignores_how_rows_are_spread(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/market_daily.parquet")
    one, two = (daily.enrich_positioned(df, accuracy=None) for df in (rows.coalesce(1), rows.repartition(7)))
    assert one.exceptAll(two.select(*one.columns)).where("position < 200").select("Date", "Close_Price").count() == 0
