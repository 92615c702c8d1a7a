"""Text exports: CSV that keeps any text, one ordered file, and dates in several formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.functions import as_timestamp, iso_text
from bourse.plans import daily
from bourse.plans.export import ingest, standardize
from bourse.schema import CANONICAL_COLUMNS
from bourse.sources import io

# Made-up values that are hard for CSV.
TEXTS = ["", None, " padded ", "two\nlines", "a, b", 'a "quoted" word', '"', "\n", "windows\r\nbreak", "back\\slash", "tab\t", '",\n"', "#", "é"]
FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy")


@pytest.mark.parametrize("single_file", [False, True])
def test_any_text_survives_in_order(spark, tmp_path, monkeypatch, single_file):
    monkeypatch.setattr(io, "CSV_PART_ROWS", 70)
    rows = [(f"day {i}", *[TEXTS[(i + j) % len(TEXTS)] for j in range(23)]) for i in range(600)]
    export = spark.createDataFrame(rows, ", ".join(f"other_{i} string" for i in range(24)))
    export.coalesce(1).write.parquet(str(tmp_path / "export"))
    out = standardize(spark.read.parquet(str(tmp_path / "export")), str(tmp_path / "csv"), single_file)
    assert [tuple(r) for r in out.collect()] == rows
    files = [p for p in (tmp_path / "csv").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1 if single_file else len(files) >= 9
    first = ",".join(CANONICAL_COLUMNS).encode() + b"\n"
    assert all(p.read_bytes().startswith(first) for p in files)
    assert sum(p.read_bytes().count(first) for p in files) == len(files)
    # The written CSV is a source like any other.
    again = standardize(io.read_csv(spark, str(tmp_path / "csv"), io.text_csv_schema()), str(tmp_path / "again"), single_file)
    assert [tuple(r) for r in again.collect()] == rows


def test_an_empty_export_is_a_header(spark, tmp_path):
    empty = spark.createDataFrame([], "a string, b string")
    io.write_single_csv(empty, str(tmp_path / "csv"))
    (file,) = [p for p in (tmp_path / "csv").iterdir() if p.name.startswith("part-")]
    assert file.read_text() == "a,b\n"


def test_dates_in_the_formats_of_an_export(spark):
    texts = {
        "2011-02-28": "2011-02-28", "2011/02/28": "2011-02-28", "28.02.2011": "2011-02-28", "\t28.02.2011 16:30:00 ": "2011-02-28 16:30:00",
        "2011/02/30": None, "31.04.2011": None, "28.02.2011 25:00:00": None, "2011.02.28": None, "28/02/2011": None,
        "02.28.2011": None, "2011-02-28T10:00:00": None, "TBD": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    assert [r[0] for r in df.select(iso_text("d", FORMATS)).collect()] == list(texts.values())
    good = df.where(iso_text("d", FORMATS).isNotNull() | F.col("d").isNull())
    times = [r[0] for r in good.select(as_timestamp("d", FORMATS)).collect()]
    assert times == [dt.datetime(2011, 2, 28)] * 3 + [dt.datetime(2011, 2, 28, 16, 30), None]
    with pytest.raises(Exception, match="unparsable Date text: TBD"):
        df.where("d = 'TBD'").select(as_timestamp("d", FORMATS)).collect()


def test_ingesting_an_export_twice_adds_nothing(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/odd/market_daily.parquet")
    raw = spark.read.parquet(f"{data_root}/odd/market_export_raw.parquet")
    once = ingest(feed, raw, str(tmp_path / "feed"))
    aside = spark.read.parquet(f"{io.current_version(spark, str(tmp_path / 'feed'))}/quarantine.parquet")
    assert 0 < aside.count() < raw.count() and feed.count() < once.count() <= feed.count() + raw.count() - aside.count()
    twice = ingest(once, raw, str(tmp_path / "feed"))
    assert twice.count() == once.count()
    with pytest.raises(ValueError, match="24 columns"):
        ingest(feed, raw.drop("gold_usd_oz"), str(tmp_path / "feed"))
    assert spark.read.parquet(f"{io.current_version(spark, str(tmp_path / 'feed'))}/feed.parquet").count() == once.count()


def test_a_stopped_refresh_leaves_the_earlier_outputs(spark, data_root, tmp_path, monkeypatch):
    feed, out = spark.read.parquet(f"{data_root}/sf0.001/market_daily.parquet"), str(tmp_path / "out")
    stored = daily.refresh(feed, out, dt.date(2025, 1, 1), ["Stock_Index"])
    before = io.current_version(spark, out)
    monkeypatch.setattr(daily, "quality_report_of", lambda enriched: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        daily.refresh(feed.limit(500), out, dt.date(2025, 1, 2), ["Stock_Index"])
    assert io.current_version(spark, out) == before
    assert spark.read.parquet(f"{before}/enriched.parquet").count() == stored.count() > 500
