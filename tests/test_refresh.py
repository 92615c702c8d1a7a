"""A refresh stores wide rows once, and correlations look at settled pairs once."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from bourse.plans.daily import refresh
from bourse.schema import feed_schema
from bourse.sources.io import Folders, current_version


def test_a_refresh_stores_the_indicators_once(spark, tmp_path):
    start = dt.date(2020, 1, 1)
    # Made-up prices; the other numbers are missing.
    days = [(str(start + dt.timedelta(n)), f"I{n % 3}", 100.0 + n % 7, 100.0 + n % 5, 110.0, 90.0) for n in range(90)]
    feed = spark.createDataFrame([day + (None,) * 18 for day in days], feed_schema())
    stored = refresh(feed, str(tmp_path), dt.date(2025, 1, 1))
    assert stored.count() == 90 and "Z_Score" in stored.columns
    version = current_version(spark, str(tmp_path))
    tables = [name for name in Folders(spark).names(version) if name.endswith(".parquet")]
    wide = [name for name in tables if "Z_Score" in spark.read.parquet(f"{version}/{name}").columns]
    assert wide == ["enriched.parquet"]
