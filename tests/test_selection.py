"""Exact medians and distinct counts where a few values fill most of a column."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from bourse.operators import cleaning, profiling


@pytest.mark.parametrize("limit", [1, 20, 1_000_000])
def test_exact_medians_with_common_values(spark, monkeypatch, limit):
    monkeypatch.setattr(profiling, "SELECT_MAX_CANDIDATES", limit)
    monkeypatch.setattr(profiling, "SELECT_ACCURACY", 50)
    draw = random.Random(2)
    columns = [
        [5.0] * 450 + [draw.random() for _ in range(50)],
        [0.0] * 250 + [draw.random() + 1 for _ in range(250)],
        [draw.gauss(0, 1) for _ in range(499)] + [None],
        [math.nan] * 498 + [1.0, 2.0],
        [None] * 500,
        [float(draw.randint(0, 3)) for _ in range(500)],
    ]
    df = spark.createDataFrame(list(zip(*columns)), ", ".join(f"c{i} double" for i in range(6))).repartition(4)
    got = profiling.exact_median_values(df, df.columns)
    for name, values in zip(df.columns, columns):
        present = [v for v in values if v is not None and not math.isnan(v)]
        assert got[name] == (len(present), statistics.median(present) if present else None), name


def test_distinct_counts_copy_no_rows(spark):
    df = spark.createDataFrame([(0.0, "a", 1), (-0.0, "A", None), (math.nan, "a ", 1), (math.nan, None, 1)], "x double, t string, n int")
    counts = profiling.distinct_counts(df)
    assert [tuple(r) for r in counts.collect()] == [("x", 2), ("t", 4), ("n", 2)]
    assert "Expand" not in counts._jdf.queryExecution().toString()
    assert {r.n_distinct for r in profiling.distinct_counts(df.limit(0)).collect()} == {0}


def test_both_middle_ranks_share_a_sketch(spark, monkeypatch):
    monkeypatch.setattr(profiling, "SELECT_MAX_CANDIDATES", 100)
    sketched, sketch = [], profiling.F.percentile_approx
    monkeypatch.setattr(profiling.F, "percentile_approx", lambda *a: sketched.append(a) or sketch(*a))
    df = spark.range(1000).selectExpr("double(id) AS a", "double(id * id) AS b")
    assert profiling.exact_median_values(df, ["a", "b"]) == {"a": (1000, 499.5), "b": (1000, (499**2 + 500**2) / 2)}
    assert len(sketched) == 2


def test_pruning_counts_no_kept_columns(spark, monkeypatch):
    screened, screen = [], cleaning.distinct_screen
    monkeypatch.setattr(cleaning, "distinct_screen", lambda df, **k: screened.extend(df.columns) or screen(df, **k))
    df = spark.range(100).selectExpr("id % 2 AS few", "id AS many", "1 AS kept")
    assert cleaning.columns_to_prune(df, keep=["kept"]) == ["few"]
    assert screened == ["few", "many"]
    assert cleaning.columns_to_prune(df, keep=df.columns) == []


def test_pruning_counts_only_columns_near_a_limit(spark, monkeypatch):
    counted, count = [], profiling.distinct_counts

    def counting(df, columns=None):
        counted.extend(columns or df.columns)
        return count(df, columns)

    monkeypatch.setattr(profiling, "distinct_counts", counting)
    monkeypatch.setattr(cleaning, "distinct_counts", counting)
    df = spark.range(1000).selectExpr("id % 2 AS few", "id % 19 AS below", "id % 20 AS enough", "id % 500 AS many")
    assert cleaning.columns_to_prune(df) == ["few", "below"]
    assert counted == ["below", "enough"]
