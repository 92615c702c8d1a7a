"""Column profiles: missing values, distinct counts, cardinality, medians, quantiles.

Each profile is one or two aggregates over the whole table; only one summary
row per column reaches the driver.  Results come back as long tables with one
row per column, in schema order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions import nan_to_null

FLOATING = (T.DoubleType, T.FloatType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Rank error of approximate medians: 1 / APPROX_ACCURACY of the row count.
APPROX_ACCURACY = 1000
# Log2 of the HLL sketch size in the screen: about 1.6 % relative error.
SCREEN_LG_K = 12
# Below this estimate the screen recounts exactly, so small counts are exact.
SCREEN_EXACT_BELOW = 2000


def select_by_type(df: DataFrame, kind: str) -> list[str]:
    """Column names of one type family, in schema order.

    ``numeric`` is floating and integral, ``floating`` only float and double,
    ``integral`` only integers, ``string`` text.
    """
    kinds = {
        "numeric": FLOATING + INTEGRAL,
        "floating": FLOATING,
        "integral": INTEGRAL,
        "string": (T.StringType,),
    }
    wanted = kinds[kind]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted)]


def _long(values: dict[str, list[Column]], names: list[str], row: DataFrame) -> DataFrame:
    """Turn one wide summary row into one row per column, in the given order."""
    structs = [
        F.struct(F.lit(i).alias("__i"), F.lit(c).alias("column_name"), *values[c]) for i, c in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs))).orderBy("__i").drop("__i")


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_null, n_nan, n_rows) for every column, zeros included.

    NaN is counted apart from NULL and only in floating columns; the text
    'NaN' is not NaN.
    """
    floating = set(select_by_type(df, "floating"))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__null{i}"))
        if c in floating:
            aggs.append(F.count_if(F.isnan(c)).alias(f"__nan{i}"))
    row = df.agg(*aggs)
    values = {
        c: [
            F.col(f"__null{i}").cast("bigint").alias("n_null"),
            (F.col(f"__nan{i}") if c in floating else F.lit(0)).cast("bigint").alias("n_nan"),
            F.col("__rows").cast("bigint").alias("n_rows"),
        ]
        for i, c in enumerate(df.columns)
    }
    return _long(values, df.columns, row)


def _distinct_aggs(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    # count_distinct skips NULL, so a column holding NULL gets one more value;
    # Spark's grouping makes all NaN one value and 0.0 equal to -0.0.
    out = []
    for i, c in enumerate(columns):
        out.append(
            (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(f"__d{i}")
        )
    return out


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_distinct): exact distinct values, NULL counting as one value.

    Every column has its own aggregate over a scan of that column alone, so only
    distinct values are shuffled and no row is copied.
    """
    cols = list(columns) if columns is not None else df.columns
    parts = []
    for i, c in enumerate(cols):
        (count,) = _distinct_aggs(df, [c])
        n = F.coalesce(F.col("__d0"), F.lit(0)).cast("bigint").alias("n_distinct")
        parts.append(df.select(c).agg(count).select(F.lit(i).alias("__i"), F.lit(c).alias("column_name"), n))
    return reduce(DataFrame.unionAll, parts).orderBy("__i").drop("__i")


def cardinality_ratios(df: DataFrame) -> DataFrame:
    """(column_name, n_distinct, n_rows, distinct_pct) for every text column.

    distinct_pct = n_distinct / n_rows x 100, NULL for an empty table.
    """
    cols = select_by_type(df, "string")
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *_distinct_aggs(df, cols))
    values = {
        c: [
            F.coalesce(F.col(f"__d{i}"), F.lit(0)).cast("bigint").alias("n_distinct"),
            F.col("__rows").cast("bigint").alias("n_rows"),
            F.try_divide(F.coalesce(F.col(f"__d{i}"), F.lit(0)) * F.lit(100.0), F.col("__rows")).alias(
                "distinct_pct"
            ),
        ]
        for i, c in enumerate(cols)
    }
    return _long(values, cols, row)


def _sketch_input(df: DataFrame, c: str) -> Column:
    """A value the HLL sketch accepts that keeps the column's notion of equality.

    Text and integers go in as they are; floating values are hashed to 64
    bits after turning -0.0 into 0.0 (NaN hashes to one value).
    """
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.StringType, T.IntegerType, T.LongType, T.BinaryType)):
        return col
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return col.cast("int")
    if isinstance(dtype, FLOATING):
        return F.when(col.isNotNull(), F.xxhash64(F.when(col == 0, F.lit(0.0)).otherwise(col.cast("double"))))
    return F.when(col.isNotNull(), F.xxhash64(col))


def distinct_screen(
    df: DataFrame,
    low_band: tuple[float, float] = (10, 40),
    pct_band: tuple[float, float] = (0.5, 2.0),
    lg_config_k: int = SCREEN_LG_K,
    exact_below: int = SCREEN_EXACT_BELOW,
) -> DataFrame:
    """(column_name, est_distinct, has_null, near_limit): a cheap distinct-count screen.

    est_distinct estimates the distinct non-NULL values with one HyperLogLog
    sketch per column (compact object buffers merged map-side, so no values
    are shuffled).  Columns estimated below ``exact_below`` are
    recounted exactly, with NaN as one value.  near_limit flags columns whose count (plus one for
    NULL) lies in ``low_band``, or text columns whose count per row in percent
    lies in ``pct_band``: only those need an exact count before pruning.
    """
    cols = df.columns
    strings = set(select_by_type(df, "string"))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_config_k)).alias(f"__e{i}"))
        aggs.append(F.max(F.col(c).isNull()).alias(f"__n{i}"))
    first = df.agg(*aggs).first()
    rows = first["__rows"]
    small = [c for i, c in enumerate(cols) if (first[f"__e{i}"] or 0) < exact_below]
    exact: dict[str, int] = {}
    if small and rows:
        nulls = {c: int(first[f"__n{i}"]) for i, c in enumerate(cols)}
        exact = {c: n - nulls[c] for c, n in distinct_counts(df, small).collect()}
    out = []
    for i, c in enumerate(cols):
        est = int(exact.get(c, first[f"__e{i}"] or 0))
        has_null = bool(first[f"__n{i}"]) if rows else False
        total = est + (1 if has_null else 0)
        near = low_band[0] <= total <= low_band[1]
        if c in strings and rows:
            pct = total / rows * 100.0
            near = near or (pct_band[0] <= pct <= pct_band[1])
        out.append((c, est, has_null, near))
    schema = "column_name string, est_distinct bigint, has_null boolean, near_limit boolean"
    return df.sparkSession.createDataFrame(out, schema)


def approx_medians(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """(column_name, n, median) for floating columns, within 1/accuracy rank error.

    NULL and NaN are ignored; the median is always an observed value.  All
    columns share one aggregate of quantile sketches.
    """
    cols = list(columns) if columns is not None else select_by_type(df, "floating")
    aggs = []
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        aggs.append(F.count(x).alias(f"__n{i}"))
        aggs.append(F.percentile_approx(x, 0.5, accuracy).alias(f"__m{i}"))
    row = df.agg(*aggs)
    values = {
        c: [F.col(f"__n{i}").cast("bigint").alias("n"), F.col(f"__m{i}").cast("double").alias("median")]
        for i, c in enumerate(cols)
    }
    return _long(values, cols, row)


def approx_median_values(df: DataFrame, columns: Sequence[str], accuracy: int = APPROX_ACCURACY) -> dict[str, float | None]:
    """The approximate medians as a column-to-value map (one small row)."""
    if not columns:
        return {}
    rows = approx_medians(df, columns, accuracy).collect()
    return {r["column_name"]: r["median"] for r in rows}


# Exact selection ranks at most this many values of a column in one task.
SELECT_MAX_CANDIDATES = 1_000_000
# Sketch accuracy while narrowing the candidate interval.
SELECT_ACCURACY = 10_000


@dataclass
class _Search:
    """The search for the value at one rank of a column, between two values that are not it."""

    column: str
    rank: int
    above: int  # values from ``high`` on start at this rank
    below: int = 0  # values up to ``low`` take the ranks before this one
    low: float | None = None
    high: float | None = None
    value: float | None = None

    @property
    def inside(self) -> int:
        return 0 if self.value is not None else self.above - self.below

    def quantiles(self) -> list[float]:
        """Two quantiles of the values inside, just before and after the wanted rank."""
        middle, step = (self.rank - self.below + 0.5) / self.inside, 2.0 / SELECT_ACCURACY
        return [max(0.0, middle - step), min(1.0, middle + step)]

    def learn(self, value: float, less: int, upto: int) -> None:
        """Take in that ``less`` values are below ``value``, and ``upto`` are not above it."""
        if less <= self.rank < upto:
            self.value = value
        elif upto <= self.rank and upto > self.below:
            self.low, self.below = value, upto
        elif less > self.rank and less < self.above:
            self.high, self.above = value, less

    def holds(self, x: Column) -> Column:
        inside = x.isNotNull()
        if self.low is not None:
            inside = inside & (x > F.lit(self.low))
        if self.high is not None:
            inside = inside & (x < F.lit(self.high))
        return inside


def _by_interval(searches: Sequence[_Search]) -> list[list[_Search]]:
    """The searches that share their candidates, as those for both middle ranks of a column often do."""
    groups: dict[tuple, list[_Search]] = {}
    for s in searches:
        groups.setdefault((s.column, s.low, s.high), []).append(s)
    return list(groups.values())


def exact_median_values(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, float | None]]:
    """Exact medians of the present values (NULL and NaN skipped) by selection.

    A holistic median would hold every value of a column in one buffer.
    Instead, quantile sketches propose a value on each side of the middle rank.
    Counts tell whether one of them is the median; if not, both become limits of
    the search.  So each round drops values, common ones at once, until at most
    ``SELECT_MAX_CANDIDATES`` are left.  Those are counted by value and ranked by
    running totals.  An even count takes the mean of the two middle values.
    Returns ``{column: (n, median)}``.
    """
    cols = list(columns)
    if not cols:
        return {}
    x = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    counts = df.agg(*[F.count(x[c]) for c in cols]).first()
    n = dict(zip(cols, counts))
    searches = [_Search(c, rank, n[c]) for c in cols if n[c] for rank in sorted({(n[c] - 1) // 2, n[c] // 2})]
    while wide := _by_interval([s for s in searches if s.inside > SELECT_MAX_CANDIDATES]):
        sketches = []
        for g in wide:
            column, quantiles = x[g[0].column], sorted({q for s in g for q in s.quantiles()})
            sketches.append(F.percentile_approx(F.when(g[0].holds(column), column), quantiles, SELECT_ACCURACY))
        proposed = df.agg(*sketches).first()
        proposals = [(g, value) for g, values in zip(wide, proposed) for value in sorted(set(values))]
        tests = [test for g, v in proposals for test in (x[g[0].column] < F.lit(v), x[g[0].column] <= F.lit(v))]
        got = df.agg(*map(F.count_if, tests)).first()
        for (g, value), less, upto in zip(proposals, got[::2], got[1::2]):
            for s in g:
                if s.value is None:
                    s.learn(value, less, upto)

    groups = _by_interval([s for s in searches if s.value is None])
    if groups:
        values = [
            F.when(g[0].holds(x[g[0].column]), F.struct(F.lit(i).alias("i"), x[g[0].column].alias("v")))
            for i, g in enumerate(groups)
        ]
        counted = df.select(F.inline(F.array_compact(F.array(*values)))).groupBy("i", "v").agg(F.count("*").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("i").orderBy("v"))
        ranked = counted.withColumn("upto", upto)
        wanted = [
            (F.col("i") == i) & (F.col("upto") > s.rank - s.below) & (F.col("upto") - F.col("n") <= s.rank - s.below)
            for i, g in enumerate(groups) for s in g
        ]
        found = ranked.where(reduce(Column.__or__, wanted)).collect()
        for i, g in enumerate(groups):
            for s in g:
                s.value = next(r.v for r in found if r.i == i and r.upto - r.n <= s.rank - s.below < r.upto)
    middle = {c: [s.value for s in searches if s.column == c] for c in cols}
    return {c: (n[c], sum(v) / len(v) if v else None) for c, v in middle.items()}


def exact_medians(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n, median): exact medians of every numeric column, as doubles."""
    cols = list(columns) if columns is not None else select_by_type(df, "numeric")
    values = exact_median_values(df, cols)
    rows = [(c, values[c][0], values[c][1]) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, n bigint, median double")


def quantiles_by_group(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q25", "q50", "q75"),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, NULL and NaN skipped.

    Quantile sketches merge map-side, so a group holding a large share of the
    rows never gathers its values in one task.
    """
    x = nan_to_null(F.col(value).cast("double"))
    qs = F.percentile_approx(x, list(probabilities), accuracy)
    agg = df.groupBy(*group_by).agg(F.count(x).alias("n"), qs.alias("__q"))
    return agg.select(
        *group_by,
        F.col("n").cast("bigint").alias("n"),
        *[F.col("__q")[i].cast("double").alias(nm) for i, nm in enumerate(names)],
    )
