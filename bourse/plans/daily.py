"""The scheduled daily job and the exploratory flow as Spark jobs.

``enrich`` cleans the feed and appends the twelve indicator columns over one
date-ordered series (or one series per index).  ``refresh`` stores the result,
reads it back and derives the audit and the three report tables from what was
written.  ``explore`` is the exploratory flow: strict timestamps, exact-median
filling, keep-first deduplication and a strict moving average in file order.
Query functions take ``(spark, root)`` with ``root`` the folder of tables;
outputs go under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions import as_timestamp, iso_datetime_text
from bourse.operators.analysis import correlation_matrix, decompose
from bourse.operators.cleaning import (
    FILE_POSITION,
    clean,
    dedup_keep_first,
    impute_missing,
    with_file_position,
)
from bourse.operators.indicators import (
    with_regime,
    with_row_features,
    with_rsi,
    with_series_indicators,
)
from bourse.operators.profiling import FLOATING, INTEGRAL
from bourse.operators.series import number_rows, series_order
from bourse.schema import INDICATOR_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS
from bourse.session import cut_lineage, output_root
from bourse.sources.io import new_version, publish_version, read_parquet, read_table, write_csv, write_parquet

# Report date of the registered report queries.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
# The scheduled job's historical cap on rows fed to its statistics.
FIRST_ROWS = 1000
# What the price trend shows of each row.
TREND_COLUMNS = ["Date", "Close_Price", "7D_MA_Close", "Daily_Volatility"]


def enrich_positioned(df: DataFrame, partition_by: Sequence[str] = (), accuracy: int | None = 1000) -> DataFrame:
    """Clean ``df`` and append the twelve indicators, keeping the series ``position``.

    ``partition_by=()`` is the daily job's single series ordered by Date and
    then every other surviving column; naming ``Stock_Index`` gives one series
    per index (and keeps that column through pruning).  The sorted rows are stored
    (see ``number_rows``); the indicators are computed from them when read, so the
    RSI takes only the closes through the windows.  Store the result to read it often.
    """
    keep = list(REQUIRED_COLUMNS) + [c for c in partition_by if c not in REQUIRED_COLUMNS]
    cleaned = clean(df, keep=keep, accuracy=accuracy)
    surviving = cleaned.columns
    positioned = number_rows(cleaned, series_order(cleaned, skip=partition_by), partition_by)
    featured = with_regime(with_series_indicators(with_row_features(positioned), partition_by))
    with_strength = with_rsi(featured, partition_by)
    return with_strength.select(*surviving, *INDICATOR_COLUMNS, "position")


def enrich(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """The enriched table: surviving feed columns, then the twelve indicators."""
    return enrich_positioned(df, partition_by).drop("position")


def enrich_market(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the daily feed cleaned and enriched as one date-ordered series."""
    return enrich(read_table(spark, root, "market_daily"))


def enrich_market_exact(spark: SparkSession, root: str) -> DataFrame:
    """The flagship enrichment with exact medians, so every value is fixed."""
    return enrich_positioned(read_table(spark, root, "market_daily"), accuracy=None).drop("position")


def enrich_market_by_index(spark: SparkSession, root: str) -> DataFrame:
    """The flagship enrichment with one series per index."""
    return enrich(read_table(spark, root, "market_daily"), ["Stock_Index"])


def clean_market(spark: SparkSession, root: str) -> DataFrame:
    """The daily job's cleaning stage: cast dates, deduplicate, prune, fill NaN."""
    return clean(read_table(spark, root, "market_daily"))


def numeric_columns(df: DataFrame, floating_only: bool = False) -> list[str]:
    kinds = FLOATING if floating_only else FLOATING + INTEGRAL
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def report_correlations_of(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """Report section one: correlations of all numeric enriched columns, stamped."""
    cols = numeric_columns(enriched)
    return correlation_matrix(enriched, cols).withColumn("as_of", F.lit(as_of).cast("date"))


def price_trend_of(positioned: DataFrame, as_of: dt.date, n: int | None = None) -> DataFrame:
    """Report section two: position, Date, close, moving average and range, stamped."""
    rows = positioned if n is None else positioned.where(F.col("position") < F.lit(n))
    return rows.select(
        F.col("position").cast("bigint").alias("position"),
        *TREND_COLUMNS,
        F.lit(as_of).cast("date").alias("as_of"),
    )


def decomposition_of(positioned: DataFrame, as_of: dt.date, n: int | None = None) -> DataFrame:
    """Report section three: decomposition of the close over the single series."""
    rows = positioned if n is None else positioned.where(F.col("position") < F.lit(n))
    parts, _ = decompose(rows.select("position", "Date", "Close_Price"), ())
    return parts.select(
        "position",
        "Date",
        "Close_Price",
        "observed",
        "trend",
        "seasonal",
        "resid",
        F.lit(as_of).cast("date").alias("as_of"),
    )


def quality_report_of(enriched: DataFrame) -> DataFrame:
    """(section, item, value): NULLs per column, anomaly count and regime counts.

    It reads ``Z_Score`` rather than the stored flag, and never changes data.
    """
    cols = enriched.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)]
    aggs.append(F.count_if(F.abs(F.col("Z_Score")) > F.lit(3.0)).alias("__anomalies"))
    row = enriched.agg(*aggs)
    items = [
        F.struct(
            F.lit(i).alias("__o"),
            F.lit("missing_values").alias("section"),
            F.lit(c).alias("item"),
            F.col(f"__m{i}").cast("bigint").alias("value"),
        )
        for i, c in enumerate(cols)
    ]
    items.append(
        F.struct(
            F.lit(len(cols)).alias("__o"),
            F.lit("anomaly_count").alias("section"),
            F.lit("Z_Score").alias("item"),
            F.col("__anomalies").cast("bigint").alias("value"),
        )
    )
    head = row.select(F.inline(F.array(*items)))
    regimes = enriched.groupBy("Market_Regime").agg(F.count(F.lit(1)).cast("bigint").alias("value"))
    tail = regimes.select(
        F.lit(len(cols) + 1).alias("__o"),
        F.lit("market_regime_distribution").alias("section"),
        F.col("Market_Regime").alias("item"),
        "value",
    )
    return head.unionByName(tail).orderBy("__o", "item").drop("__o")


def refresh(
    df: DataFrame,
    out_dir: str,
    as_of: dt.date,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Full, repeatable refresh: enrich, store, read back, audit and report.

    Writes ``enriched.parquet`` and ``enriched_csv``, then from the stored Parquet
    the audit ``quality_report/as_of=…`` and the report tables
    ``report/<section>/as_of=…``.  All outputs form a new version under ``out_dir``,
    which becomes the current one (see ``current_version``) once they are complete;
    a run stopped before that leaves the earlier outputs as they were.  Returns the
    stored enriched table.
    """
    out = new_version(out_dir)
    positioned = enrich_positioned(df, partition_by)
    # The reports by position read only these columns; the rest is stored once, in the enriched table.
    write_parquet(positioned.select("position", *TREND_COLUMNS), f"{out}/positions.parquet")
    stored_positioned = read_parquet(df.sparkSession, f"{out}/positions.parquet")
    enriched_path = f"{out}/enriched.parquet"
    write_parquet(positioned.drop("position"), enriched_path)
    stored = read_parquet(df.sparkSession, enriched_path)
    write_csv(stored, f"{out}/enriched_csv")
    stamp = as_of.isoformat()
    write_parquet(
        quality_report_of(stored).withColumn("as_of", F.lit(as_of).cast("date")),
        f"{out}/quality_report/as_of={stamp}",
    )
    write_parquet(report_correlations_of(stored, as_of), f"{out}/report/correlations/as_of={stamp}")
    write_parquet(price_trend_of(stored_positioned, as_of), f"{out}/report/price_trend/as_of={stamp}")
    if not partition_by:
        write_parquet(
            decomposition_of(stored_positioned, as_of), f"{out}/report/decomposition/as_of={stamp}"
        )
    publish_version(df.sparkSession, out_dir, out)
    return stored


def refresh_market(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scheduled entry point: full refresh of the daily feed into the output folder."""
    return refresh(read_table(spark, root, "market_daily"), output_root(spark, "refresh_market", root), as_of)


def quality_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The audit of the enriched table, read back from its stored Parquet and stored with its date."""
    out = output_root(spark, "quality_report", root)
    write_parquet(enrich_market(spark, root), f"{out}/enriched.parquet")
    report = quality_report_of(read_parquet(spark, f"{out}/enriched.parquet"))
    audit = f"{out}/quality_report/as_of={as_of.isoformat()}"
    write_parquet(report.withColumn("as_of", F.lit(as_of).cast("date")), audit)
    return read_parquet(spark, audit).drop("as_of")


def _stored_positioned(spark: SparkSession, root: str, name: str) -> DataFrame:
    out = output_root(spark, name, root)
    write_parquet(enrich_positioned(read_table(spark, root, "market_daily")), f"{out}/enriched_positioned.parquet")
    return read_parquet(spark, f"{out}/enriched_positioned.parquet")


def report_correlations(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Report section one over the enriched daily feed."""
    return report_correlations_of(enrich_market(spark, root), as_of)


def report_price_trend(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, n: int | None = None
) -> DataFrame:
    """Report section two over the enriched daily feed; ``n`` caps the rows."""
    return price_trend_of(enrich_positioned(read_table(spark, root, "market_daily")), as_of, n)


def report_decomposition(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, n: int | None = None
) -> DataFrame:
    """Report section three over the enriched daily feed; ``n`` caps the rows."""
    return decomposition_of(enrich_positioned(read_table(spark, root, "market_daily")), as_of, n)


def analysis_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The three report sections of one stored enrichment, as one long table.

    Each row carries its section name and the section's row as JSON, so the
    three differently shaped tables travel together; ``analysis_tables``
    returns them apart.
    """
    tables = analysis_tables(spark, root, as_of)
    parts = [
        t.select(F.lit(name).alias("section"), F.to_json(F.struct(*t.columns)).alias("row"))
        for name, t in tables.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def analysis_tables(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The report's three tables from one stored enrichment."""
    stored = _stored_positioned(spark, root, "analysis_report")
    return {
        "correlations": report_correlations_of(stored.drop("position"), as_of),
        "price_trend": price_trend_of(stored, as_of),
        "decomposition": decomposition_of(stored, as_of),
    }


def first_rows_correlations(spark: SparkSession, root: str, n: int = FIRST_ROWS) -> DataFrame:
    """Correlations of the double columns over the first ``n`` enriched rows."""
    positioned = enrich_positioned(read_table(spark, root, "market_daily"))
    head = positioned.where(F.col("position") < F.lit(n)).drop("position")
    return correlation_matrix(head, numeric_columns(head, floating_only=True))


def check_dates(df: DataFrame, column: str = "Date") -> None:
    """Raise when any non-NULL Date text is not an ISO date or date and time."""
    bad = df.where(F.col(column).isNotNull() & iso_datetime_text(column).isNull())
    sample = bad.select(column).limit(5).collect()
    if sample:
        shown = ", ".join(repr(r[0]) for r in sample)
        raise ValueError(f"unparsable {column} text, for example {shown}")


def explore(df: DataFrame) -> DataFrame:
    """The exploratory flow over a freshly read feed, in file order.

    Fails before any work when a Date does not parse.  Numbers become doubles
    filled with exact medians over all rows; repeated rows keep their first
    copy; range, return and a strict seven-row moving close are appended.
    Returns rows with ``file_position``, sorted by it.
    """
    check_dates(df)
    positioned = with_file_position(df).withColumn("Date", as_timestamp("Date"))
    filled = impute_missing(positioned, NUMERIC_COLUMNS)
    firsts = dedup_keep_first(filled, FILE_POSITION)
    ordered = number_rows(firsts, [F.col(FILE_POSITION).asc()], (), position="__seq")
    featured = with_series_indicators(
        with_row_features(ordered), (), position="__seq", moving_min_periods=7, columns=("7D_MA_Close",)
    )
    return featured.drop("__seq").orderBy(FILE_POSITION)


def explore_market(spark: SparkSession, root: str) -> DataFrame:
    """The exploratory flow over the settled history; writes it as ordered CSV."""
    # Stored once in file order, for the CSV and for the caller.
    explored = cut_lineage(explore(read_table(spark, root, "market_history")).drop(FILE_POSITION))
    write_csv(explored, f"{output_root(spark, 'explore_market', root)}/explored_csv")
    return explored


def explore_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of every numeric column of the explored table."""
    explored = explore(read_table(spark, root, "market_history")).drop(FILE_POSITION)
    cols = [f.name for f in explored.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return correlation_matrix(explored, cols)
