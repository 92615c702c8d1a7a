"""Column expressions: date parsing, number parsing and price indicators."""

from bourse.functions.expressions import (
    anomaly_flag,
    as_date,
    as_timestamp,
    daily_return_pct,
    daily_volatility,
    gain,
    iso_datetime_text,
    iso_text,
    loss,
    market_regime,
    nan_to_null,
    parse_number,
)

__all__ = [
    "anomaly_flag",
    "as_date",
    "as_timestamp",
    "daily_return_pct",
    "daily_volatility",
    "gain",
    "iso_datetime_text",
    "iso_text",
    "loss",
    "market_regime",
    "nan_to_null",
    "parse_number",
]
