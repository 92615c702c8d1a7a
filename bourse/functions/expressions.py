"""Column-level building blocks.  Each function takes and returns ``Column``s.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An ISO date, optionally followed by a time of day (space or 'T' separator).
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
# Parts of a date format, with their digits, and the time of day that may follow a date.
_DATE_PARTS = {"yyyy": 4, "MM": 2, "dd": 2}
_TIME_PATTERN = "( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
WHITE_SPACE = " \t\n\v\f\r"
# A plain decimal number with an optional sign.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer written with comma thousands separators, such as 1,234,567.
THOUSANDS_PATTERN = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def iso_datetime_text(c: Column | str) -> Column:
    """The parsed zone-less timestamp of trimmed ISO date/time text, else NULL.

    Text that is not an ISO date optionally followed by a time of day gives
    NULL, and so does an impossible calendar day such as 2011-02-30.
    """
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), t.try_cast(T.TimestampNTZType()))


def iso_text(c: Column | str, formats: Sequence[str]) -> Column:
    """Date text in one of ``formats`` rewritten as YYYY-MM-DD, else NULL.

    A format names the parts ``yyyy``, ``MM`` and ``dd`` with any text between
    them; the first that fits is taken.  White space around the date is dropped,
    and a time `` HH:MM:SS`` after it is kept.  Impossible days and times give NULL.
    """
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    found = []
    for date_format in formats:
        pattern = re.escape(date_format)
        parts = sorted(_DATE_PARTS, key=date_format.index)
        for part in parts:
            pattern = pattern.replace(part, f"([0-9]{{{_DATE_PARTS[part]}}})", 1)
        iso = "-".join(f"${parts.index(part) + 1}" for part in _DATE_PARTS)
        pattern = f"^{pattern}{_TIME_PATTERN}$"
        text = F.when(t.rlike(pattern), F.regexp_replace(t, pattern, f"{iso}$4"))
        found.append(F.when(text.try_cast(T.TimestampNTZType()).isNotNull(), text))
    return F.coalesce(*found)


def as_date(c: Column | str) -> Column:
    """Lenient date cast: the day of ISO date/time text; anything else is NULL."""
    return F.to_date(iso_datetime_text(c))


def as_timestamp(c: Column | str, formats: Sequence[str] | None = None) -> Column:
    """Strict zone-less timestamp parse that keeps the time of day.

    Reads ISO text, or text in the first fitting one of ``formats`` (see
    ``iso_text``).  NULL stays NULL; any other text that does not parse raises an
    error when the expression is evaluated.
    """
    c = _col(c)
    parsed = iso_datetime_text(c) if formats is None else iso_text(c, formats).cast(T.TimestampNTZType())
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable Date text: "), c)),
    ).otherwise(parsed)


def parse_number(
    c: Column | str, data_type: T.DataType = T.DoubleType(), allow_thousands: bool = True
) -> Column:
    """Number text to a typed value.

    The text is trimmed first.  'NaN' in any case gives NaN (for floating
    types), a plain decimal gives its value, an integer with comma thousands
    separators gives the same number without them (when ``allow_thousands``),
    and anything else gives NULL.
    """
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    floating = isinstance(data_type, (T.DoubleType, T.FloatType))
    plain = F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(data_type))
    value = plain
    if allow_thousands:
        grouped = F.when(
            t.rlike(THOUSANDS_PATTERN), F.regexp_replace(t, ",", "").try_cast(data_type)
        )
        value = F.coalesce(plain, grouped)
    if floating:
        value = F.when(F.lower(t) == "nan", F.lit(float("nan")).cast(data_type)).otherwise(value)
    return value


def daily_volatility(high: Column | str, low: Column | str) -> Column:
    """The day's price range, high minus low (negative when they are swapped)."""
    return _col(high) - _col(low)


def daily_return_pct(open_: Column | str, close: Column | str) -> Column:
    """(close - open) / open x 100 within one row; NULL when open is 0."""
    o, c = _col(open_), _col(close)
    return F.try_divide(c - o, o) * F.lit(100.0)


def gain(change: Column | str) -> Column:
    """The change when it is positive, else 0 (NULL included)."""
    ch = _col(change)
    return F.when(ch > 0, ch).otherwise(F.lit(0.0))


def loss(change: Column | str) -> Column:
    """The size of a negative change, else 0 (NULL included)."""
    ch = _col(change)
    return F.when(ch < 0, -ch).otherwise(F.lit(0.0))


def anomaly_flag(z: Column | str, threshold: float = 3.0) -> Column:
    """1 when the absolute z-score is above the threshold, else 0 (NULL too)."""
    return F.when(F.abs(_col(z)) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def market_regime(return_pct: Column | str, band: float = 0.5) -> Column:
    """'Bullish' above the band, 'Bearish' below minus the band, else 'Neutral'."""
    r = _col(return_pct)
    return (
        F.when(r > F.lit(band), F.lit("Bullish"))
        .when(r < F.lit(-band), F.lit("Bearish"))
        .otherwise(F.lit("Neutral"))
    )
