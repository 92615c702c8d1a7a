"""Canonical column names and types of the daily market feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 canonical feed columns, in their fixed order.
CANONICAL_COLUMNS = [
    "Date",
    "Stock_Index",
    "Open_Price",
    "Close_Price",
    "Daily_High",
    "Daily_Low",
    "Trading_Volume",
    "GDP_Growth_Pct",
    "Inflation_Rate_Pct",
    "Unemployment_Rate_Pct",
    "Interest_Rate_Pct",
    "Consumer_Confidence_Index",
    "Government_Debt_B_USD",
    "Corporate_Profits_B_USD",
    "Forex_USD_EUR",
    "Forex_USD_JPY",
    "Crude_Oil_Price_USD",
    "Gold_Price_USD",
    "Real_Estate_Index",
    "Retail_Sales_B_USD",
    "Bankruptcy_Rate_Pct",
    "Mergers_Acquisitions_Deals",
    "Venture_Capital_Funding_B_USD",
    "Consumer_Spending_B_USD",
]

# Columns the daily job always needs; pruning never drops them.
REQUIRED_COLUMNS = ["Date", "Open_Price", "Close_Price", "Daily_High", "Daily_Low"]
PRICE_COLUMNS = ["Open_Price", "Close_Price", "Daily_High", "Daily_Low"]

_INTEGER_COLUMNS = {
    "Trading_Volume": T.LongType(),
    "Mergers_Acquisitions_Deals": T.IntegerType(),
}

NUMERIC_COLUMNS = CANONICAL_COLUMNS[2:]


def feed_schema(date_type: T.DataType = T.StringType()) -> T.StructType:
    """Schema of the daily feed as stored: Date text, index text, numbers."""
    fields = [
        T.StructField("Date", date_type, True),
        T.StructField("Stock_Index", T.StringType(), True),
    ]
    for name in NUMERIC_COLUMNS:
        fields.append(T.StructField(name, _INTEGER_COLUMNS.get(name, T.DoubleType()), True))
    return T.StructType(fields)


def text_schema() -> T.StructType:
    """All 24 canonical columns as text, for exports that carry no types."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in CANONICAL_COLUMNS])


# The twelve indicator columns the daily enrichment appends, in order.
INDICATOR_COLUMNS = [
    "Daily_Volatility",
    "Daily_Return_Pct",
    "7D_MA_Close",
    "Price_Change",
    "Gain",
    "Loss",
    "RSI",
    "Rolling_Mean",
    "Rolling_Std",
    "Z_Score",
    "Is_Anomaly",
    "Market_Regime",
]

# Delivery metadata that precedes the canonical columns in the update log.
UPDATE_META_COLUMNS = ["update_id", "delivery_id", "delivered_at"]
