"""Schemas for wire records and archive tables, and their internal column names.

Each ``*_FIELDS`` dict maps an internal column name to the field name that feeds and consumers use.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

COIN_FIELDS = {
    "name": "Name",
    "symbol": "Symbol",
    "quote_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "market_cap": "Market Cap",
}

QUOTE_FIELDS = {
    "quote_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
    "company": "company",
}

CHANGE_FIELDS = {
    "company": "company",
    "quote_date": "Date",
    "percentage_change": "PercentageChange",
}

TICK_FIELDS = {
    "ticker": "ticker",
    "tick_time": "time",
    "order_type": "orderType",
    "investor_type": "investorType",
    "volume": "volume",
    "average_price": "averagePrice",
    "order_count": "orderCount",
    "prev_price_change": "prevPriceChange",
    "total_minutes": "total_minutes",
}

BAR_FIELDS = {
    "bar_time": "time",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "volume": "volume",
    "ticker": "ticker",
}

BAR_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
QUOTE_PRICE_COLUMNS = (*BAR_PRICE_COLUMNS, "adj_close")
QUOTE_VALUE_COLUMNS = (*QUOTE_PRICE_COLUMNS, "volume")

_COIN_TEXT_COLUMNS = ("name", "symbol", "quote_date")

RAW_QUOTE_SCHEMA = StructType(
    [StructField(field, StringType()) for field in QUOTE_FIELDS.values()]
)

TICK_RECORD_SCHEMA = (
    "ticker string, time string, orderType string, investorType string, volume bigint,"
    " averagePrice double, orderCount bigint, prevPriceChange double, total_minutes int"
)

BAR_RECORD_SCHEMA = "time string, open double, high double, low double, close double, volume bigint, ticker string"

MESSAGE_SCHEMA = (
    "message_id bigint, key binary, value binary, headers map<string, string>"
)

RESPONSE_SCHEMA = (
    "response_id bigint, coin string, page_no int, http_status int, body string"
)

ARCHIVE_TABLE_SCHEMAS = {
    "stock_ticks": (
        "tick_id bigint, ticker string, trade_date date, tick_time string, order_type string, investor_type string,"
        " volume bigint, average_price double, order_count bigint, prev_price_change double, received_at timestamp_ntz"
    ),
    "minute_bars": (
        "bar_id bigint, ticker string, trade_date date, bar_time timestamp_ntz, open_price double, high_price double,"
        " low_price double, close_price double, volume bigint, received_at timestamp_ntz"
    ),
    "stock_quotes": (
        "quote_id bigint, company string, quote_date string, open_price string, high_price string, low_price string,"
        " close_price string, adj_close string, volume string, loaded_at timestamp_ntz"
    ),
    "quote_files": "file_id bigint, file_name string, delivered_at timestamp_ntz, file_text string",
    "api_responses": f"{RESPONSE_SCHEMA}, requested_at timestamp_ntz",
    "topic_messages": (
        "message_id bigint, topic string, partition_no int, offset_no bigint, published_at timestamp_ntz,"
        " msg_key binary, msg_value binary"
    ),
    "companies": "ticker string, company_name string, company_type string",
    "watchlists": "list_id bigint, asset_kind string, symbol string",
}
ARCHIVE_TABLE_SCHEMAS["resumed_responses"] = ARCHIVE_TABLE_SCHEMAS["api_responses"]
ARCHIVE_TABLE_SCHEMAS["quote_archive"] = ARCHIVE_TABLE_SCHEMAS["stock_quotes"]

HISTORY_TOPIC = "coin"
LIVE_TOPIC = "realtime"


def build_coin_schema(columns: Iterable[str] = tuple(COIN_FIELDS)) -> StructType:
    """Build the coin quote schema with only the wire fields that correspond to `columns`."""
    return StructType(
        [
            StructField(
                COIN_FIELDS[name],
                StringType() if name in _COIN_TEXT_COLUMNS else DoubleType(),
            )
            for name in columns
        ]
    )


def to_wire_names(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Rename columns to the field names that consumers expect."""
    return df.toDF(*(fields.get(name, name) for name in df.columns))


def from_wire_names(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Rename wire fields back to internal column names."""
    return to_wire_names(df, {field: name for name, field in fields.items()})
