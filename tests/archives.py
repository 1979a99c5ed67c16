"""Helpers for writing small Parquet archives from tuples and querying them with DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_PRICE = pa.float64()
_DAY = pa.date32()
_TIME = pa.timestamp("us")
_BYTES = pa.binary()
_OHLC = ("open_price", "high_price", "low_price", "close_price")

TABLES = {
    "stock_ticks": {
        "tick_id": _ID,
        "ticker": _TEXT,
        "trade_date": _DAY,
        "tick_time": _TEXT,
        "order_type": _TEXT,
        "investor_type": _TEXT,
        "volume": _ID,
        "average_price": _PRICE,
        "order_count": _ID,
        "prev_price_change": _PRICE,
        "received_at": _TIME,
    },
    "minute_bars": {
        "bar_id": _ID,
        "ticker": _TEXT,
        "trade_date": _DAY,
        "bar_time": _TIME,
        **dict.fromkeys(_OHLC, _PRICE),
        "volume": _ID,
        "received_at": _TIME,
    },
    "stock_quotes": {
        "quote_id": _ID,
        **dict.fromkeys(
            ["company", "quote_date", *_OHLC, "adj_close", "volume"], _TEXT
        ),
        "loaded_at": _TIME,
    },
    "quote_files": {
        "file_id": _ID,
        "file_name": _TEXT,
        "delivered_at": _TIME,
        "file_text": _TEXT,
    },
    "api_responses": {
        "response_id": _ID,
        "coin": _TEXT,
        "page_no": _INT,
        "requested_at": _TIME,
        "http_status": _INT,
        "body": _TEXT,
    },
    "topic_messages": {
        "message_id": _ID,
        "topic": _TEXT,
        "partition_no": _INT,
        "offset_no": _ID,
        "published_at": _TIME,
        "msg_key": _BYTES,
        "msg_value": _BYTES,
    },
    "companies": {"ticker": _TEXT, "company_name": _TEXT, "company_type": _TEXT},
    "watchlists": {"list_id": _ID, "asset_kind": _TEXT, "symbol": _TEXT},
}
TABLES |= {
    "resumed_responses": TABLES["api_responses"],
    "quote_archive": TABLES["stock_quotes"],
}


def to_arrow_table(table_name: str, rows: list[tuple | dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema. Dict rows may omit columns."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(TABLES[table_name], row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(TABLES[table_name]))


def write_archive(archive_dir: Path, **tables: list[tuple | dict]) -> str:
    """Write all archive tables to Parquet and return the archive path. Omitted tables are written empty."""
    for table_name in TABLES:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            archive_dir / f"{table_name}.parquet",
        )
    return str(archive_dir)


def query(archive_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over an archive's tables."""
    with duckdb.connect() as conn:
        for table_name in TABLES:
            conn.read_parquet(f"{archive_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def read_archive_rows(archive_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an archive table as dicts."""
    return pq.read_table(f"{archive_dir}/{table_name}.parquet").to_pylist()
