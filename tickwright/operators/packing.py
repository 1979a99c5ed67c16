"""Serialize rows into JSON arrays of bounded length, and parse them back into rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions import ColumnOrName, as_column
from tickwright.functions.payloads import LOSSLESS_JSON_OPTIONS
from tickwright.operators.ordered import OrderedGroups


def json_array_agg(field_mapping: Mapping[str, str], order_col: ColumnOrName) -> Column:
    """Aggregate a group of bounded size into a JSON array string, sorted by a unique `order_col`.

    `field_mapping` maps column names to JSON field names. Null fields are included in the output.
    """
    record = F.struct(
        *(F.col(name).alias(field) for name, field in field_mapping.items())
    )
    entries = F.collect_list(
        F.struct(as_column(order_col).alias("position"), record.alias("record"))
    )
    return F.to_json(F.sort_array(entries)["record"], LOSSLESS_JSON_OPTIONS)


def number_chunks(groups: OrderedGroups, chunk_size: int) -> DataFrame:
    """Add each row's `position` in its group and its `chunk_no`, both 1-based.

    Every chunk except a group's last has `chunk_size` rows, so chunks are safe to collect into arrays.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    numbered_df = groups.row_number("position").result()
    return numbered_df.withColumn(
        "chunk_no", F.expr(f"int((position - 1) div {int(chunk_size)} + 1)")
    )


def unpack_records(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Explode the JSON arrays in `json_col` into one row per record, keeping the other columns."""
    other_cols = [name for name in df.columns if name != json_col]
    return df.select(
        *other_cols,
        F.inline(
            F.from_json(json_col, f"array<struct<{schema}>>", LOSSLESS_JSON_OPTIONS)
        ),
    )
