"""Validation of coin price service responses and their conversion to topic messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions import ColumnOrName
from tickwright.functions.parsing import parse_timestamp_day
from tickwright.functions.payloads import (
    is_json_array,
    parse_array_elements,
    rewrite_field,
)
from tickwright.schemas import COIN_FIELDS, build_coin_schema

HTTP_OK = 200
LIVE_PAGES = range(1, 10)

_DATE_FIELD = COIN_FIELDS["quote_date"]


def resource_url(base_url: str) -> Column:
    """Build the URL for a `coin`'s history, or for one of its pages if `page_no` is set."""
    return F.concat_ws("", F.lit(base_url), "coin", F.col("page_no").cast("string"))


def request_key() -> Column:
    """Combine `coin` and `page_no` into a null-safe join key named `request`."""
    return F.struct("coin", "page_no").alias("request")


def failure_reason() -> Column:
    """Classify a failed response as no_answer, http_error or bad_body; null for HTTP 200 with a JSON array body."""
    return (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(~is_json_array("body"), "bad_body")
    )


def truncate_timestamps_to_dates(body: ColumnOrName) -> Column:
    """Truncate each record's timestamp in a JSON array to a date. Malformed timestamps become null."""
    return rewrite_field(body, _DATE_FIELD, parse_timestamp_day)


def extract_element_dates(body: ColumnOrName) -> Column:
    """Extract the date string from each element of a JSON array, or null where it is missing."""
    return parse_array_elements(body, build_coin_schema(["quote_date"]))[_DATE_FIELD]
