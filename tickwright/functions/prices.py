"""Price arithmetic and aggregate functions shared by bars and summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions import ColumnOrName, as_column


def percent_change(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return (end - start) / start * 100, or null if either is null or `start` is zero."""
    start, end = as_column(start), as_column(end)
    return F.try_divide(end - start, start) * 100


def is_valid_price(price: ColumnOrName) -> Column:
    """Check whether a price is positive and finite. Spark sorts NaN above infinity, so NaN fails too."""
    price = as_column(price)
    return (price > 0) & (price < math.inf)


def valid_price_or_null(price: ColumnOrName) -> Column:
    """Return the price if it is positive and finite, otherwise null."""
    return F.when(is_valid_price(price), as_column(price))


def earliest(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate function: return the first non-null value, ordered by `order_by`."""
    return F.min_by(value, F.when(as_column(value).isNotNull(), as_column(order_by)))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate function: return the last non-null value, ordered by `order_by`."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), as_column(order_by)))


def sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Aggregate function: sum over rows matching the condition. Returns 0 if none match and null on overflow."""
    return F.try_sum(F.when(condition, as_column(value)).otherwise(0))
