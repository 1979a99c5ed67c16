"""Data quality audit for watchlists, whose entries must match a known symbol exactly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.responses import HTTP_OK
from tickwright.storage import materialize


def find_unknown_symbols(
    watchlists: DataFrame, ticker_dfs: Sequence[DataFrame], responses: DataFrame
) -> DataFrame:
    """Return watchlist symbols that match no known instrument, with a count of affected lists and a suggested fix.

    A stock is known if it appears in any of the single-column `ticker_dfs`; the directory omits some
    stocks that have quotes, ticks or bars. A coin is known if the price service ever returned HTTP 200 for it.
    `suggestion` is set if exactly one known symbol differs only in case and surrounding whitespace.
    """
    tickers = (
        reduce(DataFrame.union, ticker_dfs)
        .select(F.lit("stock"), "*")
        .toDF("asset_kind", "symbol")
    )
    coins = responses.where(F.col("http_status") == HTTP_OK).select(
        F.lit("coin"), "coin"
    )
    known_symbols = materialize(tickers.union(coins).distinct(), "instruments")

    normalized_symbol = F.upper(F.regexp_replace("symbol", r"\A\s+|\s+\z", "")).alias(
        "spelling"
    )
    suggestions = known_symbols.groupBy("asset_kind", normalized_symbol).agg(
        F.when(F.count("*") == 1, F.min("symbol")).alias("suggestion")
    )
    return (
        watchlists.groupBy("asset_kind", "symbol")
        .agg(F.count_distinct("list_id").alias("list_count"))
        .join(known_symbols, ["asset_kind", "symbol"], "left_anti")
        .select("*", normalized_symbol)
        .join(suggestions, ["asset_kind", "spelling"], "left")
        .drop("spelling")
    )
