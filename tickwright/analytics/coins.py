"""Coin market analytics over the quote histories published to the message topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from tickwright.analytics.summaries import summarize, with_percentages
from tickwright.feeds.coins import get_latest_coin_quotes, parse_message_records
from tickwright.functions.prices import (
    is_valid_price,
    percent_change,
    valid_price_or_null,
)
from tickwright.operators.components import connected_components, with_component_size
from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import OrderedGroups
from tickwright.schemas import COIN_FIELDS
from tickwright.storage import materialize

# Prefixes distinguish symbol nodes from name nodes. Symbols sort first, so a component's minimum node is a symbol.
_SYMBOL_TAG, _NAME_TAG = "0", "1"


def compute_monthly_summaries(messages: DataFrame) -> DataFrame:
    """Compute each coin's volume, high, low, price range and growth per calendar month."""
    price_cols = ("open_price", "high_price", "low_price")
    monthly_summaries = (
        get_latest_coin_quotes(messages, *price_cols, "volume")
        .withColumns({name: valid_price_or_null(name) for name in price_cols})
        .groupBy("symbol", F.trunc("quote_date", "month").alias("month_start"))
        .agg(*summarize("quote_date"))
        .withColumnRenamed("bar_count", "day_count")
    )
    return with_percentages(monthly_summaries).select(
        "symbol",
        "month_start",
        "day_count",
        "total_volume",
        "max_high",
        "min_low",
        "price_range_percent",
        "growth",
    )


def compute_market_shares(messages: DataFrame) -> DataFrame:
    """Compute each coin's daily market cap share, rank, and rank improvement since the previous day."""
    market_caps = materialize(
        get_latest_coin_quotes(messages, "market_cap").where(
            is_valid_price("market_cap")
        ),
        "caps",
    )
    market_cap = F.col("market_cap")
    # Coins tied on market cap share the row number of the first tied row, as in SQL RANK().
    new_rank = F.when(~market_cap.eqNullSafe(F.col("cap_before")), F.col("position"))
    ranked = (
        OrderedGroups.of(
            market_caps.withColumn("largest_first", -market_cap),
            ["quote_date"],
            ["largest_first", "symbol"],
        )
        .row_number("position")
        .previous("cap_before", market_cap)
        .previous("rank_before", new_rank)
        .result()
        .withColumn("cap_rank", F.coalesce(new_rank, "rank_before").cast("int"))
    )
    # Safe to broadcast: there is only one row per date.
    daily_totals = F.broadcast(
        market_caps.groupBy("quote_date").agg(F.sum(market_cap).alias("total"))
    )
    return ranked.join(daily_totals, "quote_date").select(
        "quote_date",
        "symbol",
        market_cap,
        (market_cap / F.col("total") * 100).alias("share_percent"),
        "cap_rank",
        (_previous_day_value("cap_rank") - F.col("cap_rank")).alias("rank_change"),
    )


def compute_cap_weighted_index(
    messages: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a daily index of coins quoted on two consecutive days, weighted by the previous day's market cap."""
    quotes = get_latest_coin_quotes(messages, "close_price", "market_cap")
    constituents = quotes.where(
        is_valid_price("close_price") & is_valid_price("market_cap")
    ).select(
        "quote_date",
        percent_change(_previous_day_value("close_price"), "close_price").alias(
            "return_percent"
        ),
        _previous_day_value("market_cap").alias("weight"),
    )
    weighted_return = F.sum(F.col("return_percent") * F.col("weight")) / F.sum("weight")
    daily_returns = (
        constituents.where(F.col("weight").isNotNull())
        .groupBy("quote_date")
        .agg(
            F.count("*").alias("member_count"), weighted_return.alias("return_percent")
        )
    )
    # An unpartitioned window is safe here: there is only one row per date.
    compounded = F.product(1 + F.col("return_percent") / 100).over(
        Window.orderBy("quote_date")
    )
    return daily_returns.withColumn("index_level", base_level * compounded)


def resolve_coin_identities(messages: DataFrame) -> DataFrame:
    """Group (name, symbol) pairs into connected components linked by a shared name or symbol."""
    record_schema = StructType(
        [StructField(COIN_FIELDS[name], VariantType()) for name in ("name", "symbol")]
    )
    pairs = materialize(
        messages.select(
            F.inline(parse_message_records(record_schema)).alias("name", "symbol")
        )
        .groupBy(_string_or_null("name"), _string_or_null("symbol"))
        .agg(F.count("*").alias("record_count"))
        .where((F.col("name") != "") & (F.col("symbol") != "")),
        "coin-names",
    )
    symbol_node = F.concat(F.lit(_SYMBOL_TAG), "symbol").alias("node")
    components = connected_components(
        pairs.select(symbol_node, F.concat(F.lit(_NAME_TAG), "name").alias("other"))
    )
    group_symbol = F.coalesce(F.substr("root", F.lit(len(_SYMBOL_TAG) + 1)), "symbol")
    labeled_pairs = lookup_join(
        pairs.select("*", symbol_node), components, ["node"], "left"
    )
    return with_component_size(
        labeled_pairs.select(*pairs.columns, group_symbol.alias("group_symbol")),
        "group_symbol",
        "group_size",
    )


def _string_or_null(variant_col: str) -> Column:
    return F.when(
        F.schema_of_variant(variant_col) == "STRING", F.col(variant_col).cast("string")
    ).alias(variant_col)


def _previous_day_value(value_col: str) -> Column:
    window = Window.partitionBy("symbol").orderBy("quote_date")
    return F.when(
        F.lag("quote_date").over(window) == F.date_sub("quote_date", 1),
        F.lag(value_col).over(window),
    )
