"""Audits of the HTTP responses recorded from the price service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.coins import COIN_KEY, get_latest_coin_quotes
from tickwright.feeds.directory import get_watched_symbols
from tickwright.feeds.responses import (
    HTTP_OK,
    LIVE_PAGES,
    extract_element_dates,
    failure_reason,
    resource_url,
)
from tickwright.functions.parsing import parse_timestamp_day
from tickwright.functions.payloads import parse_array_elements
from tickwright.operators.latest import keep_latest
from tickwright.operators.ordered import OrderedGroups
from tickwright.schemas import COIN_FIELDS, build_coin_schema, from_wire_names
from tickwright.storage import materialize

_RESOURCE_KEY = ("coin", "page_no")


def find_failed_fetches(responses: DataFrame) -> DataFrame:
    """Return failed fetches with their failure reason and the next successful fetch of the same resource."""
    fetch_results = materialize(
        responses.select(
            "response_id",
            *_RESOURCE_KEY,
            "http_status",
            failure_reason().alias("reason"),
        ),
        "fetches",
    )
    success_id = F.when(F.col("reason").isNull(), F.col("response_id"))
    attempts = OrderedGroups.of(
        fetch_results, _RESOURCE_KEY, ["response_id"]
    ).following("recovered_by", success_id)
    return attempts.result().where(F.col("reason").isNotNull())


def build_request_plan(
    watchlists: DataFrame,
    responses: DataFrame,
    base_url: str,
    pages: range = LIVE_PAGES,
) -> DataFrame:
    """Build the history and page URLs for every watched coin, each with a fetch state of new, done or retry."""
    page_numbers = F.lit([None, *pages]).cast("array<int>")
    resources = get_watched_symbols(watchlists, "coin", "coin").withColumn(
        "page_no", F.explode(page_numbers)
    )
    attempt_stats = responses.groupBy(
        F.col("coin").alias("tried_coin"), F.col("page_no").alias("tried_page")
    ).agg(
        F.count("*").alias("attempts"),
        F.max_by("http_status", "response_id").alias("last_status"),
    )
    join_condition = (F.col("coin") == F.col("tried_coin")) & F.col(
        "page_no"
    ).eqNullSafe(F.col("tried_page"))
    state = (
        F.when(F.col("attempts").isNull(), "new")
        .when(F.col("last_status") == HTTP_OK, "done")
        .otherwise("retry")
    )
    return resources.join(attempt_stats, join_condition, "left").select(
        *_RESOURCE_KEY,
        resource_url(base_url).alias("url"),
        F.coalesce("attempts", F.lit(0)).alias("attempt_count"),
        state.alias("fetch_state"),
    )


def audit_date_quality(responses: DataFrame) -> DataFrame:
    """Count the fetched records with valid, missing and malformed dates for each coin."""
    # Exploding a one-element array parses each body once and drops those that aren't arrays.
    dates = F.explode(F.array_compact(F.array(extract_element_dates("body"))))
    bodies = responses.where(F.col("http_status") == HTTP_OK).select(
        "coin", dates.alias("dates")
    )
    records = bodies.select(
        "coin", F.posexplode_outer("dates").alias("position", "date_text")
    )
    return (
        records.withColumn("day", parse_timestamp_day("date_text"))
        .groupBy("coin")
        .agg(
            F.count("position").alias("record_count"),
            F.count("day").alias("valid_count"),
            (F.count("position") - F.count("date_text")).alias("missing_count"),
            (F.count("date_text") - F.count("day")).alias("malformed_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def reconcile_with_topic(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each symbol's fetched-only days, published-only days, and matching and restated closes."""
    close = F.struct("close_price")
    published = get_latest_coin_quotes(messages, "close_price").select(
        *COIN_KEY, close.alias("published")
    )
    fetched = _get_fetched_closes(responses).select(*COIN_KEY, close.alias("fetched"))
    is_matched = F.col("fetched").isNotNull() & F.col("published").isNotNull()
    is_same_close = F.col("fetched.close_price").eqNullSafe(
        F.col("published.close_price")
    )
    return (
        fetched.join(published, list(COIN_KEY), "full")
        .groupBy("symbol")
        .agg(
            F.count_if(F.col("published").isNull()).alias("fetched_only"),
            F.count_if(F.col("fetched").isNull()).alias("published_only"),
            F.count_if(is_matched & is_same_close).alias("same_close"),
            F.count_if(is_matched & ~is_same_close).alias("changed_close"),
        )
    )


def _get_fetched_closes(responses: DataFrame) -> DataFrame:
    history_responses = responses.where(
        F.col("page_no").isNull() & (F.col("http_status") == HTTP_OK)
    )
    elements = F.posexplode(
        parse_array_elements("body", build_coin_schema([*COIN_KEY, "close_price"]))
    )
    records = history_responses.select(
        "response_id", elements.alias("position", "record")
    )
    quotes = from_wire_names(
        records.select("response_id", "position", "record.*"), COIN_FIELDS
    )
    valid_quotes = quotes.withColumn(
        "quote_date", parse_timestamp_day("quote_date")
    ).dropna(subset=list(COIN_KEY))
    return keep_latest(valid_quotes, COIN_KEY, ["response_id", "position"])
