"""Market application that ingests the coin topic while publishing one day's stock price changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.jobs.daily_change import publish_daily_change
from tickwright.jobs.side_by_side import run_concurrently
from tickwright.sinks.search import SearchIndex
from tickwright.sources.quote_files import read_quote_files
from tickwright.streaming.coins import read_landed_quotes, start_landing


def run_market_app(
    coin_messages: DataFrame,
    landing_path: str,
    checkpoint: str,
    deliveries_path: str,
    day: date,
    change_index: SearchIndex,
    trigger_interval: str | None = None,
) -> None:
    """Run both jobs concurrently and wait for them. `coin_messages` is a stream of the coin topic."""
    spark = coin_messages.sparkSession
    run_concurrently(
        spark,
        coin_ingest=lambda: start_landing(
            coin_messages, landing_path, checkpoint, trigger_interval
        ).awaitTermination(),
        daily_change=lambda: publish_daily_change(
            read_quote_files(spark, deliveries_path), day, change_index
        ),
    )


def count_written_rows(
    spark: SparkSession, landing_path: str, change_index: SearchIndex
) -> DataFrame:
    """Count the rows in each job's output per instrument."""
    landed = read_landed_quotes(spark, landing_path).select(
        F.lit("coin_ingest"), "symbol"
    )
    published = change_index.read().select(F.lit("daily_change"), "company")
    output_rows = landed.union(published).toDF("job", "instrument")
    return output_rows.groupBy("job", "instrument").agg(F.count("*").alias("row_count"))
