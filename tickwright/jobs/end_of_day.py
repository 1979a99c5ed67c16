"""End-of-day pipeline: five export and publish jobs that write to caller-provided destinations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.feeds.quotes import parse_quote_files
from tickwright.jobs.intraday_exports import BarExport, TickSnapshot
from tickwright.jobs.quote_loading import (
    export_by_company,
    publish_quotes,
    read_company_export,
)
from tickwright.jobs.side_by_side import run_concurrently
from tickwright.jobs.ticker_summary import publish_summaries
from tickwright.sinks.search import SearchIndex
from tickwright.sources.archive import Archive
from tickwright.sources.quote_files import read_quote_files


@dataclass(frozen=True)
class Destinations:
    """The three folders and two indexes that a run overwrites."""

    company_folder: str
    snapshot_folder: str
    bar_folder: str
    quote_index: SearchIndex
    summary_index: SearchIndex

    def record_counts(self, spark: SparkSession) -> DataFrame:
        """Count the records in the destinations by `job` and `instrument`."""
        instruments_by_job = {
            "company_quote_export": read_company_export(
                spark, self.company_folder
            ).select("company"),
            "tick_minute_snapshot": TickSnapshot(spark, self.snapshot_folder)
            .read("ticker string")
            .select("ticker"),
            "monday_bars_export": BarExport(spark, self.bar_folder)
            .read()
            .select("ticker"),
            "typed_quotes_publish": self.quote_index.read().select("company"),
            "ticker_summary_publish": self.summary_index.read().select("ticker"),
        }
        records = reduce(
            DataFrame.union,
            (df.select(F.lit(job), "*") for job, df in instruments_by_job.items()),
        )
        return (
            records.toDF("job", "instrument")
            .groupBy("job", "instrument")
            .agg(F.count("*").alias("row_count"))
        )


def run_end_of_day(archive: Archive, destinations: Destinations, today: date) -> None:
    """Run the jobs concurrently. A failed job keeps its previous output, and errors are raised after all finish."""
    spark, read_table = archive.spark, archive.table
    run_concurrently(
        spark,
        company_quote_export=lambda: export_by_company(
            parse_quote_files(read_quote_files(spark, archive.delivery_folder())),
            destinations.company_folder,
        ),
        tick_minute_snapshot=lambda: TickSnapshot(
            spark, destinations.snapshot_folder
        ).save(read_table("stock_ticks")),
        monday_bars_export=lambda: BarExport(spark, destinations.bar_folder).save(
            read_table("minute_bars"), read_table("watchlists"), today
        ),
        typed_quotes_publish=lambda: publish_quotes(
            read_table("stock_quotes"), destinations.quote_index
        ),
        ticker_summary_publish=lambda: publish_summaries(
            read_table("minute_bars"),
            read_table("companies"),
            destinations.summary_index,
        ),
    )
