"""Plans that parse, validate, store and publish quotes."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.analytics.revisions import build_quote_versions, find_restated_quotes
from tickwright.audits.quotes import audit_quote_files, infer_fields
from tickwright.feeds.quotes import QUOTE_KEY, parse_quote_files
from tickwright.jobs.daily_change import DailyChangeTable, publish_daily_change
from tickwright.jobs.quote_history import QuoteHistory
from tickwright.jobs.quote_loading import (
    export_by_company,
    publish_quotes,
    quarantine_bad_quotes,
    read_company_export,
)
from tickwright.plans import TODAY
from tickwright.schemas import (
    CHANGE_FIELDS,
    QUOTE_FIELDS,
    QUOTE_VALUE_COLUMNS,
    from_wire_names,
)
from tickwright.sinks.search import FolderIndex
from tickwright.sinks.table import Table
from tickwright.sources.archive import Archive
from tickwright.sources.quote_files import read_quote_files, stream_quote_files
from tickwright.storage import create_work_folder
from tickwright.streaming.quote_files import start_change_index


def daily_change_publish(
    spark: SparkSession, data_dir: str, day: date = TODAY
) -> DataFrame:
    """Publish each delivered quote's open-to-close change for one day to a search index."""
    index = FolderIndex(spark, create_work_folder(spark, "daily-change") / "index")
    publish_daily_change(
        read_quote_files(spark, Archive(spark, data_dir).delivery_folder()), day, index
    )
    return from_wire_names(index.read(), CHANGE_FIELDS).select(
        "company", "percentage_change"
    )


def backfill_daily_changes(
    spark: SparkSession, data_dir: str, rerun_day: date = TODAY
) -> DataFrame:
    """Backfill open-to-close changes for all trading days, then reprocess `rerun_day`."""
    quotes = Archive(spark, data_dir).table("stock_quotes")
    changes = DailyChangeTable(
        spark, create_work_folder(spark, "change-backfill") / "changes"
    )
    changes.backfill(quotes)
    changes.rerun(quotes, rerun_day)
    return changes.read()


def stream_quote_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from the delivery folder and upsert each company's daily change into a search index."""
    work_dir = create_work_folder(spark, "change-watch")
    index = FolderIndex(spark, work_dir / "index")
    files = stream_quote_files(spark, Archive(spark, data_dir).delivery_folder())
    start_change_index(files, index, work_dir / "checkpoint").awaitTermination()
    return _read_dated_documents(index, CHANGE_FIELDS).select(
        *QUOTE_KEY, "file_id", "percentage_change"
    )


def company_quote_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered quotes and export one JSON dataset per company."""
    export_path = create_work_folder(spark, "company-export") / "companies"
    export_by_company(
        parse_quote_files(
            read_quote_files(spark, Archive(spark, data_dir).delivery_folder())
        ),
        export_path,
    )
    return read_company_export(spark, export_path).select(
        *QUOTE_KEY, *QUOTE_VALUE_COLUMNS
    )


def typed_quotes_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw quote history to typed columns and overwrite a search index with the result."""
    index = FolderIndex(spark, create_work_folder(spark, "typed-quotes") / "index")
    publish_quotes(Archive(spark, data_dir).table("stock_quotes"), index)
    quote_id = F.col("doc_id").cast("bigint").alias("quote_id")
    return _read_dated_documents(index, QUOTE_FIELDS).select(
        quote_id, *QUOTE_KEY, *QUOTE_VALUE_COLUMNS
    )


def quote_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed quote history into a table and upsert quotes from the delivered files."""
    archive = Archive(spark, data_dir)
    history = QuoteHistory(spark, create_work_folder(spark, "quote-history") / "quotes")
    history.load(archive.table("stock_quotes"))
    history.merge(read_quote_files(spark, archive.delivery_folder()))
    return history.read()


def build_quote_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every distinct version of each daily quote with its validity interval (SCD Type 2)."""
    versions = Table(spark, create_work_folder(spark, "quote-revisions") / "versions")
    versions.replace(
        build_quote_versions(Archive(spark, data_dir).table("stock_quotes"))
    )
    return versions.read()


def quotes_restated_since(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2023, 12, 14)
) -> DataFrame:
    """Return the quotes whose close or volume has been restated since `as_of`."""
    return find_restated_quotes(Archive(spark, data_dir).table("stock_quotes"), as_of)


def quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and store valid quotes, quarantine invalid ones and return those with their rejection reasons."""
    work_dir = create_work_folder(spark, "quote-quarantine")
    quarantine = Table(spark, work_dir / "quarantine")
    quarantine_bad_quotes(
        Archive(spark, data_dir).table("stock_quotes"),
        Table(spark, work_dir / "accepted"),
        quarantine,
    )
    return quarantine.read().select("quote_id", *QUOTE_KEY, "reason")


def quote_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered file is parseable, complete and not a duplicate."""
    return audit_quote_files(Archive(spark, data_dir).table("quote_files"))


def detect_quote_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the delivered files and report drift from the declared schema."""
    return infer_fields(
        read_quote_files(spark, Archive(spark, data_dir).delivery_folder())
    )


def _read_dated_documents(index: FolderIndex, fields: dict[str, str]) -> DataFrame:
    return from_wire_names(index.read(), fields).withColumn(
        "quote_date", F.col("quote_date").cast("date")
    )
