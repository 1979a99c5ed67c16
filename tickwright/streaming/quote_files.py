"""Incremental indexing of daily price changes as quote files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwright.feeds.quotes import (
    QUOTE_KEY,
    clean_quotes,
    open_to_close_change,
    parse_quote_files,
)
from tickwright.operators.latest import keep_latest
from tickwright.schemas import CHANGE_FIELDS, to_wire_names
from tickwright.sinks.mapping import schema_to_mapping
from tickwright.sinks.search import SearchIndex
from tickwright.streaming.launch import stream_to_batches


def start_change_index(
    files: DataFrame, index: SearchIndex, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one document per company and date, from its last record in the highest-numbered file.

    The file number is the document version, so a late-arriving file can't overwrite newer data.
    """
    changes = clean_quotes(parse_quote_files(files)).select(
        *QUOTE_KEY,
        "file_id",
        "record_no",
        open_to_close_change().alias("percentage_change"),
    )

    def to_documents(df: DataFrame) -> DataFrame:
        return to_wire_names(df.drop("record_no"), CHANGE_FIELDS)

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        latest_changes = keep_latest(batch_df, QUOTE_KEY, ["file_id", "record_no"])
        index.upsert(
            to_documents(latest_changes),
            [CHANGE_FIELDS[name] for name in QUOTE_KEY],
            version="file_id",
        )

    index.create(schema_to_mapping(to_documents(changes).schema))
    return stream_to_batches(changes, upsert_batch, checkpoint, every)
