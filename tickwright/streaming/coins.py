"""Coin topic consumers that land historical quotes, fan out live pages and track the latest quotes."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tickwright.feeds.coins import (
    PUBLISHING_ORDER,
    parse_coin_quotes,
    filter_valid_coin_quotes,
    parse_message_records,
)
from tickwright.functions.prices import percent_change
from tickwright.operators.latest import keep_latest
from tickwright.schemas import (
    COIN_FIELDS,
    build_coin_schema,
    from_wire_names,
    to_wire_names,
)
from tickwright.session import cached
from tickwright.sinks.mapping import schema_to_mapping
from tickwright.sinks.monitor import ConsoleMonitor
from tickwright.sinks.search import SearchIndex
from tickwright.sinks.table import Table
from tickwright.streaming.launch import stream_to_batches, stream_to_files

RECORDS_FIELD = "jsonData"

_LINEAGE_FIELDS = [
    StructField("message_id", LongType()),
    StructField("record_no", IntegerType()),
    StructField("run_no", IntegerType()),
]
_DOCUMENT_ID_COLUMNS = ["coin", "message_id"]


def start_landing(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    run_no: int | None = None,
    file_format: str = "json",
) -> StreamingQuery:
    """Land each coin quote as one record with its original field names, skipping malformed messages.

    With `run_no`, each record also gets lineage columns: message ID, position in the message and run number.
    """
    quotes = parse_coin_quotes(messages)
    quotes = (
        quotes.drop(*PUBLISHING_ORDER)
        if run_no is None
        else quotes.withColumn("run_no", F.lit(run_no))
    )
    return stream_to_files(
        to_wire_names(quotes, COIN_FIELDS), path, checkpoint, every, file_format
    )


def read_landed_quotes(
    spark: SparkSession, path: str, with_origin: bool = False, file_format: str = "json"
) -> DataFrame:
    """Read landed quotes. Set `with_origin` to include the lineage columns of quotes landed with a run number."""
    schema = StructType(
        [*(_LINEAGE_FIELDS if with_origin else []), *build_coin_schema()]
    )
    return from_wire_names(spark.read.load(path, file_format, schema), COIN_FIELDS)


def parse_live_documents(messages: DataFrame) -> DataFrame:
    """Parse each message into a document with its records nested in `jsonData`, which is null if malformed."""
    return messages.select(
        "message_id",
        F.make_valid_utf8(F.col("key").cast("string")).alias("coin"),
        F.col("headers")["page_no"].try_cast("int").alias("page_no"),
        parse_message_records(build_coin_schema()).alias(RECORDS_FIELD),
    )


def extract_document_records() -> Column:
    """Return a live document's records with wire-format field names mapped to column names."""
    return F.transform(
        RECORDS_FIELD,
        lambda record: F.when(
            record.isNotNull(),
            F.struct(
                *(record[field].alias(name) for name, field in COIN_FIELDS.items())
            ),
        ),
    )


def start_fan_out(
    documents: DataFrame,
    index: SearchIndex,
    monitor: ConsoleMonitor | None,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write live documents to a search index and an optional monitor.

    One query feeds both sinks, so the topic is read and parsed once and neither sink can silently
    lag. If one fails, the other still receives the batch, and the query then stops and reports all
    failures. Retries are idempotent.
    """
    index.create(schema_to_mapping(documents.schema))
    sinks = {"index": lambda batch_df, _: index.upsert(batch_df, _DOCUMENT_ID_COLUMNS)}
    if monitor:
        sinks["monitor"] = monitor.append
    return stream_to_batches(
        documents,
        lambda batch_df, name: _write_to_sinks(sinks, batch_df, name),
        checkpoint,
        every,
    )


class LatestQuoteTable:
    """A table of the latest quote per coin, hash-bucketed so a batch rewrites only the affected buckets.

    The bucket count doubles whenever the average bucket size exceeds `coins_per_bucket`, so the cost
    of updating a quote doesn't grow with the table.
    """

    _RECENCY = ("quote_date", *PUBLISHING_ORDER)

    def __init__(self, spark: SparkSession, path: str, coins_per_bucket: int = 50_000):
        self._table = Table(spark, path, partition_by="bucket")
        self._coins_per_bucket = coins_per_bucket

    def start(
        self, messages: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Upsert each symbol's latest quote by date, so replayed history never overwrites a newer quote."""
        columns = ["symbol", "quote_date", "open_price", "close_price", "market_cap"]
        quotes = filter_valid_coin_quotes(
            parse_coin_quotes(messages, columns, carry=["topic"])
        ).select(
            "symbol",
            "quote_date",
            "close_price",
            "market_cap",
            percent_change("open_price", "close_price").alias("percentage_change"),
            "topic",
            *PUBLISHING_ORDER,
        )
        self._table.create(quotes.withColumn("bucket", F.lit(0)).schema)
        return stream_to_batches(quotes, self._upsert, checkpoint, every)

    def read(self) -> DataFrame:
        """Return the latest quote for each symbol."""
        return self._table.read().drop("record_no", "bucket")

    def _upsert(self, quotes: DataFrame, _: str) -> None:
        bucket = self._resized_bucket()
        recency = F.struct(*self._RECENCY)
        stored_recency = self._table.read().select("symbol", recency.alias("stored"))
        candidates = keep_latest(quotes, ["symbol"], self._RECENCY).join(
            stored_recency, "symbol", "left"
        )
        updates = candidates.where(
            F.col("stored").isNull() | (recency > F.col("stored"))
        ).drop("stored")
        self._table.upsert(
            updates.withColumn("bucket", bucket), ["symbol"], self._RECENCY
        )

    def _resized_bucket(self) -> Column:
        """Rebucket the table if needed and return the expression that maps a symbol to its bucket."""
        stored_quotes = self._table.read()
        num_buckets = (
            1
            << (
                max(stored_quotes.count() - 1, 0) // self._coins_per_bucket
            ).bit_length()
        )
        bucket = F.pmod(F.hash("symbol"), F.lit(num_buckets))
        if not stored_quotes.where(F.col("bucket") != bucket).isEmpty():
            self._table.replace(stored_quotes.withColumn("bucket", bucket))
        return bucket


def _write_to_sinks(
    sinks: Mapping[str, Callable[[DataFrame, str], None]],
    batch_df: DataFrame,
    batch_name: str,
) -> None:
    errors = {}
    with cached(batch_df):
        for sink_name, write_batch in sinks.items():
            try:
                write_batch(batch_df, batch_name)
            except Exception as error:
                errors[sink_name] = error
    if errors:
        raise ExceptionGroup(
            f"sinks failed: {', '.join(errors)}", list(errors.values())
        )
