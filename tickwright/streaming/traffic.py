"""Console monitoring of topic traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright.feeds.coins import parse_message_records
from tickwright.functions.clock import to_epoch_seconds, epoch_seconds_to_timestamp
from tickwright.schemas import build_coin_schema
from tickwright.storage import get_shared_folder
from tickwright.streaming.launch import stream_to_batches

_METRICS_SCHEMA = (
    "topic string, hour_start timestamp_ntz, message_count bigint, byte_count bigint, record_count bigint,"
    " unreadable_count bigint, last_published_at timestamp_ntz"
)
_METRICS_LINE_FORMAT = "{} {:%Y-%m-%d %H:%M}: {} messages, {} bytes, {} records, {} unreadable, last at {:%H:%M:%S}"


class TrafficMonitor:
    """Print running metrics per topic and hour. Writes no output files and retains only the latest row for each."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shown = {}

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Aggregate from the start of the stream and print each batch's updates. Late messages are never dropped."""
        hour_start = epoch_seconds_to_timestamp(
            to_epoch_seconds(
                F.col("published_at").cast("date"), F.hour("published_at") * 3600
            )
        )
        parsed = messages.withColumn(
            "records",
            F.array_size(parse_message_records(build_coin_schema(["symbol"]))),
        )
        metrics = parsed.groupBy("topic", hour_start.alias("hour_start")).agg(
            F.count("*"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)),
            F.coalesce(F.sum("records"), F.lit(0)),
            F.count_if(F.col("records").isNull()),
            F.max("published_at"),
        )
        checkpoint = get_shared_folder(self._spark).make_temporary("traffic")
        return stream_to_batches(
            metrics, self._show, checkpoint, every, output_mode="update"
        )

    def figures(self) -> DataFrame:
        """Return the most recently printed metrics for each topic and hour."""
        return self._spark.createDataFrame(list(self._shown.values()), _METRICS_SCHEMA)

    def _show(self, updated_metrics: DataFrame, _: str) -> None:
        for row in sorted(map(tuple, updated_metrics.collect())):
            print(_METRICS_LINE_FORMAT.format(*row))
            self._shown[row[:2]] = row
