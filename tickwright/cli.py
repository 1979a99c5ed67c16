"""Command-line interface for the built-in plans and the applications that run against live systems."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from tickwright.jobs.collector import Receipts, run_collector
from tickwright.jobs.end_of_day import Destinations, run_end_of_day
from tickwright.jobs.market_app import run_market_app
from tickwright.jobs.quote_loading import load_large_delivery
from tickwright.plans.catalog import Plan, all_plans
from tickwright.session import build_session
from tickwright.sinks.elasticsearch import ElasticsearchIndex
from tickwright.sinks.monitor import ConsoleMonitor, Monitor
from tickwright.sinks.search import FolderIndex, SearchIndex
from tickwright.sinks.table import Table
from tickwright.sources.archive import Archive
from tickwright.sources.price_service import (
    HttpPriceService,
    PriceService,
    RecordedPriceService,
)
from tickwright.sources.topics import FolderTopic, KafkaTopic, Topic
from tickwright.streaming.coins import parse_live_documents, start_fan_out
from tickwright.streaming.traffic import TrafficMonitor
from tickwright.web import HttpClient

AUTHORIZATION_ENV_VAR = "TICKWRIGHT_INDEX_AUTHORIZATION"

_TOPIC_HELP = "kafka://host:port/topic[?option=value], or a folder"
_INDEX_HELP = f"http(s)://host:port/index, with any Authorization header in ${AUTHORIZATION_ENV_VAR}, or a folder"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, using the given Spark session or creating one."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in sorted(all_plans().items()):
            print(f"{name:30} {inspect.getdoc(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickwright").setLevel(logging.INFO)
    options.run(spark or build_session(f"tickwright {options.command}"), options)


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a Kafka topic for a kafka:// URI, or a folder-backed topic otherwise."""
    parts = urlsplit(uri)
    name = parts.path.rstrip("/").rpartition("/")[2]
    if parts.scheme == "kafka":
        return KafkaTopic(spark, name, parts.netloc, dict(parse_qsl(parts.query)))
    return FolderTopic(spark, name, uri)


def open_index(spark: SparkSession, uri: str) -> SearchIndex:
    """Return an Elasticsearch index for an HTTP(S) URI, or a folder-backed index otherwise."""
    if not _is_http_url(uri):
        return FolderIndex(spark, uri)
    base_url, _, name = uri.rstrip("/").rpartition("/")
    authorization = os.environ.get(AUTHORIZATION_ENV_VAR)
    client = HttpClient(
        headers={"Authorization": authorization} if authorization else {}
    )
    return ElasticsearchIndex(spark, base_url, name, client=client)


def open_price_service(
    spark: SparkSession, uri: str, live_coins: Sequence[str]
) -> PriceService:
    """Return the live price service for an HTTP(S) URI, or one that replays archived responses otherwise."""
    if _is_http_url(uri):
        return HttpPriceService(spark, uri, live_coins)
    return RecordedPriceService(Archive(spark, uri))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickwright", description="Market-data jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made plans")

    run = commands.add_parser("run", help="run a ready-made plan over an archive")
    run.add_argument("plan", choices=sorted(all_plans()), metavar="plan")
    run.add_argument(
        "parameters", nargs="*", metavar="name=value", help="the plan's own parameters"
    )
    run.add_argument("--data", required=True, help="the archive folder")
    run.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; otherwise its head is shown",
    )
    run.set_defaults(run=_run_plan)

    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="the stream's checkpoint folder; reuse it to resume",
    )
    stream.add_argument(
        "--every",
        help='a batch interval such as "10 seconds"; without it, catch up and stop',
    )

    app = commands.add_parser(
        "market-app",
        parents=[stream],
        help="land the coin topic and publish a day's changes",
    )
    app.add_argument("--topic", required=True, help=_TOPIC_HELP)
    app.add_argument(
        "--landing", required=True, help="the folder for landed coin quotes"
    )
    app.add_argument(
        "--deliveries", required=True, help="the folder of delivered quote files"
    )
    app.add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="the trading day to publish",
    )
    app.add_argument("--index", required=True, help=_INDEX_HELP)
    app.set_defaults(run=_run_market_app)

    collect = commands.add_parser(
        "collect", parents=[stream], help="publish coin histories and live pages"
    )
    collect.add_argument(
        "--service",
        required=True,
        help="the price service's base URL, or an archive folder",
    )
    collect.add_argument(
        "--watchlists", required=True, help="the watch lists as a Parquet table"
    )
    collect.add_argument(
        "--live-coins",
        nargs="*",
        default=[],
        help="the coins whose live pages to ask for",
    )
    collect.add_argument("--history-topic", required=True, help=_TOPIC_HELP)
    collect.add_argument("--live-topic", required=True, help=_TOPIC_HELP)
    collect.add_argument(
        "--receipts", required=True, help="the folder for the outcome of each request"
    )
    collect.set_defaults(run=_run_collector)

    fan_out = commands.add_parser(
        "fan-out", parents=[stream], help="send live pages to a monitor and an index"
    )
    fan_out.add_argument("--topic", required=True, help=_TOPIC_HELP)
    fan_out.add_argument("--index", required=True, help=_INDEX_HELP)
    fan_out.add_argument(
        "--monitor",
        help="a folder in which to keep what is shown; by default nothing is kept",
    )
    fan_out.set_defaults(run=_run_fan_out)

    monitor = commands.add_parser(
        "monitor", help="show running counts per topic and hour on the console"
    )
    monitor.add_argument(
        "--messages",
        required=True,
        help="kafka://host:port/topic[,topic...], or an archive folder",
    )
    monitor.add_argument(
        "--every", help="a batch interval; without it, catch up and stop"
    )
    monitor.set_defaults(run=_run_monitor)

    end_of_day = commands.add_parser(
        "end-of-day", help="run the five export and publishing jobs"
    )
    end_of_day.add_argument("--data", required=True, help="the archive folder")
    end_of_day.add_argument(
        "--day", required=True, type=date.fromisoformat, help="today's date"
    )
    for name in ("company", "snapshot", "bar"):
        end_of_day.add_argument(
            f"--{name}-folder", required=True, help=f"the folder of the {name} export"
        )
    for name in ("quote", "summary"):
        end_of_day.add_argument(f"--{name}-index", required=True, help=_INDEX_HELP)
    end_of_day.set_defaults(run=_run_end_of_day)

    load = commands.add_parser(
        "load-quotes",
        help="load one JSON array of quotes, of any size, into a typed table",
    )
    load.add_argument("--file", required=True, help="the delivered file")
    load.add_argument("--table", required=True, help="the folder of the table")
    load.set_defaults(
        run=lambda spark, options: load_large_delivery(
            spark, options.file, Table(spark, options.table)
        )
    )
    return parser


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = all_plans()[options.plan]
    result = plan(
        spark,
        options.data,
        **dict(_parse_plan_parameter(plan, arg) for arg in options.parameters),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _run_market_app(spark: SparkSession, options: argparse.Namespace) -> None:
    messages = open_topic(spark, options.topic).stream()
    index = open_index(spark, options.index)
    run_market_app(
        messages,
        options.landing,
        options.checkpoint,
        options.deliveries,
        options.day,
        index,
        options.every,
    )


def _run_collector(spark: SparkSession, options: argparse.Namespace) -> None:
    run_collector(
        open_price_service(spark, options.service, options.live_coins),
        spark.read.parquet(options.watchlists),
        open_topic(spark, options.history_topic),
        open_topic(spark, options.live_topic),
        Receipts(spark, options.receipts),
        options.checkpoint,
        options.every,
    )


def _run_fan_out(spark: SparkSession, options: argparse.Namespace) -> None:
    documents = parse_live_documents(open_topic(spark, options.topic).stream())
    monitor = (
        Monitor(spark, options.monitor, documents.schema)
        if options.monitor
        else ConsoleMonitor()
    )
    index = open_index(spark, options.index)
    start_fan_out(
        documents, index, monitor, options.checkpoint, options.every
    ).awaitTermination()


def _run_monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    uri = options.messages
    is_kafka = urlsplit(uri).scheme == "kafka"
    messages = (
        open_topic(spark, uri).stream()
        if is_kafka
        else Archive(spark, uri).message_stream()
    )
    TrafficMonitor(spark).start(messages, options.every).awaitTermination()


def _run_end_of_day(spark: SparkSession, options: argparse.Namespace) -> None:
    indexes = open_index(spark, options.quote_index), open_index(
        spark, options.summary_index
    )
    destinations = Destinations(
        options.company_folder, options.snapshot_folder, options.bar_folder, *indexes
    )
    run_end_of_day(Archive(spark, options.data), destinations, options.day)
    destinations.record_counts(spark).groupBy("job").sum("row_count").show(
        truncate=False
    )


def _parse_plan_parameter(plan: Plan, arg: str) -> tuple[str, object]:
    """Parse a `name=value` argument, converting the value to the type of the parameter's default."""
    name, _, value = arg.partition("=")
    parameters = inspect.signature(plan).parameters.values()
    types = {
        param.name: type(param.default)
        for param in parameters
        if param.default is not param.empty
    }
    if name not in types:
        raise SystemExit(
            f"{plan.__name__} has no parameter {name!r}; it takes: {', '.join(types) or 'none'}"
        )
    parse = (
        types[name].fromisoformat if types[name] in (date, datetime) else types[name]
    )
    try:
        return name, parse(value)
    except ValueError as error:
        raise SystemExit(f"bad value for {name}: {error}") from error


def _is_http_url(uri: str) -> bool:
    return urlsplit(uri).scheme in ("http", "https")
