"""Tests for the CLI, using local directories in place of Kafka and Elasticsearch."""

import pytest

from tests.archives import query
from tests.compare import assert_same_rows
from tickwright import cli
from tickwright.jobs import end_of_day
from tickwright.plans.catalog import all_plans, equivalent_sql
from tickwright.sinks.elasticsearch import ElasticsearchIndex
from tickwright.sources.price_service import HttpPriceService
from tickwright.sources.topics import KafkaTopic
from tickwright.streaming.coins import read_landed_quotes


def test_list_prints_every_plan_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_plans().keys() and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_runs_plan_with_typed_parameters(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "watchlist_week_quotes",
            "today=2023-11-08",
            "--data",
            awkward_dir,
            "--output",
            output,
        ],
        spark,
    )
    quote_dates = {str(row.quote_date) for row in spark.read.parquet(output).collect()}
    assert quote_dates and quote_dates <= {
        "2023-10-30",
        "2023-10-31",
        "2023-11-01",
        "2023-11-02",
        "2023-11-03",
    }


@pytest.mark.parametrize(
    "parameter, complaint",
    [("rows=3", "it takes: row_count"), ("row_count=x", "bad value")],
)
def test_invalid_parameter_exits_with_error_message(
    spark, awkward_dir, parameter, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["run", "quote_preview", parameter, "--data", awkward_dir], spark)


def test_url_scheme_selects_connector(spark):
    topic = cli.open_topic(
        spark, "kafka://a.invalid:9092,b.invalid:9092/coin?startingOffsets=latest"
    )
    index = cli.open_index(spark, "https://search.invalid:9200/changes")
    assert (type(topic), topic.name, type(index), index.name) == (
        KafkaTopic,
        "coin",
        ElasticsearchIndex,
        "changes",
    )
    assert isinstance(
        cli.open_price_service(spark, "http://prices.invalid/", []), HttpPriceService
    )


def test_applications_run_end_to_end(spark, awkward, awkward_dir, tmp_path):
    def run(command: str, **options: object) -> None:
        cli.main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ],
            spark,
        )

    history_topic, live_topic, landing_dir, changes_index, pages_index = (
        str(tmp_path / name) for name in ("coin", "live", "landed", "c", "p")
    )
    run(
        "collect",
        service=awkward_dir,
        watchlists=f"{awkward_dir}/watchlists.parquet",
        history_topic=history_topic,
        live_topic=live_topic,
        receipts=tmp_path / "receipts",
        checkpoint=tmp_path / "collect",
    )
    run(
        "market-app",
        topic=history_topic,
        landing=landing_dir,
        deliveries=awkward.delivery_folder(),
        day="2023-12-15",
        index=changes_index,
        checkpoint=tmp_path / "app",
    )
    run(
        "fan-out",
        topic=live_topic,
        index=pages_index,
        monitor=tmp_path / "monitor",
        checkpoint=tmp_path / "fan-out",
    )

    plans = all_plans()
    published_df = (
        cli.open_index(spark, changes_index)
        .read()
        .drop("doc_id")
        .toDF("company", "percentage_change")
    )
    assert_same_rows(
        published_df, query(awkward_dir, equivalent_sql(plans["daily_change_publish"]))
    )
    assert_same_rows(
        read_landed_quotes(spark, landing_dir),
        query(awkward_dir, equivalent_sql(plans["coin_fetch_to_files"])),
    )
    assert (
        cli.open_index(spark, pages_index).read().count()
        == cli.open_topic(spark, live_topic).read().count()
        > 0
    )


def test_end_of_day_writes_remaining_outputs_after_job_failure_and_can_be_rerun(
    spark, awkward_dir, tmp_path
):
    option_names = (
        "company-folder",
        "snapshot-folder",
        "bar-folder",
        "quote-index",
        "summary-index",
    )
    output_paths = [str(tmp_path / name) for name in option_names]
    command = [
        "end-of-day",
        f"--data={awkward_dir}",
        "--day=2023-12-15",
        *map("--{}={}".format, option_names, output_paths),
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        ExceptionGroup, match="jobs failed: typed_quotes"
    ):
        patch.setattr(end_of_day, "publish_quotes", lambda *_: 1 / 0)
        cli.main(command, spark)
    assert {path.name for path in tmp_path.iterdir()} == set(option_names) - {
        "quote-index"
    }

    cli.main(command, spark)
    destinations = end_of_day.Destinations(
        *output_paths[:3], *(cli.open_index(spark, path) for path in output_paths[3:])
    )
    assert_same_rows(
        destinations.record_counts(spark),
        query(awkward_dir, equivalent_sql(all_plans()["end_of_day_exports"])),
    )
