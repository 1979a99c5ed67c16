"""Tests comparing order-dependent operators with Python reference implementations, on whole and sliced groups."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_tuples
from tickwright.operators import ordered
from tickwright.operators.joins import asof_join
from tickwright.operators.median import aggregate_with_median
from tickwright.operators.ordered import SLICE, WHOLE_GROUP, OrderedGroups
from tickwright.operators.packing import number_chunks
from tickwright.operators.segments import number_segments

_rng = random.Random(7)
ROWS = [
    (
        key,
        position,
        _rng.choice([1, 1, 2, 7, 40]),
        _rng.choice([None] * 30 + [position]),
    )
    for key, count in [("hot", 400), (None, 250), ("cold", 30), ("single", 1)]
    for position in sorted(_rng.sample(range(-(10**12), 10**12), count))
]
GROUPS = [list(rows) for _, rows in groupby(ROWS, lambda row: row[0])]
SCHEMA = "key string, at bigint, size bigint, mark bigint"


@pytest.fixture(params=[10**9, 0], ids=["whole", "sliced"])
def rows(request, spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_ROWS_TO_SLICE", request.param)
    return spark.createDataFrame(random.Random(1).sample(ROWS, len(ROWS)), SCHEMA)


def _collect_by_position(df, *columns) -> dict:
    return {
        position: values[0] if len(values) == 1 else tuple(values)
        for position, *values in collect_sorted_tuples(df, "at", *columns)
    }


def _compute_expected(reference_fn) -> dict:
    return {
        row[1]: value
        for group in GROUPS
        for row, value in zip(group, reference_fn(group), strict=True)
    }


def test_slices_only_skewed_groups_and_balances_slices(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    groups = OrderedGroups.of(spark.range(90_000).select(key, "id"), ["key"], ["id"])
    slice_counts = groups.rows.groupBy(*groups.piece).count().collect()
    assert sum(row["count"] for row in slice_counts) == 90_000
    assert max(row["count"] for row in slice_counts) < 12_000
    assert sum(row[SLICE] == WHOLE_GROUP for row in slice_counts) > 450


def test_running_sums_and_row_numbers(rows):
    result_df = (
        OrderedGroups.of(rows, ["key"], ["at"])
        .running_sum(total=F.col("size"))
        .row_number("n")
        .result()
    )
    expected = _compute_expected(
        lambda group: enumerate(accumulate(row[2] for row in group), start=1)
    )
    assert _collect_by_position(result_df, "n", "total") == expected


def test_drops_duplicates_before_numbering_rows(rows):
    duplicated_df = rows.union(rows).union(
        rows.limit(1)
        .withColumn("_", F.explode(F.array_repeat(F.lit(0), 900)))
        .drop("_")
    )
    result_df = (
        OrderedGroups.of(duplicated_df, ["key"], ["at"], drop_copies=True)
        .row_number("n")
        .result()
    )
    assert collect_sorted_tuples(result_df, "at", "n") == sorted(
        _compute_expected(lambda group: range(1, len(group) + 1)).items()
    )


def test_previous_and_following_values_cross_slice_boundaries(rows):
    def get_previous_marks(group):
        return list(
            accumulate(
                (row[3] for row in group), lambda last, mark: mark or last, initial=0
            )
        )[:-1]

    groups = (
        OrderedGroups.of(rows, ["key"], ["at"])
        .previous("before", F.col("mark"))
        .following("after", F.col("mark"))
    )
    expected = _compute_expected(
        lambda group: zip(
            get_previous_marks(group), get_previous_marks(group[::-1])[::-1]
        )
    )
    assert (
        _collect_by_position(groups.result().fillna(0), "before", "after") == expected
    )


@pytest.mark.parametrize("length", [3, 300])
def test_preceding_sum_supports_windows_longer_than_a_slice(rows, length):
    def compute_preceding_sums(group):
        return [
            sum(row[2] for row in group[n - length : n]) if n >= length else None
            for n in range(len(group))
        ]

    result_df = (
        OrderedGroups.of(rows, ["key"], ["at"])
        .preceding_sum("recent", F.col("size"), length)
        .result()
    )
    assert _collect_by_position(result_df, "recent") == _compute_expected(
        compute_preceding_sums
    )


@pytest.mark.parametrize("target", [1, 30, 3000])
def test_segment_totals_reset_at_target_across_slices_and_batches(
    rows, setting, target
):
    def assign_segments(group):
        segment_no, total = 1, 0
        for row in group:
            yield segment_no, total
            segment_no, total = (
                (segment_no + 1, 0)
                if total + row[2] >= target
                else (segment_no, total + row[2])
            )

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    result_df = number_segments(OrderedGroups.of(rows, ["key"], ["at"]), "size", target)
    assert _collect_by_position(
        result_df, "segment_no", "fill_before"
    ) == _compute_expected(assign_segments)


def test_only_last_chunk_of_each_group_is_partial(rows):
    result_df = number_chunks(OrderedGroups.of(rows, ["key"], ["at"]), 60)
    assert _collect_by_position(result_df, "chunk_no") == _compute_expected(
        lambda group: [n // 60 + 1 for n in range(len(group))]
    )


def test_medians_are_exact_for_odd_and_even_counts(rows):
    medians_df = aggregate_with_median(
        rows.dropna(subset="key"), ["key"], "at", "size", total=F.sum("size")
    )
    assert collect_sorted_tuples(
        medians_df, "key", "row_count", "total", "median"
    ) == sorted(
        (
            group[0][0],
            len(group),
            sum(row[2] for row in group),
            statistics.median(row[1] for row in group),
        )
        for group in GROUPS
        if group[0][0]
    )


def test_asof_join_matches_latest_record_at_or_before_timestamp(rows):
    history_df = rows.dropna(subset="mark").select("key", "at", "mark")
    joined_df = asof_join(
        rows.select("key", "at", F.col("at").alias("id")),
        history_df,
        ["key"],
        "at",
        "id",
    )
    expected = _compute_expected(
        lambda group: accumulate(
            (row[3] for row in group), lambda last, mark: mark or last
        )
    )
    assert _collect_by_position(joined_df, "mark") == expected
