"""Tests for source mixing by Poisson replication: copy count distribution, source proportions and shuffling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import documents, make_edge_case_rows
from tickwright.llm.mixing import mix_sources, poisson_quantile, compute_repeat_rates


def poisson_pmf(mean, count):
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


@pytest.fixture(scope="module")
def skewed(spark):
    source = F.when(F.col("id") < 16_000, "hot").when(F.col("id") < 20_000, "warm")
    return spark.range(21_000).withColumns(
        {"doc_id": F.col("id"), "text": F.lit("0123456789"), "source": source}
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (mean, p)
        for mean in (0.01, 1.0, 3.7, 5000.0)
        for p in (1e-9, 0.3, 0.5, 0.999999)
    ] + [(0.0, 0.9)]
    df = spark.createDataFrame(cases, "mean double, p double")
    for mean, p, count in collect_sorted_tuples(
        df.select("*", poisson_quantile(F.col("mean"), F.col("p")))
    ):
        lower_cdf = sum(poisson_pmf(mean, k) for k in range(count))
        assert (
            lower_cdf <= p < lower_cdf + poisson_pmf(mean, count)
            if mean
            else count == 0
        )


def test_sources_match_weights_with_poisson_copy_counts(skewed):
    rows = mix_sources(
        skewed, {"hot": 2, "warm": 4, None: 1, "absent": 5}, target_size=140_000
    ).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"hot": 4000, "warm": 8000, None: 2000}, rel=0.06
    )
    copy_histogram = Counter(
        Counter(row.doc_id for row in rows if row.source == "warm").values()
    )
    assert all(
        copy_histogram[count] / 4000 == pytest.approx(poisson_pmf(2, count), abs=0.02)
        for count in range(1, 6)
    )


def test_default_shares_scale_with_power_of_source_size(skewed):
    shares = dict(
        collect_sorted_tuples(compute_repeat_rates(skewed), "source", "share")
    )
    assert shares == pytest.approx({"hot": 4 / 7, "warm": 2 / 7, None: 1 / 7})


def test_output_order_is_shuffled_and_depends_only_on_seed(skewed, setting):
    def collect_mixed_rows(df, seed):
        return (
            mix_sources(df, seed=seed)
            .select("shuffle_key", "doc_id", "copy_no")
            .collect()
        )

    baseline = collect_mixed_rows(skewed, 1)
    setting("spark.sql.shuffle.partitions", 7)
    assert (
        baseline
        == sorted(baseline)
        == collect_mixed_rows(skewed.repartition(5), 1)
        != collect_mixed_rows(skewed, 2)
    )
    assert len({row[1:] for row in baseline}) == len(baseline)
    assert sum(doc_id < 16_000 for _, doc_id, _ in baseline[:1400]) == pytest.approx(
        800, rel=0.1
    )


def test_heavily_upsampled_source_emits_each_copy_once(skewed):
    copy_numbers = collect_sorted_tuples(
        mix_sources(skewed.where("doc_id <= 16000"), {"warm": 1}, target_size=30_000),
        "copy_no",
    )
    assert copy_numbers == [(i,) for i in range(len(copy_numbers))] and len(
        copy_numbers
    ) == pytest.approx(3000, rel=0.08)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    df = documents(
        spark,
        make_edge_case_rows(),
        clashing="copy_no repeat_rate size weight shuffle_key",
    )
    mixed_df = mix_sources(
        df, size=F.lit(1), target_size=20 * len(make_edge_case_rows())
    )
    copy_counts = Counter(collect_sorted_tuples(mixed_df, "doc_id", "text"))
    assert (
        copy_counts.keys() == set(make_edge_case_rows())
        and copy_counts[make_edge_case_rows()[6]] % 2 == 0
    )
    assert (
        mixed_df.columns == df.columns
        and dict(mixed_df.dtypes)["size"] == "map<string,int>"
    )


def test_zero_size_input_returns_no_rows(spark):
    assert collect_sorted_tuples(mix_sources(documents(spark, []))) == []
    assert (
        collect_sorted_tuples(mix_sources(documents(spark, [(1, None), (2, "")]))) == []
    )


def test_rejects_negative_weights(skewed):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(skewed, {"hot": -1})
