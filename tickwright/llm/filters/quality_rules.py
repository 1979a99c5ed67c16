"""Quality rules with cutoffs calibrated to guarantee a bound on the false rejection rate.

Each rule caps one text ratio, such as the fraction of characters that are symbols. The labelled
documents are split following Angelopoulos et al., "Learn then Test" (2021):

1. The design split selects the cutoff for each rule that best separates good and bad documents.
   This defines increasing strictness levels, from rejecting nothing to applying those cutoffs.
2. The holdout split tests the levels in each stratum, least strict first, and stops at the first
   level where an exact binomial test can't show that the false rejection rate is low enough.

Fixed-sequence testing needs no correction across levels; a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.labels import clean_binary_labels
from tickwright.llm.text.blocks import apply_block_udf, utf8, with_fields
from tickwright.llm.text.structure import COUNTS, SHARES, structure_counts
from tickwright.llm.text.words import split_words
from tickwright.operators.joins import lookup_join
from tickwright.storage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

MAX_STRICTNESS_LEVEL = 100
DESIGN_SHARE = 0.25

# Cost of rejecting a good document relative to the gain from rejecting a bad one, used when proposing cutoffs.
_FALSE_REJECTION_COST = 2
_PERCENT_SCALE = 100


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    label_col: str = "quality",
) -> DataFrame:
    """Evaluate each document against fixed base rules, then against rules calibrated on `labels`.

    The base rules reject texts with fewer than ten words or more than 20% of their words in repeated
    5-grams. With the given `confidence`, simultaneously across all strata, the calibrated rules reject
    at most `max_false_rejection` of the good documents that pass the base rules, provided that the
    labelled ones are a random sample of them. They reject nothing in a stratum with too few labels.

    Returns every input row with `text` dropped and these columns added or overwritten: the `COUNTS`,
    `stratum`, `base_failed`, `rung` (the strictness level), `failed_rules` and `kept`.

    Null or empty text has no words and fails the base rules; long text is not truncated. Nulls in
    `strata` form separate strata, and a ratio equal to its cutoff passes. Duplicate rows get the same
    result and count once in calibration, which ignores null ids and null or conflicting labels.
    """
    metrics = materialize(compute_quality_metrics(documents, strata), "text-measures")
    cutoffs = Cutoffs.calibrate(
        metrics, clean_binary_labels(labels, label_col), max_false_rejection, confidence
    )
    return cutoffs.apply(metrics)


def compute_quality_metrics(
    documents: DataFrame, strata: Sequence[str] = ("lang",)
) -> DataFrame:
    """Replace `text` with the `COUNTS` columns, and add `stratum` and `base_failed`."""
    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    with_counts = with_fields(
        documents, apply_block_udf(_compute_counts, schema, utf8())
    ).drop("text")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    stratum = F.to_json(F.struct(*strata)) if strata else F.lit("{}")
    return with_counts.withColumns(
        {
            "stratum": stratum,
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
        }
    )


@dataclass(frozen=True)
class Cutoffs:
    """The `strictest` cutoff for each rule and the calibrated strictness level for each stratum.

    `strata` has the columns `stratum`, `rung` (its level, from 0 to `MAX_STRICTNESS_LEVEL`), `n_good`
    (the number of good holdout documents) and `n_rejected` (how many of those the level rejects).
    """

    strictest: dict[str, float]
    strata: DataFrame

    @classmethod
    def calibrate(
        cls,
        metrics: DataFrame,
        labels: DataFrame,
        max_false_rejection: float,
        confidence: float,
    ) -> Cutoffs:
        """Calibrate cutoffs on all `compute_quality_metrics` rows with a match in `labels` (`doc_id`, `good`)."""
        if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
            raise ValueError(
                "the rate of false rejection and the confidence must lie between 0 and 1"
            )
        base_passed = metrics.where(~F.col("base_failed")).select(
            "doc_id", "stratum", *COUNTS
        )
        labelled = materialize(
            base_passed.join(labels, "doc_id").distinct(), "labelled-measures"
        )
        in_design_split = (
            F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(1000))
            < 1000 * DESIGN_SHARE
        )
        strictest = _propose_cutoffs(labelled.where(in_design_split))

        holdout = labelled.where(~in_design_split & F.col("good"))
        histogram = materialize(
            holdout.groupBy(
                "stratum", _max_level_passed(strictest).alias("rung")
            ).count(),
            "rungs",
        )
        alpha = (1 - confidence) / max(
            1, histogram.select("stratum").distinct().count()
        )
        calibrate_group = partial(_calibrate_stratum, max_false_rejection, alpha)
        schema = "stratum string, rung int, n_good bigint, n_rejected bigint"
        strata = histogram.groupBy("stratum").applyInArrow(
            lambda group: calibrate_group(group), schema
        )
        return cls(strictest, materialize(strata, "cutoffs"))

    def apply(self, metrics: DataFrame) -> DataFrame:
        """Add `rung` (the stratum's level), `failed_rules` and `kept` to the output of `compute_quality_metrics`."""
        with_levels = lookup_join(
            metrics.drop("rung"),
            self.strata.select("stratum", "rung"),
            ["stratum"],
            "left",
        )
        with_levels = with_levels.withColumn("rung", F.coalesce("rung", F.lit(0)))
        failures = (
            F.when(_max_level_passed({rule: cutoff}) < F.col("rung"), rule)
            for rule, cutoff in self.strictest.items()
        )
        evaluated = with_levels.withColumn(
            "failed_rules", F.array_compact(F.array(*failures).cast("array<string>"))
        )
        return evaluated.withColumn(
            "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
        )


def binomial_tail(failures: np.ndarray, trials: int, rate: float) -> np.ndarray:
    """Return the exact binomial CDF at each value in `failures`, given `trials` and the failure `rate`.

    The result is below a significance level if and only if that level's Clopper-Pearson upper bound is below `rate`.
    """
    k = np.arange(1, failures.max() + 1)
    log_ratios = np.log((trials - k + 1) / k * rate / (1 - rate))
    log_pmf = trials * np.log1p(-rate) + np.concatenate([[0], np.cumsum(log_ratios)])
    return np.exp(np.logaddexp.accumulate(log_pmf))[failures]


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    return structure_counts(texts, split_words(texts))


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = SHARES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _propose_cutoffs(design_split: DataFrame) -> dict[str, float]:
    """Return the median of the best-separating whole-percent cutoffs for each rule with a positive gain."""
    percent_bins = F.array(
        *(F.ceil(_rule_ratio(rule) * _PERCENT_SCALE) for rule in SHARES)
    )
    gain = F.sum(F.when(F.col("good"), -_FALSE_REJECTION_COST).otherwise(1))
    histogram = (
        design_split.select("good", F.posexplode(percent_bins).alias("rule", "percent"))
        .groupBy("rule", "percent")
        .agg(gain)
    )
    gains = np.zeros((len(SHARES), _PERCENT_SCALE + 1))
    for rule_index, percent, value in histogram.collect():
        gains[rule_index, percent] = value
    cutoff_gains = gains.sum(axis=1, keepdims=True) - gains.cumsum(axis=1)
    return {
        rule: float(
            np.quantile(
                np.flatnonzero(rule_gains == rule_gains.max()), 0.5, method="higher"
            )
        )
        / _PERCENT_SCALE
        for rule, rule_gains in zip(SHARES, cutoff_gains)
        if rule_gains.max() > 0
    }


def _max_level_passed(strictest: dict[str, float]) -> Column:
    """Return the highest level a row passes. Cutoffs fall linearly from 1 at level 0 to `strictest` at the maximum."""
    levels = (
        F.floor(
            F.round(MAX_STRICTNESS_LEVEL * (1 - _rule_ratio(rule)) / (1 - cutoff), 9)
        )
        for rule, cutoff in strictest.items()
    )
    return F.array_min(F.array(F.lit(MAX_STRICTNESS_LEVEL), *levels)).cast("int")


def _calibrate_stratum(
    max_false_rejection: float, error: float, histogram: pa.Table
) -> pa.Table:
    """Select a stratum's level by fixed-sequence testing, given good-document counts by highest level passed."""
    counts = np.bincount(
        histogram["rung"].to_numpy(),
        histogram["count"].to_numpy(),
        MAX_STRICTNESS_LEVEL + 1,
    ).astype(np.int64)
    rejected = np.cumsum(counts) - counts
    is_significant = (
        binomial_tail(rejected[1:], counts.sum(), max_false_rejection) <= error
    )
    level = np.logical_and.accumulate(is_significant).sum(dtype=np.int32)
    return pa.table(
        {
            "stratum": histogram["stratum"][:1],
            "rung": [level],
            "n_good": [counts.sum()],
            "n_rejected": [rejected[level]],
        }
    )
