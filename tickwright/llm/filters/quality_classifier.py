"""Quality classifier using a factorisation machine over hashed words, text structure and metadata.

Each feature has a low-rank latent vector, and pairwise interactions are the dot products of those
vectors. This lets the model learn, for example, that uppercase is harmless in short texts but signals
low quality in long ones. It trains on a bounded sample, has a fixed size, and scores without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from xxhash import xxh32_intdigest

from tickwright.llm.filters.factorisation import FactorisationMachine, SparseRows
from tickwright.llm.labels import clean_binary_labels
from tickwright.llm.text.blocks import apply_block_udf, text_digest, utf8, with_fields
from tickwright.llm.text.structure import SHARES, structure_counts
from tickwright.llm.text.words import Words, split_words
from tickwright.storage import materialize

WORD_FEATURES = 1 << 17
METADATA_FEATURES = 1 << 12

_NUM_BINS = 8
_NUM_STATISTICS = len(SHARES) + 4
_STRUCTURE_OFFSET = WORD_FEATURES
_METADATA_OFFSET = _STRUCTURE_OFFSET + _NUM_STATISTICS * (1 + _NUM_BINS)
NUM_FEATURES = _METADATA_OFFSET + METADATA_FEATURES

# Prior probability that a document is good; the fallback when there are no training labels.
GOOD_CLASS_PRIOR = 0.8

_MINIBATCH_SIZE = 32
_EPOCHS = 2
_MIN_STEPS = 200


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the `metadata` columns it uses in addition to `text`."""

    model: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        metadata: Sequence[str] = (),
        rank: int = 8,
        max_rows: int = 10_000,
        max_entries: int = 8_000_000,
    ) -> QualityClassifier:
        """Train a binary classifier on documents labelled 0 or 1.

        Labelled documents are sampled by a hash of their id. The sample is limited to `max_rows`
        untruncated documents and a total of `max_entries` feature entries (8 bytes each).
        Numeric metadata is binned by order of magnitude; other values, including nulls, are categorical.

        Duplicate rows count once. Null ids and null or conflicting labels are ignored. With no
        valid labels, the model scores every text at approximately `GOOD_CLASS_PRIOR`.
        """
        sample_key = F.xxhash64(F.col("doc_id").cast("bigint"))
        valid_labels = clean_binary_labels(labels, label_col).join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = materialize(
            valid_labels.orderBy(sample_key, "doc_id").limit(max_rows),
            "training-labels",
        )
        inputs = documents.select(
            "doc_id", "text", _metadata_features(documents, metadata).alias("metadata")
        )
        vector = apply_block_udf(
            _feature_lists,
            "features array<int>, values array<float>",
            utf8(),
            F.col("metadata"),
        )
        examples = inputs.join(F.broadcast(sampled_labels), "doc_id").select(
            sample_key.alias("draw"),
            text_digest().alias("digest"),
            "good",
            vector.alias("vector"),
        )
        examples = examples.groupBy("draw", "good").agg(
            F.min_by("vector", "digest").alias("vector")
        )
        rows, targets = _collect_training_sample(
            materialize(examples.select("draw", "good", "vector.*"), "examples"),
            max_entries,
        )

        model = FactorisationMachine.untrained(
            NUM_FEATURES, rank, (targets.sum() + GOOD_CLASS_PRIOR) / (len(targets) + 1)
        )
        model.fit(rows, targets, _batches(len(targets)))
        return cls(model, tuple(metadata))

    def score(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

        Existing columns with these names are overwritten. Scores depend only on text and metadata, so null
        ids and duplicate rows have no effect. Null text is scored as empty, and long text is not truncated.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            tuple(self.model)
        )

        def score_batch(texts: pa.Array, metadata: pa.Array) -> dict[str, np.ndarray]:
            return {
                "score": FactorisationMachine(*broadcast_model.value).probabilities(
                    features(texts, metadata)
                )
            }

        inputs = utf8(), _metadata_features(documents, self.metadata)
        scored = with_fields(
            documents, apply_block_udf(score_batch, "score double", *inputs)
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse feature vectors from a batch of texts and each text's metadata feature ids."""
    words = split_words(texts)
    word_rows, word_features, word_values = _word_features(words)
    statistics = _structure_features(
        structure_counts(texts, words), np.bincount(word_rows, minlength=len(texts))
    )
    # Encode each statistic both as a continuous feature and as a bin indicator.
    stat_ids = np.broadcast_to(
        _STRUCTURE_OFFSET + np.arange(_NUM_STATISTICS) * (1 + _NUM_BINS),
        statistics.shape,
    )
    bin_ids = (
        stat_ids
        + 1
        + np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    )
    rows = np.arange(len(texts))
    feature_groups = [
        (word_rows, word_features, word_values),
        (rows.repeat(_NUM_STATISTICS), stat_ids.ravel(), statistics.ravel()),
        (rows.repeat(_NUM_STATISTICS), bin_ids.ravel(), np.full(bin_ids.size, 0.3)),
        (
            rows.repeat(metadata.value_lengths()),
            metadata.flatten().to_numpy(),
            np.full(len(metadata.flatten()), 0.3),
        ),
    ]
    row_indices, feature_ids, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        np.bincount(row_indices),
        feature_ids[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute square roots of hashed term frequencies, giving unit L2 norm regardless of text length."""
    hashes = np.fromiter(
        map(xxh32_intdigest, map(bytes.lower, words.vocabulary.to_numpy(False))),
        np.int64,
    )
    keys, counts = np.unique(
        words.owners * WORD_FEATURES + (hashes % WORD_FEATURES)[words.ids],
        return_counts=True,
    )
    row_indices, feature_ids = np.divmod(keys, WORD_FEATURES)
    return row_indices, feature_ids, np.sqrt(counts / words.counts[row_indices])


def _structure_features(
    counts: dict[str, np.ndarray], distinct_words: np.ndarray
) -> np.ndarray:
    """Return one row of statistics in [0, 1] per text; square roots and logarithms spread out small values."""
    n_words = np.maximum(counts["n_words"], 1)
    columns = [
        *(
            np.sqrt(counts[numerator] / np.maximum(counts[denominator], 1))
            for numerator, denominator in SHARES.values()
        ),
        distinct_words / n_words,
        np.log2(n_words) / 16,
        np.log2(n_words / np.maximum(counts["n_lines"], 1)) / 12,
        counts["word_chars"] / n_words / 16,
    ]
    return np.stack(columns, axis=1).clip(0, 1)


def _feature_lists(texts: pa.Array, metadata: pa.Array) -> dict[str, pa.Array]:
    rows = features(texts, metadata)
    offsets = np.append(rows.starts, len(rows.features))
    return {
        name: pa.ListArray.from_arrays(offsets, getattr(rows, name))
        for name in ("features", "values")
    }


def _metadata_features(documents: DataFrame, columns: Sequence[str]) -> Column:
    def hash_feature(name: str) -> Column:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        number = F.col(name).cast("double")
        value = (
            F.signum(number) * F.rint(F.log1p(F.abs(number)))
            if is_numeric
            else F.col(name)
        )
        return _METADATA_OFFSET + F.pmod(
            F.hash(F.lit(name), value.cast("string")), F.lit(METADATA_FEATURES)
        )

    return F.array_distinct(F.array(*map(hash_feature, columns)).cast("array<int>"))


def _collect_training_sample(
    examples: DataFrame, max_entries: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect examples in ascending `draw` order, up to a total of `max_entries` feature entries."""
    sizes = (
        examples.select("draw", F.size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    overflow_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) > max_entries
    ]
    sample = (
        examples.where(F.col("draw") < int(overflow_keys[0]))
        if len(overflow_keys)
        else examples
    )
    table = sample.toArrow().sort_by("draw")
    ids, values = (table[name].combine_chunks() for name in ("features", "values"))
    rows = SparseRows(
        ids.value_lengths().to_numpy(),
        ids.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return rows, table["good"].to_numpy().astype(np.float64)


def _batches(num_examples: int) -> list[np.ndarray]:
    """Return shuffled minibatch indices for all epochs. Small datasets get extra epochs to reach `_MIN_STEPS`."""
    if not num_examples:
        return []
    steps_per_epoch = math.ceil(num_examples / _MINIBATCH_SIZE)
    rng = np.random.default_rng(0)
    epochs = max(_EPOCHS, math.ceil(_MIN_STEPS / steps_per_epoch))
    return [
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(num_examples), steps_per_epoch)
    ]
