"""Text scoring with a pretrained byte-level prediction by partial matching (PPM) model.

Each byte is predicted from the longest context it followed in the training data. A context seen n
times, followed by d distinct bytes, assigns probability c / (n + d) to a byte seen c times and escapes
to the next shorter context with probability d / (n + d). This is method C of Moffat, "Implementing
the PPM Data Compression Scheme" (1990). After an escape, the bytes that the longer context could
have predicted are excluded from n. Below the empty context all remaining bytes are equally likely.

The trie is a table that grows with the corpus. Any byte that follows a context also follows its
suffixes, so the exclusion adjustment depends only on the escaped context and is stored on that node.
A byte's cost therefore depends only on the byte and its context, and a text's cost is the sum over its bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.scoring.unigram import unigram_scores
from tickwright.llm.text.blocks import flatten_bytes
from tickwright.llm.text.terms import (
    DOCUMENT_KEY,
    Splitter,
    Terms,
    count_terms,
    finalize_term_sums,
    restore_duplicate_rows,
    sum_frequent_terms,
)
from tickwright.operators.joins import lookup_join
from tickwright.storage import materialize

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text marker.
BOUNDARY = b"\xff"
ALPHABET = 256

# A node is packed into a 64-bit integer as a leading 1 followed by its bytes, so seven bytes fit and the root is 1.
MAX_ORDER = 6


def score_documents(
    documents: DataFrame, training: DataFrame, order: int = 4
) -> DataFrame:
    """Score each document with a PPM model and a unigram model, both trained on all `training` texts.

    The result has `doc_id`, the `unigram_scores` metrics, and the PPM model's `score` (log10
    probability), `code_bits` and `bits_per_byte`. All three PPM metrics include the end marker.

    Null texts are treated as empty, and long texts are not truncated. With no training data every byte
    costs 8 bits. Each input row produces one output row, including duplicates and rows with null or
    non-unique ids. Training rows are not deduplicated. Other columns are ignored.
    """
    baseline_scores = materialize(unigram_scores(documents, training), "unigram-scores")
    ppm_scores = PpmModel.train(training, order).score(documents)
    # Join on a struct so that null key fields match, which plain columns would not.
    join_key = F.struct(*DOCUMENT_KEY).alias("key")
    joined = baseline_scores.select(join_key, "*").join(
        ppm_scores.select(join_key, "n_bytes", "score"), "key"
    )
    bits = -F.col("score") * math.log2(10)
    scored = joined.withColumns(
        {"code_bits": bits, "bits_per_byte": bits / (F.col("n_bytes") + 1)}
    )
    return restore_duplicate_rows(scored).drop("key", "n_bytes")


@dataclass(frozen=True)
class PpmModel:
    """A trie of ASCII-lowercased byte strings, for contexts of up to `order` bytes.

    `trie` has one row per `node`, with its `depth` in bytes, its `occurrences`, the `log_prob` of
    its last byte given the preceding ones, and its `log_escape` backoff weight as a context. It is
    a plain table, so a model can be saved and reused on another corpus.
    """

    trie: DataFrame
    order: int

    @classmethod
    def train(cls, training: DataFrame, order: int = 4) -> PpmModel:
        """Train a model from the byte n-gram counts of the `training` texts."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
        leaves = count_terms(training, _splitter(order))
        suffixes = [
            F.struct(
                _suffix_node(F.col("term"), depth).alias("node"),
                F.lit(depth).alias("depth"),
            )
            for depth in range(1, order + 2)
        ]
        grouped = leaves.select(F.inline(F.array(*suffixes)), "occurrences").groupBy(
            "node", "depth"
        )
        nodes = materialize(
            grouped.agg(F.sum("occurrences").alias("occurrences")), "byte-counts"
        )
        return cls(materialize(_with_probabilities(nodes), "context-trie"), order)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `copies`, `n_bytes` and `score` (log10 probability) per distinct `doc_id` and text `digest`."""
        leaves = self.trie.where(F.col("depth") == self.order + 1).withColumnRenamed(
            "node", "term"
        )
        partial_sums = materialize(
            sum_frequent_terms(documents, _splitter(self.order), leaves, ["log_prob"]),
            "rare-contexts",
        )
        unseen_terms = (
            partial_sums.select("term")
            .dropna()
            .distinct()
            .join(leaves, "term", "left_anti")
        )
        log_probs = leaves.select("term", "log_prob").union(
            self._escape(materialize(unseen_terms, "unseen-contexts"))
        )
        sums = finalize_term_sums(partial_sums, log_probs, ["log_prob"])
        return sums.select(
            *DOCUMENT_KEY, "copies", "n_bytes", F.col("log_prob").alias("score")
        )

    def _escape(self, unseen_terms: DataFrame) -> DataFrame:
        """Compute `log_prob` for each `term` not seen in training by backing off to shorter contexts."""
        lookup_nodes = []
        agg_exprs = []
        log_prob = F.lit(-math.log10(ALPHABET))
        for length in range(self.order + 1):
            suffix = _suffix_node(F.col("term"), length + 1)
            for metric, node in (
                ("log_prob", suffix),
                ("log_escape", _context_node(suffix)),
            ):
                agg_exprs.append(
                    F.max(
                        F.when(F.col("step") == len(lookup_nodes), F.col(metric))
                    ).alias(f"{metric}_{length}")
                )
                lookup_nodes.append(node)
            log_prob = F.coalesce(
                f"log_prob_{length}",
                F.coalesce(f"log_escape_{length}", F.lit(0.0)) + log_prob,
            )
        lookup_keys = unseen_terms.select(
            "term", F.posexplode(F.array(*lookup_nodes)).alias("step", "node")
        )
        joined = lookup_join(
            lookup_keys,
            self.trie.select("node", "log_prob", "log_escape"),
            ["node"],
            "left",
        )
        return (
            joined.groupBy("term")
            .agg(*agg_exprs)
            .select("term", log_prob.alias("log_prob"))
        )


def _with_probabilities(nodes: DataFrame) -> DataFrame:
    """Add `log_prob` and `log_escape`. Join skew is bounded: each key has at most 256 rows, one per byte value."""
    backoff_counts = nodes.select(
        F.col("node").alias("shorter"), F.col("occurrences").alias("in_shorter")
    )
    children = nodes.withColumns(
        {"context": _context_node(F.col("node")), "shorter": _backoff_node("node")}
    )
    contexts = (
        children.join(backoff_counts, "shorter", "left")
        .groupBy("context", (F.col("depth") - 1).alias("depth"))
        .agg(
            F.count("*").alias("kinds"),
            (F.sum("occurrences") + F.count("*")).alias("mass"),
            F.sum("in_shorter").alias("excluded"),
        )
    )
    contexts = materialize(contexts, "contexts")

    backoff_masses = contexts.select(
        F.col("context").alias("shorter"), F.col("mass").alias("shorter_mass")
    )
    remaining_prob = F.when(
        F.col("depth") > 0,
        (F.col("shorter_mass") - F.col("excluded")) / F.col("shorter_mass"),
    )
    remaining_prob = remaining_prob.otherwise(
        F.greatest(ALPHABET - F.col("kinds"), F.lit(1)) / ALPHABET
    )
    log_escape = F.log10(F.col("kinds") / F.col("mass") / remaining_prob)
    escapes = (
        contexts.withColumn("shorter", _backoff_node("context"))
        .join(backoff_masses, "shorter", "left")
        .select(F.col("context").alias("node"), "depth", log_escape.alias("log_escape"))
    )
    predictions = children.join(contexts.select("context", "mass"), "context").select(
        "node",
        "depth",
        "occurrences",
        F.log10(F.col("occurrences") / F.col("mass")).alias("log_prob"),
    )
    return predictions.join(escapes, ["node", "depth"], "full")


def _suffix_node(node: Column, n_bytes: int | Column) -> Column:
    sentinel_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.lit(n_bytes * 8)
    )
    return node.bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)


def _context_node(node: Column) -> Column:
    """Return the node without its last byte."""
    return F.shiftright(node, 8)


def _backoff_node(node_col: str) -> Column:
    """Return the node without its first byte, or null for the root."""
    return F.when(F.col("depth") > 0, _suffix_node(F.col(node_col), F.col("depth") - 1))


def _splitter(order: int) -> Splitter:
    return Splitter(partial(_byte_ngrams, order), "bigint")


def _byte_ngrams(order: int, texts: pa.Array) -> Terms:
    """Extract a packed n-gram of `order` + 1 bytes for every byte of each text, including its end marker."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            BOUNDARY * order, texts.cast(pa.binary()), BOUNDARY, b""
        )
    )
    windows = np.ndarray(len(data), ">u8", data.tobytes().lower() + bytes(7), strides=1)
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, order + 1)] = False
    nodes = windows[within_text] >> (8 * (7 - order))
    nodes |= 1 << (8 * (order + 1))
    encoded = pa.array(nodes.view(np.int64)).dictionary_encode()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets) - order)
    return Terms(encoded.dictionary, encoded.indices.to_numpy(), text_indices)
