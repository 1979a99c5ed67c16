"""Per-document token counts, computed without materializing the documents' token ids.

A BPE tokenizer first splits a text into pre-tokens, then splits each one independently into subword
pieces. The expensive second step therefore runs only once per distinct pre-token in the corpus, and
a document's token count is the sum of piece count times frequency over its pre-tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.scoring.vocabularies import VOCABULARY_BY_SUFFIX, Vocabulary
from tickwright.llm.text.terms import (
    Splitter,
    count_terms,
    restore_duplicate_rows,
    sum_over_terms,
)
from tickwright.storage import materialize


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 text length) and `n_tokens` for each row.

    `tokenizer_file` is a `tokenizers` `.json` file, a SentencePiece `.model` or a `.tiktoken` rank
    file, and is read on the driver. Counts match the corresponding library without added special
    tokens, truncation or padding. Tokenizers that don't support pre-tokenization are rejected.

    Null and empty texts have zero tokens, and long texts are not truncated. Each input row produces one
    output row, including duplicates and rows with null or non-unique ids. Other columns are ignored.
    """
    path = Path(tokenizer_file)
    if path.suffix not in VOCABULARY_BY_SUFFIX:
        raise ValueError(
            f"a tokenizer file must end in one of {', '.join(VOCABULARY_BY_SUFFIX)}"
        )
    content = path.read_bytes()
    vocabulary = VOCABULARY_BY_SUFFIX[path.suffix](content)
    splitter = Splitter(vocabulary.split_block, "binary")
    pre_tokens = _with_token_counts(
        count_terms(documents, splitter), vocabulary, content
    )
    pre_tokens = materialize(pre_tokens, "pre-tokens", free_shuffles=True)
    sums = sum_over_terms(documents, splitter, pre_tokens, ["pieces"])
    return restore_duplicate_rows(sums).select(
        "doc_id", "n_bytes", F.round("pieces").cast("bigint").alias("n_tokens")
    )


def _with_token_counts(
    pre_tokens: DataFrame, vocabulary: Vocabulary, content: bytes
) -> DataFrame:
    broadcast_content = pre_tokens.sparkSession.sparkContext.broadcast(content)

    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_counter = vocabulary.piece_counter(broadcast_content.value)
        for terms in batches:
            yield pa.array(
                [
                    piece_counter(term.decode(errors="replace"))
                    for term in terms.to_numpy(False)
                ],
                pa.int32(),
            )

    return pre_tokens.withColumn("pieces", F.arrow_udf(count_pieces, "int")("term"))
