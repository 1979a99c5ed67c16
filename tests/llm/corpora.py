"""Helpers for building small test corpora. All text is synthetic, including the low-quality samples."""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ta vo ré zu bi da fe gö hu ja".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    ).capitalize()


def generate_low_quality_text(seed: int) -> str:
    """Generate text with excessive hash symbols (odd seeds) or all caps and exclamation marks (even seeds)."""
    words = prose(seed).split()
    return " ".join(f"{word}###" if seed % 2 else f"{word.upper()}!!" for word in words)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, returning an empty string for None."""
    return (text or "").translate(_LOWER)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, long or non-ASCII text; null, negative, large or reused IDs; and a duplicate."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "Éa É b  c 語語。 😀 nul\x00byte \x1f x"),
        (6, prose(6, 30_000)),
        (7, prose(7)),
        (7, prose(7)),
        (8, prose(8)),
        (8, prose(9)),
        (None, prose(7)),
        (None, None),
        (-5, prose(8)),
        (2**62, "a" * 3000),
    ]


def documents(spark: SparkSession, rows: list[tuple], clashing: str = "") -> DataFrame:
    """Build a corpus DataFrame from (doc_id, text) rows; `clashing` lists dummy columns added to test name collisions."""
    doc_ids, texts = zip(*rows) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )
    )
    metadata_columns = {
        "lang": F.when(F.col("doc_id") != 4, "en"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return df.withColumns(
        {
            **metadata_columns,
            **{name: F.create_map(F.lit("x"), F.lit(1)) for name in clashing.split()},
        }
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching `tests.compare.collect_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
