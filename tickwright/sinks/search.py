"""Search index interface and a folder-backed implementation."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickwright.functions.payloads import LOSSLESS_JSON_OPTIONS
from tickwright.operators.latest import keep_latest
from tickwright.sinks.mapping import (
    FieldMapping,
    build_document_struct,
    mapping_to_schema,
)
from tickwright.sinks.table import Table


class IndexWriteError(RuntimeError):
    """Raised when an index rejects a mapping or document, or a write fails."""


class SearchIndex(ABC):
    """An index of JSON documents with IDs derived from key columns, making retried writes idempotent.

    Documents contain only the mapped columns, which need not include the ID and version columns.
    A single bigint key is used as the ID. Other keys are hashed, as they may be null, empty or too long.
    """

    name: str

    def create(self, mapping: FieldMapping) -> None:
        """Create the index with the given mapping if it does not exist."""
        with self._reporting_failure():
            mapping_to_schema(mapping)
            self._create(mapping)

    def replace(
        self, rows: DataFrame, mapping: FieldMapping, id_columns: Sequence[str]
    ) -> None:
        """Atomically overwrite the index with `rows`, which must have unique IDs."""
        with self._reporting_failure():
            self._replace(_build_documents(rows, mapping, id_columns, None), mapping)

    def upsert(
        self, rows: DataFrame, id_columns: Sequence[str], version: str | None = None
    ) -> None:
        """Upsert `rows`, which must have unique IDs. Existing documents with a higher `version` are kept."""
        with self._reporting_failure():
            self._upsert(_build_documents(rows, self.mapping(), id_columns, version))

    def read(self) -> DataFrame:
        """Return all documents, with `doc_id` and one column per mapped field."""
        fields = F.from_json("source", mapping_to_schema(self.mapping())).alias(
            "fields"
        )
        return self._sources().select("doc_id", fields).select("doc_id", "fields.*")

    @abstractmethod
    def mapping(self) -> FieldMapping:
        """Return the mapping of the existing index."""

    @abstractmethod
    def _create(self, mapping: FieldMapping) -> None: ...

    @abstractmethod
    def _replace(self, documents: DataFrame, mapping: FieldMapping) -> None: ...

    @abstractmethod
    def _upsert(self, documents: DataFrame) -> None: ...

    @abstractmethod
    def _sources(self) -> DataFrame: ...

    @contextmanager
    def _reporting_failure(self) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            raise IndexWriteError(
                f"could not write index {self.name}: {error}"
            ) from error


class FolderIndex(SearchIndex):
    """A search index backed by a document table in a shared folder.

    Upserts are append-only (merge-on-read). Documents are deduplicated to their latest version
    at read time, or permanently by `compact`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.name = path
        self._table = Table(spark, path)

    def mapping(self) -> FieldMapping:
        return json.loads(self._notes()["mapping"])

    def compact(self) -> None:
        """Rewrite the index, dropping superseded document versions."""
        self._replace(self._sources(), self.mapping())

    def _create(self, mapping: FieldMapping) -> None:
        source_field = StructField("source", StringType(), metadata=_notes(mapping, 0))
        ordering_fields = [
            StructField(name, LongType()) for name in ("version", "upsert_no")
        ]
        self._table.create(
            StructType(
                [StructField("doc_id", StringType()), source_field, *ordering_fields]
            )
        )

    def _replace(self, documents: DataFrame, mapping: FieldMapping) -> None:
        self._create(mapping)
        self._table.replace(_with_index_metadata(documents, mapping, 0))

    def _upsert(self, documents: DataFrame) -> None:
        self._table.append(
            _with_index_metadata(
                documents, self.mapping(), self._notes()["upserts"] + 1
            )
        )

    def _sources(self) -> DataFrame:
        documents = self._table.read()
        may_have_duplicates = documents.schema["source"].metadata["upserts"] > 0
        return (
            keep_latest(documents, ["doc_id"], ["version", "upsert_no"])
            if may_have_duplicates
            else documents
        )

    def _notes(self) -> dict:
        return self._table.schema()["source"].metadata


def _notes(mapping: FieldMapping, upsert_count: int) -> dict:
    """Build the index metadata, which is stored in the table schema so it is committed with the documents."""
    return {"mapping": json.dumps(mapping), "upserts": upsert_count}


def _with_index_metadata(
    documents: DataFrame, mapping: FieldMapping, upsert_no: int
) -> DataFrame:
    numbered_df = documents.withColumn("upsert_no", F.lit(upsert_no).cast("bigint"))
    return numbered_df.withMetadata("source", _notes(mapping, upsert_no))


def _build_documents(
    rows: DataFrame,
    mapping: FieldMapping,
    id_columns: Sequence[str],
    version: str | None,
) -> DataFrame:
    doc_id = F.sha2(F.to_json(F.struct(*id_columns), LOSSLESS_JSON_OPTIONS), 256)
    if [rows.schema[name].dataType for name in id_columns] == [LongType()]:
        doc_id = F.coalesce(F.col(id_columns[0]).cast("string"), doc_id)
    return rows.select(
        doc_id.alias("doc_id"),
        F.to_json(
            build_document_struct(rows.schema, mapping), LOSSLESS_JSON_OPTIONS
        ).alias("source"),
        (F.col(version) if version else F.lit(None)).cast("bigint").alias("version"),
    )
