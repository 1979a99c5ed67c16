"""Folder-backed tables with atomic overwrites and merges.

Spark's overwrite mode deletes before writing, so a failed job loses the table, and it can't
overwrite a table that it is reading. Here each write goes to a new folder under `data/`, followed
by a small numbered commit file listing the table's data folders. Readers see the previous snapshot
until that file exists. Superseded folders are left for the operator's retention policy to clean up.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwright.functions.payloads import LOSSLESS_JSON_OPTIONS
from tickwright.keyed_folders import read_partitioned_lines, write_partitioned_lines
from tickwright.operators.latest import keep_latest
from tickwright.session import scoped_settings
from tickwright.storage import Folder, get_listing_settings, generate_unique_name


class _Commit(NamedTuple):
    number: int
    schema: StructType | None
    folders: list[str]


class Table:
    """A single-writer table; a concurrent writer's commit fails instead of losing rows.

    `partition_by` names the partition column. Each value gets its own folder, so reads can prune
    partitions and merges rewrite only the affected ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._file_format = file_format
        self._options = LOSSLESS_JSON_OPTIONS if file_format == "json" else {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._folder.has(_get_commit_path(1))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Commit(1, schema, []))

    def read(self) -> DataFrame:
        """Read the current snapshot; later commits don't affect the returned DataFrame."""
        commit = self._existing_commit()
        return self._read(commit.schema, commit.folders)

    def schema(self) -> StructType:
        """Return the schema of the latest commit."""
        return self._existing_commit().schema

    def partition_values(self) -> set[str]:
        """Return the values of the non-empty partitions, as encoded in their folder names."""
        return {
            partition.partition("=")[2]
            for partition in _get_partitions(self._last_commit().folders)
        }

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        last_commit = self._last_commit()
        self._commit(_Commit(last_commit.number + 1, rows.schema, self._write(rows)))

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        last_commit = self._last_commit()
        self._commit(
            _Commit(
                last_commit.number + 1,
                rows.schema,
                last_commit.folders + self._write(rows),
            )
        )

    def replace_partitions(
        self, rows: DataFrame, even_if_empty: Iterable[date | int] = ()
    ) -> None:
        """Overwrite only the partitions present in `rows` or listed in `even_if_empty`."""
        last_commit = self._last_commit()
        new_folders = self._write(rows)
        explicit_partitions = {
            f"{self._partition_by}={value}" for value in even_if_empty
        }
        _, unchanged_folders = _split_folders_by_partition(
            last_commit.folders, _get_partitions(new_folders) | explicit_partitions
        )
        self._commit(
            _Commit(
                last_commit.number + 1, rows.schema, unchanged_folders + new_folders
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        may_clash: Column | None = None,
    ) -> DataFrame:
        """Idempotently upsert `rows`, which must have unique keys, using `merge`.

        For each key, keep the latest row by `order_by`, or the incoming row if no ordering is given.
        """

        def resolve_conflicts(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            if order_by:
                return keep_latest(existing_df.unionByName(incoming_df), keys, order_by)
            return incoming_df.unionByName(
                existing_df.join(incoming_df, list(keys), "left_anti")
            )

        return self.merge(rows, resolve_conflicts, may_clash)

    def merge(
        self,
        rows: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
        may_clash: Column | None = None,
    ) -> DataFrame:
        """Merge `rows` into the table, rewriting overlapping partitions as `resolve(existing_df, incoming_df)`.

        `may_clash` is a predicate matching every existing row that could conflict with an incoming one.
        If it matches nothing in the overlapping partitions, the rows are appended without a rewrite.

        `rows` is evaluated only once, which matters for a micro-batch of a stateful stream.
        Returns the updated contents of the affected partitions.
        """
        last_commit = self._last_commit()
        incoming_folders = self._write(rows)
        existing_overlap, unchanged_folders = _split_folders_by_partition(
            last_commit.folders, _get_partitions(incoming_folders)
        )
        incoming_overlap, output_folders = _split_folders_by_partition(
            incoming_folders, _get_partitions(existing_overlap)
        )
        if (
            existing_overlap
            and may_clash is not None
            and not self._read(last_commit.schema, existing_overlap)
            .where(may_clash)
            .count()
        ):
            output_folders += existing_overlap + incoming_overlap
        elif existing_overlap:
            output_folders += self._write(
                resolve(
                    self._read(last_commit.schema, existing_overlap),
                    self._read(rows.schema, incoming_overlap),
                )
            )
        self._commit(
            _Commit(
                last_commit.number + 1, rows.schema, unchanged_folders + output_folders
            )
        )
        return self._read(rows.schema, output_folders)

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders. Delete them only when no write or read of an old snapshot is running."""
        data_folders = self._folder.names("data")
        if self._partition_by:
            data_folders = [
                f"{folder}/{partition}"
                for folder in data_folders
                for partition in self._folder.names(f"data/{folder}")
            ]
        active_folders = set(self._last_commit().folders)
        return [
            self._folder / f"data/{name}"
            for name in data_folders
            if name not in active_folders
        ]

    def _write(self, rows: DataFrame) -> list[str]:
        name = _new_write_folder_name()
        if self._partition_by:
            # Rebalance so that small partitions produce one file and large ones are split across tasks.
            writer = rows.hint("rebalance", self._partition_by).write.partitionBy(
                self._partition_by
            )
        else:
            writer = rows.write
        writer.save(self._folder / f"data/{name}", self._file_format, **self._options)
        if self._partition_by:
            return [
                f"{name}/{partition}"
                for partition in self._folder.names(f"data/{name}")
            ]
        return [name]

    def _read(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.read.schema(schema).parquet()
        reader = self._spark.read.schema(schema).options(
            basePath=self._folder / "data", **self._options
        )
        with scoped_settings(self._spark, get_listing_settings(self._spark)):
            df = reader.load(
                [self._folder / f"data/{name}" for name in folders], self._file_format
            )
        return df.select(*(f"`{name}`" for name in schema.names))

    def _existing_commit(self) -> _Commit:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return self._last_commit()

    def _last_commit(self) -> _Commit:
        def is_commit_missing(number: int) -> bool:
            return not self._folder.has(_get_commit_path(number))

        # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_commit_missing(upper_bound):
            upper_bound *= 2
        number = bisect_left(range(1, upper_bound), True, key=is_commit_missing)
        if number == 0:
            return _Commit(0, None, [])
        manifest = json.loads(self._folder.read_text(_get_commit_path(number)))
        return _Commit(
            number, StructType.fromJson(manifest["schema"]), manifest["folders"]
        )

    def _commit(self, commit: _Commit) -> None:
        manifest = {"schema": commit.schema.jsonValue(), "folders": commit.folders}
        self._folder.write_text(_get_commit_path(commit.number), json.dumps(manifest))


class PrepartitionedTable(Table):
    """A partitioned table that writes incoming rows without a shuffle.

    Each task writes one file per table partition in its data, so the caller must size the tasks and
    rebalance data that spans many partitions. Partitions rewritten by a merge are still rebalanced.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str):
        super().__init__(spark, path, partition_by)

    def merge(
        self,
        rows: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
        may_clash: Column | None = None,
    ) -> DataFrame:
        def resolve_and_rebalance(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return resolve(existing_df, incoming_df).hint(
                "rebalance", self._partition_by
            )

        return super().merge(rows, resolve_and_rebalance, may_clash)

    def _write(self, rows: DataFrame) -> list[str]:
        name = _new_write_folder_name()
        rows.write.parquet(
            self._folder / f"data/{name}", partitionBy=self._partition_by
        )
        return [
            f"{name}/{partition}" for partition in self._folder.names(f"data/{name}")
        ]


class KeyedJsonTable(Table):
    """A JSON table partitioned by a high-cardinality `key`, which is excluded from the stored columns.

    Commits list only top-level write folders, so commit files and query plans don't grow with the key count.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, file_format="json")
        self._key = key

    def _write(self, rows: DataFrame) -> list[str]:
        name = _new_write_folder_name()
        write_partitioned_lines(rows, self._folder / f"data/{name}", self._key, "json")
        return [name]

    def _read(self, schema: StructType, folders: list[str]) -> DataFrame:
        record_schema = StructType(
            [field for field in schema if field.name != self._key]
        )
        if not folders:
            return super()._read(record_schema, folders)
        lines = reduce(
            DataFrame.union,
            (
                read_partitioned_lines(self._spark, self._folder / f"data/{name}")
                for name in folders
            ),
        )
        return lines.select(
            F.inline(F.array(F.from_json("value", record_schema, self._options)))
        )

    def _last_commit(self) -> _Commit:
        # A partitioned `Table` may have committed the same layout with one entry per partition folder.
        commit = super()._last_commit()
        return commit._replace(
            folders=sorted({folder.partition("/")[0] for folder in commit.folders})
        )


def _new_write_folder_name() -> str:
    return f"write={generate_unique_name('w')}"


def _get_commit_path(number: int) -> str:
    return f"commits/{number:010d}.json"


def _get_partitions(folders: Iterable[str]) -> set[str]:
    return {folder.partition("/")[2] for folder in folders}


def _split_folders_by_partition(
    folders: list[str], partitions: set[str]
) -> tuple[list[str], list[str]]:
    """Split `folders` into those that belong to `partitions` and those that don't."""
    matched, unmatched = [], []
    for folder in folders:
        (matched if folder.partition("/")[2] in partitions else unmatched).append(
            folder
        )
    return matched, unmatched
