"""Named Parquet tables under one root folder, with atomic commits.

Parquet tables do not support MERGE, and an overwrite is neither atomic nor possible while the table is being read.
Data files are therefore immutable. Each table is hash-bucketed by its key. A write puts the modified buckets
in a new folder (copy-on-write) and takes effect when a small commit file references that folder::

    _commits/000000000042.json          table name -> its schema and the folder of each bucket
    raw.users/<version>/_bucket=3/      one bucket's data files, discovered by Spark

Consecutive batches can be staged alongside the table and later applied in a single upsert.

If a job fails, the previous commit remains current. Files are never deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from copy import copy
from functools import lru_cache, partial
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from rollbook.functions.sql import exprs, identifier, string_literal
from rollbook.operators import merge as merging
from rollbook.operators.joins import lookup
from rollbook.runtime import (
    estimated_bytes,
    fits_broadcast,
    run_in_parallel,
    create_local_dataframe,
    collect_metrics,
    parquet_codec,
    union_all,
)
from rollbook.schemas import Table
from rollbook.sources.commits import Commits, ConcurrentChangeError, Draft
from rollbook.sources.files import FileSystem

# Session config for the bucket count. A table picks up the current value on each full rewrite.
BUCKETS_SETTING = "spark.rollbook.buckets"
DEFAULT_BUCKETS = 4

# Each append writes its own unbucketed folder. At this limit, the folders are compacted into the buckets.
MAX_LOOSE_FOLDERS = 16

# Every commit lists the queued batches, so they are compacted into their table at this limit.
MAX_QUEUED_BATCHES = 256

# Without a shuffle, each task that reads an unbucketed folder writes a file to every bucket. This is allowed
# for up to this many (folder, bucket) pairs. The rows of a new table count as one folder.
_MAX_FAN_OUT = 16

_CONFLICT_RETRIES = 20
_CACHED_SCANS = 64

_BATCH_FIELD = StructField("_batch", IntegerType())

Result = TypeVar("Result")


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class _TableVersion(NamedTuple):
    """A table snapshot. Rows are stored in `buckets` by hash of `key` (None if empty) and unbucketed `loose` folders.

    The `queued` folders hold later batches, which are merged using the key and preserved columns in `merged_by`.
    """

    schema: StructType
    key: Sequence[str] = ()
    buckets: Sequence[str | None] = ()
    loose: Sequence[str] = ()
    queued: Sequence[str] = ()
    merged_by: Sequence[Sequence[str]] = ()


class Warehouse:
    """Manages the tables under `root`, which may be any location that Spark can read and write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._commits: Commits | Draft = Commits(self._files, f"{self.root}/_commits")
        self._turn = threading.RLock()
        self._folder_scan = lru_cache(_CACHED_SCANS)(self._open)

    def tables(self) -> list[str]:
        return sorted(
            entry.removeprefix("table:")
            for entry in self._commits.state()
            if entry.startswith("table:")
        )

    def exists(self, table: Table | str) -> bool:
        return self._commits.get(_table_entry_key(table)) is not None

    def resolve(self, candidates: Sequence[str], required: bool = True) -> str | None:
        """Return the first table name that exists. If none does, raise if `required`, otherwise return None."""
        table_name = next(filter(self.exists, candidates), None)
        if table_name is None and required:
            raise MissingTableError(
                f"none of these tables exists: {', '.join(candidates)}"
            )
        return table_name

    def schema(self, table: Table | str) -> StructType:
        """Return the stored schema. Unlike the schema from `read`, it preserves nullability."""
        return self._version(table).schema

    def read(self, table: Table | str) -> DataFrame:
        """Return a snapshot of the table; later writes do not affect the returned DataFrame.

        A declared `Table` that was never written reads as empty. A table passed by name must exist.
        """
        version = self._version(table)
        base = self._scan(version.schema, version.buckets, version.loose)
        return self._with_queued(version, base) if version.queued else base

    def superseded_folders(self, name: str) -> Iterator[str]:
        """Return the folders from earlier writes that the table's current version does not reference.

        They can be expired once they are older than any job that may still be reading or writing them.
        """
        version = (
            self._version(name) if self.exists(name) else _TableVersion(StructType())
        )
        folders = (*version.buckets, *version.loose, *version.queued)
        in_use = {
            segment for folder in folders if folder for segment in folder.split("/")
        }
        return (
            entry.path
            for entry in self._files.entries(f"{self.root}/{name}")
            if entry.name not in in_use
        )

    def progress(self, name: str) -> int:
        """Return a progress counter, initially 0, that a transaction can advance atomically with its table writes."""
        return self._commits.get(f"progress:{name}") or 0

    def advance(self, name: str, value: int) -> None:
        self._commits.apply({f"progress:{name}": value})

    def draft(self) -> Warehouse:
        """Return a view of the warehouse whose writes stay uncommitted until it is passed to `publish`."""
        txn = copy(self)
        txn._commits = Draft(self._commits)
        return txn

    def publish(self, draft: Warehouse) -> None:
        draft._commits.publish(self._commits)

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a view of the warehouse whose writes are committed atomically when the block succeeds."""
        txn = self.draft()
        yield txn
        self.publish(txn)

    def with_retries(self, operation: Callable[[Warehouse], Result]) -> Result:
        """Run a cheap operation on a high-contention table in a transaction, retrying on commit conflicts."""

        def attempt() -> Result:
            with self._turn, self.transaction() as txn:
                return operation(txn)

        for _ in range(_CONFLICT_RETRIES):
            with suppress(ConcurrentChangeError):
                return attempt()
        return attempt()

    def adopt(self, table: Table, path: str) -> None:
        """Register a Parquet file or folder, partitioned or not, as a table without copying or modifying it."""
        self._point(table.name, _TableVersion(table.schema, loose=[path]))

    def drop(self, table: Table | str) -> None:
        self._commits.apply({_table_entry_key(table): None})

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace the table's schema and rows."""
        self._add_folder(table.name, _TableVersion(table.schema), df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Newly declared columns are added and are null in older rows."""
        with self.transaction() as txn:
            version = txn._version(table)
            if len(version.loose) < MAX_LOOSE_FOLDERS and not version.queued:
                txn._add_folder(table.name, version, df)
            else:
                txn.rewrite(
                    table,
                    df,
                    lambda target: target.union(
                        _conform_to_schema(df, table.name, version.schema)
                    ),
                )

    def insert_missing(self, table: Table, df: DataFrame, among: str = "true") -> None:
        """Insert rows whose key is not already in the table, leaving existing rows unchanged.

        `among` is an optional predicate on the key that limits the table scan. Every row of `df` must satisfy it.
        """
        with self.transaction() as txn:
            target = txn.read(table).filter(among) if txn.exists(table) else None
            txn.append(
                table,
                df if target is None else merging.anti_join(df, target, table.key),
            )

    def merge(
        self,
        table: Table,
        source: DataFrame,
        preserve: Sequence[str] = (),
        same_keys: DataFrame | None = None,
        count: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Upsert by key using `operators.merge.upsert`. A source with duplicate keys is rejected.

        The source keys are evaluated several times. If the source is expensive to compute, pass a
        cheaper DataFrame with the same keys as `same_keys`, such as the batch before its lookup joins.

        Returns the number of upserted rows that satisfy each named condition in `count`.
        """
        keys = (source if same_keys is None else same_keys).select(*table.key)
        flagged_source = source.selectExpr("*", "true AS _merged")
        count_exprs = [
            f"count_if(_merged AND ({condition})) AS {name}"
            for name, condition in (count or {}).items()
        ]
        with self.transaction() as txn:

            def upsert(target: DataFrame) -> DataFrame:
                if not txn.exists(table):
                    return flagged_source
                return merging.upsert(
                    target.selectExpr("*", "false AS _merged"),
                    flagged_source,
                    keys,
                    preserve,
                )

            _, metrics = run_in_parallel(
                self.spark,
                lambda: merging.require_unique(keys),
                lambda: txn.rewrite(table, keys, upsert, *count_exprs),
            )
        return metrics

    def queue_merge(
        self, table: Table, source: DataFrame, preserve: Sequence[str] = ()
    ) -> None:
        """Queue a merge-on-read upsert, writing only the `source` rows. Source keys must be unique and non-null.

        Readers see the same rows as after `merge`, but each read incurs a join until `apply_queued` is called.
        """
        with self.transaction() as txn:
            schema = txn.schema(table)
            source_schema = StructType(
                [column for column in schema if column.name in source.columns]
            )
            preserved_columns = [
                name
                for name in schema.names
                if name in preserve or name not in source_schema.names
            ]
            merge_spec = [list(table.key), preserved_columns]
            version = txn._version(table)
            if (
                version.merged_by != merge_spec
                or len(version.queued) >= MAX_QUEUED_BATCHES
            ):
                txn.apply_queued(table)
                version = txn._version(table)
            batch = _conform_to_schema(source, table.name, source_schema).selectExpr(
                "*", f"{len(version.queued)} AS {_BATCH_FIELD.name}"
            )
            queued = [*version.queued, txn._write(table.name, batch)]
            txn._point(
                table.name, version._replace(queued=queued, merged_by=merge_spec)
            )

    def apply_queued(self, table: Table, min_fraction: float = 0) -> None:
        """Compact all queued batches into the affected buckets in one pass. Query results do not change.

        Compaction is skipped while the queued files are smaller than `min_fraction` of the table's other files.
        """
        with self.transaction() as txn:
            version = txn._version(table)
            if not version.queued:
                return
            batches = txn._queued_batches(version)
            base = txn._scan(version.schema, version.buckets, version.loose)
            if estimated_bytes(batches) < min_fraction * estimated_bytes(base):
                return
            txn._point(table.name, version._replace(queued=(), merged_by=()))
            txn.rewrite(
                table, batches.select(*table.key), partial(txn._with_queued, version)
            )

    def replace(
        self, table: Table, df: DataFrame, matching: DataFrame | None = None
    ) -> None:
        """Delete the rows that match a row of `matching` (by default, the keys of `df`), then insert `df`."""
        delete_keys = df.select(*table.key) if matching is None else matching
        with self.transaction() as txn:
            keys = df.select(*table.key)
            if not txn.exists(table):
                txn.rewrite(table, keys, lambda _: df.repartition(*table.key))
                return
            if matching is not None:
                if not set(table.key) <= set(matching.columns):
                    existing = txn.read(table)
                    matching = lookup(
                        existing,
                        matching.distinct(),
                        matching.columns,
                        "left_semi",
                        same_keys=existing,
                    )
                keys = keys.union(matching.select(*table.key))
            # Without repartitioning, every task would write a file to every bucket.
            inserts = df.repartition(*table.key) if txn._version(table).buckets else df
            txn.rewrite(
                table,
                keys,
                lambda target: merging.replace_matching(target, delete_keys, inserts),
            )

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        empty_df = create_local_dataframe(self.spark, [], table.schema)
        self.rewrite(
            table,
            keys,
            lambda target: merging.replace_matching(
                target, keys.select(*table.key), empty_df
            ),
        )

    def bucket_of(self, table: Table) -> str:
        """Return the SQL expression for a row's bucket id. It is valid for the duration of a transaction."""
        version = self._version(table)
        return _bucket(table.key, version.schema, len(version.buckets) or 1)

    def rewrite(
        self,
        table: Table,
        keys: DataFrame | Sequence[int],
        transform: Callable[[DataFrame], DataFrame],
        *aggregates: str,
    ) -> dict[str, Any]:
        """Rewrite the buckets that `keys` hash to, replacing their rows with the output of `transform`.

        `transform` receives all rows of those buckets, and any row it adds must have a key in `keys`. Other buckets
        are not read unless the table has unbucketed or queued folders, in which case the whole table is rebucketed.
        To save a pass, callers that have already collected the distinct `bucket_of` values can pass those as `keys`.

        Returns the named `aggregates` over the output of `transform`, computed during the write.
        """
        with self.transaction() as txn:
            schema, key, folders, unbucketed, queued, _ = txn._version(table)
            if folders and not unbucketed and not queued and tuple(key) == table.key:
                bucket_ids_expr = f"collect_set({txn.bucket_of(table)}) AS buckets"
                affected_ids = (
                    collect_metrics(keys, bucket_ids_expr)["buckets"]
                    if isinstance(keys, DataFrame)
                    else keys
                )
                df = transform(self._scan(schema, [folders[i] for i in affected_ids]))
                new_folders = [
                    None if i in affected_ids else folder
                    for i, folder in enumerate(folders)
                ]
            else:
                df = transform(txn.read(table))
                new_folders = [None] * int(
                    self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
                )
                if (
                    table.key
                    and (len(unbucketed) or len(folders) or 1) * len(new_folders)
                    > _MAX_FAN_OUT
                ):
                    df = df.repartition(*exprs(*_cast_key_columns(table.key, schema)))
            observation = Observation()
            df = df.observe(observation, *exprs(*aggregates)) if aggregates else df
            bucket_column = f"{_bucket(table.key, schema, len(new_folders))} AS _bucket"
            bucketed = _conform_to_schema(df, table.name, schema).selectExpr(
                "*", bucket_column
            )
            for entry in self._files.entries(
                txn._write(table.name, bucketed, "_bucket")
            ):
                bucket_id = int(entry.name.removeprefix("_bucket="))
                if new_folders[bucket_id]:
                    raise ValueError(
                        f"the change to {table.name} adds a key that it did not announce"
                    )
                new_folders[bucket_id] = entry.path
            txn._point(table.name, _TableVersion(schema, table.key, new_folders))
        return observation.get if aggregates else {}

    def _scan(
        self,
        schema: StructType,
        buckets: Iterable[str | None],
        unbucketed: Sequence[str] = (),
    ) -> DataFrame:
        """Scan the folders. Unbucketed ones are read separately so partition discovery works on adopted data."""
        path_groups = [
            sorted(filter(None, buckets)),
            *([folder] for folder in unbucketed),
        ]
        scans = [
            self._folder_scan(schema.json(), *paths) for paths in path_groups if paths
        ]
        return (
            union_all(scans)
            if scans
            else create_local_dataframe(self.spark, [], schema)
        )

    def _queued_batches(self, version: _TableVersion) -> DataFrame:
        return self._folder_scan(
            StructType([*version.schema, _BATCH_FIELD]).json(), *version.queued
        )

    def _with_queued(self, version: _TableVersion, base: DataFrame) -> DataFrame:
        batches, (key, preserve) = self._queued_batches(version), version.merged_by
        batch_keys = batches.select(*key)
        # Duplicate keys are harmless in a broadcast join, but would skew a shuffle.
        keys = batch_keys if fits_broadcast(batch_keys) else batch_keys.distinct()
        return merging.upsert(
            base,
            merging.collapse_batches(batches, key, _BATCH_FIELD.name, preserve),
            keys,
            preserve,
        )

    def _open(self, schema_json: str, *folders: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .selectExpr(*map(identifier, schema.names))
        )

    def _version(self, table: Table | str) -> _TableVersion:
        """Return the current version. For a declared `Table`, the schema includes any newly declared columns."""
        entry = self._commits.get(_table_entry_key(table))
        if entry is None:
            if isinstance(table, str):
                raise MissingTableError(f"table {table} does not exist")
            return _TableVersion(table.schema)
        schema = StructType.fromJson(entry["schema"])
        return _TableVersion(**entry)._replace(
            schema=(
                schema
                if isinstance(table, str)
                else _evolve_schema(schema, table.schema)
            )
        )

    def _add_folder(self, name: str, version: _TableVersion, df: DataFrame) -> None:
        folder = self._write(name, _conform_to_schema(df, name, version.schema))
        self._point(name, version._replace(loose=[*version.loose, folder]))

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(
            folder, compression=parquet_codec(self.spark)
        )
        return folder

    def _point(self, name: str, version: _TableVersion) -> None:
        layout = {
            field: list(getattr(version, field))
            for field in ("key", "buckets", "loose", "queued", "merged_by")
        }
        self._commits.apply(
            {_table_entry_key(name): {"schema": version.schema.jsonValue(), **layout}}
        )


def _table_entry_key(table: Table | str) -> str:
    return f"table:{table if isinstance(table, str) else table.name}"


def _bucket(key: Sequence[str], schema: StructType, num_buckets: int) -> str:
    """Build the bucket id SQL. It uses Spark's shuffle hash, so after a join on the key each task writes few buckets."""
    return f"pmod(hash({', '.join(_cast_key_columns(key, schema) or ['0'])}), {num_buckets})"


def _cast_key_columns(key: Sequence[str], schema: StructType) -> list[str]:
    return [
        f"CAST({identifier(name)} AS {schema[name].dataType.simpleString()})"
        for name in key
    ]


def _evolve_schema(stored: StructType, declared: StructType) -> StructType:
    new_fields = [
        StructField(column.name, column.dataType)
        for column in declared
        if column.name not in stored.names
    ]
    return StructType([*stored, *new_fields])


def _conform_to_schema(df: DataFrame, table_name: str, schema: StructType) -> DataFrame:
    """Cast to the schema by column name. Missing columns are null; a null in a non-nullable one fails the write."""
    input_columns = set(df.columns)

    def cast_column(column: StructField) -> str:
        name = identifier(column.name)
        cast_expr = f"CAST({name if column.name in input_columns else 'NULL'} AS {column.dataType.simpleString()})"
        if column.nullable:
            return f"{cast_expr} AS {name}"
        error_message = string_literal(f"{table_name}.{column.name} must not be null")
        return f"coalesce({cast_expr}, raise_error({error_message})) AS {name}"

    return df.selectExpr(*map(cast_column, schema))
