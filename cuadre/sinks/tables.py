"""Parquet tables with atomic writes.

A table is a folder of numbered subfolders, each committed by a single rename. Nothing is overwritten or deleted, so
concurrent readers are unaffected. Each table supports only one writer at a time.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    substring_index,
    url_encode,
)
from pyspark.sql.types import StructType

from cuadre.operators.keyed import (
    top_n_per_key,
    filter_by_keys,
    union_by_name,
    upsert,
    upsert_sorted,
)
from cuadre.operators.slices import filter_hot_key_rows, slice_rows
from cuadre.sources.tables import conform, create_empty_df
from cuadre.storage import Folder, materialize, materialize_table


def _list_partition_numbers(folder: Folder, label: str) -> list[int]:
    return sorted(
        int(name.partition("=")[2])
        for name in folder.names()
        if name.startswith(f"{label}=")
    )


def _encode_partition_value(value: Column) -> Column:
    return url_encode(value.cast("string"))


class VersionedOutput:
    """A versioned output in any format. The highest version number is the current one."""

    def __init__(self, folder: Folder, history: Folder | None = None) -> None:
        """If ``history`` is given, superseded versions are archived there, leaving only the latest in ``folder``."""
        self.folder = folder
        self.history = history

    def current(self) -> Folder | None:
        versions = _list_partition_numbers(self.folder, "version")
        return self.folder / f"version={versions[-1]}" if versions else None

    def publish(self, write: Callable[[str], None]) -> None:
        """Publish the next version by calling ``write`` with the path to write to."""
        previous_versions = _list_partition_numbers(self.folder, "version")
        (self.folder / f"version={max(previous_versions, default=0) + 1}").publish(
            write
        )
        for version in previous_versions if self.history else ():
            (self.folder / f"version={version}").move_to(
                self.history.create() / f"version={version}"
            )


class Table:
    """A table that batch jobs replace in full."""

    def __init__(self, folder: Folder, schema: str | StructType) -> None:
        self.spark = folder.spark
        self.versions = VersionedOutput(folder)
        self.schema = schema

    def exists(self) -> bool:
        return self.versions.current() is not None

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        current = self.versions.current()
        if current is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(current.path)

    def replace(self, df: DataFrame) -> None:
        self.versions.publish(conform(df, self.schema).write.parquet)


class ClusteredTable:
    """A copy-on-write table for batch upserts. Each file holds a key range, and only affected files are rewritten.

    A version consists of its own files plus the earlier files listed in its ``_kept`` manifest.
    """

    FILE = "_file"

    def __init__(self, folder: Folder, schema: str, key: str) -> None:
        self.spark = folder.spark
        self.versions = VersionedOutput(folder)
        self.schema = schema
        self.key = key

    def exists(self) -> bool:
        return self.versions.current() is not None

    def files(self) -> list[str]:
        """List the current data files, each as ``version=N/<name>``."""
        if (current := self.versions.current()) is None:
            return []
        version = current.path.rpartition("/")[2]
        names = current.names()
        retained_files = (
            (current / "_kept").read_text().split() if "_kept" in names else []
        )
        return retained_files + [
            f"{version}/{name}" for name in names if name.endswith(".parquet")
        ]

    @staticmethod
    def version_of(file: str) -> int:
        return int(file.partition("/")[0].removeprefix("version="))

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        return self.scan(self.files()).drop(self.FILE)

    def scan(self, files: Sequence[str]) -> DataFrame:
        """Read the given data files, adding each row's source file in the ``FILE`` column."""
        if not files:
            return create_empty_df(self.spark, f"{self.schema}, {self.FILE} string")
        df = self.spark.read.schema(self.schema).parquet(
            *((self.versions.folder / name).path for name in files)
        )
        return df.withColumn(self.FILE, substring_index("_metadata.file_path", "/", -2))

    def upsert(
        self,
        df: DataFrame,
        initial: DataFrame | None = None,
        latest_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``df`` by key. A table that was never written is seeded from ``initial``.

        If ``df`` may contain duplicate keys, pass ``latest_by`` to keep the row that sorts highest on those columns.
        """
        table_schema = StructType.fromDDL(self.schema)
        order = list(map(desc, latest_by))
        input_schema = StructType(
            [
                *table_schema,
                *(
                    df.schema[name]
                    for name in latest_by
                    if name not in table_schema.names
                ),
            ]
        )
        incoming = materialize(
            conform(df, input_schema), low=F.min(self.key), high=F.max(self.key)
        )
        changes = self._thinned(incoming.rows, order) if order else incoming.rows
        retained_files, stored = self.files(), (
            self.read() if initial is None or self.exists() else initial
        )
        if retained_files:
            in_range = self.scan(retained_files).filter(
                col(self.key).between(incoming.metrics["low"], incoming.metrics["high"])
            )
            affected_files = {
                name
                for (name,) in in_range.join(changes, self.key, "semi")
                .select(self.FILE)
                .distinct()
                .collect()
            }
            retained_files, stored = [
                name for name in retained_files if name not in affected_files
            ], self.scan(sorted(affected_files))
        num_partitions = self._ranges(stored.count() + incoming.size)
        merged = conform(
            upsert_sorted(
                conform(stored, table_schema), changes, self.key, order, num_partitions
            ),
            table_schema,
        )

        def write_version(path: str) -> None:
            merged.write.parquet(path)
            if retained_files:
                (Folder(self.spark, path) / "_kept").write_text(
                    "\n".join(retained_files)
                )

        self.versions.publish(write_version)

    def _ranges(self, size: int) -> int | None:
        """Return a range partition count giving each task about half a slice, or None if the default is enough."""
        num_partitions = math.ceil(2 * size / slice_rows(self.spark))
        return (
            num_partitions
            if num_partitions > int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            else None
        )

    def _thinned(self, df: DataFrame, order: Sequence[Column]) -> DataFrame:
        """Deduplicate hot keys to their first row by ``order``, so they do not skew a single task."""
        latest_rows = materialize_table(
            top_n_per_key(filter_hot_key_rows(df, [self.key]), [self.key], order)
        )
        return upsert(
            df,
            latest_rows.rows if latest_rows.size else latest_rows.rows.limit(0),
            [self.key],
        )


class BatchLog:
    """An append-only table with one folder per batch. Appends are idempotent per batch ID."""

    INITIAL_BATCH = -1

    def __init__(
        self, folder: Folder, schema: str, split_by: str | None = None
    ) -> None:
        """If ``split_by`` is given, each batch is partitioned by that column so that ``scan`` can prune partitions."""
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.split_by = split_by

    def batches(self, before: int | None = None) -> list[int]:
        return [
            batch_id
            for batch_id in _list_partition_numbers(self.folder, "batch")
            if before is None or batch_id < before
        ]

    def append(
        self, batch_id: int, rows: DataFrame | Callable[[], DataFrame]
    ) -> DataFrame:
        """Write a batch unless it already exists, and return the stored rows.

        ``rows`` may be a callable, which is only invoked if the batch is new.
        """
        target = self.folder / f"batch={batch_id}"
        if not target.exists():
            rows = conform(rows() if callable(rows) else rows, self.schema)
            if self.split_by:
                target.publish(
                    rows.withColumn("part", _encode_partition_value(col(self.split_by)))
                    .write.partitionBy("part")
                    .parquet
                )
            else:
                target.publish(rows.write.parquet)
        return self.scan([batch_id]).drop("batch")

    def append_next(self, df: DataFrame) -> DataFrame:
        """Append under the next available batch ID. Use this for records that must be written on every attempt."""
        return self.append(max(self.batches(), default=self.INITIAL_BATCH) + 1, df)

    def start_from(self, df: DataFrame) -> None:
        """Seed the table with its initial rows, unless an earlier run already did."""
        self.append(self.INITIAL_BATCH, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those preceding ``before``: that batch's starting state, even on a retry."""
        return self.scan(self.batches(before)).drop("batch")

    def latest(self, aggregate: Column, before: int | None = None):
        """Return ``aggregate`` for the latest batch where it is not null, e.g. the maximum of an increasing ID."""
        values = (
            self.scan([n]).agg(aggregate).first()[0]
            for n in reversed(self.batches(before))
        )
        return next((value for value in values if value is not None), None)

    def size(self, batches: Sequence[int]) -> int:
        return sum((self.folder / f"batch={n}").usage()[1] for n in batches)

    def stream(self) -> DataFrame:
        """Read the table as a stream, for a consumer with its own checkpoint."""
        return self.spark.readStream.schema(self.schema).parquet(
            self.folder.create().path, recursiveFileLookup=True
        )

    def scan(
        self, batches: Sequence[int], partition_values: Sequence | None = None
    ) -> DataFrame:
        """Read the given batches with their ID in ``batch``, optionally pruned to ``partition_values``."""
        schema = f"{self.schema}, batch bigint"
        if not batches:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(
            f"{schema}, part string" if self.split_by else schema
        )
        paths = [(self.folder / f"batch={n}").path for n in batches]
        df = reader.option("basePath", self.folder.path).parquet(*paths)
        if partition_values is not None:
            df = df.filter(
                col("part").isin(
                    [_encode_partition_value(lit(value)) for value in partition_values]
                )
            )
        return df.drop("part")


class KeyedLog:
    """A merge-on-read table for streaming upserts. Batches write only changed rows; reads return the latest per key.

    Changes are compacted into a full snapshot once at least ``compact_every`` batches have accumulated and their total
    size reaches that of the last snapshot. A read therefore merges little more than twice the table size, and all
    snapshots together cost no more than twice the changes.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        compact_every: int = 4,
        split_by: str | None = None,
    ) -> None:
        """``split_by`` is a low-cardinality key column, such as a date, used for partition pruning in reads by key."""
        self.changes = BatchLog(folder / "changes", schema, split_by)
        self.snapshots = BatchLog(folder / "snapshots", schema, split_by)
        self.key = list(key)
        self.compact_every = compact_every

    def start_from(self, df: DataFrame) -> None:
        self.snapshots.start_from(df)

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch of changes (one row per key) unless it already exists, and return the stored rows."""
        stored = self.changes.append(batch_id, df)
        snapshot, batches = self._layers(batch_id + 1)
        if len(batches) >= self.compact_every and self.changes.size(
            batches
        ) >= self.snapshots.size(snapshot):
            self.snapshots.append(batch_id, lambda: self.read(before=batch_id + 1))
        return stored

    def add(self, batch_id: int, increments: DataFrame) -> None:
        """Increment the stored counters by the non-key columns of ``increments``."""
        counters = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.key
        ]
        stored = self.read(before=batch_id, keys=increments.select(self.key))
        self.upsert(
            batch_id,
            union_by_name([stored, increments]).groupBy(self.key).agg(*counters),
        )

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or those as of the start of batch ``before``, optionally filtered to ``keys``."""
        (snapshot, batches), partition_values = self._layers(before), None
        if self.changes.split_by and keys is not None and (snapshot or batches):
            partition_values = keys.agg(
                collect_set(col(self.changes.split_by).cast("string"))
            ).first()[0]
        if not batches:
            return filter_by_keys(
                self.snapshots.scan(snapshot, partition_values), keys
            ).drop("batch")
        df = filter_by_keys(self.changes.scan(batches, partition_values), keys)
        if len(batches) > 1:
            df = top_n_per_key(df, self.key, [desc("batch")])
        if snapshot:
            df = upsert(
                filter_by_keys(self.snapshots.scan(snapshot, partition_values), keys),
                df,
                self.key,
            )
        return df.drop("batch")

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of the last snapshot preceding ``before``, if any, and of the change batches since."""
        snapshot = self.snapshots.batches(before)[-1:]
        return snapshot, [
            n for n in self.changes.batches(before) if not snapshot or n > snapshot[0]
        ]
