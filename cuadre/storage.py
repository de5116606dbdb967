"""Shared storage: working directories, atomic folder writes, and lineage truncation that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, field
from hashlib import sha256
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, as required by libraries other than Spark."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def create(self) -> "Folder":
        fs, path = self._hadoop()
        fs.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """List the names of the direct children, or return an empty list if the folder is missing."""
        fs, path = self._hadoop()
        return (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def usage(self) -> tuple[int, int]:
        """Return the number of files under the path and their total size in bytes."""
        fs, path = self._hadoop()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the path's metadata, which changes when a file is added, removed or replaced."""
        fs, path = self._hadoop()
        metadata = (
            self.uri,
            fs.getFileStatus(path).getModificationTime(),
            self.usage(),
        )
        return sha256(repr(metadata).encode()).hexdigest()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        fs, path = self._hadoop()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        fs, path = self._hadoop()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder without overwriting. The target must not exist."""
        fs, path = self._hadoop()
        _, target_path = target._hadoop()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(
                f"cannot publish {target.path}: it exists already or its parent is not writable"
            )

    def publish(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a hidden staging folder next to this one, then atomically rename it into place.

        Readers never see partial output, and Spark ignores staging folders left by interrupted attempts.
        """
        parent = self.path.rstrip("/").rpartition("/")[0]
        staging = Folder(self.spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        write(staging.path)
        staging.move_to(self)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if path is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="cuadre-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return Folder(spark, path)


def work_area(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the working directory for a job's tables: ``path`` if given, otherwise a new folder in shared storage."""
    return (
        Folder(spark, path)
        if path
        else shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"
    )


@dataclass(frozen=True)
class Materialized:
    """A DataFrame persisted to shared storage, with the row count and metrics observed during the write."""

    rows: DataFrame
    size: int
    metrics: dict[str, Any] = field(default_factory=dict)


def materialize(rows: DataFrame, **metrics: Column) -> Materialized:
    """Compute ``rows`` once into a reliable checkpoint, collecting the row count and ``metrics`` in the same pass."""
    shared_folder(rows.sparkSession)
    return _materialize_with_metrics(
        rows, metrics, lambda observed_df: observed_df.checkpoint()
    )


def materialize_table(
    rows: DataFrame, *partition_by: str, **metrics: Column
) -> Materialized:
    """Like ``materialize``, but write to a temporary Parquet table that is deleted when the application exits.

    Use this for iterative joins. A checkpoint inherits its plan's size estimate, which each join multiplies until
    planning stalls on numbers with millions of digits, whereas a table reports its actual size. The ``partition_by``
    columns come last in the schema, and filters on them use partition pruning.
    """

    def write_temp_table(observed_df: DataFrame) -> DataFrame:
        folder = work_area(rows.sparkSession, None, "scratch")
        observed_df.write.partitionBy(*partition_by).parquet(folder.path)
        fs, path = folder._hadoop()
        fs.deleteOnExit(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)

    return _materialize_with_metrics(rows, metrics, write_temp_table)


def _materialize_with_metrics(
    rows: DataFrame, metrics: dict[str, Column], store: Callable[[DataFrame], DataFrame]
) -> Materialized:
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    stored_df = store(rows.observe(observation, count("*").alias("_size"), *aggregates))
    metric_values = observation.get
    return Materialized(stored_df, metric_values.pop("_size"), metric_values)
