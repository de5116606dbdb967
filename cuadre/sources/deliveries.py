"""Incremental ingestion: track consumed input per work area to process new rows once and reject modified input."""

from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from cuadre.operators.keyed import join_lookup, filter_by_keys
from cuadre.sinks.tables import BatchLog
from cuadre.sources.tables import read_table, table_folder
from cuadre.storage import Folder, materialize


class InputChangedError(RuntimeError):
    """Raised when the input no longer matches what a work area has already processed."""


def require_same_input(
    work_dir: Folder, data_dir: str, tables: list[str], *parameters: object
) -> None:
    """Fingerprint the table files and parameters of a non-incremental job, and raise if an earlier run's differ."""
    table_fingerprints = [
        table_folder(work_dir.spark, data_dir, name).stamp() for name in tables
    ]
    fingerprint = sha256(repr([table_fingerprints, parameters]).encode()).hexdigest()
    if (work_dir / "entrada").names() not in ([], [fingerprint]):
        raise InputChangedError(
            f"{work_dir.path} holds a run over other tables or parameters; use a new work area"
        )
    (work_dir / "entrada" / fingerprint).create()


class Deliveries:
    """Read a growing table incrementally as numbered batches, each containing only rows not yet ingested.

    The table's first column is the key. Ingested rows may be deleted from the table, but not modified.
    Ingested files are not read again, and known keys are only looked up within the key range of the new files.
    """

    def __init__(self, work_dir: Folder, data_dir: str, table: str) -> None:
        self.folder = work_dir / "entrada" / table
        self.data_dir = data_dir
        self.table = table
        self.schema = self._read().drop("_file").schema
        self.key = self.schema.names[0]
        key_type = self.schema[0].dataType.simpleString()
        self.taken = BatchLog(
            self.folder / "tomada",
            f"{self.key} {key_type}, digest bigint, _file bigint",
        )

    def unfinished(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield any interrupted batches, then new ones until the table stops growing.

        A batch is committed when the caller requests the next one.
        """
        committed = set((self.folder / "terminada").names())
        for batch_id in self.taken.batches():
            if str(batch_id) not in committed:
                yield batch_id, self._again(batch_id)
                (self.folder / "terminada" / str(batch_id)).create()

        source = table_folder(self.folder.spark, self.data_dir, self.table)
        while not (seen_marker := self.folder / "vista" / source.stamp()).exists():
            batch_id = len(self.taken.batches())
            df = self._new_rows() if batch_id else self._read()
            if df is not None:
                self.taken.append(
                    batch_id, df.select(self.key, self._digest(), "_file")
                )
                yield batch_id, df.drop("_file")
                (self.folder / "terminada" / str(batch_id)).create()
            seen_marker.create()

    def _read(self) -> DataFrame:
        file_hash = xxhash64(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
        )
        return read_table(self.folder.spark, self.data_dir, self.table).withColumn(
            "_file", file_hash
        )

    def _digest(self) -> Column:
        return xxhash64(*self.schema.names, *map(isnull, self.schema.names)).alias(
            "digest"
        )

    def _new_rows(self) -> DataFrame | None:
        ingested = self.taken.read()
        ingested_files = ", ".join(
            str(row[0]) for row in ingested.select("_file").distinct().collect()
        )
        incoming = self._read().filter(
            f"_file NOT IN ({ingested_files})" if ingested_files else "true"
        )
        in_range = ingested.filter(
            col(self.key).between(
                *incoming.agg(F.min(self.key), F.max(self.key)).first()
            )
        )
        joined = join_lookup(incoming, in_range.drop("_file").distinct(), [self.key])
        changes = materialize(
            joined.filter(~col("digest").eqNullSafe(self._digest())),
            altered=count("digest"),
        )
        if changes.metrics["altered"]:
            raise InputChangedError(
                f"{changes.metrics['altered']} rows of {self.table} changed after they were processed"
            )
        return changes.rows.drop("digest") if changes.size else None

    def _again(self, batch_id: int) -> DataFrame:
        df = self._read().drop("_file")
        ingested = self.taken.scan([batch_id]).select(self.key, "digest")
        if not ingested.subtract(df.select(self.key, self._digest())).isEmpty():
            raise InputChangedError(
                f"rows of {self.table} changed or vanished while they were being processed"
            )
        return filter_by_keys(df, ingested.select(self.key))
