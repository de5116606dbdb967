"""Structured Streaming consumers, query supervision, and replay of a growing table as a stream."""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from time import sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    size,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cuadre.operators.keyed import union_by_name
from cuadre.operators.slices import slice_rows
from cuadre.session import is_single_process
from cuadre.sinks.tables import KeyedLog
from cuadre.sources.deliveries import Deliveries
from cuadre.sources.tables import create_empty_df
from cuadre.storage import Folder, materialize

log = logging.getLogger(__name__)

DEFAULT_INSTALMENTS = 2

Handler = Callable[[int, DataFrame], object]

_MAX_INSTALMENTS = 500
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def consumer(
    stream: DataFrame,
    work_dir: Folder,
    handler: Callable[..., object],
    output_mode: str = "append",
    needs: Column | None = None,
    **metrics: Column,
) -> DataStreamWriter:
    """Build an unstarted query that calls ``handler`` with the ID and rows of each non-empty micro-batch.

    The checkpoint is stored under ``work_dir``. After a restart, Spark replays the unfinished batch with the same ID,
    so output is exactly-once as long as ``handler`` writes idempotently by batch ID. If ``needs`` is given, batches
    with no row matching that condition are skipped. The aggregates in ``metrics`` are evaluated while the batch is
    materialized and passed to ``handler`` as keyword arguments.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query's batch belongs to a session with AQE disabled, but skewed keys need AQE.
        main_session_df = create_empty_df(
            work_dir.spark, batch_df.schema.toNullable()
        ).unionByName(batch_df)
        # Materialize here so the state stores commit exactly once, however often the handler reads the batch.
        materialized = materialize(
            main_session_df,
            needed=count_if(lit(True) if needs is None else needs),
            **metrics,
        )
        if materialized.metrics.pop("needed"):
            handler(batch_id, materialized.rows, **materialized.metrics)

    checkpoint = (work_dir / "checkpoint").path
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


def empty_if_zero_count(df: DataFrame, row_count: int) -> DataFrame:
    """Return ``df``, with ``limit(0)`` if its known ``row_count`` is zero so the optimizer prunes its scans and joins."""
    return df if row_count else df.limit(0)


def deduplicating_consumer(
    stream: DataFrame, work_dir: Folder, handler: Handler
) -> DataStreamWriter:
    """Build a consumer that emits each distinct row once, in the batch where it first appears.

    A row is new if its count in the batch equals its cumulative count. Unlike ``dropDuplicates``, an aggregation
    combines duplicates map-side, so a heavily duplicated row does not overload a single task.
    """
    cumulative_counts = stream.groupBy(stream.columns).agg(count("*").alias("_ever"))

    def deduplicate_batch(batch_id: int, batch_df: DataFrame) -> None:
        flagged_df = batch_df.groupBy(stream.columns).agg(
            (count_if(isnull("_ever")) == F.max("_ever")).alias("_new")
        )
        handler(batch_id, flagged_df.filter("_new").drop("_new"))

    return consumer(
        union_by_name([stream, cumulative_counts]),
        work_dir,
        deduplicate_batch,
        "update",
    )


def lookup_consumer(
    stream: DataFrame,
    key: Column,
    lookup_stream: DataFrame,
    work_dir: Folder,
    handler: Callable[[int, DataFrame, DataFrame], object],
) -> DataStreamWriter:
    """Build a consumer that calls ``handler`` with each batch and the ``lookup_stream`` rows matching its keys.

    ``lookup_stream`` is keyed by its first column and may read tables that ``handler`` itself appends to. If a key has
    several rows, the maximum is used. Each row is loaded into Spark's state store once and looked up there afterwards,
    so the cost of a batch does not grow with history. A batch sees the writes of all earlier batches but never its own,
    even on retry. The most recently loaded lookup rows may be included even if no key in the batch matches them.
    """
    keys_df = stream.select(key.alias("_key"))
    lookup_df = lookup_stream.select(
        col(lookup_stream.columns[0]).alias("_key"),
        struct(*lookup_stream.columns).alias("_recalled"),
    )
    state_df = (
        union_by_name([keys_df, lookup_df])
        .filter(isnotnull("_key"))
        .groupBy("_key")
        .agg(F.max("_recalled").alias("_recalled"))
    )
    is_input_row = isnull("_recalled")

    def split_batch(batch_id: int, batch_df: DataFrame, recalled: int) -> None:
        lookup_results_df = empty_if_zero_count(
            batch_df.filter(~is_input_row), recalled
        ).select("_recalled.*")
        handler(
            batch_id,
            batch_df.filter(is_input_row).select(stream.columns),
            lookup_results_df,
        )

    combined_df = union_by_name([stream, state_df.filter(~is_input_row)])
    return consumer(
        combined_df,
        work_dir,
        split_batch,
        "update",
        needs=is_input_row,
        recalled=count("_recalled"),
    )


class LiveTable(KeyedLog):
    """A table that holds the current result of a streaming ``aggregate``, with one row per ``key``."""

    def __init__(
        self, folder: Folder, aggregate: DataFrame, key: Sequence[str]
    ) -> None:
        super().__init__(folder, aggregate.schema.toNullable().toDDL(), key)
        self.folder = folder
        self.aggregate = aggregate

    def consumer(self) -> DataStreamWriter:
        return consumer(self.aggregate, self.folder, self.upsert, "update")


class SupervisedQuery:
    """A query that restarts independently from its checkpoint on failure, with ``waits`` as retry delays in seconds."""

    def __init__(
        self, spark: SparkSession, writer: DataStreamWriter, waits: Sequence[float]
    ) -> None:
        self.spark = spark
        self.writer = writer.trigger(processingTime="50 milliseconds")
        self.waits = waits
        self.query = self._start()

    def catch_up(self) -> None:
        """Block until the query has processed all available input."""
        for delay in self.waits:
            try:
                return self._drain()
            except StreamingQueryException as exc:
                log.warning(
                    "restarting query %s in %s s: %s", self.query.id, delay, exc
                )
                self.stop()
                sleep(delay)
                self.query = self._start()
        return self._drain()

    def stop(self) -> None:
        self.query.stop()

    def _drain(self) -> None:
        # The first call can return early if its file listing started before the latest files arrived.
        self.query.processAllAvailable()
        self.query.processAllAvailable()

    def _start(self) -> StreamingQuery:
        """Start the query, defaulting to one shuffle partition per core in local mode only, which cannot scale out.

        Every batch commits one state store per shuffle partition, and the checkpoint fixes that count permanently.
        """
        if self.spark.conf.get(_SHUFFLE_PARTITIONS, None) or not is_single_process(
            self.spark
        ):
            return self.writer.start()
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS, self.spark.sparkContext.defaultParallelism
        )
        try:
            return self.writer.start()
        finally:
            self.spark.conf.unset(_SHUFFLE_PARTITIONS)


@contextmanager
def running(
    spark: SparkSession,
    consumers: Sequence[DataStreamWriter],
    restart_waits: Sequence[float] = (),
) -> Iterator[list[SupervisedQuery]]:
    """Run the consumers concurrently and stop them all when the context exits."""
    with ExitStack() as stack:
        queries = []
        for writer in consumers:
            queries.append(SupervisedQuery(spark, writer, restart_waits))
            stack.callback(queries[-1].stop)
        yield queries


def catch_up(*consumers: SupervisedQuery) -> None:
    """Wait for each consumer in turn to process all available input, from upstream to downstream."""
    for query in consumers:
        query.catch_up()


class TableReplay:
    """Replays a stored table as a stream, in instalments range-partitioned by the numeric ``order_col``.

    Rows appended during or between runs are replayed afterwards, exactly once. Large deliveries are split into more
    than ``min_instalments`` instalments so that each holds about one slice per core; this does not affect results.
    ``prepare`` optionally transforms each delivery before it is partitioned.
    """

    def __init__(
        self,
        work_dir: Folder,
        data_dir: str,
        table: str,
        order_col: Column | str,
        min_instalments: int = DEFAULT_INSTALMENTS,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.spark = work_dir.spark
        self.deliveries = Deliveries(work_dir, data_dir, table)
        self.order = col(order_col) if isinstance(order_col, str) else order_col
        self.instalments = min_instalments
        self.prepare = prepare
        self.waiting = work_dir / "replay" / "waiting"
        self.landed = (work_dir / "replay" / "landed").create()
        schema = prepare(create_empty_df(self.spark, self.deliveries.schema)).schema
        self.stream = self.spark.readStream.schema(schema).parquet(
            self.landed.path, recursiveFileLookup=True
        )

    def arrivals(self) -> Iterator[int]:
        """Publish one instalment per iteration with a single rename, resuming at the next one after a restart."""
        for delivery_id, df in self.deliveries.unfinished():
            staging_dir = self.waiting / str(delivery_id)
            if not staging_dir.exists():
                df = self.prepare(df)
                numbered_df = df.withColumn("instalment", self._number(df))
                staging_dir.publish(numbered_df.write.partitionBy("instalment").parquet)
            instalment_ids = [
                int(name.partition("=")[2])
                for name in staging_dir.names()
                if name.startswith("instalment=")
            ]
            for instalment_id in sorted(instalment_ids):
                (staging_dir / f"instalment={instalment_id}").move_to(
                    self.landed / f"{delivery_id}-{instalment_id}"
                )
                yield instalment_id

    def feed(self, *consumers: DataStreamWriter) -> None:
        """Run the consumers, listed from upstream to downstream, until they have processed the whole table."""
        with running(self.spark, consumers) as queries:
            catch_up(*queries)
            for _ in self.arrivals():
                catch_up(*queries)

    def _number(self, df: DataFrame) -> Column:
        target_batch_rows = self.spark.sparkContext.defaultParallelism * slice_rows(
            self.spark
        )
        num_instalments = max(
            self.instalments,
            min(math.ceil(df.count() / target_batch_rows), _MAX_INSTALMENTS),
        )
        quantiles = [i / num_instalments for i in range(1, num_instalments)]
        boundaries = (
            df.agg(percentile_approx(self.order, quantiles)).first()[0]
            if quantiles
            else None
        )
        return (
            size(F.filter(lit(boundaries), lambda boundary: boundary < self.order))
            if boundaries
            else lit(0)
        )
